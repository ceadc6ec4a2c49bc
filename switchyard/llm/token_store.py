"""Tokenised corpora as one long id array with compressed document boundaries.

A store is a folder of Parquet rows. A row holds the ids of consecutive
documents (ascending doc_id) as one little-endian array, and where each
document ends as an Elias-Fano sequence: the low bits of every position packed
side by side, the high bits in unary. A position costs about two bits more than
the logarithm of the mean document length, and :meth:`Boundaries.select` reads
one without unpacking the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.word_pieces import byte_slices, bytes_of, encoded, library_words

END_ID = 2
ROW_IDS = 1 << 21
SAMPLED = 64
STORE = "part int, row int, before long, n_ids long, id_bytes int, doc_ids array<long>, low_bits int, low binary, high binary, samples array<int>, ids binary"


@dataclass
class Boundaries:
    """A non-decreasing sequence of positions in Elias-Fano form. ``samples`` has the place of each 64th high bit."""

    low_bits: int
    low: bytes
    high: bytes
    samples: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> Boundaries:
        n = len(positions)
        bits = max(0, int(positions[-1] // max(n, 1)).bit_length() - 1) if n else 0
        low = (positions[:, None] >> np.arange(bits)) & 1
        places = (positions >> bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), places[::SAMPLED])

    def select(self, i: int) -> int:
        """The i-th position."""
        at, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        word = int.from_bytes(self.high[at // 8 : at // 8 + 1], "little") >> at % 8
        base, seen = at, -1
        while True:
            for k in range(8 - base % 8):
                seen += word >> k & 1
                if seen == left:
                    first = i * self.low_bits
                    chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits) // 8 + 1], "little") >> first % 8
                    return (base + k - i) << self.low_bits | chunk & ((1 << self.low_bits) - 1)
            base += 8 - base % 8
            word = self.high[base // 8]

    def all(self, n: int) -> np.ndarray:
        """All ``n`` positions."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n] - np.arange(n)
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: n * self.low_bits].reshape(n, self.low_bits)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of ``documents`` (doc_id, text), append ``end_id`` to each, and write a store to ``path``.

    Documents are dealt out by ranges of doc_id, so each task writes one stretch
    of the corpus. A null text is empty; rows with one doc_id are ordered by
    text, a null doc_id comes first; an empty table makes an empty store.
    """

    def task(batches):
        part, row, before = TaskContext.get().partitionId(), 0, 0
        docs, counts, held = [], [], []

        def packed():
            end = np.cumsum(np.concatenate(counts))
            edges = Boundaries.of(end)
            ids = np.concatenate(held)
            width = 2 if ids.max(initial=0) < 1 << 16 else 4
            values = [part, row, before, len(ids), width, docs, edges.low_bits, edges.low, edges.high, edges.samples.tolist(), ids.astype(f"<u{width}").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types, strict=True)], schema=schema)

        for keys, ids, sizes in encoded(batches, library_words(tokenizer_file)):
            docs += keys
            held.append(np.insert(ids, np.cumsum(sizes), end_id))
            counts.append(sizes + 1)
            if sum(map(len, held)) >= ROW_IDS:
                yield packed()
                before += sum(map(len, held))
                row, docs, counts, held = row + 1, [], [], []
        if docs:
            yield packed()

    kinds = {"part": pa.int32(), "row": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(), "id_bytes": pa.int32(), "doc_ids": pa.list_(pa.int64()),
             "low_bits": pa.int32(), "low": pa.binary(), "high": pa.binary(), "samples": pa.list_(pa.int32()), "ids": pa.binary()}
    schema = pa.schema(list(kinds.items()))
    ordered = bytes_of(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(task, STORE).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), ids (little-endian unsigned 32-bit)."""
    store = spark.read.schema(STORE).parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("size"))
    first = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def task(batches):
        for batch in batches:
            for r in batch.to_pylist():
                end = Boundaries(r["low_bits"], r["low"], r["high"], r["samples"]).all(len(r["doc_ids"]))
                edges = np.concatenate(([0], end))
                ids = np.frombuffer(r["ids"], f"<u{r['id_bytes']}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(edges[:-1] + r["before"] + r["first"]), byte_slices(ids, edges)],
                    ["doc_id", "start", "ids"])

    return store.join(parts.select("part", first.alias("first")), "part").mapInArrow(task, "doc_id long, start long, ids binary")
