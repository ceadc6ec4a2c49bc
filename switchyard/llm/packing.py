"""Documents packed into training sequences by shortest-pack-first over the length histogram."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.token_store import END_ID
from switchyard.llm.word_pieces import byte_slices, bytes_of, encoded, library_words
from switchyard.session import materialize

SEQUENCE = 4096


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which lengths: (count, lengths).

    Lengths are placed longest first, all pieces of one length at a time, each
    into the packs filled least so far if it fits there. Pieces that fit into
    none open only as many packs as they fill. Packs with the same lengths are
    one entry with a count, so the work depends on the number of distinct
    lengths and not on that of the pieces.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            filled = min(packs, default=size)
            if filled + length > size:
                each = size // length
                if left >= each:
                    packs[each * length].append((left // each, [length] * each))
                if left % each:
                    packs[left % each * length].append((1, [length] * (left % each)))
                break
            count, pattern = packs[filled].pop()
            used = min(left, count)
            if used < count:
                packs[filled].append((count - used, pattern))
            if not packs[filled]:
                del packs[filled]
            packs[filled + length].append((used, [*pattern, length]))
            left -= used
    return [entry for filled in sorted(packs) for entry in packs[filled]]


def pattern_places(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: the piece of a length with rank r, counted from 0,
    belongs to the last row of that length with first rank <= r."""
    placed, sequence, rows = defaultdict(int), 0, []
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, placed[length], sequence, offset))
            placed[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Every text of ``documents`` (doc_id, text), encoded and ended by ``end_id``, laid into sequences of ``size`` ids.

    One row per piece: doc_id, start (its document's ids before it), ids
    (little-endian unsigned 32-bit), length, doc_tokens, sequence_id, offset.
    A document longer than a sequence is cut into full ones and a rest. A null
    text is only its end id; repeated rows are packed as often as they occur.
    Only the histogram, at most ``size`` numbers, reaches Spark's driver.
    """

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for keys, ids, sizes in encoded(batches, library_words(tokenizer_file)):
            ids, totals = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            rows, edges = [], [0]
            for key, n in zip(keys, totals.tolist(), strict=True):
                for start in range(0, n, size):
                    length = min(size, n - start)
                    rows.append((key, start, length, n, part, seen[length]))
                    seen[length] += 1
                    edges.append(edges[-1] + length)
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, byte_slices(ids, edges)], ["doc_id", "start", "length", "doc_tokens", "part", "rank", "ids"])

    pieces = materialize(bytes_of(documents).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, part long, rank long, ids binary"))
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pattern_places(packing_patterns(histogram, size))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    key = (places[:, 0] << 48) + places[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            row = places[np.searchsorted(key, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "start", "length", "doc_tokens", "ids")),
                                              pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                             ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    return pieces.join(counts, ["length", "part"]).mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
