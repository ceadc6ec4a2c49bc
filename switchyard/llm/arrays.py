"""Array helpers shared by the corpus operators: word hashes and fixed-size sums over all partitions."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The six ASCII white-space characters that end a word.
SPACES = b" \t\n\x0b\x0c\r"
STEP = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 21
# For steps that keep many numbers per byte of text.
SMALL_CHUNK_BYTES = 1 << 19
# Bytes hashed at once, whatever the length of a text; only a longer word takes more.
HASHED_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse, modulo 2**64."""
    up, down = np.full(size, STEP, np.uint64), np.full(size, pow(STEP, -1, 1 << 64), np.uint64)
    return np.cumprod(up), np.cumprod(down)


def _hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of ``text``, which ends in a space, and where they begin."""
    blob = np.frombuffer(text, np.uint8)
    space = np.isin(np.arange(256), list(SPACES))[blob]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    begin, end = edges[::2], edges[1::2]
    up, down = _powers(max(2 * HASHED_BYTES, 1 << len(blob).bit_length()))
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[blob] * up[: len(blob)])))
    return mix((sums[end] - sums[begin]) * down[begin]), begin


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words begin (one entry more than texts)."""
    joined, at, hashes, begin = b" ".join(texts) + b" ", 0, [], []
    while at < len(joined):
        # Cut behind a space, so that no word is parted.
        end = (joined.rfind(b" ", at, at + HASHED_BYTES) + 1) or (joined.find(b" ", at + HASHED_BYTES) + 1)
        found, places = _hashed(joined[at:end])
        hashes.append(found)
        begin.append(places + at)
        at = end
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begin), starts)


def values(column: pa.Array, rows: int = 256) -> Iterator:
    """The column's values as Python objects, made a few rows at a time."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def chunks(texts: Iterable[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Texts (null: empty) in lists of about ``limit`` bytes; a longer text is a list of its own."""
    out, size = [], 0
    for text in texts:
        if out and size + len(text or b"") > limit:
            yield out
            out, size = [], 0
        out.append(text or b"")
        size += len(text or b"")
    if out:
        yield out


def total(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all partitions of ``count``'s array of ``size`` numbers.

    Every partition contributes one array of that fixed size, however many
    rows it has, and the arrays are added in a tree, so what reaches Spark's
    driver does not grow with the data.
    """

    def task(batches):
        packed = zlib.compress(np.asarray(count(batches), np.float64).tobytes(), 1)
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["part"])

    parts = df.mapInArrow(task, "part binary").rdd.map(lambda row: np.frombuffer(zlib.decompress(row[0]), np.float64))
    return parts.treeAggregate(np.zeros(size), np.add, np.add)
