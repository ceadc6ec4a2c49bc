"""Byte-level byte-pair encoding whose cost per merge does not depend on the length of the piece.

A text is cut before every run of white space that follows other characters:
no piece of the split pattern crosses such a place. The parts recur far more
often than not, so each worker encodes a part once and looks it up afterwards.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from switchyard.llm.arrays import chunks
from switchyard.llm.word_pieces import bytes_of

# The vocabulary's own split pattern: contractions, words, numbers, other characters, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Unicode's white space, as \s in that pattern.
SPACE = r"\t-\r \x85\xa0  -     　"
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Parts are kept until they and their ids take about this many bytes.
KEPT_BYTES = 1 << 28
PART_OVERHEAD = 200
NO_RANK = -1


class RankQueue:
    """Positions that wait at their merge rank; those of the lowest rank come first.

    One bit per rank tells whether any position waits there, and one bit per
    word of 256 such bits whether any of them is set. So finding the lowest
    rank takes two find-first-set steps, however many positions wait.
    """

    def __init__(self, ranks: int):
        self.waiting: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0

    def put(self, rank: int, positions: list[int]) -> None:
        self.waiting[rank] += positions
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right; a negative rank when nothing waits."""
        if not self.top:
            return NO_RANK, []
        word = (self.top & -self.top).bit_length() - 1
        low = self.words[word] & -self.words[word]
        rank = (word << 8) + low.bit_length() - 1
        self.words[word] ^= low
        if not self.words[word]:
            self.top ^= 1 << word
        positions, self.waiting[rank] = self.waiting[rank], []
        return rank, sorted(positions)


class ByteEncoder(dict):
    """Part of a text to the bytes of its ids (unsigned 32-bit), for the parts seen so far."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.byte_pairs = np.full((256, 256), NO_RANK, np.int32)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        self.queue = RankQueue(len(self.tokens))
        self.kept = 0

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece: neighbours are merged in order of rank, then position.

        All pieces lie in one linked list of parts, known by their first bytes;
        no pair crosses from one piece into the next. A position whose pair has
        changed since it was queued is stale and is skipped.
        """
        text, queue, rank_of = b"".join(pieces), self.queue, self.ranks.get
        size = len(text)
        begin = np.cumsum([0] + [len(p) for p in pieces])
        starts = np.zeros(size + 1, bool)
        starts[begin] = True
        codes = np.frombuffer(text, np.uint8)
        first = np.append(self.byte_pairs[codes[:-1], codes[1:]], NO_RANK)
        first[starts[1:]] = NO_RANK
        order = np.argsort(first, kind="stable")
        found, at = np.unique(first[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(order, at[1:]), strict=True):
            if rank >= 0:
                queue.put(rank, positions.tolist())
        # One place more than the text, so that its end needs no special case.
        after, before = array("i", range(1, size + 2)), array("i", range(-1, size))
        pair, starts = array("i", first.tolist()), starts.tobytes()
        rank, positions = queue.take()
        while rank >= 0:
            for k, i in enumerate(positions):
                if pair[i] != rank:
                    continue
                gone, lowest = after[i], rank
                after[i] = end = after[gone]
                before[end], pair[gone], pair[i] = i, NO_RANK, NO_RANK
                if not starts[end]:
                    pair[i] = new = rank_of(text[i : after[end]], NO_RANK)
                    if new >= 0:
                        queue.put(new, [i])
                        lowest = min(lowest, new)
                if not starts[i]:
                    left = before[i]
                    pair[left] = new = rank_of(text[left:end], NO_RANK)
                    if new >= 0:
                        queue.put(new, [left])
                        lowest = min(lowest, new)
                if lowest < rank:
                    # The new pair comes before the rest of this rank.
                    queue.put(rank, positions[k + 1 :])
                    break
            rank, positions = queue.take()
        ids, at, counts = array("I"), 0, []
        for end in begin[1:].tolist():
            counts.append(len(ids))
            while at < end:
                ids.append(self.ranks[text[at : after[at]]])
                at = after[at]
        flat, counts = ids.tobytes(), [*counts, len(ids)]
        return [flat[4 * a : 4 * b] for a, b in pairwise(counts)]

    def learn(self, parts: set[str]) -> None:
        """Encode parts not seen before; a part of several pieces, such as a word with a comma, joins their ids."""
        split = {part: PIECES.findall(part) for part in parts}
        new = list({p for pieces in split.values() for p in pieces if p not in self})
        texts = [p.encode() for p in new]
        # A piece that is a token needs no merging.
        ids = {p: self.ranks[t].to_bytes(4, "little") for p, t in zip(new, texts, strict=True) if t in self.ranks}
        rest = [(p, t) for p, t in zip(new, texts, strict=True) if p not in ids]
        if rest:
            ids.update(zip([p for p, _ in rest], self.merge([t for _, t in rest]), strict=True))
        self.update(ids)
        self.update((part, b"".join(map(self.__getitem__, pieces))) for part, pieces in split.items() if len(pieces) > 1)
        self.kept += sum(5 * len(part) + PART_OVERHEAD for part in parts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        if self.kept > KEPT_BYTES:
            self.clear()
            self.kept = 0
        parts = [PARTS.findall(t) for t in texts]
        self.learn({p for p in set().union(*parts) if p not in self})
        return [np.frombuffer(b"".join(map(self.__getitem__, p)), np.uint32) for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_and_decode_bytes(documents: DataFrame, rank_file: str) -> DataFrame:
    """Byte-level token ids of every text of ``documents`` (doc_id, text) and the bytes they decode to: doc_id, ids, decoded.

    ``rank_file`` lists the vocabulary as base64 tokens with their merge ranks.
    ids are those of the tiktoken library without special tokens. A null or
    empty text has no ids and decodes to no bytes. One row out per row in,
    repeated or not; other columns are ignored. A piece of any length is merged
    whole, in memory of about 60 times its size.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        for batch in batches:
            keys, at = batch.column("doc_id"), 0
            for texts in chunks(batch.column("text").to_pylist()):
                ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
                edges = np.cumsum([0] + [len(i) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                     pa.array([encoder.decode(i) for i in ids], pa.binary())], ["doc_id", "ids", "decoded"])
                at += len(texts)

    return bytes_of(documents).mapInArrow(task, "doc_id long, ids array<int>, decoded binary")
