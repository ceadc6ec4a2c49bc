"""Byte-pair encoding of whole tables, one distinct word at a time.

The tokenizer's pieces never cross ASCII white space, so a text's ids are those
of its white-space-separated words, joined. Words recur far more often than
not: each worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrays import chunks, values

KEPT_WORDS = 600_000
KEPT_PAIRS = 200_000
JOINED_WORDS = 4096
# Where a letter meets punctuation, the tokenizer always begins a new piece.
PUNCTUATION = re.compile(rb"(?<=[a-z])(?=[.,!?;:#$%&*|])")
WORD_END = "</w>"


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, one after another."""
    end = np.cumsum(length)
    return flat[np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)]


def split_words(text: bytes) -> list[bytes]:
    """Parts of a text that can be encoded one by one. Case is dropped and punctuation parted from words, as the tokenizer
    does itself, so that fewer different parts occur; a text that may hold a special token is left as it is."""
    return text.split() if b"<|" in text else PUNCTUATION.sub(b" ", text.lower()).split()


class WordTable(dict):
    """Word to its place in one array of ids; unknown words are encoded when they first occur."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encode = encode
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.flat, self.length = np.empty(0, np.int32), np.empty(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = at = len(self)
        return at

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and how many each text has."""
        if len(self) > KEPT_WORDS:
            self._reset()
        words = [split_words(t) for t in texts]
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, sum(map(len, words)))
        if self.new:
            found = self.encode([w.decode("utf-8", "replace") for w in self.new])
            self.new = []
            self.length = np.append(self.length, [len(x) for x in found]).astype(np.int64)
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(found), np.int32))
        length = self.length[at]
        before = np.concatenate(([0], np.cumsum(length)))
        edges = before[np.cumsum([0] + [len(w) for w in words])]
        return gather(self.flat, (np.cumsum(self.length) - self.length)[at], length), np.diff(edges)


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def library_words(path: str) -> WordTable:
    """Words encoded by the tokenizers library: those of letters only, which are one piece each, many in one call."""
    tokenizer = _tokenizer(path)
    last = {i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(WORD_END)}

    def encode(words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in words]
        plain = [i for i, w in enumerate(words) if w.lower().isalpha()]
        for at in range(0, len(plain), JOINED_WORDS):
            some = iter(plain[at : at + JOINED_WORDS])
            word: list[int] = []
            for i in tokenizer.encode(" ".join(words[k] for k in plain[at : at + JOINED_WORDS]), add_special_tokens=False).ids:
                word.append(i)
                if i in last:
                    out[next(some)], word = word, []
        known = set(plain)
        rest = [i for i in range(len(words)) if i not in known]
        for i, e in zip(rest, tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    return WordTable(encode)


class BacktrackingEncoder:
    """Exact byte-pair merges without merging.

    A split of a word into tokens is what the merges would give exactly if each
    neighbouring pair is: that is, if merging the pair's joined text gives the
    same two tokens. So the longest token at each position is tried first, a
    pair that fails the check falls back to the next shorter one, and a position
    that led nowhere is not entered again. Aho-Corasick finds all tokens of a
    word in one scan.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.library = _tokenizer(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)")
        self.joined, self.halves = {}, {i: (i, i) for i in vocab.values()}
        self.rank = {i: -1 for i in vocab.values()}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocab[a + b]
            self.joined[vocab[a], vocab[b]] = whole
            self.halves[whole], self.rank[whole] = (vocab[a], vocab[b]), rank
        self.tokens = ahocorasick.Automaton()
        for token, i in vocab.items():
            text = token.removesuffix(WORD_END) + "\n" * token.endswith(WORD_END)
            self.tokens.add_word(text, (i, len(text)))
        self.tokens.make_automaton()
        self.fits = lru_cache(KEPT_PAIRS)(self._fits)

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the joined text of tokens a and b gives a, b: no merge across the border comes first."""
        limit = len(self.joined)
        while True:
            across = self.joined.get((a, b))
            if across is not None and self.rank[across] < limit:
                return False
            # Undo the later of the merges beside the border; earlier ones across it would have come before.
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.halves[a][1]
            elif self.rank[b] >= 0:
                limit, b = self.rank[b] + 1, self.halves[b][0]
            else:
                return True

    def piece(self, text: str) -> list[int]:
        """The ids of one piece, written in the vocabulary's alphabet."""
        text += "\n"
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, token in self.tokens.iter(text):
            starts[end - token[1] + 1].append(token)
        out: list[tuple[int, int]] = []
        at, dead = 0, set()
        while at < len(text):
            for token in reversed(starts[at]):
                if at + token[1] not in dead and (not out or self.fits(out[-1][0], token[0])):
                    out.append(token)
                    at += token[1]
                    break
            else:
                dead.add(at)
                at -= out.pop()[1]
        return [i for i, _ in out]

    def word(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha():
            return self.piece(text.lower())
        out = []
        for part in self.cut.split(text):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    out += self.piece(piece)
        return out


@lru_cache(maxsize=2)
def backtracking_words(path: str) -> WordTable:
    """Words encoded by :class:`BacktrackingEncoder`."""
    encoder = BacktrackingEncoder(path)
    return WordTable(lambda words: [encoder.word(w) for w in words])


class OffsetTable:
    """The text of every id in one byte string with an offset per id; decoding copies slices."""

    def __init__(self, texts: dict[int, str]):
        parts = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.length = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.length) - self.length
        self.flat = np.frombuffer(b"".join(parts), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        """The texts of ``ids`` with one space between them."""
        return gather(self.flat, self.start[ids], self.length[ids]).tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def offset_table(path: str) -> OffsetTable:
    return OffsetTable({i: t for t, i in _tokenizer(path).get_vocab(with_added_tokens=True).items()})


def encoded(batches: Iterator[pa.RecordBatch], table: WordTable) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(doc_ids, all ids, ids per document) for a few megabytes of (doc_id, text: binary) at a time."""
    for batch in batches:
        keys, at = batch.column("doc_id").to_pylist(), 0
        for texts in chunks(values(batch.column("text"))):
            yield keys[at : at + len(texts)], *table.ids(texts)
            at += len(texts)


def byte_slices(ids: np.ndarray, edges) -> pa.Array:
    """``ids`` between each two neighbouring ``edges``, as little-endian unsigned 32-bit integers in one binary value."""
    places = (4 * np.asarray(edges, np.int64)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u4"))])


def bytes_of(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text of ``documents`` (doc_id, text) and the text they decode to: doc_id, ids, decoded.

    ids are those of the tokenizers library without special tokens added; decoded
    joins the tokens with spaces as its ``decode`` does. A null or blank text has
    no ids and decodes to the empty text. One row out per row in, repeated or not.
    """

    def task(batches):
        table, texts = backtracking_words(tokenizer_file), offset_table(tokenizer_file)
        for keys, ids, counts in encoded(batches, table):
            edges = np.concatenate(([0], np.cumsum(counts)))
            decoded = [texts.text(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return bytes_of(documents).mapInArrow(task, "doc_id long, ids array<int>, decoded string")
