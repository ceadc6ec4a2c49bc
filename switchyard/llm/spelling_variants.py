"""Rare spellings of frequent words: pairs of words that differ by one letter, and the form each stands for.

One edit leaves either the first or the second half of a word as it was. So
only words that share a half, and whose lengths differ by one at most, are ever
compared: a block of them at a time, by one matrix product of their letter
counts. Squared distances of at most two are candidates, whose edits are then
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrays import chunks
from switchyard.session import materialize

# Letters in use: a to z once A to Z are lower-cased, and the accented ones from U+00C0 to U+00FF.
WORDS = re.compile("[a-zÀ-ÿ]+")
LETTER = np.zeros(256, np.int64)
LETTER[ord("a") : ord("z") + 1] = np.arange(26)
LETTER[0xC0:] = np.arange(26, 90)
MIN_LETTERS = 6
MIN_COUNT = 5
# A word's form is at least this many times as frequent.
DOMINANCE = 5
# Distinct words counted in a task before they are passed on.
COUNTED_WORDS = 200_000
# Words in one matrix product; larger groups are cut into parts, and every pair of parts is compared in its own block.
BLOCK_WORDS = 1024


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every word of ``documents`` (text) with enough letters and occurrences."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for texts in chunks(batch.column("text").to_pylist()):
                for text in texts:
                    # Bytes lower-case A to Z only.
                    counts.update(w for w in WORDS.findall(text.lower().decode("utf-8", "replace")) if len(w) >= min_letters)
                if len(counts) > COUNTED_WORDS:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(task, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves(word: Column) -> Column:
    """The groups in which a word meets those one edit away, as (half, short, is_short).

    ``short`` is the length of the shorter word of a pair, which decides where
    both are cut; a word takes part as the shorter or equal one, and as the longer.
    """

    def group(short: Column, is_short: bool) -> list[Column]:
        head = F.floor(short / 2).cast("int")
        cut = [F.concat(F.lit("<"), F.left(word, head)), F.concat(F.lit(">"), F.right(word, short - head))]
        return [F.struct(F.concat(short.cast("string"), half).alias("half"), F.lit(is_short).alias("is_short")) for half in cut]

    return F.array(*group(F.length(word), True), *group(F.length(word) - 1, False))


def one_edit(a: str, b: str) -> bool:
    """Whether ``b``, of the same length or one longer, is ``a`` with one letter replaced or inserted."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    same = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[same:] == b[same + 1 :]


def _close_pairs(words: list[str], group: np.ndarray, part: np.ndarray, is_short: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places (shorter, other) of words of one group that are one edit apart, for one block of whole groups."""
    sizes = np.array([len(w) for w in words])
    letters = LETTER[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    counts = np.bincount(np.repeat(np.arange(len(words)) * 90, sizes) + letters, minlength=90 * len(words)).reshape(-1, 90).astype(np.float32)
    square = (counts * counts).sum(axis=1)
    distance = square[:, None] + square - 2 * (counts @ counts.T)
    # part is negative where a block compares two parts of a group: only words of different parts meet there.
    allowed = (group[:, None] == group) & ((part[:, None] != part) | (part >= 0)) & is_short[:, None]
    first, second = np.nonzero((distance <= 2) & allowed)
    for i, j in zip(first.tolist(), second.tolist(), strict=True):
        if (i < j or not is_short[j]) and one_edit(words[i], words[j]):
            yield i, j


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end where a block ends, with the number of each row's block in the table."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        block = rest.column("block").combine_chunks()
        number = np.concatenate(([0], np.cumsum(pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False))))[: len(rest)]
        done = int(np.searchsorted(number, number[-1])) if len(rest) else 0
        if done:
            yield rest.slice(0, done), number[:done]
            rest = rest.slice(done)
    if rest is not None and len(rest):
        yield rest, np.zeros(len(rest), np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) that are one edit apart, in both directions."""
    members = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("g")).select("word", "n", "g.half", "g.is_short")
    groups = members.groupBy("half").agg(F.count("*").alias("size"), F.count_if("is_short").alias("short"))
    groups = groups.where("size > 1 and short > 0").select("half", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("parts"))
    cut = members.join(groups, "half").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.concat_ws(" ", "half", F.least("part", "other"), F.greatest("part", "other"))
    # A part meets itself in one block, where all its pairs count, and each other part in another.
    part = F.when((F.col("other") == F.col("part")), F.col("part")).otherwise(-1 - F.col("part"))
    placed = cut.select(block.alias("block"), "word", "n", "is_short", part.alias("part"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in _whole_groups(batches):
            names, n = table.column("word").to_pylist(), table.column("n").to_pylist()
            halves, part = table.column("block").to_pylist(), table.column("part").to_numpy()
            is_short = table.column("is_short").to_numpy()
            found, at = [], 0
            while at < len(names):
                # As many whole blocks as fit into one product; a larger one on its own.
                end = int(np.searchsorted(number, number[min(at + BLOCK_WORDS, len(names) - 1)]))
                if at + BLOCK_WORDS >= len(names):
                    end = len(names)
                elif end <= at:
                    end = int(np.searchsorted(number, number[at], "right"))
                for i, j in _close_pairs(names[at:end], number[at:end], part[at:end], is_short[at:end]):
                    a, b = names[at + i], names[at + j]
                    head = len(a) // 2
                    # Words that share both halves' places are found by their first half already.
                    if "<" in halves[at + i] or a[:head] != b[:head]:
                        found += [(a, b, n[at + j]), (b, a, n[at + i])]
                at = end
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                             ["word", "near", "near_n"])

    ordered = placed.repartition("block").sortWithinPartitions("block")
    return ordered.mapInArrow(task, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of ``forms`` (word, form) with a form: the end of its chain of forms.

    Each pass doubles the steps taken. Chains are short and free of circles,
    as every form is several times as frequent as its word.
    """
    steps = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(documents: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The frequent words of ``documents`` (text) and what each is a variant of: word, form, root, n, n_near, form_n.

    Two words are near when one letter is inserted, deleted or replaced. A
    word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is at least ``dominance`` (2 or more) times as
    frequent; ``root`` follows the forms to the last, and is the word itself
    without any. Null and empty texts have no words, repeated rows count again,
    and other columns are ignored. Texts and words of any length are taken whole.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    words = materialize(word_counts(documents))
    best = F.struct((-F.col("near_n")).alias("rank"), "near")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(best).alias("best"))
    joined = words.join(near, "word", "left")
    dominant = -F.col("best.rank") >= dominance * F.col("n")
    forms = materialize(joined.select("word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      F.when(dominant, -F.col("best.rank")).alias("form_n")))
    return forms.join(last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
