"""Text classifiers trained on labelled rows: toxicity, and quality by co-training.

Both read texts as hashed byte n-grams and learn from sums of a fixed size, so
neither a vocabulary nor a text reaches Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrays import SMALL_CHUNK_BYTES, chunks, mix, total, values, word_hashes
from switchyard.session import materialize

LABELLED_ROWS = 20_000
TOXIC_GRAMS = (4, 6)
TOXIC_BITS = 20
TOXIC_FEATURES = 512
LETTERS = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))


def grams(texts: list[bytes], n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ``n``-grams (up to 8) of bytes at every place, and where each text's begin (one entry more than texts)."""
    pad = b" " * n
    blob = np.frombuffer(pad.join([b"", *texts, pad]), np.uint8)
    size = len(blob) - n
    code = np.zeros(size, np.uint64)
    for k in range(n):
        code = (code << np.uint64(8)) | blob[k : k + size]
    edges = np.cumsum([0] + [len(t) + n for t in texts])
    return (mix(code) >> np.uint64(64 - bits)).astype(np.int64)[: edges[-1]], edges


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-2
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: Column, rows: int = LABELLED_ROWS) -> DataFrame:
    """``documents`` that have a label, at most ``rows`` of them, with ``label`` as 0 or 1.

    Labels beyond that bound are left out by a hash of doc_id, so the choice does
    not depend on their order; repeated ones are averaged, null ones skipped.
    """
    one = labels.where(F.col("doc_id").isNotNull() & label.isNotNull()).groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("_label"))
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return materialize(documents.drop("label").join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", "label"))


class ToxicityModel:
    """A linear classifier over character n-grams scaled by their naive Bayes log-count ratios."""

    def __init__(self, weights: np.ndarray, features: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.place = np.full(1 << TOXIC_BITS, -1, np.int16)
        self.place[features] = np.arange(len(features))

    def found(self, texts: list[bytes]) -> np.ndarray:
        """A row per text, 1 where it has the feature."""
        out = np.zeros((len(texts), len(self.features)), np.float32)
        for n in TOXIC_GRAMS:
            codes, edges = grams([t.lower().translate(LETTERS) for t in texts], n, TOXIC_BITS)
            place = self.place[codes]
            at = np.flatnonzero(place >= 0)
            out[np.searchsorted(edges, at, side="right") - 1, place[at]] = 1
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.found(texts) @ self.weights + self.bias, -30, 30)))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from ``labelled`` (text, label 0 or 1), whose row count the caller bounds.

    Presence counts by class give every n-gram the ratio r of its logarithms. The
    n-grams whose classes differ most beyond chance are kept, weighted by a
    logistic regression on r times presence. Without both classes all texts
    score the share of label 1, or 0 without any label.
    """
    size = 1 << TOXIC_BITS
    rows = labelled.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), F.col("label").cast("int").alias("label"))

    def presence(batches):
        counts = np.zeros(2 * size + 2)
        for batch in batches:
            labels, at = batch.column("label").to_numpy(), 0
            for texts in chunks(batch.column("text").to_pylist()):
                y = labels[at : at + len(texts)]
                at += len(texts)
                texts = [t.lower().translate(LETTERS) for t in texts]
                counts[-2:] += np.bincount(y, minlength=2)
                found = []
                for n in TOXIC_GRAMS:
                    codes, edges = grams(texts, n, TOXIC_BITS)
                    found.append(np.repeat(np.arange(len(texts)) << TOXIC_BITS, np.diff(edges)) | codes)
                found = np.unique(np.concatenate(found))
                counts[: 2 * size] += np.bincount((y[found >> TOXIC_BITS].astype(np.int64) << TOXIC_BITS) | (found & (size - 1)), minlength=2 * size)
        return counts

    counts = total(rows, presence, 2 * size + 2)
    absent, present, (n0, n1) = counts[:size], counts[size:-2], counts[-2:]
    if not n0 or not n1:
        share = n1 / max(n0 + n1, 1)
        return ToxicityModel(np.zeros(0), np.zeros(0, np.int64), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    ratio = np.log((present + 1) / (n1 + 2)) - np.log((absent + 1) / (n0 + 2))
    share = (present + absent) / (n0 + n1)
    beyond = np.abs(present - n1 * share) / np.sqrt(n1 * share * (1 - share) + 1e-9) * ((present + absent) >= 3) * (share < 1)
    chosen = np.argsort(-beyond, kind="stable")[:TOXIC_FEATURES]
    chosen = np.sort(chosen[beyond[chosen] >= 3])
    model = ToxicityModel(np.zeros(len(chosen)), chosen, 0.0)

    def features(batches):
        for batch in batches:
            labels, at = batch.column("label"), 0
            for texts in chunks(batch.column("text").to_pylist()):
                bits = np.packbits(model.found(texts).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([labels.slice(at, len(texts)), pa.array([b.tobytes() for b in bits], pa.binary())], ["label", "bits"])
                at += len(texts)

    held = rows.mapInArrow(features, "label int, bits binary").toPandas()
    x = np.array([np.unpackbits(np.frombuffer(b, np.uint8))[: len(chosen)] for b in held["bits"]], np.float32)
    w = logistic(x * ratio[chosen], held["label"].to_numpy(float))
    return ToxicityModel(w[:-1] * ratio[chosen], chosen, float(w[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``documents`` (doc_id, text); a null text scores as an empty one."""

    def task(batches):
        for batch in batches:
            scores = [model.score(texts) for texts in chunks(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(task, "doc_id long, score double")


QUALITY_GRAM = 3
QUALITY_BITS = 16
REPEATS = 16
META = 4096
ROUNDS = 2
CONFIDENT = 0.95
SIZES = {"text": (1 << QUALITY_BITS) + REPEATS, "meta": META}


def _views(documents: DataFrame) -> DataFrame:
    """The documents with their metadata view: codes of source, language, length and line length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.length(text)
    line = chars / (F.length(text) - F.length(F.translate(text, "\n", "")) + 1)

    def code(column: str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(1024)).cast("int")

    def bucket(size: Column) -> Column:
        return F.floor(F.log2(size + 1)).cast("int")

    return documents.select("*", F.array(code("source"), code("lang") + 1024, bucket(chars) + 2048, bucket(line) + 3072).alias("_meta"))


class QualityModel:
    """Naive Bayes log-odds of both views, and calibrated weights for each view and for both."""

    def __init__(self, counts: np.ndarray):
        self.odds = {}
        for view, size in SIZES.items():
            two, counts = counts[: 2 * size].reshape(2, size) + 1e-3, counts[2 * size :]
            self.odds[view] = np.log(two[1] / two[1].sum()) - np.log(two[0] / two[0].sum())
        self.text = self.meta = self.both = None

    def evidence(self, texts: list[bytes], meta: np.ndarray) -> np.ndarray:
        """Per document: mean log-odds of its n-grams, that of its share of repeated words, and the sum of its metadata's."""
        codes, edges, repeats = quality_codes(texts)
        odds = np.add.reduceat(self.odds["text"][codes], edges[:-1]) / np.diff(edges)
        return np.stack([odds, self.odds["text"][repeats] / 4, self.odds["meta"][meta].sum(axis=1) / 4], axis=1)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        self.text, self.meta, self.both = logistic(x[:, :2], y, 1e-2), logistic(x[:, 2:], y, 1e-2), logistic(x, y, 1e-2)


def quality_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram codes, where each text's begin, and a code for each text's share of words equal to one of the two before."""
    codes, edges = grams(texts, QUALITY_GRAM, QUALITY_BITS)
    words, first = word_hashes(texts)
    same = np.zeros(len(words) + 1)
    same[1:-1] = words[1:] == words[:-1] if len(words) else []
    same[2:-1] += (words[2:] == words[:-2]) & (same[2:-1] == 0) if len(words) > 2 else 0
    before = np.concatenate(([0], np.cumsum(same)))
    share = (before[first[1:]] - before[first[:-1]]) / np.maximum(np.diff(first), 1)
    return codes, edges, (1 << QUALITY_BITS) + np.minimum(REPEATS - 1, share * REPEATS).astype(np.int64)


def _batches(batches, *columns):
    """Texts, metadata codes and the named columns, for a few megabytes of text at a time."""
    for batch in batches:
        at = 0
        meta = batch.column("_meta").flatten().to_numpy().reshape(-1, 4)
        for texts in chunks(values(batch.column("text").cast(pa.binary())), SMALL_CHUNK_BYTES):
            part = slice(at, at + len(texts))
            yield texts, meta[part], *(batch.column(c).slice(at, len(texts)) for c in columns)
            at += len(texts)


def _add(counts: np.ndarray, view: str, texts, meta, labels: np.ndarray) -> None:
    """Add the features of texts labelled 0 or 1 (others: left out) to one view's part of ``counts``; a document weighs 1 whatever its length."""
    used = np.isin(labels, (0, 1))
    size = SIZES[view]
    if view == "text":
        codes, edges, repeats = quality_codes(texts)
        length = np.diff(edges)
        weight, label = np.repeat(used / length, length), np.repeat(labels * used, length)
        part = counts[: 2 * size]
        part += np.bincount(label * size + codes, weight, 2 * size) + np.bincount((labels * used) * size + repeats, used, 2 * size)
    else:
        part = counts[2 * SIZES["text"] :]
        part += np.bincount(np.repeat(labels * used, 4) * size + meta.ravel(), np.repeat(used, 4), 2 * size)


def score_quality(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``documents`` (doc_id, text, lang, source) with quality_score: the probability that ``labels.quality`` would be 1.

    Two naive Bayes classifiers see different things: one the text, the other the
    page's metadata (source, language, length, line length). In each round both
    judge all documents, and the confident verdicts of one become training
    labels of the other. At most ``labelled_rows`` given labels are used: half
    of them teach, the other half calibrate each view and the final mixture.
    Null texts count as empty; without labels of both kinds all rows score the
    share of label 1 (0.5 without any). Further columns pass through unread.
    """
    size = 2 * sum(SIZES.values())
    seeds = _views(labelled_texts(documents, labels, F.col("quality"), labelled_rows)).select(
        "text", "_meta", "label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("teaches"))
    every = _views(documents.drop("_meta", "quality_score"))

    def given(batches):
        counts = np.zeros(size)
        for texts, meta, y in _batches(batches, "label"):
            for view in SIZES:
                _add(counts, view, texts, meta, y.to_numpy().astype(np.int64))
        return counts

    def calibrated(counts: np.ndarray) -> QualityModel:
        model = QualityModel(counts)

        def evidence(batches):
            for texts, meta, y in _batches(batches, "label"):
                x = model.evidence(texts, meta)
                yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), y], ["a", "b", "c", "label"])

        held = seeds.where("not teaches").select("text", "_meta", "label").mapInArrow(evidence, "a double, b double, c double, label int").toPandas()
        y = held["label"].to_numpy(float)
        model.calibrate(held[["a", "b", "c"]].to_numpy(float), y if len(y) else np.zeros(0))
        return model

    taught = total(seeds.where("teaches").select("text", "_meta", "label"), given, size)
    model = calibrated(taught)
    for _ in range(rounds):

        def exchanged(batches, model=model):
            counts = np.zeros(size)
            for texts, meta in _batches(batches):
                x = model.evidence(texts, meta)
                for view, p in (("meta", probability(x[:, :2], model.text)), ("text", probability(x[:, 2:], model.meta))):
                    verdict = np.where(p >= CONFIDENT, 1, np.where(p <= 1 - CONFIDENT, 0, 2))
                    if (verdict < 2).any():
                        _add(counts, view, texts, meta, verdict)
            return counts

        model = calibrated(taught + total(every.select("text", "_meta"), exchanged, size))

    rest = [c for c in every.columns if c != "_meta"]

    def score(batches):
        for batch in batches:
            p = [probability(model.evidence(texts, meta), model.both) for texts, meta in _batches([batch])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(np.concatenate(p) if p else [], pa.float64())], [*rest, "quality_score"])

    schema = every.select(*[F.col(f"`{c}`") for c in rest], F.lit(0.0).alias("quality_score")).schema
    return every.mapInArrow(score, schema)
