"""Documents that share most of their word n-grams, found by an exact Jaccard self-join.

Shingles are put in one global order, rare ones first. Two sets that overlap
enough must share ``l`` of the first ``n - overlap + l`` shingles, for every
``l``. Each document picks the ``l`` that its own shingles make cheapest: one
whose leading shingles look common takes a longer prefix, and must then match
in more places before its sets are compared.

Equal shingle sets are one node throughout, so copies cost nothing after the
first scan. Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.arrays import SMALL_CHUNK_BYTES, chunks, mix, total, values, word_hashes
from switchyard.llm.components import connected_components
from switchyard.session import materialize

WORDS = 5
PERCENT = 80
LONGEST_MATCH = 4
# A shingle in more prefixes than this has its documents compared in blocks rather than listed in pairs.
PAIRED = 16
SKETCH_BITS = 18
BLOCK_SETS = 256
# Texts to be compared whole are marked in a table of this many bits (as a power of two), 4 MB.
MARK_BITS = 25
BLOCK_SHINGLES = 1 << 19
SHIFT = np.uint64(64 - SKETCH_BITS)


def shingle_sets(texts: Iterable[bytes | None], words: int = WORDS):
    """The sorted distinct hashed shingles of each text; a shorter text is one shingle, one without words has none."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for part in chunks(texts, SMALL_CHUNK_BYTES):
        hashes, first = word_hashes([t.lower() for t in part])
        size = max(0, len(hashes) - words + 1)
        grams = np.zeros(size, np.uint64)
        for k in range(words):
            grams += hashes[k : k + size] * factors[k]
        grams = mix(grams)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= words:
                s = np.sort(grams[a : b - words + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            else:
                yield mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else grams[:0]


def _sets(batch: pa.RecordBatch, words: int):
    return shingle_sets(values(batch.column("text")), words)


def _node(s: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63)


def _profile(words: int):
    def task(batches):
        for batch in batches:
            nodes, sizes, maps = [], [], []
            for s in _sets(batch, words):
                nodes.append(_node(s) if len(s) else None)
                sizes.append(len(s))
                maps.append(bitmap(s))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()),
                                              pa.array(sizes, pa.int64()), pa.array(maps, pa.binary())], ["doc_id", "text_key", "node", "n_shingles", "bits"])

    return task


def _load(words: int):
    """How often shingles fall in each cell of a fixed table: a stand-in for their frequency."""

    def task(batches):
        cells = np.zeros(1 << SKETCH_BITS)
        for batch in batches:
            for part in chunks(values(batch.column("text")), SMALL_CHUNK_BYTES):
                if any(part):
                    cells += np.bincount((np.concatenate(list(shingle_sets(part, words))) >> SHIFT).astype(np.int64), minlength=len(cells))
        return cells

    return task


def prefix(s: np.ndarray, load: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The leading shingles of a set in the global order, and how many of them a partner must share."""
    overlap = (percent * len(s) + 99) // 100
    seen = load[(s >> SHIFT).astype(np.int64)]
    order = np.lexsort((s, np.floor(2 * np.log2(np.maximum(seen, 1)))))
    most = min(LONGEST_MATCH, overlap)
    reads = np.cumsum(np.maximum(seen[order] - 1, 0))[len(s) - overlap : len(s) - overlap + most]
    match = 1 + int(np.argmin(np.arange(most) + len(s) * reads / np.arange(1, most + 1)))
    return s[order[: len(s) - overlap + match]], match


def _postings(words: int, percent: int, load):
    def task(batches):
        done: set[int] = set()
        for batch in batches:
            found = [(prefix(s, load.value, percent), _node(s), len(s)) for s in _sets(batch, words) if len(s)]
            fresh = []
            for x in found:
                if x[1] not in done:
                    done.add(x[1])
                    fresh.append(x)
            if fresh:
                lengths = [len(p) for (p, _), _, _ in fresh]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p for (p, _), _, _ in fresh]).view(np.int64)), pa.array(np.repeat([k for _, k, _ in fresh], lengths)),
                     pa.array(np.repeat([n * 8 + m for (_, m), _, n in fresh], lengths))], ["shingle", "node", "size"])

    return task


def _candidates(percent: int):
    """Streams postings sorted by shingle and node. Rows out: (hub, node, needed, shared)."""

    def hot(hub, nodes):
        return np.full(len(nodes), hub), nodes, np.zeros(len(nodes), np.int64)

    def paired(t, node, size):
        first = np.flatnonzero(np.concatenate(([True], t[1:] != t[:-1])))
        runs = np.diff(np.append(first, len(t)))
        length, hub = np.repeat(runs, runs), np.repeat(node[first], runs)
        many = length > PAIRED
        yield hub[many], node[many], np.zeros(many.sum(), np.int64)
        t, node, size = t[~many], node[~many], size[~many]
        for k in range(1, min(PAIRED, len(t))):
            i = np.flatnonzero(t[k:] == t[:-k])
            if not len(i):
                break
            a, b = size[i] >> 3, size[i + k] >> 3
            i = i[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
            yield node[i], node[i + k], np.minimum(size[i] & 7, size[i + k] & 7)

    def task(batches):
        kept, current = None, None
        for batch in _with_end(batches):
            out = []
            if batch is None:
                if kept is not None:
                    out = list(paired(*kept))
            else:
                t, node, size = (batch.column(k).to_numpy() for k in ("shingle", "node", "size"))
                if kept is not None:
                    t, node, size = (np.concatenate(x) for x in zip(kept, (t, node, size), strict=True))
                    kept = None
                if current is not None:
                    same = t == current[0]
                    out.append(hot(current[1], node[same]))
                    t, node, size = t[~same], node[~same], size[~same]
                if len(t):
                    fresh = np.concatenate(([True], (t[1:] != t[:-1]) | (node[1:] != node[:-1])))
                    t, node, size = t[fresh], node[fresh], size[fresh]
                    last = np.searchsorted(t, t[-1])
                    if len(t) - last > PAIRED:
                        current = (t[-1], node[last])
                        out.append(hot(node[last], node[last:]))
                    else:
                        current, kept = None, (t[last:], node[last:], size[last:])
                    if last:
                        out += paired(t[:last], node[:last], size[:last])
            if out:
                hub, node, needed = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(hub), pa.array(node), pa.array(needed)], ["hub", "node", "needed"])

    return task


def _with_end(batches):
    yield from (b for b in batches if b.num_rows)
    yield None


def links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same nodes as all pairs of similar sets do, without the redundant ones."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        owner, values = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        owner, values = owner[order], values[order]
        code = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
        common = np.bincount(code)[code] > 1
        owner, code = owner[common], np.unique(code[common], return_inverse=True)[1]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(code.max(initial=-1)) + 1, 4096):
            at = slice(*np.searchsorted(code, (low, low + 4096)))
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[at], code[at] - low] = 1
            shared += held @ held.T
    similar = 100 * shared >= percent * (size[:, None] + size - shared)
    left, out = set(range(len(sets))), []
    while left:
        queue = [left.pop()]
        while queue:
            a = queue.pop()
            near = [b for b in left if similar[min(a, b), max(a, b)]]
            left.difference_update(near)
            queue += near
            out += [(nodes[a], nodes[b]) for b in near]
    return out


def bitmap(s: np.ndarray) -> bytes:
    """A bit for every shingle, by its low bits, in a map of two to four times as many bits."""
    bits = np.zeros(1 << max(3, (2 * len(s)).bit_length()), np.uint8)
    bits[s & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def possible(sizes: list[int], maps: list[bytes], percent: int) -> np.ndarray:
    """Which sets could be similar to another of the group. A bit that only one of two maps has is a shingle they do not
    share, which bounds their overlap from above, so no similar pair is lost."""
    width = min(map(len, maps))
    held = np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint8).reshape(-1, width)) for m in maps])
    size = np.array(sizes)
    most = np.stack([n - np.bitwise_count(m & ~held).sum(axis=1, dtype=np.int64) for n, m in zip(size, held, strict=True)])
    most = np.minimum(most, most.T)
    similar = 100 * most >= percent * (size[:, None] + size - most)
    np.fill_diagonal(similar, False)
    return similar.any(axis=1)


GROUP = ("hub", "low", "high")


def _groups(batches, *columns):
    """Streams rows sorted by group and node: (group, nodes, values of each column) for groups of two nodes or more."""
    key, held = None, {}
    for batch in _with_end(batches):
        rows = [(None,) * 5]
        if batch is not None:
            values = zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
            rows = zip(*(batch.column(k).to_pylist() for k in (*GROUP, "node")), values, strict=True)
        for *group, node, values in rows:
            if group != key:
                if len(held) > 1:
                    yield key, list(held), *map(list, zip(*held.values(), strict=True))
                key, held = group, {}
            held[node] = values


def _screen(percent: int):
    """Keeps the members of a group that could be similar to another one."""

    def task(batches):
        for key, nodes, sizes, maps in _groups(batches, "n", "bits"):
            kept = np.array(nodes)[possible(sizes, maps, percent)]
            if len(kept):
                hub, low, high = key
                yield pa.RecordBatch.from_arrays([pa.array([hub] * len(kept), pa.int64()), pa.array([low] * len(kept), pa.int32()),
                                                  pa.array([high] * len(kept), pa.int32()), pa.array(kept)], [*GROUP, "node"])

    return task


def _verify(percent: int):
    """Compares the sets of each group."""

    def task(batches):
        for _, nodes, shingles in _groups(batches, "shingles"):
            out = links(nodes, [np.frombuffer(s, np.uint64) for s in shingles], percent)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["a", "b"])

    return task


def _marks(keys: DataFrame) -> np.ndarray:
    """A table of ``2 ** MARK_BITS`` bits, whatever the number of keys, with a bit set for the low bits of each text_key."""
    low = F.col("text_key").bitwiseAND((1 << MARK_BITS) - 1)
    pages = keys.groupBy(F.shiftright(low, 15).alias("page")).agg(F.bitmap_construct_agg(low.bitwiseAND((1 << 15) - 1)).alias("bits"))
    table = np.zeros((1 << (MARK_BITS - 15), 1 << 12), np.uint8)
    for row in pages.collect():
        table[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _marked_sets(words: int, marks):
    """The node and the shingles of every different set whose text is marked."""

    def task(batches):
        done: set[int] = set()
        for batch in batches:
            low = batch.column("text_key").to_numpy() & ((1 << MARK_BITS) - 1)
            batch = batch.filter(pa.array((marks.value[low >> 3] >> (low & 7) & 1).astype(bool)))
            fresh = {k: s.tobytes() for s in _sets(batch, words) if len(s) and (k := _node(s)) not in done}
            done.update(fresh)
            yield pa.RecordBatch.from_arrays([pa.array(fresh.keys(), pa.int64()), pa.array(fresh.values(), pa.binary())], ["node", "shingles"])

    return task


def _needed(rows: DataFrame) -> DataFrame:
    """Rows (hub, low, high, node) without the groups that lie whole within another one, which compares all their pairs."""
    group = F.struct(*GROUP)
    homes = rows.groupBy("node").agg(F.min(group).alias("home"))
    inside = (rows.join(homes, "node").groupBy(*GROUP).agg(F.min("home").alias("first"), F.max("home").alias("last"))
              .where((F.col("first") == F.col("last")) & (F.col("first") != group)))
    return rows.join(inside, list(GROUP), "left_anti")


def near_duplicate_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, text_key, root.

    Documents link when ``100 * shared >= percent * union`` over their sets of
    ``words``-word shingles; component_id is the smallest doc_id reachable by
    links. A null or blank text has no shingles and its own doc_id as group.
    Repeated rows stay and share their group; a null doc_id never names one.
    text_key is a hash of the text, which tells rows with one doc_id apart.
    root names the group whatever the doc_ids are, and is null without shingles.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    profile = materialize(texts.mapInArrow(_profile(words), "doc_id long, text_key long, node long, n_shingles long, bits binary"))
    load = total(texts.select("text"), _load(words), 1 << SKETCH_BITS)
    shared = spark.sparkContext.broadcast(np.maximum(load / max(load.mean(), 1), 1))

    found = (texts.select("text").mapInArrow(_postings(words, percent, shared), "shingle long, node long, size long")
             .repartition("shingle").sortWithinPartitions("shingle", "node")
             .mapInArrow(_candidates(percent), "hub long, node long, needed long")
             .groupBy("hub", "node").agg(F.count("*").alias("shared"), F.min("needed").alias("needed"))
             .where("shared >= needed").select("hub", "node"))
    members = materialize(found)
    members = members.union(members.select("hub", F.col("hub").alias("node"))).distinct()
    texts_of = profile.where("node is not null").groupBy("node").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"))
    # Similar sets are at most one band of sizes apart, so each band of a group meets only itself and the next one.
    band = F.floor(F.log("n") / (math.log(100 / percent) + 1e-6))
    places = [F.struct(F.xxhash64("hub", b).alias("hub"), F.lit(lower).alias("lower")) for b, lower in ((band, True), (band - 1, False))]
    placed = materialize(members.join(texts_of, "node").select("node", "text_key", "n", F.explode(F.array(*places)).alias("place"))
                         .select("place.*", "node", "text_key", "n"))

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    groups = (placed.groupBy("hub").agg(blocks.alias("blocks"), F.count("*").alias("size"), F.max("lower").alias("lower"))
              .where("lower and size > 1").select("hub", "blocks"))
    members = materialize(placed.join(groups, "hub").select("hub", "blocks", "node", "text_key"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (members.select("hub", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("hub", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "node")

    maps = profile.where("node is not null").select("node", F.col("n_shingles").alias("n"), "bits").dropDuplicates(["node"])
    screened = materialize(together(dealt.join(maps, "node")).mapInArrow(_screen(percent), "hub long, low int, high int, node long"))
    screened = materialize(_needed(screened))
    # Whole sets are large, so only those that passed the screen are made, and texts are picked where they are read: a text
    # marked by chance has its set made in vain, and the join drops it.
    marks = spark.sparkContext.broadcast(_marks(members.join(screened.select("node"), "node", "left_semi")))
    sets = texts.select("text_key", "text").mapInArrow(_marked_sets(words, marks), "node long, shingles binary").dropDuplicates(["node"])
    similar = together(screened.join(sets, "node")).mapInArrow(_verify(percent), "a long, b long")
    roots = connected_components(similar).select(F.col("id").alias("node"), "root")

    grouped = profile.drop("bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "root")


def one_of_each_group(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` with one row left of each near-duplicate group: that of the smallest doc_id.
    Rows without words stay, repeated ones once."""
    groups = near_duplicate_groups(documents, words, percent)
    blank = F.when(F.col("root").isNull(), F.struct("doc_id", "text_key"))
    chosen = groups.groupBy("root", blank.alias("blank")).agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "doc_id", "text_key")).alias("row")).select("row.doc_id", "row.text_key")
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["_text_key"] == chosen["text_key"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
