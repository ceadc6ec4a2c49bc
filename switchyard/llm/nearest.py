"""Approximate nearest neighbours by inner product: a navigable small-world graph per shard.

Equal vectors are one node. Nodes are dealt to shards of a fixed size by hash;
each shard's layered graph is built in one task and kept as a row of flat
neighbour arrays. A query walks every shard's graph and the best of all are merged.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import materialize

SHARD = 8192
DEGREE = 16
BREADTH = 96
QUERY_BLOCK = 512
# A shard's index is sent once for so many queries, all searched in one task.
QUERY_SLICE = 32_768


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries at once: the nodes found, nearest first (-1: none), and their nearness."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)
    near = np.where(entry >= 0, np.einsum("qd,qed->qe", queries, x[entry]), -np.inf)
    seen[rows, entry] = True
    nodes, opened = entry, entry < 0
    while True:
        open_near = np.where(opened, -np.inf, near)
        pick = open_near.argmax(axis=1)[:, None]
        active = np.flatnonzero(np.isfinite(open_near[rows, pick])[:, 0])
        if not len(active):
            order = np.argsort(-near, axis=1, kind="stable")
            return nodes[rows, order], near[rows, order]
        opened[rows, pick] = True
        fresh = np.full((len(queries), links.shape[1]), -1)
        fresh[active] = links[nodes[rows, pick][active, 0]]
        fresh[seen[rows, fresh]] = -1
        seen[rows, fresh] = True
        gained = np.full(fresh.shape, -np.inf, np.float32)
        gained[active] = np.where(fresh[active] >= 0, np.einsum("qd,qed->qe", queries[active], x[fresh[active]]), -np.inf)
        nodes, near = np.concatenate([nodes, fresh], axis=1), np.concatenate([near, gained], axis=1)
        opened = np.concatenate([opened, fresh < 0], axis=1)
        if nodes.shape[1] > breadth:
            best = np.argpartition(-near, breadth - 1, axis=1)[:, :breadth]
            nodes, near, opened = nodes[rows, best], near[rows, best], opened[rows, best]


def spread_out(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of each row's candidates (nearest first): those nearer to the node than to a candidate taken before,
    then the nearest others."""
    between = np.einsum("ncd,nkd->nck", x[nodes], x[nodes])
    taken = np.zeros(nodes.shape, bool)
    for c in range(nodes.shape[1]):
        nearest_taken = np.where(taken[:, :c], between[:, c, :c], -np.inf).max(axis=1, initial=-np.inf)
        taken[:, c] = (nodes[:, c] >= 0) & (near[:, c] > nearest_taken) & (taken.sum(axis=1) < degree)
    order = np.argsort(~taken + 2 * (nodes < 0), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(nodes, order, axis=1)


def build_layers(x: np.ndarray, degree: int = DEGREE, breadth: int = BREADTH) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the sparsest first; row i has the neighbours of node i (-1: none).

    A node belongs to the layers up to its level, which is one higher for every
    ``degree``-th node. Nodes are inserted in doubling batches.
    """
    levels = np.floor(-np.log(np.random.default_rng(len(x)).random(len(x))) / np.log(degree)).astype(int)
    layers: list[np.ndarray] = []
    for level in range(levels.max(initial=0), -1, -1):
        width = degree * (2 if level == 0 else 1)
        links = np.full((len(x) + 1, width), -1)
        order = np.argsort(-levels, kind="stable")[: int((levels >= level).sum())]
        done = 0
        while done < len(order):
            batch = order[done : done + min(1024, max(256, done))]
            inside = x[batch] @ x[batch].T
            np.fill_diagonal(inside, -np.inf)
            some = min(breadth // 2, len(batch) - 1)
            best = np.argpartition(-inside, max(0, some - 1), axis=1)[:, :some]
            nodes, near = batch[best], np.take_along_axis(inside, best, axis=1)
            if done:
                found, gained = walk(x, links, x[batch], descend(x, layers, x[batch], order[0]), breadth)
                nodes, near = np.concatenate([nodes, found], axis=1), np.concatenate([near, gained], axis=1)
            closest = np.argsort(-near, axis=1, kind="stable")[:, : breadth // 2]
            chosen = spread_out(x, np.take_along_axis(nodes, closest, axis=1), np.take_along_axis(near, closest, axis=1), degree)
            links[batch, : chosen.shape[1]] = chosen
            _link_back(x, links, batch, chosen, width)
            done += len(batch)
        layers.append(links)
    return layers


def _link_back(x: np.ndarray, links: np.ndarray, batch: np.ndarray, chosen: np.ndarray, width: int) -> None:
    """Add the reverse of new links; a full row keeps a spread-out choice."""
    source, target = np.repeat(batch, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("nd,nd->n", x[source], x[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    extra = np.full((len(nodes), width), -1)
    keep = place < width
    extra[np.repeat(np.arange(len(nodes)), count)[keep], place[keep]] = source[keep]
    old = links[nodes]
    extra[(extra[:, :, None] == old[:, None, :]).any(axis=2)] = -1
    both = np.concatenate([old, extra], axis=1)
    near = np.where(both >= 0, np.einsum("nd,ncd->nc", x[nodes], x[both]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    links[nodes] = spread_out(x, np.take_along_axis(both, order, axis=1), np.take_along_axis(near, order, axis=1), width)


def descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, top: int) -> np.ndarray:
    """The best nodes of the sparser layers, to start the next one from."""
    entry = np.full((len(queries), 1), top)
    for links in layers:
        entry = walk(x, links, queries, entry, 8)[0][:, :4]
    return entry


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the nearest have the largest inner product;
    a last row of zeros stands for 'none'."""
    square = (vectors.astype(np.float64) ** 2).sum(axis=1)
    lifted = np.hstack([vectors, np.sqrt(np.maximum(square.max(initial=0) - square, 0))[:, None]]).astype(np.float32)
    return np.vstack([lifted, np.zeros((1, lifted.shape[1]), np.float32)])


def _build(key, table):
    vectors = np.stack([np.asarray(v, np.float64) for v in table.column("embedding").to_pylist()])
    x = _lifted(vectors)
    layers = build_layers(x[:-1] if len(x) > 1 else x)
    top = int(np.argmax((layers[0] >= 0).any(axis=1))) if len(vectors) > 1 else 0
    return pa.table({"dims": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int32()), "top": pa.array([top], pa.int32()), "vectors": [vectors.tobytes()],
                     "widths": pa.array([[a.shape[1] for a in layers]], pa.list_(pa.int32())), "links": [np.concatenate([a.ravel() for a in layers]).astype(np.int32).tobytes()],
                     "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))})


class ShardIndex:
    """One shard's graph, read from its row of flat arrays."""

    def __init__(self, row: dict):
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
        self.x, self.top, self.ids, self.layers = _lifted(self.vectors), row["top"], row["ids"], []
        flat = np.frombuffer(row["links"], np.int32)
        for width in row["widths"]:
            size = (len(self.vectors) + 1) * width
            self.layers.append(flat[:size].reshape(-1, width))
            flat = flat[size:]

    def search(self, names: list[int], asked: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """(query, vec_id, score) of the ``k`` best found for each query, its own row excepted."""
        lifted = np.hstack([asked, np.zeros((len(asked), 1))]).astype(np.float32)
        found = walk(self.x, self.layers[-1], lifted, descend(self.x, self.layers[:-1], lifted, self.top), BREADTH)[0][:, : 2 * k]
        out = []
        for name, nodes, near in zip(names, found, np.einsum("qd,qed->qe", asked, self.vectors[found]), strict=True):
            best = sorted((-s, i) for n, s in zip(nodes.tolist(), near.tolist(), strict=True) if n >= 0 for i in self.ids[n] if i != name)
            out += [(name, i, -s) for s, i in best[:k]]
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is a vector of finite numbers, not all zero."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_size: int = SHARD) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, its own row excepted.

    Both tables have (vec_id, embedding). Rows out: query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id. Rows with a null, zero or
    non-finite embedding take no part, and vectors of another length are not
    compared. Every query meets every shard, so the work of searching grows with
    queries times shards; raise ``shard_size`` with the memory of a task.
    """
    # k + 1 rows of one vector are all that any result can need of it.
    copies = usable(vectors).withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    nodes = materialize(copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("dims", F.size("embedding")))
    shards = nodes.groupBy("dims").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"))
    placed = nodes.join(shards, "dims").select("dims", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int").alias("shard"), "embedding", "ids")
    index = materialize(_apart(placed, shards.agg(F.sum("shards")).first()[0], "dims", "shard").groupBy("dims", "shard").applyInArrow(
        _build, "dims int, shard int, top int, vectors binary, widths array<int>, links binary, ids array<array<long>>"))

    asked = usable(queries).withColumn("dims", F.size("embedding"))
    slices = asked.groupBy("dims").agg(F.ceil(F.count("*") / QUERY_SLICE).cast("int").alias("slices")).join(shards, "dims")
    graphs = index.join(slices, "dims").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    questions = (asked.join(slices, "dims").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
                 .join(index.select("dims", "shard"), "dims"))
    place, graph = ("dims", "shard", "slice"), ("top", "vectors", "widths", "links", "ids")
    met = graphs.select(*place, *graph).unionByName(questions.select(*place, "vec_id", "embedding"), allowMissingColumns=True)
    # Nulls come first, so that each graph arrives before the queries that search it.
    met = _apart(met, slices.agg(F.sum(F.col("slices") * F.col("shards"))).first()[0], *place).sortWithinPartitions(*place, "vec_id")

    def search(batches):
        shard = None
        for batch in batches:
            begins = np.flatnonzero(batch.column("links").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for begin, end in pairwise([0, *begins, batch.num_rows]):
                if begin in begins:
                    shard = ShardIndex({c: batch.column(c)[begin].as_py() for c in ("dims", *graph)})
                    begin += 1
                for at in range(begin, end, QUERY_BLOCK):
                    block = batch.slice(at, min(QUERY_BLOCK, end - at))
                    found = shard.search(block.column("vec_id").to_pylist(), np.array(block.column("embedding").to_pylist()), k)
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    found = met.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _apart(rows: DataFrame, groups: int | None, *keys: str) -> DataFrame:
    """``rows`` with each of about ``groups`` equally large groups of ``keys`` in a partition of its own.
    With more ranges than groups, every group closes one."""
    return rows.repartitionByRange(3 * (groups or 1), *keys)
