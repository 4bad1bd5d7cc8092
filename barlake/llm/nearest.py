"""Approximate nearest neighbours by cosine, with a robust-pruned directed graph in each shard.

Equal vectors are one node with their least ids, so copies neither crowd a neighbourhood nor gather in a
task. Nodes are dealt to shards by hash. A task builds its shard's graph: every node searches the graph
for neighbours, keeps those that no kept neighbour is much closer to (relaxed distance pruning), and links
back. Every query then runs a beam search through each shard, and the best of all shards are its result.
Candidates that the beam ends with are scored again in double precision on the original vectors.

Vectors that are null, empty, zero, or hold null or non-finite numbers take no part. Vectors are compared
with those of equal length only. Ties go to the smaller id. Rows that repeat count once. An empty table gives
an empty result, and other columns are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import corpus_table, materialise

NEIGHBOURS = 5
QUERY_STEP = 50
# Most nodes of a shard; small tables are spread over the cores.
SHARD_NODES = 500_000
DEGREE, BUILD_BEAM, QUERY_BEAM, ENTRIES = 24, 48, 128, 512
# A neighbour is dropped if another is closer to it by this factor, in squared distance.
RELAXATION = 1.44
ROWS_AT_ONCE = 1000


def search(nodes: np.ndarray, graph: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search: the ``beam`` nodes found for each target (-1: none), and their cosines, nearest first.

    All vectors have length 1. The search starts from the best of the first nodes.
    """
    found = np.full((len(targets), beam), -1)
    near = np.full((len(targets), beam), -np.inf, np.float32)
    first = targets @ nodes[:ENTRIES].T
    order = np.argsort(-first, 1)[:, :beam]
    found[:, : order.shape[1]], near[:, : order.shape[1]] = order, np.take_along_axis(first, order, 1)
    visited, rows = found < 0, np.arange(len(targets))
    while True:
        waiting = np.where(visited[rows], -np.inf, near[rows])
        place = waiting.argmax(1)
        going = waiting[np.arange(len(rows)), place] > -np.inf
        rows, place = rows[going], place[going]
        if not len(rows):
            break
        visited[rows, place] = True
        reached = graph[found[rows, place]]
        cosine = (nodes[reached] @ targets[rows][:, :, None])[:, :, 0]
        cosine[(reached[:, :, None] == found[rows][:, None, :]).any(2)] = -np.inf
        cosines = np.hstack([near[rows], cosine])
        best = np.argpartition(-cosines, beam - 1, 1)[:, :beam]
        near[rows] = np.take_along_axis(cosines, best, 1)
        found[rows] = np.take_along_axis(np.hstack([found[rows], reached]), best, 1)
        visited[rows] = np.take_along_axis(np.hstack([visited[rows], ~np.isfinite(cosine)]), best, 1)
    order = np.argsort(-near, 1)
    near = np.take_along_axis(near, order, 1)
    return np.where(np.isfinite(near), np.take_along_axis(found, order, 1), -1), near


def prune(nodes: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` near and diverse neighbours of each owner among its ``candidates`` (-1: none); free places hold the owner."""
    rows = np.arange(len(owners))
    kept = np.repeat(owners[:, None], DEGREE, 1)
    others = nodes[candidates]
    distance = 2 - 2 * (others @ nodes[owners][:, :, None])[:, :, 0]
    between = 2 - 2 * others @ others.transpose(0, 2, 1)
    free = np.where((candidates < 0) | (candidates == owners[:, None]), np.inf, distance)
    for k in range(DEGREE):
        nearest = free.argmin(1)
        left = np.isfinite(free[rows, nearest])
        if not left.any():
            break
        kept[left, k] = candidates[rows, nearest][left]
        free[RELAXATION * between[rows, nearest] <= distance] = np.inf
        free[rows, nearest] = np.inf
    return kept


def _link_back(nodes: np.ndarray, graph: np.ndarray, owners: np.ndarray) -> None:
    """Let the neighbours of ``owners`` have these as neighbours too, as far as they are near and diverse."""
    source, target = np.repeat(owners, DEGREE), graph[owners].ravel()
    real = source != target
    source, target = source[real], target[real]
    order = np.lexsort((-np.concatenate([(nodes[source[k : k + 100_000]] * nodes[target[k : k + 100_000]]).sum(1)
                                         for k in range(0, max(1, len(source)), 100_000)]), target))
    source, target = source[order], target[order]
    linked, start, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(start, count)
    back = np.full((len(linked), DEGREE), -1)
    near = place < DEGREE
    back[np.repeat(np.arange(len(linked)), count)[near], place[near]] = source[near]
    for k in range(0, len(linked), ROWS_AT_ONCE):
        part = linked[k : k + ROWS_AT_ONCE]
        graph[part] = prune(nodes, part, np.hstack([back[k : k + ROWS_AT_ONCE], graph[part]]))


def build(nodes: np.ndarray) -> np.ndarray:
    """The neighbours of each node. In every round as many nodes join as are there; at last all search once more."""
    graph = np.repeat(np.arange(len(nodes))[:, None], DEGREE, 1)
    rounds, known = [], min(len(nodes), DEGREE)
    rounds.append((0, known, known))
    while known < len(nodes):
        rounds.append((known, min(len(nodes), 2 * known), known))
        known = rounds[-1][1]
    for start, end, known in [*rounds, (0, len(nodes), len(nodes))]:
        chosen = []
        for k in range(start, end, ROWS_AT_ONCE):
            owners = np.arange(k, min(end, k + ROWS_AT_ONCE))
            chosen.append(prune(nodes, owners, np.hstack([search(nodes[:known], graph, nodes[owners], BUILD_BEAM)[0], graph[owners]])))
        graph[start:end] = np.concatenate(chosen or [graph[start:end]])
        _link_back(nodes, graph, np.arange(start, end))
    return graph


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / largest
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


class _Shard:
    """The nodes of one shard, and their graph once a query needs it."""

    def __init__(self):
        self.parts, self.ids, self.graph = [], [], None

    def add(self, vectors: np.ndarray, ids: list[list[int]]) -> None:
        self.parts.append(vectors)
        self.ids += ids

    def nearest(self, names: list[int], targets: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
        if not self.ids:
            return
        if self.graph is None:
            self.vectors = np.concatenate(self.parts)
            self.parts, self.nodes = [], _unit(self.vectors)
            self.graph = build(self.nodes)
        found, _ = search(self.nodes, self.graph, _unit(targets), max(QUERY_BEAM, 2 * count))
        for name, target, close in zip(names, targets.astype(np.float64), found[:, : 2 * count]):
            close = close[close >= 0]
            vectors = self.vectors[close].astype(np.float64)
            cosines = (vectors * target).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((target * target).sum()))
            scored = sorted((-cosine, other) for cosine, node in zip(cosines.tolist(), close.tolist())
                            for other in self.ids[node] if other != name)
            for cosine, other in scored[:count]:
                yield name, other, -cosine


def _search_shards(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = _Shard(), None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("size", "shard", "query")], 1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(starts, starts[1:]):
                size, number, query = keys[start].tolist()
                if current != (size, number):
                    shard, current = _Shard(), (size, number)
                for at in range(start, end, ROWS_AT_ONCE):
                    rows = batch.slice(at, min(end - at, ROWS_AT_ONCE))
                    vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size)
                    ids = rows.column("ids").to_pylist()
                    if not query:
                        shard.add(vectors, ids)
                    elif found := list(shard.nearest([i[0] for i in ids], vectors, count)):
                        names, others, cosines = zip(*found)
                        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(others, pa.int64()), pa.array(cosines)],
                                                         names=["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(
        F.col("id").isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``count`` rows of ``vectors`` nearest to
    each row of ``queries``, its own id excepted. Both tables have ``vec_id`` and ``embedding``."""
    spark = vectors.sparkSession
    # Of equal vectors only the least ids can be among the nearest; one more, for a query may be one of them.
    least = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = materialise(usable(vectors).withColumn("rank", least).where(F.col("rank") <= count + 1)
                        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    total = nodes.count()
    shards = max(1, min(total, spark.sparkContext.defaultParallelism), math.ceil(total / SHARD_NODES))
    columns = lambda shard, query: (F.size("vector").cast("long").alias("size"), shard.alias("shard"), F.lit(query).cast("long").alias("query"), "ids", "vector")
    rows = nodes.select(*columns(F.pmod(F.xxhash64("vector"), F.lit(shards)), 0)).unionByName(
        usable(queries).distinct().withColumn("ids", F.array("id")).select(*columns(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), 1)))
    found = rows.repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", "query").mapInArrow(
        _search_shards(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    table = corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(table, table.where(F.col("vec_id") % QUERY_STEP == 0))
