"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Texts with equal shingle sets are one node from the start, so copies never form pairs. In each of
``TREES`` independent trees every node follows the branches of its minwise tokens. A branch with few
nodes is compared exhaustively by sketches. A larger one whose nodes nearly all resemble its first is
taken whole as candidates. Any other branches again by fresh tokens, which keeps similar nodes together
and parts the others. Nodes still together at the last level are taken as alike.

This yields candidate clusters that hold all links with near certainty: a pair at the threshold shares
no branch in about one of a million cases. Every cluster is then settled on the full shingle sets: exact
counts of common shingles decide each pair. Large clusters are split into blocks of bounded text and
number. Each block is settled by itself, together with a few nodes that all blocks of the cluster share,
which joins most nodes of a group of near copies. Then only pairs that could still join something are left:
blocks meet unless both lie in the greatest component found so far or their set sizes rule out a link.

Null texts and texts without words have no shingles and no links. Rows without an id form components
with a null id unless a linked row has one. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.hashing import BASE, Fingerprints
from barlake.llm.tables import corpus_table, free_shuffles, materialise

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TREES, LEVELS, BRANCHES = 5, 6, 2
SMALL_BRANCH = 1024
# The share of a large branch that must resemble its first node for the branch to be taken whole.
UNIFORM_SHARE = 0.9
SKETCH_SLACK = 0.25
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 2_000_000, 8000
# Numbers in a matrix of the comparison of a block, and the part of its sets from which on a shingle counts as common.
CELLS, COMMON_SHARE = 1 << 22, 64
# All blocks of a cluster share about one node for this many of a block.
NODES_PER_SHARED = 16
CHUNK_BYTES = 1 << 21
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)
FACTORS = np.random.default_rng(20).integers(1, 1 << 31, TREES * LEVELS * BRANCHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    group: list[bytes] = []
    length = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "replace"))
        length += len(group[-1])
        if length >= CHUNK_BYTES:
            yield from _shingle_sets(group, size)
            group, length = [], 0
    yield from _shingle_sets(group, size)


def _shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    space = np.r_[True, SPACES[data], True]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    words = Fingerprints(data).of(starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(joined) else 0):
        joined = (joined ^ joined >> np.uint64(31)) * np.uint64(BASE) + words[k : k + len(joined)]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        else:
            yield np.array([hash((b - a, *words[a:b].tolist())) & (1 << 64) - 1] if b > a else [], np.uint64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of every hash function over each set, one row a set; empty sets are not allowed."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    rows = np.empty((len(FACTORS), len(sets)), np.uint32)
    for k, factor in enumerate(FACTORS):
        mixed = values * factor
        mixed ^= mixed >> np.uint32(15)
        rows[k] = np.minimum.reduceat(mixed * np.uint32(0x85EBCA6B), starts)
    return rows.T


def stars(linked: np.ndarray, size: int) -> list[tuple[int, int]]:
    """For every component of a symmetric matrix, links from its first node to the others. The ``size`` columns are packed in bits."""
    free, found = np.ones(size, bool), []
    neighbours = lambda nodes: np.unpackbits(np.bitwise_or.reduce(linked[nodes], 0), count=size).view(bool)
    for first in range(size):
        if not free[first]:
            continue
        free[first] = False
        reached = front = neighbours([first]) & free
        while front.any():
            free &= ~front
            front = neighbours(front) & free
            reached = reached | front
        found += [(first, k) for k in np.flatnonzero(reached).tolist()]
    return found


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``doc``, ``version`` (hash of the text), ``node`` (names its shingle set), ``shingles`` and ``sketch`` of every row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                few = batch.slice(start, 1000)
                sets = list(shingle_sets(few.column(1).to_pylist(), size))
                counts = np.fromiter(map(len, sets), np.int64, len(sets))
                nodes = np.array([node_name(s) for s in sets], np.int64)
                full = iter(sketches([s for s in sets if len(s)]).view(np.int32) if counts.any() else ())
                yield pa.RecordBatch.from_arrays(
                    [few.column(0), few.column(2), pa.array(nodes), pa.array(counts), pa.array([next(full) if n else None for n in counts], pa.list_(pa.int32()))],
                    names=["doc", "version", "node", "shingles", "sketch"])
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        describe, "doc long, version long, node long, shingles long, sketch array<int>")


def node_name(shingles: np.ndarray) -> int:
    """A 63-bit name of a shingle set."""
    mixed = (shingles ^ shingles >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed ^ mixed >> np.uint64(32)).sum(dtype=np.uint64) >> np.uint64(1))


def candidate_links(nodes: DataFrame, least_similarity: float) -> DataFrame:
    """Edges that join all nodes whose sketches agree in ``least_similarity`` of their values."""
    def branch(path: Column, level: int, tree: Column) -> Column:
        first = (tree * LEVELS + level) * BRANCHES
        return F.array(*(F.xxhash64(path, F.lit(level * BRANCHES + b), F.get("sketch", first + b)) for b in range(BRANCHES)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for start in range(0, batch.num_rows, 50):
                members = batch.column(0).slice(start, 50)
                flat = members.flatten()
                names = flat.field("node").to_numpy()
                table = flat.field("sketch").flatten().to_numpy().reshape(-1, len(FACTORS))
                offsets = np.cumsum([0, *(len(m) for m in members)]).tolist()
                for a, b in zip(offsets, offsets[1:]):
                    part = table[a:b]
                    alike = np.stack([(part == row).mean(1) >= least_similarity for row in part])
                    pairs += [(names[a + x], names[a + y]) for x, y in stars(np.packbits(alike, 1), len(part))]
            yield _edges(list(set(pairs)))

    paths = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "sketch")
    paths = paths.select("node", "tree", F.explode(branch(F.col("tree"), 0, F.col("tree"))).alias("path"))
    links = []
    for level in range(1, LEVELS + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("members"), F.min("node").alias("least")).where("members > 1")
        met = materialise(paths.join(sizes, "path"))
        free_shuffles(nodes.sparkSession)
        small = met.where(F.col("members") <= SMALL_BRANCH).select("path", "node").join(nodes.select("node", "sketch"), "node")
        # At most SMALL_BRANCH nodes a row.
        links.append(small.groupBy("path").agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
                     .select("members").mapInArrow(compare, "a long, b long"))
        large = met.where(F.col("members") > SMALL_BRANCH)
        if large.isEmpty():
            break
        if level == LEVELS:
            links.append(large.select(F.col("node").alias("a"), F.col("least").alias("b")))
            break
        large = large.join(nodes.select("node", "sketch"), "node")
        firsts = nodes.select(F.col("node").alias("least"), F.col("sketch").alias("first"))
        agreeing = F.size(F.filter(F.zip_with("sketch", "first", lambda x, y: x == y), lambda same: same))
        alike = (agreeing >= least_similarity * len(FACTORS)).cast("int")
        # One row for each large branch.
        uniform = large.join(firsts, "least").groupBy("path").agg((F.avg(alike) >= UNIFORM_SHARE).alias("uniform"))
        large = materialise(large.join(uniform, "path"))
        links.append(large.where("uniform").select(F.col("node").alias("a"), F.col("least").alias("b")))
        paths = large.where("not uniform").select(
            "node", "tree", F.explode(branch(F.col("path"), level, F.col("tree"))).alias("path"))
    edges = links[0]
    for more in links[1:]:
        edges = edges.unionByName(more)
    return edges


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets share ``percent`` of their union with which others, in packed bits.

    A few rows at a time. Shingles in many sets are counted by a matrix product, the others set by set.
    """
    size, counts = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(size), counts), seen > max(16, size // COMMON_SHARE)
    places = np.cumsum(common) - 1
    frequent, rare = common[column], (seen[column] > 1) & ~common[column]
    frequent_owner, frequent_column = owner[frequent], places[column[frequent]]
    owner, column = owner[rare], column[rare]
    order = np.argsort(column, kind="stable")
    sharing, start = owner[order], np.cumsum(np.r_[0, np.where(common, 0, np.where(seen > 1, seen, 0))])
    linked, height = [], max(1, CELLS // size)
    width = max(1, CELLS // size)
    for first in range(0, size, height):
        last = min(size, first + height)
        a, b = np.searchsorted(owner, [first, last])
        # Every other owner of each rare shingle of these rows.
        each = seen[column[a:b]]
        others = sharing[np.repeat(start[column[a:b]] - np.r_[0, np.cumsum(each)[:-1]], each) + np.arange(each.sum())] if b > a else np.zeros(0, np.int64)
        shared = np.bincount(np.repeat(owner[a:b] - first, each) * size + others, minlength=(last - first) * size).reshape(-1, size).astype(np.float32)
        for left in range(0, int(common.sum()), width):
            inside = (frequent_column >= left) & (frequent_column < left + width)
            has = np.zeros((size, width), np.float32)
            has[frequent_owner[inside], frequent_column[inside] - left] = 1
            shared += has[first:last] @ has.T
        linked.append(np.packbits((100 + percent) * shared.astype(np.float64) >= percent * np.add.outer(counts[first:last], counts), 1))
    return np.concatenate(linked)


def _blocks() -> Column:
    """The number of blocks for a group of members."""
    return F.ceil(F.greatest(F.sum("shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")


def single_blocks(members: DataFrame) -> DataFrame:
    """``members`` with their ``block``; the shared nodes of a cluster are in each of its blocks."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    shared = F.pmod(F.xxhash64("node", F.lit("shared")), NODES_PER_SHARED * F.col("blocks")) == 0
    return members.join(members.groupBy("cluster").agg(_blocks()), "cluster").withColumn(
        "block", F.explode(F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))))


def meeting_blocks(members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``members`` of split clusters with each pair of blocks (``block``) that may hold links missing in the components ``found``."""
    # Sets that share ``percent`` of their union are in the same or in neighbouring size classes.
    size_class = F.floor(F.log("shingles") / math.log(100 / (percent - 0.5))).cast("int")
    known = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    greatest = (known.groupBy("cluster", "component").agg(F.count("*").alias("nodes"))
                .groupBy("cluster").agg(F.max(F.struct("nodes", "component")).alias("greatest")))
    known = known.join(greatest, "cluster").select(
        "doc", "version", "node", "cluster", "shingles", (F.col("component") == F.col("greatest.component")).alias("joined"), size_class.alias("size"))
    groups = known.groupBy("cluster", "joined", "size").agg(_blocks())
    # One row a block.
    blocks = groups.select("cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("slot"), "joined", "size").select(
        "cluster", F.struct("joined", "size", "slot").alias("part"))
    x, y = F.col("part"), F.col("other")
    pairs = blocks.join(blocks.withColumnRenamed("part", "other"), "cluster").where(
        (x <= y) & ~(x.joined & y.joined) & (F.abs(x["size"] - y["size"]) <= 1))
    places = pairs.select("cluster", F.struct("part", "other").alias("block"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    slot = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("slot")
    return known.join(groups, ["cluster", "joined", "size"]).withColumn("part", F.struct("joined", "size", slot)).join(
        places, ["cluster", "part"]).select("doc", "version", "node", "cluster", "block")


def exact_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that join all ``members`` (``doc``, ``version``, ``node``, ``cluster``, ``shingles``) with similar full sets."""
    members = materialise(members)
    single = single_blocks(members)
    links = settled(docs, single, size, percent)
    split = members.join(members.groupBy("cluster").agg(_blocks()).where("blocks > 1").select("cluster"), "cluster", "left_semi")
    if split.isEmpty():
        return links
    links = materialise(links)
    return links.unionByName(settled(docs, meeting_blocks(split, connected_components(links), percent), size, percent))


def settled(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that join the similar nodes of each ``cluster`` and ``block``."""
    # At most two blocks a row.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    # Ids may be null or repeat with other texts, and whole rows may repeat.
    groups = (placed.select("doc", "version", "node", "cluster", "block")
              .join(texts, (F.col("version") == F.col("hash")) & F.col("doc").eqNullSafe(F.col("id")))
              .groupBy("cluster", "block").agg(F.collect_set(F.struct("node", "text")).alias("members")).select("members"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row in range(batch.num_rows):
                found = batch.column(0)[row].values
                named = {}
                for node, shingles in zip(found.field("node").to_pylist(), shingle_sets(found.field("text").to_pylist(), size)):
                    if node_name(shingles) == node:
                        named[node] = shingles
                if len(named) < 2:
                    continue
                names, sets = zip(*sorted(named.items()))
                pairs += [(names[x], names[y]) for x, y in stars(similar_sets(list(sets), percent), len(sets))]
            yield _edges(pairs)

    return groups.mapInArrow(settle, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``n_shingles``, ``component`` and ``component_id`` (the least
    linked id) of every row.

    Two texts are linked if their shingle sets share ``percent`` of their union; a text shorter than a
    shingle is one shingle.
    """
    rows = materialise(_described(docs, shingle_words))
    nodes = materialise(rows.where("shingles > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.coalesce(F.min_by("version", "doc"), F.min("version")).alias("version"), F.max("shingles").alias("shingles"), F.any_value("sketch").alias("sketch")))
    clusters = connected_components(candidate_links(nodes, percent / 100 - SKETCH_SLACK))
    members = nodes.select("doc", "version", "node", "shingles").join(clusters.withColumnRenamed("component", "cluster"), "node")
    linked = connected_components(exact_links(docs, members, shingle_words, percent))
    named = nodes.select("node", "doc").join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "doc")
    least = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    by_node = named.join(least, "component").select("node", "component", "component_id")
    # Rows without shingles share the name of the empty set, so they stay out of the join.
    full = rows.where("shingles > 0").join(by_node, "node")
    alone = rows.where("shingles = 0").withColumns({"component": F.lit(None).cast("long"), "component_id": F.col("doc")})
    columns = F.col("doc").alias("doc_id"), "version", F.col("shingles").alias("n_shingles"), "component", "component_id"
    return full.select(*columns).unionByName(alone.select(*columns))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs``, with their columns, that have the least id of their component.

    Of repeated rows one stays. Rows without shingles all stay, but for repeated ones.
    """
    found = near_duplicates(docs, shingle_words, percent).select("component", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("version").alias("text")).alias("key"))
    chosen = (found.where("component is not null").groupBy("component").agg(F.min("key").alias("key")).select("key")
              .unionByName(found.where("component is null").select("key").distinct()))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")).alias("key"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document at four-word shingles; one document of each is kept."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
