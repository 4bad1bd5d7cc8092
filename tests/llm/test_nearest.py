"""Nearest neighbours against all pairs of vectors."""

from __future__ import annotations

import math

import numpy as np

from barlake.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, query, count):
    """The nearest ids and cosines by comparing with every row."""
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if usable(v)}
    if query not in vectors:
        return []
    q = vectors[query]
    return sorted((-float(v @ q / math.sqrt(v @ v) / math.sqrt(q @ q)), i) for i, v in vectors.items() if i != query and len(v) == len(q))[:count]


def neighbours(spark, rows, count=5, step=50):
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest.nearest_neighbours(table, table.where(f"vec_id % {step} = 0"), count).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_over_clusters_and_copies(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16) * 0.6).tolist(), "") for i in range(3000)]
    # A vector that very many rows share.
    rows += [(i, rows[1][1], "") for i in range(3000, 4500)]
    found = neighbours(spark, rows)
    hits = total = 0
    for query, got in found.items():
        want = exact(rows, query, 5)
        assert len(got) == 5
        hits += len({i for i, _ in got} & {i for _, i in want})
        total += 5
        if query >= 3000:
            assert [i for i, _ in got] == [i for _, i in want] == [i for i in (1, 3000, 3001, 3002, 3003, 3004) if i != query][:5]
    assert len(found) == 90 and hits / total > 0.95


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], ""), (0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, None, ""), (3, [], ""), (4, [0.0, 0.0], ""), (5, [math.nan, 1.0], ""),
            (6, [math.inf, 1.0], ""), (7, [None, 1.0], ""), (8, [1.0, 1.0, 1.0], ""), (9, [-1.0, 1.0], ""), (50, [0.0, 0.0], ""), (100, [3.0, 4.0], "")]
    found = neighbours(spark, rows)
    assert set(found) == {0, 100}
    for query, got in found.items():
        want = exact(rows, query, 5)
        assert [i for i, _ in got] == [i for _, i in want]
        assert np.allclose([s for _, s in got], [-s for s, _ in want], atol=1e-12)
    assert neighbours(spark, []) == {}
