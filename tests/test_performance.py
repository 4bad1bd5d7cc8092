"""Price performance from merged summaries against one pass over each series."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from barlake.operators import performance
from barlake.plans.current import merge_history_with_stream, price_performance


def plain(closes):
    returns = [b / a - 1 for a, b in zip(closes, closes[1:])]
    high, fall = 0.0, 0.0
    for c in closes:
        high = max(high, c)
        fall = max(fall, 1 - c / high)
    return (len(closes), closes[0], closes[-1], closes[-1] / closes[0] - 1, statistics.stdev(returns) if len(returns) > 1 else None, fall)


def check(bars, found):
    series = {}
    for b in sorted(bars, key=lambda b: (b[0], b[1], b[2])):
        if b[3] is not None and 0 < b[3] < math.inf:
            series.setdefault(b[0], []).append(b[3])
    got = {r.symbol: tuple(r)[1:] for r in found.collect()}
    assert got.keys() == series.keys() and got
    for symbol, closes in series.items():
        for a, b in zip(got[symbol], plain(closes)):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (symbol, got[symbol], plain(closes))


def test_landed_bars(spark, sf01, odd):
    for folder in (sf01, odd):
        check([(r.symbol, r.time, r.id, r.close) for r in merge_history_with_stream(spark, folder).collect()], price_performance(spark, folder))


def test_made_up_series(spark):
    rng, start = random.Random(1), dt.datetime(2021, 1, 1)
    bars = [(s, start + dt.timedelta(days=k * 9), str(k), rng.choice([None, math.nan, math.inf, 0.0, -1.0, *(10 * rng.random() + 0.1 for _ in range(6))]))
            for s in "ABCD" for k in range(150)]
    bars += [("one", start, "1", 5.0), ("two", start, "1", 5.0), ("two", start, "2", 4.0), ("none", start, "1", None)]
    table = spark.createDataFrame(bars, "symbol string, time timestamp, id string, close double")
    check(bars, performance.price_performance(table))
    assert performance.price_performance(table.where("false")).count() == 0


def test_any_split_gives_the_same_summary(spark):
    closes = [3.0, 4.5, 4.0, 1.5, 6.0, 5.0, 5.0]
    one = lambda c: (1, c, c, c, c, 0.0, 0, 0.0, 0.0)
    rows = [([one(c) for c in closes[:k]], [one(c) for c in closes[k:]]) for k in range(len(closes) + 1)]
    halves = spark.createDataFrame(rows, f"a ARRAY<{performance.SUMMARY}>, b ARRAY<{performance.SUMMARY}>")
    merged = performance.merged(performance.summary(F.col("a")), performance.summary(F.col("b")))
    for r in halves.select(merged.alias("m")).collect():
        s = r.m
        assert (s.bars, s.first, s.last, s.high, s.low, s.returns) == (7, 3.0, 5.0, 6.0, 1.5, 6)
        assert math.isclose(s.fall, plain(closes)[5]) and math.isclose(math.sqrt(s.squares / 5), plain(closes)[4])
