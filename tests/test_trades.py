"""Trade jobs: exact ones against DuckDB statements, sketches against their error bounds."""

from __future__ import annotations

import collections
import math

import pytest

from barlake.plans import trades as plans
from tests import brute
from tests.compare import assert_same, duck


@pytest.fixture(params=("odd", "sf01"))
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, sql", [
    (plans.resample_trades_daily, plans.RESAMPLE_TRADES_DAILY_SQL),
    (plans.resample_trades_intraday, plans.RESAMPLE_TRADES_INTRADAY_SQL),
    (plans.dedup_trades, plans.DEDUP_TRADES_SQL),
    (plans.trades_bars_surge, plans.TRADES_BARS_SURGE_SQL),
    (plans.daily_vwap, plans.DAILY_VWAP_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_symbols_per_day_within_bound(spark, data_dir):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for t in brute.rows(data_dir, "trades"):
        day = t["ts"].date()
        exact[day].add(t["symbol"])
        counts[day] += 1
    got = {r["day"]: r for r in plans.approx_symbols_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, syms in exact.items():
        assert abs(got[day]["symbols"] - len(syms)) <= 0.05 * len(syms)
        assert got[day]["trades"] == counts[day]


def test_qty_quantiles_rank_bound(spark, data_dir):
    unique = {}
    for t in brute.rows(data_dir, "trades"):
        unique.setdefault(t["trade_id"], t)
    per_symbol = collections.defaultdict(list)
    for t in unique.values():
        if t["qty"] is not None:
            per_symbol[t["symbol"]].append(t["qty"])
    got = {r["symbol"]: r for r in plans.approx_qty_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per_symbol)
    for symbol, qtys in per_symbol.items():
        qtys.sort()
        n = len(qtys)
        assert got[symbol]["n"] == n
        for col, q in (("p50_qty", 0.5), ("p95_qty", 0.95)):
            target = math.ceil(q * n)
            value = got[symbol][col]
            lo = qtys.index(value) + 1
            hi = n - qtys[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (symbol, col, value, target, lo, hi)


def test_heavy_symbols_bounds(spark, data_dir):
    counts = collections.Counter(t["symbol"] for t in brute.rows(data_dir, "trades"))
    total = sum(counts.values())
    got = {r["symbol"]: r["share"] for r in plans.approx_heavy_symbols(spark, data_dir).collect()}
    for symbol, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert symbol in got
        if share < 0.009:
            assert symbol not in got
        if symbol in got:
            assert abs(got[symbol] - share) <= 0.001


def test_publish_resampled_bars_decodes_back(spark, data_dir):
    from barlake.operators.messages import decode
    messages = plans.publish_resampled_bars(spark, data_dir)
    assert set(r["topic"] for r in messages.select("topic").distinct().collect()) == {"md.bars.eod"}
    back = decode(messages.selectExpr("key", "value"), keep=()).select(
        "symbol", "id", "time", "open", "high", "low", "close", "volume")
    bars = plans.resample_trades_daily(spark, data_dir).drop("trade_count")
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
