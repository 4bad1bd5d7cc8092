"""Order flow and returns after surges against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from barlake.operators.order_flow import daily_order_flow
from barlake.plans.current import current_bars, returns_after_surges, volume_surge
from tests.brute import rows

SCHEMA = "trade_id long, symbol string, ts timestamp, price double, qty long, side string, received_at timestamp"


def plain(trades):
    series, out = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for t in {t["trade_id"]: t for t in trades}.values():
        if t["price"] is not None and not math.isnan(t["price"]) and t["qty"] is not None:
            series[t["symbol"]].append(t)
    for symbol, own in series.items():
        last = move = None
        for t in sorted(own, key=lambda t: (t["ts"], t["trade_id"])):
            if last is not None and t["price"] != last:
                move = "B" if t["price"] > last else "S"
            last = t["price"]
            side = t["side"] if t["side"] in ("B", "S") else move
            day = out[symbol, t["ts"].strftime("%Y%m%d")]
            day[{"B": 0, "S": 1, None: 2}[side]] += t["qty"]
            day[3] += t["qty"] if t["side"] not in ("B", "S") and side else 0
    return {k: tuple(v) for k, v in out.items()}


def found(df):
    return {(r.symbol, r.id): (r.buy_volume, r.sell_volume, r.unknown_volume, r.inferred_volume) for r in df.collect()}


def test_order_flow(spark, odd):
    assert found(daily_order_flow(spark.read.parquet(f"{odd}/trades.parquet"))) == plain(rows(odd, "trades"))
    # Made-up trades: few prices, days without a move, and sides that are no sides.
    rng, start = random.Random(8), dt.datetime(2024, 1, 1, 12)
    trades = [(k, rng.choice("AB"), start + dt.timedelta(hours=rng.randrange(400)), rng.choice([1.0, 1.0, 1.0, 2.0, None, math.nan]),
               rng.choice([1, 10, None]), rng.choice(["B", "S", None, None, "b", ""]), start) for k in range(200)]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    assert found(daily_order_flow(spark.createDataFrame(trades, SCHEMA))) == plain([dict(zip(names, t)) for t in trades])


def test_returns_after_surges(spark, odd):
    closes = {(r.symbol, r.id): r.close for r in current_bars(spark, odd).collect()}
    series, want = defaultdict(list), defaultdict(list)
    for r in volume_surge(spark, odd).orderBy("time", "id").collect():
        series[r.symbol].append((closes[r.symbol, r.id], r.surge))
    fine = lambda c: c is not None and 0 < c < math.inf
    for own in series.values():
        for k, (close, surge) in enumerate(own):
            for h in range(1, 6):
                if k + h < len(own) and fine(close) and fine(own[k + h][0]):
                    want[surge, h].append(own[k + h][0] / close - 1)
    got = {(r.surge, r.horizon): (r.pairs, r.risen, r.mean_return) for r in returns_after_surges(spark, odd).collect()}
    assert got.keys() == want.keys() and got
    for key, returns in want.items():
        assert got[key] == (len(returns), sum(r > 0 for r in returns), pytest.approx(sum(returns) / len(returns)))
