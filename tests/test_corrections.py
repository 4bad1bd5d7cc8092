"""Daily bars changed by late trades, against two plain runs over the trades."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

from barlake.operators.resample import late_trade_corrections, trades_to_daily_bars
from barlake.plans.trades import correct_late_trade_bars
from tests.brute import rows

SCHEMA = "trade_id long, symbol string, venue string, ts timestamp, price double, qty long, side string, condition string, received_at timestamp"


def bar(trades):
    """Open, high, low, close and volume; NaN ranks above every number."""
    if not trades:
        return None
    trades = sorted(trades, key=lambda t: (t["ts"], t["trade_id"]))
    rank = lambda p: (math.isnan(p), p if p == p else 0)
    prices = [t["price"] for t in trades]
    volumes = [t["qty"] for t in trades if t["qty"] is not None]
    return (prices[0], max(prices, key=rank), min(prices, key=rank), prices[-1], sum(volumes) if volumes else None)


def corrections(trades):
    unique, days = {}, defaultdict(list)
    for t in trades:
        if t["price"] is not None:
            known = unique.get(t["trade_id"])
            unique[t["trade_id"]] = t if known is None or t["received_at"] < known["received_at"] else known
    for t in unique.values():
        days[t["symbol"], t["ts"].date()].append(t)
    out = {}
    for (symbol, day), all_ in days.items():
        early = [t for t in all_ if t["received_at"].date() <= day]
        if repr(bar(early)) != repr(bar(all_)):
            out[symbol, day.strftime("%Y%m%d")] = (*bar(all_), len(all_) - len(early))
    return out


def found(df):
    return {(r.symbol, r.id): (r.open, r.high, r.low, r.close, r.volume, r.late_trades) for r in df.collect()}


def test_landed_trades(spark, sf01, odd):
    for folder in (sf01, odd):
        want = corrections(rows(folder, "trades"))
        assert repr(sorted(found(correct_late_trade_bars(spark, folder)).items())) == repr(sorted(want.items())) and want


def test_made_up_trades(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    trade = lambda i, symbol, ts, price, qty, received: (i, symbol, "X", ts, price, qty, "B", None, received)
    trades = [
        trade(1, "A", at(2, 3), 10.0, 100, at(2, 3)), trade(2, "A", at(2, 4), 10.0, None, at(3, 0)),  # changes nothing
        trade(3, "B", at(2, 3), 10.0, 100, at(2, 23, 59)), trade(4, "B", at(2, 2), 9.0, 0, at(5, 0)),  # a new open and low
        trade(5, "C", at(2, 3), 5.0, None, at(3, 0)),  # no first bar
        trade(6, "D", at(2, 3), math.nan, 1, at(2, 3)), trade(7, "D", at(2, 3), math.nan, None, at(4, 3)),
        trade(8, "E", at(2, 3), 1.0, 2 ** 63 - 1, at(2, 3)), trade(9, "E", at(2, 4), 1.0, 2 ** 63 - 1, at(4, 3)),  # more than 64 bits
        trade(10, "F", at(2, 3), 1.0, 5, at(4, 3)), trade(10, "F", at(2, 3), 1.0, 5, at(2, 3))]  # delivered in time as well
    table = spark.createDataFrame(trades, SCHEMA)
    assert found(late_trade_corrections(table)) == {
        ("B", "20240102"): (9.0, 10.0, 9.0, 10.0, 100, 1), ("C", "20240102"): (5.0, 5.0, 5.0, 5.0, None, 1), ("E", "20240102"): (1.0, 1.0, 1.0, 1.0, None, 1)}
    assert {r.symbol: r.volume for r in trades_to_daily_bars(table).collect()}["E"] is None


def test_corrected_bars_are_sent(spark, odd):
    sent = []
    bars = correct_late_trade_bars(spark, odd, lambda messages: sent.extend(messages.collect()))
    assert {(json.loads(bytes(m.value))["symbol"], json.loads(bytes(m.value))["id"]) for m in sent} == set(found(bars)) and len(sent) == bars.count()
