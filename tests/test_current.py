"""Jobs over current bars (the last message per symbol and id), against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from barlake.functions.bar_math import DOWN, UP
from barlake.plans import current as plans
from tests import brute
from tests.test_messages import _spark_rows


@pytest.fixture(scope="module", params=("odd", "sf01"))
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    bars = brute.current(brute.decoded(data_dir))
    symbols = {s["symbol"]: s for s in brute.rows(data_dir, "symbols")}
    return data_dir, bars, symbols


def _trend(b):
    o, c = b["open"], b["close"]
    if o is None or c is None:
        return None
    return UP if o < c and not math.isnan(o) and not math.isnan(c) else DOWN


def _series(bars):
    by_symbol = collections.defaultdict(list)
    for b in bars.values():
        by_symbol[b["symbol"]].append(b)
    for rows in by_symbol.values():
        rows.sort(key=lambda b: (b["time"], b["id"]))
    return by_symbol


def _total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_volume_surge_and_latest_screen(spark, case):
    data_dir, bars, _ = case
    want = {}
    for symbol, rows in _series(bars).items():
        for i, b in enumerate(rows):
            prior = rows[max(0, i - 5):i]
            known = [p["volume"] for p in prior if p["volume"] is not None]
            baseline = sum(known) / len(known) if len(prior) == 5 and known else None
            surge = b["volume"] is not None and baseline is not None and b["volume"] >= 5 * baseline
            want[(symbol, b["id"])] = (baseline, surge)
    got = _spark_rows(plans.volume_surge(spark, data_dir), ("symbol", "id"))
    assert set(got) == set(want)
    for k, (baseline, surge) in want.items():
        assert brute.same_float(got[k]["baseline"], baseline) and got[k]["surge"] == surge
    latest = {s: rows[-1] for s, rows in _series(bars).items()}
    screened = {r["symbol"]: r for r in plans.surge_screen_latest(spark, data_dir).collect()}
    assert set(screened) == {s for s, b in latest.items() if want[(s, b["id"])][1]}


def test_volume_ewma(spark, case):
    data_dir, bars, _ = case
    got = _spark_rows(plans.volume_ewma(spark, data_dir), ("symbol", "id"))
    assert len(got) == len(bars)
    for symbol, rows in _series(bars).items():
        level = None
        for b in rows:
            if b["volume"] is not None:
                level = b["volume"] if level is None else 0.2 * b["volume"] + 0.8 * level
            assert brute.same_float(got[(symbol, b["id"])]["ewma"], level)


def test_monthly_bars(spark, case):
    data_dir, bars, _ = case
    groups = collections.defaultdict(list)
    for b in bars.values():
        groups[(b["symbol"], b["time"].date().replace(day=1))].append(b)
    got = _spark_rows(plans.resample_bars_monthly(spark, data_dir), ("symbol", "month_start"))
    assert set(got) == set(groups)

    def extreme(values, pick):
        values = [v for v in values if v is not None]
        if not values:
            return None
        if any(math.isnan(v) for v in values):
            return math.nan if pick is max else min((v for v in values if not math.isnan(v)), default=math.nan)
        return pick(values)

    for k, rows in groups.items():
        rows.sort(key=lambda b: (b["time"], b["id"]))
        g = got[k]
        assert brute.same_float(g["open"], rows[0]["open"]) and brute.same_float(g["close"], rows[-1]["close"])
        assert brute.same_float(g["high"], extreme([b["high"] for b in rows], max))
        assert brute.same_float(g["low"], extreme([b["low"] for b in rows], min))
        assert g["volume"] == _total([b["volume"] for b in rows]) and g["bars"] == len(rows)


def test_trend_counts_and_breadth(spark, case):
    data_dir, bars, symbols = case
    counts = collections.defaultdict(lambda: [0, 0])
    breadth = collections.defaultdict(lambda: [0, 0, 0])
    for b in bars.values():
        t = _trend(b)
        c = counts[(b["symbol"], b["id"][:6])]
        c[0] += t == UP
        c[1] += t == DOWN
        exch = symbols.get(b["symbol"], {}).get("exchange")
        br = breadth[(exch, b["id"])]
        br[0 if t == UP else 1 if t == DOWN else 2] += 1
    got = _spark_rows(plans.monthly_trend_counts(spark, data_dir), ("symbol", "month"))
    assert {k: [v["up_days"], v["down_days"]] for k, v in got.items()} == dict(counts)
    got_b = _spark_rows(plans.market_breadth_by_day(spark, data_dir), ("exchange", "id"))
    assert {k: [v["up"], v["down"], v["unknown"]] for k, v in got_b.items()} == dict(breadth)


def test_sector_volume_and_top_symbols(spark, case):
    data_dir, bars, symbols = case
    sectors = collections.defaultdict(lambda: ([], set()))
    totals = collections.defaultdict(list)
    for b in bars.values():
        month = b["time"].date().replace(day=1)
        vols, syms = sectors[(symbols.get(b["symbol"], {}).get("sector"), month)]
        vols.append(b["volume"])
        syms.add(b["symbol"])
        totals[(month, b["symbol"])].append(b["volume"])
    got = _spark_rows(plans.sector_volume_by_month(spark, data_dir), ("sector", "month_start"))
    assert {k: (v["total_volume"], v["symbols"]) for k, v in got.items()} == \
        {k: (_total(v), len(s)) for k, (v, s) in sectors.items()}
    ranked = collections.defaultdict(list)
    for (month, symbol), vols in totals.items():
        t = _total(vols)
        if t is not None:
            ranked[month].append((-t, symbol.encode(), symbol, t))
    want = {}
    for month, rows in ranked.items():
        for rank, (_, _, symbol, t) in enumerate(sorted(rows)[:10], start=1):
            want[(month, rank)] = (symbol, t)
    got_top = _spark_rows(plans.top_symbols_by_monthly_volume(spark, data_dir), ("month_start", "rank"))
    assert {k: (v["symbol"], v["total_volume"]) for k, v in got_top.items()} == want


def test_merge_history_with_stream(spark, case):
    data_dir, bars, _ = case
    history = {}

    def rank(r):
        def num(v):
            return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)
        return (r["source_file"], num(r["volume"]), num(r["close"]), num(r["open"]), num(r["high"]), num(r["low"]))

    for r in brute.rows(data_dir, "bar_history"):
        if r["time"] is None:
            continue
        key = (r["symbol"], r["time"].astimezone(dt.timezone.utc).strftime("%Y%m%d"))
        if key not in history or rank(r) > rank(history[key]):
            history[key] = r
    merged = {k: ("history", v) for k, v in history.items()}
    merged.update({k: ("stream", v) for k, v in bars.items()})
    got = _spark_rows(plans.merge_history_with_stream(spark, data_dir), ("symbol", "id"))
    assert set(got) == set(merged)
    for k, (origin, row) in merged.items():
        g = got[k]
        assert g["origin"] == origin
        assert g["volume"] == row["volume"] and brute.same_float(g["close"], row["close"], 0)


def test_history_stream_mismatches(spark, case):
    data_dir, bars, _ = case
    from tests.test_current import _history_bars
    history = _history_bars(data_dir)
    want = set()
    for k, h in history.items():
        if k not in bars:
            continue
        s = bars[k]
        for f in ("open", "high", "low", "close", "volume"):
            a, b = h[f], s[f]
            same = (a is None and b is None) or (a is not None and b is not None and
                                                 (a == b or (isinstance(a, float) and isinstance(b, float)
                                                             and math.isnan(a) and math.isnan(b))))
            if not same:
                want.add((*k, f))
    got = {(r["symbol"], r["id"], r["field"]) for r in plans.history_stream_mismatches(spark, data_dir).collect()}
    assert got == want


def test_bars_outside_listing(spark, case):
    data_dir, bars, symbols = case
    want = set()
    for (symbol, id_), b in bars.items():
        s = symbols.get(symbol)
        if s is None:
            continue
        day = dt.date(int(id_[:4]), int(id_[4:6]), int(id_[6:8]))
        if day < s["listed_on"]:
            want.add((symbol, id_, "before_listing"))
        elif s["delisted_on"] is not None and day >= s["delisted_on"]:
            want.add((symbol, id_, "after_delisting"))
    got = {(r["symbol"], r["id"], r["issue"]) for r in plans.bars_outside_listing(spark, data_dir).collect()}
    assert got == want


def _history_bars(data_dir):
    def rank(r):
        def num(v):
            return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)
        return (r["source_file"], num(r["volume"]), num(r["close"]), num(r["open"]), num(r["high"]), num(r["low"]))

    history = {}
    for r in brute.rows(data_dir, "bar_history"):
        if r["time"] is None:
            continue
        key = (r["symbol"], r["time"].astimezone(dt.timezone.utc).strftime("%Y%m%d"))
        if key not in history or rank(r) > rank(history[key]):
            history[key] = r
    return history
