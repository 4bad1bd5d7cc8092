"""Decoding and the per-message analytics, checked against brute-force Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from barlake.plans import messages as plans
from tests import brute

DIRS = ("odd", "sf01")


def _utc(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
    return v


def _spark_rows(df, key=("partition", "offset")):
    out = {}
    for r in df.collect():
        d = {k: _utc(v) for k, v in r.asDict().items()}
        out[tuple(d[k] for k in key)] = d
    return out


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.decoded(data_dir)


def test_decode_matches_brute_force(spark, case):
    data_dir, expected = case
    got = _spark_rows(plans.decode_messages(spark, data_dir))
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["partition"], e["offset"])]
        assert g["symbol"] == e["symbol"] and g["id"] == e["id"] and g["volume"] == e["volume"]
        assert g["time"] == e["time"]
        for p in brute.PRICES:
            assert brute.same_float(g[p], e[p], 0), (e, g)


def test_decode_compat_narrows(spark, case):
    data_dir, expected = case
    got = _spark_rows(plans.decode_messages_compat(spark, data_dir))
    for e in expected:
        g = got[(e["partition"], e["offset"])]
        want_volume = e["volume"] if e["volume"] is not None and -2 ** 31 <= e["volume"] < 2 ** 31 else None
        assert g["volume"] == want_volume
        if e["open"] is not None and not math.isnan(e["open"]):
            import struct
            assert g["open"] == struct.unpack("f", struct.pack("f", e["open"]))[0]


def test_avg_and_trend(spark, case):
    data_dir, expected = case
    valid = brute.valid(expected)
    avg = _spark_rows(plans.avg_by_day(spark, data_dir))
    trend = _spark_rows(plans.trend_by_day(spark, data_dir))
    assert len(avg) == len(valid) == len(trend)
    for e in valid:
        k = (e["partition"], e["offset"])
        prices = [e[p] for p in brute.PRICES]
        want = None if any(p is None for p in prices) else (prices[0] + prices[1] + prices[2] + prices[3]) / 4
        assert brute.same_float(avg[k]["avg_by_day"], want, 0)
        o, c = e["open"], e["close"]
        label = None if o is None or c is None else ("Up" if o < c and not math.isnan(o) and not math.isnan(c) else "Down")
        assert trend[k]["trend"] == label


def test_volume_by_month_and_year_month(spark, case):
    data_dir, expected = case
    months = collections.defaultdict(list)
    year_months = collections.defaultdict(list)
    for e in brute.valid(expected):
        months[(e["symbol"], e["time"].month)].append(e["volume"])
        year_months[(e["symbol"], e["time"].date().replace(day=1))].append(e["volume"])

    def total(vs):
        vs = [v for v in vs if v is not None]
        return sum(vs) if vs else None

    got = _spark_rows(plans.volume_by_month(spark, data_dir), ("symbol", "month"))
    assert {k: v["total_by_month"] for k, v in got.items()} == {k: total(v) for k, v in months.items()}
    got_ym = _spark_rows(plans.volume_by_year_month(spark, data_dir), ("symbol", "month_start"))
    assert {k: v["total_volume"] for k, v in got_ym.items()} == {k: total(v) for k, v in year_months.items()}


def test_mutation_check_windows(spark, case):
    data_dir, expected = case
    groups = collections.defaultdict(list)
    five_days = 5 * 86400
    for e in brute.valid(expected):
        secs = int(e["time"].timestamp())
        start = secs - secs % five_days
        groups[(e["symbol"], dt.datetime.fromtimestamp(start, dt.timezone.utc))].append(e["volume"])
    got = _spark_rows(plans.mutation_check(spark, data_dir), ("symbol", "window_start"))
    assert len(got) == len(groups)
    for (symbol, start), vols in groups.items():
        g = got[(symbol, start)]
        vs = [v for v in vols if v is not None]
        assert g["window_end"] - g["window_start"] == dt.timedelta(days=5)
        assert g["total_volume"] == (sum(vs) if vs else None)
        assert brute.same_float(g["avg_volume"], sum(vs) / len(vs) if vs else None)
        flag = bool(vs) and sum(vs) >= 5 * (sum(vs) / len(vs))
        assert g["mutation_check"] == flag
        if vs and min(vs) >= 0:
            assert g["mutation_check"] == (len(vs) >= 5 or sum(vs) == 0)


def test_bars_with_window_stats_keeps_every_bar(spark, case):
    data_dir, expected = case
    got = _spark_rows(plans.bars_with_window_stats(spark, data_dir))
    valid = brute.valid(expected)
    assert len(got) == len(valid)
    stats = _spark_rows(plans.mutation_check(spark, data_dir), ("symbol", "window_start"))
    for r in got.values():
        s = stats[(r["symbol"], r["window_start"])]
        assert r["total_volume"] == s["total_volume"]
        assert brute.same_float(r["avg_volume"], s["avg_volume"])


def test_replay_dedup_keeps_first(spark, case):
    data_dir, expected = case
    first = {}
    for e in brute.valid(expected):
        k = (e["symbol"], e["time"])
        if k not in first or (e["timestamp"], e["offset"]) < (first[k]["timestamp"], first[k]["offset"]):
            first[k] = e
    got = _spark_rows(plans.replay_dedup(spark, data_dir), ("symbol", "time"))
    assert len(got) == len(first)
    for r in got.values():
        e = first[(r["symbol"], r["time"])]
        assert (r["partition"], r["offset"]) == (e["partition"], e["offset"])


def test_quarantine_reasons(spark, case):
    data_dir, expected = case
    raw = {(m["partition"], m["offset"]): m for m in brute.rows(data_dir, "bar_messages") if m["topic"] == brute.TOPIC}
    got = _spark_rows(plans.quarantine_messages(spark, data_dir))
    decoded = {(e["partition"], e["offset"]): e for e in expected}
    for k, m in raw.items():
        doc = brute.load_json(m["value"])
        e = decoded[k]
        if doc is None:
            reason = "not_json"
        elif any(f in doc and doc[f] is not None and e[f if f != "symbol" else "symbol"] is None
                 for f in ("time", *brute.PRICES, "volume", "id")) or (
                 "symbol" in doc and doc["symbol"] is not None and not isinstance(doc["symbol"], str)):
            reason = "bad_field"
        elif e["symbol"] is None or e["id"] is None or e["time"] is None:
            reason = "missing_field"
        else:
            reason = None
        assert got[k]["reason"] == reason, (m, got[k])
        assert got[k]["status"] == ("good" if reason is None else "quarantined")


def test_compat_mismatches(spark, case):
    import struct
    data_dir, expected = case
    want = set()
    for e in expected:
        k = (e["partition"], e["offset"])
        if e["volume"] is not None and not (-2 ** 31 <= e["volume"] < 2 ** 31):
            want.add((*k, "volume"))
        for p in brute.PRICES:
            v = e[p]
            if v is not None and not math.isnan(v) and struct.unpack("f", struct.pack("f", v))[0] != v:
                want.add((*k, p))
    got = {(r["partition"], r["offset"], r["field"]) for r in plans.compat_mismatches(spark, data_dir).collect()}
    assert got == want


def test_wrong_kinds_decode_to_null(spark):
    # Made-up payloads: numeric id and symbol, a quoted NaN price, a float volume.
    from pyspark.sql import functions as F

    from barlake.operators.messages import decode
    from barlake.operators.quality import classify
    values = ['{"time": "2024-01-02", "open": "NaN", "high": NaN, "volume": 1.5, "id": 20240102, "symbol": 7}',
              '{"time": "2024-01-02T00:00:00Z", "close": 1e2, "volume": 12, "id": "20240102", "symbol": "AB"}']
    messages = spark.createDataFrame([(b"KEY", v.encode(), 0, i) for i, v in enumerate(values)],
                                     "key binary, value binary, partition int, offset bigint")
    rows = {r["offset"]: r for r in decode(messages).collect()}
    assert rows[0]["id"] is None and rows[0]["symbol"] == "KEY" and rows[0]["open"] is None
    assert math.isnan(rows[0]["high"]) and rows[0]["volume"] is None
    assert rows[1]["id"] == "20240102" and rows[1]["symbol"] == "AB" and rows[1]["close"] == 100.0
    assert rows[1]["time"] == dt.datetime(2024, 1, 2)
    reasons = {r["offset"]: r["reason"] for r in classify(messages.withColumn("topic", F.lit("md.bars.eod"))).collect()}
    assert reasons == {0: "bad_field", 1: None}
