"""History jobs: DuckDB statements where exact, brute force for the rule checks."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest

from barlake.operators.messages import decode
from barlake.plans import history as plans
from tests import brute
from tests.compare import assert_same, duck


@pytest.fixture(params=("odd", "sf01"))
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, sql", [
    (plans.load_history, plans.LOAD_HISTORY_SQL),
    (plans.history_gaps, plans.HISTORY_GAPS_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_history_range_inclusive(spark, data_dir):
    rows = plans.history_range(spark, data_dir, symbols=["GFP", "XBOU"], start="2021-03-01", end="2021-03-31")
    sql = """SELECT * FROM bar_history WHERE symbol IN ('GFP', 'XBOU')
             AND CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'"""
    assert_same(rows, duck(data_dir, sql))


def test_validate_history_rules(spark, data_dir):
    rows = brute.rows(data_dir, "bar_history")
    values = lambda r: (r["open"], r["high"], r["low"], r["close"], r["volume"])

    def key(v):
        return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in v)

    by_time = collections.defaultdict(set)
    for r in rows:
        if r["time"] is not None:
            by_time[(r["symbol"], r["time"])].add(key(values(r)))
    seen = collections.Counter()
    want = collections.Counter()
    for r in rows:
        prices = [r[p] for p in brute.PRICES]
        ident = (r["symbol"], r["time"], r["source_file"])
        if r["time"] is None or r["volume"] is None or any(p is None for p in prices):
            want[(*ident, "null_field")] += 1
        if any(p is not None and math.isnan(p) for p in prices):
            want[(*ident, "nan_price")] += 1
        h, lo = r["high"], r["low"]
        if h is not None and lo is not None and not math.isnan(h) and not math.isnan(lo) and h < lo:
            want[(*ident, "high_below_low")] += 1
        if r["volume"] is not None and r["volume"] < 0:
            want[(*ident, "negative_volume")] += 1
        whole = (*ident, key(values(r)))
        if seen[whole]:
            want[(*ident, "repeated")] += 1
        seen[whole] += 1
        if r["time"] is not None and len(by_time[(r["symbol"], r["time"])]) > 1:
            want[(*ident, "conflict")] += 1
    got = collections.Counter()
    for r in plans.validate_history(spark, data_dir).collect():
        t = r["time"].replace(tzinfo=dt.timezone.utc) if r["time"] is not None else None
        got[(r["symbol"], t, r["source_file"], r["rule"])] += 1
    assert got == want


def test_roundtrip_is_lossless(spark, data_dir):
    out = plans.encode_decode_roundtrip(spark, data_dir)
    source = plans.load_history(spark, data_dir).where("time IS NOT NULL").drop("source_file")
    assert out.exceptAll(source).count() == 0 and source.exceptAll(out).count() == 0


def test_publish_history_messages(spark, data_dir):
    messages = plans.publish_history(spark, data_dir)
    history = [r for r in brute.rows(data_dir, "bar_history") if r["time"] is not None]
    got = messages.collect()
    assert len(got) == len(history)
    for m in got[:500]:
        doc = json.loads(bytes(m["value"]).decode())
        assert set(doc) == {"time", "open", "high", "low", "close", "volume", "id", "symbol"}
        assert bytes(m["key"]).decode() == doc["symbol"] and m["topic"] == "md.bars.eod"
    back = decode(messages, keep=()).where("time IS NOT NULL")
    assert back.count() == len(history)


def test_nan_price_published_bare(spark):
    # A made-up bar with a NaN close, to check the encoder writes a bare NaN token.
    from barlake.operators.publish import bar_messages
    bar = spark.createDataFrame(
        [("ABC", dt.datetime(2024, 1, 2), 1.5, 2.0, 1.0, float("nan"), None)],
        "symbol string, time timestamp, open double, high double, low double, close double, volume bigint")
    value = bytes(bar_messages(bar).collect()[0]["value"]).decode()
    assert '"close":NaN' in value and '"volume":null' in value
    back = decode(bar_messages(bar), keep=()).collect()[0]
    assert math.isnan(back["close"]) and back["volume"] is None and back["id"] == "20240102"


def test_writers_are_idempotent(spark, data_dir, tmp_path):
    from barlake.plans import current, messages
    out = str(tmp_path)
    for _ in range(2):
        plans.write_clean_history(spark, data_dir, f"{out}/clean", f"{out}/bad")
        messages.write_quarantine_split(spark, data_dir, f"{out}/good", f"{out}/quarantine")
        current.write_merged_bars(spark, data_dir, f"{out}/merged")
    clean = spark.read.parquet(f"{out}/clean")
    bad = spark.read.parquet(f"{out}/bad")
    assert clean.count() + bad.count() == spark.read.parquet(f"{data_dir}/bar_history.parquet").count()
    good = spark.read.parquet(f"{out}/good")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = messages.decode_messages(spark, data_dir).count()
    assert good.count() + quarantined.count() == total
    merged = spark.read.parquet(f"{out}/merged")
    assert merged.count() == merged.select("symbol", "id").distinct().count()
    assert merged.count() == current.merge_history_with_stream(spark, data_dir).count()
