"""Plan shape: the properties the jobs rely on at scale, read from the executed plans."""

from __future__ import annotations

import re

from barlake.plans import history, messages, trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once(spark, sf01):
    plan = _plan(messages.avg_by_day(spark, sf01))
    # The full payload struct is parsed once; the map parse only appears inside the
    # NaN branch of the price checks.
    assert len(re.findall(r"from_json\(ArrayType\(StructType\(StructField\(time", plan)) == 1


def test_trade_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(trades.resample_trades_daily(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {f.split(":")[0] for f in schema.split(",")} == {"trade_id", "symbol", "ts", "price", "qty"}


def test_history_range_pushes_filters(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(history.history_range(spark, sf01, ["GFP", "XBOU"], "2021-03-01", "2021-03-31"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    # The inclusive date range on to_date(time) reaches the scan as a half-open time range.
    assert "GreaterThanOrEqual(time" in pushed and "LessThan(time" in pushed and "In(symbol" in pushed


def test_no_window_over_raw_rows_in_skew_prone_jobs(spark, sf01):
    for df in (messages.bars_with_window_stats(spark, sf01), history.validate_history(spark, sf01)):
        assert "Window " not in _plan(df)
