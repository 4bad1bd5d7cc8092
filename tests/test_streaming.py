"""Streaming jobs: each result table equals its batch counterpart over the same topic
(closed windows only, where a watermark withholds the newest ones)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barlake.operators import messages as msg
from barlake.plans import current, messages as plans, trades
from barlake.sinks.keyed import KeyedTable
from barlake.streaming import jobs


@pytest.fixture(scope="module")
def data_dir(odd):
    return odd


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _max_valid_time(spark, data_dir):
    return plans.decode_messages(spark, data_dir).where(msg.is_valid()).agg(F.max("time")).collect()[0][0]


def test_keyed_bar_tables_equal_current_bars(spark, data_dir):
    from barlake.plans.common import current_bars
    bars = current_bars(spark, data_dir)
    means = bars.select("symbol", "id", "time",
                        ((F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4).alias("avg_by_day"))
    _same(jobs.stream_avg_by_day(spark, data_dir), means)
    archive = jobs.stream_raw_archive(spark, data_dir)
    _same(archive, bars.select(*msg.BAR_COLUMNS, F.lit("test").alias("test")))
    trend = jobs.stream_trend_by_day(spark, data_dir)
    label = F.expr("CASE WHEN open IS NULL OR close IS NULL THEN NULL "
                   "WHEN open < close AND NOT isnan(open) AND NOT isnan(close) THEN 'Up' ELSE 'Down' END")
    _same(trend, bars.select("symbol", "id", "time", "open", "close", label.alias("trend")))


def test_update_mode_tables_equal_batch(spark, data_dir):
    _same(jobs.stream_volume_by_month(spark, data_dir), plans.volume_by_month(spark, data_dir))
    _same(jobs.stream_volume_by_year_month(spark, data_dir), plans.volume_by_year_month(spark, data_dir))


def test_closed_windows_equal_batch(spark, data_dir):
    cutoff = _max_valid_time(spark, data_dir) - dt.timedelta(minutes=1)
    closed = plans.mutation_check(spark, data_dir).where(F.col("window_end") <= F.lit(cutoff))
    streamed = jobs.stream_mutation_check(spark, data_dir)
    _same(streamed, closed)
    _same(jobs.stream_window_join(spark, data_dir), closed)
    weeks = plans.trading_week_stats(spark, data_dir).where(F.col("week_end") <= F.lit(cutoff))
    _same(jobs.stream_trading_week_stats(spark, data_dir), weeks)


def test_append_outputs(spark, data_dir):
    dedup = jobs.stream_replay_dedup(spark, data_dir)
    valid = plans.decode_messages(spark, data_dir).where(msg.is_valid())
    assert dedup.count() == valid.select("symbol", "time").distinct().count()
    assert dedup.join(valid, ["symbol", "time", "partition", "offset"], "left_anti").count() == 0
    archive = jobs.stream_bar_archive(spark, data_dir)
    _same(archive, valid.withColumn("month_start", F.trunc("time", "month")))
    quarantined = plans.quarantine_messages(spark, data_dir).where("status = 'quarantined'")
    _same(jobs.stream_quarantine(spark, data_dir).select("partition", "offset", "reason"),
          quarantined.select("partition", "offset", "reason"))


def test_trade_bars_stream(spark, data_dir):
    cutoff = spark.read.parquet(os.path.join(data_dir, "trades.parquet")).agg(F.max("ts")).collect()[0][0]
    closed = trades.resample_trades_intraday(spark, data_dir).where(
        F.col("bar_end") <= F.lit(cutoff - dt.timedelta(minutes=1)))
    _same(jobs.stream_resample_trades(spark, data_dir), closed)


def test_keyed_table_replay_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(f"{path}/t", ("k",), ("v",), partition=lambda: F.col("k") % 2)
    first = spark.createDataFrame([(1, 10), (2, 20), (1, 5)], "k int, v int")
    table.upsert(first, 0)
    table.upsert(first, 0)
    later = spark.createDataFrame([(2, 25), (3, 30), (1, 1)], "k int, v int")
    table.upsert(later, 1)
    table.upsert(later, 1)
    rows = sorted((r["k"], r["v"]) for r in table.read(spark).collect())
    assert rows == [(1, 10), (2, 25), (3, 30)]


def test_restart_resumes_without_repeats(spark, data_dir):
    """A second run on the same checkpoint processes nothing new and changes nothing."""
    folder = tempfile.mkdtemp(prefix="restart-")
    table = jobs.bar_table(f"{folder}/table")
    source = jobs._messages(spark, data_dir)
    for _ in range(2):
        q = jobs.start_upsert(jobs.avg_by_day_stream(jobs.decoded_stream(source)), table,
                              f"{folder}/checkpoint", interval=None)
        jobs._finish(q)
    out = table.read(spark)
    assert out.count() == out.select("symbol", "id").distinct().count()
    _same(out.select("symbol", "id", "time", "avg_by_day"), jobs.stream_avg_by_day(spark, data_dir))


def test_volume_surge_stream_matches_batch(spark, data_dir):
    streamed = jobs.stream_volume_surge(spark, data_dir)
    batch = current.volume_surge(spark, data_dir)
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), ["symbol", "id"])
    assert joined.where("s.surge = b.surge AND s.baseline <=> b.baseline AND s.volume <=> b.volume").count() \
        == batch.count()


def _write_batches(folder, batches):
    """Write one Parquet file per micro-batch of made-up bar messages for symbol AAA."""
    import json
    import time as _time

    import pyarrow as pa
    import pyarrow.parquet as pq

    offset = 0
    sent = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for i, bars in enumerate(batches):
        rows = []
        for day, volume, close in bars:
            value = {"time": f"2024-{day} 00:00:00", "open": 10.0, "high": 12.0, "low": 9.0, "close": close,
                     "volume": volume, "id": f"2024{day.replace('-', '')}", "symbol": "AAA"}
            rows.append({"key": b"AAA", "value": json.dumps(value).encode(), "topic": "md.bars.eod",
                         "partition": 0, "offset": offset, "timestamp": sent, "timestampType": 0})
            offset += 1
            sent += dt.timedelta(seconds=1)
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()),
                            ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (_time.time() - 1000 + i, _time.time() - 1000 + i))


def test_scripted_micro_batches(spark):
    from barlake.sinks.outputs import append_folder
    from barlake.sources.topic import file_stream

    folder = tempfile.mkdtemp(prefix="script-")
    source = os.path.join(folder, "topic")
    os.makedirs(source)
    _write_batches(source, [
        [("01-02", 100, 11.0), ("01-03", 200, 11.0), ("01-04", 300, 11.0), ("01-05", 400, 11.0)],
        [("01-08", 10, 11.0), ("01-09", 10, 11.0), ("01-10", 10, 11.0), ("01-11", 10, 11.0), ("01-12", 10, 11.0)],
        [("01-15", 500, 11.0)],
        [("02-01", 700, 11.0)],
        [("01-06", 900, 11.0), ("01-15", 500, 9.5)],
    ])
    stream = jobs.decoded_stream(file_stream(spark, source, "*.parquet", max_files_per_trigger=1))
    months = KeyedTable(f"{folder}/months", ("symbol", "month"), partition=lambda: F.col("month"))
    bars = jobs.bar_table(f"{folder}/bars")
    queries = [
        jobs.start_upsert(jobs.volume_by_month_stream(stream), months, f"{folder}/ck-months", mode="update",
                          interval=None),
        jobs.start_upsert(jobs.trend_by_day_stream(stream), bars, f"{folder}/ck-bars", interval=None),
        append_folder(jobs.mutation_check_stream(stream), f"{folder}/windows", f"{folder}/ck-windows",
                      interval=None),
    ]
    for q in queries:
        jobs._finish(q)
    assert {(r["month"], r["total_by_month"]) for r in months.read(spark).collect()} == {(1, 2950), (2, 700)}
    windows = {(r["window_start"].date().isoformat(), r["total_volume"], r["avg_volume"])
               for r in spark.read.parquet(f"{folder}/windows").collect()}
    # The late 01-06 bar is dropped by the closed 01-03 window; the repeated 01-15 bar counts.
    assert windows == {("2023-12-29", 100, 100.0), ("2024-01-03", 900, 300.0),
                       ("2024-01-08", 50, 10.0), ("2024-01-13", 1000, 500.0)}
    table = {r["id"]: r for r in bars.read(spark).collect()}
    assert len(table) == 12
    # The correction of 01-15 arrived last, so it wins.
    assert table["20240115"]["close"] == 9.5 and table["20240115"]["trend"] == "Down"
    assert table["20240102"]["trend"] == "Up"


def test_stateful_restart_keeps_totals(spark):
    """Stop after three files, land two more, restart on the same checkpoint: the
    monthly totals and closed windows equal one uninterrupted run."""
    from barlake.sinks.outputs import append_folder
    from barlake.sources.topic import file_stream

    batches = [
        [("01-02", 100, 11.0), ("01-03", 200, 11.0), ("01-04", 300, 11.0), ("01-05", 400, 11.0)],
        [("01-08", 10, 11.0), ("01-09", 10, 11.0), ("01-10", 10, 11.0), ("01-11", 10, 11.0), ("01-12", 10, 11.0)],
        [("01-15", 500, 11.0)],
        [("02-01", 700, 11.0)],
        [("01-06", 900, 11.0), ("01-15", 500, 9.5)],
    ]
    folder = tempfile.mkdtemp(prefix="restart-state-")
    source = os.path.join(folder, "topic")
    os.makedirs(source)
    staged = os.path.join(folder, "later")
    os.makedirs(staged)
    _write_batches(staged, batches)
    months = KeyedTable(f"{folder}/months", ("symbol", "month"), partition=lambda: F.col("month"))

    def run():
        stream = jobs.decoded_stream(file_stream(spark, source, "*.parquet", max_files_per_trigger=1))
        for q in (jobs.start_upsert(jobs.volume_by_month_stream(stream), months, f"{folder}/ck-months",
                                    mode="update", interval=None),
                  append_folder(jobs.mutation_check_stream(stream), f"{folder}/windows", f"{folder}/ck-windows",
                                interval=None)):
            jobs._finish(q)

    names = sorted(os.listdir(staged))
    for name in names[:3]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    assert {(r["month"], r["total_by_month"]) for r in months.read(spark).collect()} == {(1, 1550)}
    for name in names[3:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    assert {(r["month"], r["total_by_month"]) for r in months.read(spark).collect()} == {(1, 2950), (2, 700)}
    windows = sorted((r["window_start"].date().isoformat(), r["total_volume"])
                     for r in spark.read.parquet(f"{folder}/windows").collect())
    assert windows == [("2023-12-29", 100), ("2024-01-03", 900), ("2024-01-08", 50), ("2024-01-13", 1000)]


def test_archive_feeds_batch_jobs(spark, data_dir):
    """Current bars computed from the archive equal those computed from the topic, and a
    month range prunes partitions at the scan."""
    from barlake.operators.messages import current_bars as select_current
    from barlake.plans.common import current_bars
    from barlake.sources.archive import read_bar_archive
    from barlake.streaming.jobs import _append_run, bar_archive_stream, decoded_stream

    archive = _append_run(spark, "archive-test", bar_archive_stream(decoded_stream(jobs._messages(spark, data_dir))),
                          ("month_start",))
    path = archive.inputFiles()[0].rsplit("/month_start=", 1)[0]
    _same(select_current(read_bar_archive(spark, path)), current_bars(spark, data_dir))
    pruned = read_bar_archive(spark, path, "2025-01-01", "2025-03-01")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert pruned.select("month_start").distinct().count() == 3


def test_stream_upserts_into_history(spark, data_dir):
    """History seeded into the merged table, then the topic streamed into it: the table
    equals the batch merge, and seeding again changes nothing."""
    folder = tempfile.mkdtemp(prefix="merged-")
    table = jobs.merged_bar_table(f"{folder}/bars")
    history_rows = spark.read.parquet(os.path.join(data_dir, "bar_history.parquet"))
    jobs.seed_merged_bars(table, history_rows)
    q = jobs.start_upsert(jobs.merged_bars_stream(jobs.decoded_stream(jobs._messages(spark, data_dir))), table,
                          f"{folder}/checkpoint", interval=None)
    jobs._finish(q)
    jobs.seed_merged_bars(table, history_rows)
    got = table.read(spark).select("symbol", "id", "time", "open", "high", "low", "close", "volume", "origin")
    _same(got, current.merge_history_with_stream(spark, data_dir))


def test_published_bar_stream_decodes_to_closed_daily_bars(spark, data_dir):
    from barlake.operators.messages import decode
    from barlake.schema import TRADES
    from barlake.sources.topic import landed_table_stream
    from barlake.streaming.jobs import _append_run, published_bars_stream

    trades_stream = landed_table_stream(spark, data_dir, "trades", TRADES)
    messages = _append_run(spark, "publish-test", published_bars_stream(trades_stream))
    back = decode(messages, keep=()).select("symbol", "id", "time", "open", "high", "low", "close", "volume")
    cutoff = spark.read.parquet(os.path.join(data_dir, "trades.parquet")).agg(F.max("ts")).collect()[0][0]
    daily = (trades.resample_trades_daily(spark, data_dir)
             .where(F.col("time") + F.expr("INTERVAL 1 DAY") <= F.lit(cutoff - dt.timedelta(minutes=1)))
             .drop("trade_count"))
    _same(back, daily)
