"""Rows, restarts and values that must not lose data or stop a job. All input is made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from barlake.functions.codec import parse_bar_time, parse_payload, payload_fields
from barlake.operators.resample import trades_to_daily_vwap
from barlake.operators.sequence import volume_ewma, with_volume_baseline
from barlake.operators.windows import window_volume_stats
from barlake.sinks import keyed
from barlake.sinks.keyed import KeyedTable
from barlake.sinks.outputs import RESULT_TABLES, create_statement
from barlake.streaming import jobs


@pytest.fixture
def as_query(spark):
    """Run as if inside the streaming query of the given id."""
    yield lambda name: spark.sparkContext.setLocalProperty(keyed.QUERY_ID, name)
    spark.sparkContext.setLocalProperty(keyed.QUERY_ID, None)


def test_a_new_checkpoint_loses_no_rows(spark, tmp_path, as_query):
    table = KeyedTable(str(tmp_path / "t"), ("k",), ("v",))
    as_query("first")
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    as_query("second")
    table.upsert(spark.createDataFrame([("b", 2)], "k string, v int"), 0)
    assert {tuple(r) for r in table.read(spark).collect()} == {("a", 1), ("b", 2)}


def test_a_new_checkpoint_replaces_totals(spark, tmp_path, as_query):
    table = KeyedTable(str(tmp_path / "t"), ("k",))
    as_query("first")
    for batch, total in ((0, 10), (5, 20)):
        table.upsert(spark.createDataFrame([("a", total)], "k string, total int"), batch)
    as_query("second")
    table.upsert(spark.createDataFrame([("a", 777)], "k string, total int"), 0)
    assert table.read(spark).first().total == 777


def test_empty_partition_values_keep_their_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ("symbol", "id"), ("v",), partition=lambda: F.substring("id", 1, 6))
    for batch, symbol in enumerate("AB"):
        table.upsert(spark.createDataFrame([(symbol, "", 1), (symbol, None, 1)], "symbol string, id string, v int"), batch)
    assert table.read(spark).count() == 4


def test_a_batch_leaves_other_buckets_alone(spark, tmp_path):
    table = jobs.bar_table(str(tmp_path / "t"))
    rows = lambda symbols: spark.range(1).select(F.explode(F.array(*map(F.lit, symbols))).alias("symbol"), F.lit("20240102").alias("id"),
                                                 F.current_timestamp().alias("_ts"), F.lit(1).alias("_offset"), F.lit(0).alias("_partition"))
    files = lambda: {str(p) for p in (tmp_path / "t").rglob("*.parquet")}
    table.upsert(rows(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]), 0)
    before = files()
    table.upsert(rows(["AAA"]), 1)
    assert len(before - files()) == 1 and len(before) > 1


def test_surge_table_equals_batch_after_late_and_old_messages(spark, tmp_path):
    schema = "symbol string, id string, time timestamp, volume long, _ts timestamp, _offset long, _partition int"
    bar = lambda day, volume, offset: ("AAA", f"{day:08d}", day * 86400, volume, 10**6 + offset, offset, 0)
    batches = [[bar(d, 100 + d, d) for d in range(2, 100)], [bar(1, 5000, 200)], [bar(50, 9000, 300)], [bar(50, 1, 250)]]
    table, typed = jobs.SurgeTable(str(tmp_path / "t")), []
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, schema.replace("timestamp", "long")).withColumns(
            {c: F.timestamp_seconds(c) for c in ("time", "_ts")})
        table.upsert(frame, i)
        typed += rows
    latest = {r[1]: r for r in sorted(typed, key=lambda r: r[4])}
    current = spark.createDataFrame([r[:4] for r in latest.values()], "symbol string, id string, time long, volume long").withColumn(
        "time", F.timestamp_seconds("time"))
    columns = ["symbol", "id", "volume", "baseline", "surge"]
    expected = with_volume_baseline(current).select(columns).collect()
    assert sorted(table.read(spark).select(columns).collect()) == sorted(expected)


def test_first_failure_stops_the_others(spark, tmp_path):
    ticks = lambda: spark.readStream.format("rate").load()

    def fail(batch, _):
        raise ValueError("made to fail")

    start = lambda name, sink: ticks().writeStream.foreachBatch(sink).option("checkpointLocation", str(tmp_path / name)).start()
    done = start("done", lambda batch, _: None)
    done.stop()
    started = {"healthy": start("healthy", lambda batch, _: None), "failing": start("failing", fail)}
    with pytest.raises(Exception, match="made to fail"):
        jobs.await_first_failure(started)
    assert not any(q.isActive for q in started.values())


def test_streams_over_a_topic_without_bars_are_empty(spark, tmp_path):
    row = (b"AAA", b"not JSON", "md.bars.eod", 0, 0, 0)
    (spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestampType int")
     .withColumn("timestamp", F.lit("2024-01-02").cast("timestamp")).write.parquet(str(tmp_path / "bar_messages.parquet")))
    for run in (jobs.stream_avg_by_day, jobs.stream_volume_by_month, jobs.stream_bar_archive, jobs.stream_volume_surge):
        assert run(spark, str(tmp_path)).count() == 0
    assert {r.rows for r in jobs.run_all_streams(spark, str(tmp_path)).collect()} == {0}


@pytest.mark.parametrize("text", [
    "2024-01-02T00:00:00+07:00", "2024-01-02T00:00:00.000+07:00", "2024-01-02T00:00:00+0700", "2024-01-02T00:00+07:00",
    "2024-01-02T00:00:00+07", "2024-01-01T17:00:00Z"])
def test_iso_times(spark, text):
    found = spark.range(1).select(parse_bar_time(F.lit(text)).cast("string")).first()[0]
    assert found == "2024-01-01 17:00:00"


def test_text_after_the_object_is_not_json(spark):
    good = json.dumps({"open": 1.5, "volume": "x"})
    rows = spark.createDataFrame([(good,), (good + " x",), (f"{good},{good}",), ("",), (None,)], "text string")
    found = rows.select(parse_payload(F.col("text")).open, payload_fields(F.col("text")).isNull()).collect()
    assert [tuple(r) for r in found] == [(1.5, False), (None, True), (None, True), (None, True), (None, True)]


def test_ewma_keeps_large_volumes(spark):
    bars = spark.sql("select 'AAA' symbol, string(id) id, timestamp'2024-01-02' time, if(id = 0, 9007199254740993, null) volume from range(2)")
    assert {r.volume for r in volume_ewma(bars).collect()} == {9007199254740993, None}


def test_result_tables_have_keys():
    assert all("PRIMARY KEY (symbol, " in create_statement(name) for name in RESULT_TABLES)
