"""Result tables fed by one decoding, streams that revise their results, and restarts."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.operators import messages as msg
from barlake.plans import current, messages as plans
from barlake.plans.common import current_bars, table
from barlake.schema import BAR_TOPIC, MESSAGES, RESULT_QUERIES
from barlake.sources.topic import file_stream
from barlake.streaming import jobs, results, revisions
from tests.brute import decoded, valid


def same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, data_dir, folder, parts):
    """The topic's messages in the order they were sent, cut into files that arrive one by one."""
    rows = table(spark, data_dir, "bar_messages").orderBy("timestamp", "partition", "offset").collect()
    size = -(-len(rows) // parts)
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        path = f"{folder}/{k}.parquet"
        spark.createDataFrame(rows[k * size : (k + 1) * size], MESSAGES).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def stream(spark, folder):
    return jobs.decoded_stream(file_stream(spark, folder, "*.parquet", max_files_per_trigger=1))


def expected(spark, data_dir):
    bars = current_bars(spark, data_dir)
    mean = ((F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4).alias("avg_by_day")
    return {"avg_by_day": bars.select("symbol", "id", "time", mean), "trend_by_day": jobs.stream_trend_by_day(spark, data_dir),
            "volume_by_month": plans.volume_by_month(spark, data_dir), "mutation_check": plans.mutation_check(spark, data_dir)}


def test_a_failure_between_tables_loses_and_repeats_nothing(spark, odd, tmp_path, monkeypatch):
    land(spark, odd, f"{tmp_path}/topic", 3)
    tables, calls = results.ResultTables(f"{tmp_path}/tables"), []
    whole = tables.tables["mutation_check"].upsert

    def fail_once(batch, batch_id):
        calls.append(batch_id)
        if calls == [0, 1]:
            raise RuntimeError("lost executor")
        whole(batch, batch_id)

    monkeypatch.setattr(tables.tables["mutation_check"], "upsert", fail_once)
    run = lambda: jobs.await_first_failure({"r": results.start_result_tables(stream(spark, f"{tmp_path}/topic"), tables, f"{tmp_path}/checkpoint", interval=None)})
    with pytest.raises(Exception, match="lost executor"):
        run()
    run()
    assert calls == [0, 1, 1, 2]
    for name, want in expected(spark, odd).items():
        same(tables.read(spark, name), want)


def test_restart_from_the_commit_log(spark, odd, sf01, tmp_path):
    tables = results.ResultTables(f"{tmp_path}/tables")
    for name in RESULT_QUERIES:  # the tables as the lost queries left them
        offsets = {r.query_name: r.starting_offsets for r in results.topic.starting_offsets(
            table(spark, odd, "bar_messages"), table(spark, odd, "offset_commits")).collect()}
        bars = results.decoded_messages(spark, odd)
        tables.updater(name)(bars.where(~results.topic.from_offsets(bars, offsets[name])), 7)
    found = {r.query_name: r for r in results.resume_streams_from_commits(spark, odd, tables).collect()}
    for name, want in expected(spark, odd).items():
        same(tables.read(spark, name), want)
    pending = plans.restart_from_commits(spark, odd).groupBy("query_name").count().collect()
    assert {r.query_name: r["count"] for r in pending} == {name: r.messages for name, r in found.items() if r.messages}
    partitions = {str(r.partition) for r in table(spark, odd, "bar_messages").where(F.col("topic") == BAR_TOPIC).select("partition").distinct().collect()}
    assert set(found) == set(RESULT_QUERIES) and all(json.loads(r.starting_offsets)[BAR_TOPIC].keys() == partitions for r in found.values())
    nothing = table(spark, odd, "offset_commits").where("false")
    fresh = results.topic.starting_offsets(table(spark, odd, "bar_messages"), nothing).collect()
    assert all(set(json.loads(r.starting_offsets)[BAR_TOPIC].values()) == {0} for r in fresh)


def revised(data_dir):
    """(symbol, window, revision) -> (total, mean) by going through the messages one by one."""
    day, epoch = 86400, lambda t: int(t.timestamp())
    bars = sorted(valid(decoded(data_dir)), key=lambda b: (b["timestamp"], b["partition"], b["offset"]))
    closed, seen, out, late = {}, defaultdict(list), {}, defaultdict(int)
    starts = {epoch(b["time"]) // (5 * day) * 5 * day for b in bars}
    for w in starts:
        closed[w] = min((b["timestamp"] for b in bars if epoch(b["time"]) >= w + 5 * day + 60), default=None)
    for b in bars:
        w = epoch(b["time"]) // (5 * day) * 5 * day
        key = b["symbol"], w
        seen[key].append(b["volume"])
        if closed[w] is None:
            continue
        late[key] += b["timestamp"] > closed[w]
        volumes = [v for v in seen[key] if v is not None]
        out[(*key, late[key])] = (sum(volumes), sum(volumes) / len(volumes)) if volumes else (None, None)
    return out


def test_revised_windows_and_corrected_months(spark, odd, tmp_path):
    land(spark, odd, f"{tmp_path}/topic", 4)
    volumes, windows = revisions.CorrectedVolumes(f"{tmp_path}/volumes"), revisions.WindowRevisions(f"{tmp_path}/windows")
    bars = jobs.volume_stream(stream(spark, f"{tmp_path}/topic"))
    for name, result in (("v", volumes), ("w", windows)):
        jobs.await_first_failure({name: jobs.start_upsert(bars, result, f"{tmp_path}/{name}", interval=None)})
    want = (current_bars(spark, odd).groupBy("symbol", F.trunc(F.to_date("time"), "month").alias("month_start"))
            .agg(F.try_sum("volume").alias("total_volume"), F.count("*").alias("bars")))
    same(volumes.read(spark), want)
    same(revisions.stream_corrected_volume_by_month(spark, odd), want)
    for found in (windows.read(spark), revisions.stream_window_revisions(spark, odd)):
        rows = found.collect()
        got = {(r.symbol, int(r.window_start.timestamp()), r.revision): (r.total_volume, r.avg_volume) for r in rows}
        plain = revised(odd)
        assert len(rows) == len(got) and got.keys() == plain.keys()
        assert all(got[k][0] == plain[k][0] and got[k][1] == pytest.approx(plain[k][1]) for k in got)
        assert any(revision for _, _, revision in got)


def test_an_old_message_never_replaces_a_newer_one(spark, tmp_path):
    bar = lambda time, volume, ts, offset: ("A", "20240131", time, volume, ts, offset, 0)
    frame = lambda *rows: spark.createDataFrame(rows, "symbol string, id string, time string, volume long, _ts string, _offset long, _partition int").withColumns(
        {"time": F.to_timestamp("time"), "_ts": F.to_timestamp("_ts")})
    result = revisions.CorrectedVolumes(f"{tmp_path}/months")
    steps = [(bar("2024-01-31", 10, "2024-02-01", 1), ("2024-01-01", 10, 1)), (bar("2024-02-01", None, "2024-02-03", 3), ("2024-02-01", None, 1)),
             (bar("2024-01-31", 99, "2024-02-02", 2), ("2024-02-01", None, 1)), (bar("2024-01-31", 7, "2024-02-04", 4), ("2024-01-01", 7, 1))]
    for batch_id, (row, want) in enumerate(steps):
        for _ in range(2):  # a rerun of the same batch changes nothing
            result.upsert(frame(row), batch_id)
        assert [(str(r.month_start), r.total_volume, r.bars) for r in result.read(spark).collect()] == [want]


def test_merged_table_and_console(spark, odd, capsys):
    same(jobs.stream_merged_bars(spark, odd), current.merge_history_with_stream(spark, odd))
    count = jobs.console_preview(spark, odd).count()
    assert len(capsys.readouterr().out.splitlines()) == count + 2
    empty = jobs.decoded_stream(table(spark, odd, "bar_messages").where("false"))
    assert empty.count() == 0 and msg.valid_bars(empty).count() == 0
