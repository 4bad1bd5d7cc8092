"""Topic bookkeeping jobs against brute force over the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from barlake.plans import history, messages as plans
from tests import brute
from tests.test_messages import _spark_rows

QUERIES = ("avg_by_day", "trend_by_day", "volume_by_month", "mutation_check")


@pytest.fixture(params=("odd", "sf01"))
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_partition_stats(spark, data_dir):
    groups = collections.defaultdict(list)
    for m in brute.rows(data_dir, "bar_messages"):
        groups[(m["topic"], m["partition"])].append(m)
    got = _spark_rows(plans.topic_partition_stats(spark, data_dir), ("topic", "partition"))
    assert set(got) == set(groups)
    for k, ms in groups.items():
        g = got[k]
        assert g["messages"] == len(ms)
        assert (g["min_offset"], g["max_offset"]) == (min(m["offset"] for m in ms), max(m["offset"] for m in ms))
        assert g["null_keys"] == sum(m["key"] is None for m in ms)
        assert g["distinct_keys"] == len({bytes(m["key"]) for m in ms if m["key"] is not None})
        assert g["bad_values"] == sum(brute.load_json(m["value"]) is None for m in ms)
        assert g["first_sent"] == min(m["timestamp"] for m in ms)


def _last_commits(data_dir):
    last = {}
    next_batch = {}
    for c in brute.rows(data_dir, "offset_commits"):
        if c["topic"] != brute.TOPIC:
            continue
        k = (c["query_name"], c["partition"])
        if k not in last or c["batch_id"] > last[k][0]:
            last[k] = (c["batch_id"], c["committed_offset"])
        next_batch[c["query_name"]] = max(next_batch.get(c["query_name"], 0), c["batch_id"] + 1)
    return last, next_batch


def test_consumer_lag_and_restart(spark, data_dir):
    ends = {}
    for m in brute.rows(data_dir, "bar_messages"):
        if m["topic"] == brute.TOPIC:
            ends[m["partition"]] = max(ends.get(m["partition"], -1), m["offset"])
    last, next_batch = _last_commits(data_dir)
    got = _spark_rows(plans.consumer_lag(spark, data_dir), ("query_name", "partition"))
    assert set(got) == {(q, p) for q in QUERIES for p in ends}
    for (q, p), g in got.items():
        committed = last.get((q, p), (None, None))[1]
        assert g["committed_offset"] == committed and g["end_offset"] == ends[p]
        assert g["lag"] == (ends[p] - committed if committed is not None else ends[p] + 1)
    pending = collections.Counter((r["query_name"], r["partition"], r["offset"], r["resume_batch_id"])
                                  for r in plans.restart_from_commits(spark, data_dir).collect())
    want = collections.Counter()
    for m in brute.rows(data_dir, "bar_messages"):
        if m["topic"] != brute.TOPIC:
            continue
        for q in QUERIES:
            resume = last[(q, m["partition"])][1] + 1 if (q, m["partition"]) in last else 0
            if m["offset"] >= resume:
                want[(q, m["partition"], m["offset"], next_batch.get(q, 0))] += 1
    assert pending == want


def test_late_messages(spark, data_dir):
    bars = brute.valid(brute.decoded(data_dir))
    by_sent = sorted(bars, key=lambda b: b["timestamp"])
    want = {}
    best = None
    i = 0
    while i < len(by_sent):
        j = i
        while j < len(by_sent) and by_sent[j]["timestamp"] == by_sent[i]["timestamp"]:
            j += 1
        if best is not None:
            w = best - dt.timedelta(minutes=1)
            for b in by_sent[i:j]:
                if b["time"] < w:
                    want[(b["partition"], b["offset"])] = (w, int((w - b["time"]).total_seconds() // 1))
        for b in by_sent[i:j]:
            best = b["time"] if best is None else max(best, b["time"])
        i = j
    got = _spark_rows(plans.late_messages(spark, data_dir))
    assert {k: (v["watermark"], v["lag_seconds"]) for k, v in got.items()} == want


def test_orphan_symbols(spark, data_dir):
    listed = {s["symbol"] for s in brute.rows(data_dir, "symbols")}
    want = collections.Counter()
    for t in brute.rows(data_dir, "trades"):
        if t["symbol"] not in listed:
            want[("trades", t["symbol"])] += 1
    for h in brute.rows(data_dir, "bar_history"):
        if h["symbol"] not in listed:
            want[("bar_history", h["symbol"])] += 1
    for b in brute.valid(brute.decoded(data_dir)):
        if b["symbol"] not in listed:
            want[("bar_messages", b["symbol"])] += 1
    got = {(r["source"], r["symbol"]): r["rows"] for r in history.orphan_symbols(spark, data_dir).collect()}
    assert got == dict(want)
