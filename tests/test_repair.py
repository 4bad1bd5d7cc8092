"""Repair of quarantined bar messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from barlake.operators import quality
from barlake.plans.messages import repair_quarantined_bars, write_repaired_split
from tests.brute import PRICES, TOPIC, load_json, parse_time, rows, same_float

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def repaired(message):
    """The bar recovered from a bad message, or None."""
    doc = load_json(message["value"])
    if doc is None:
        return None
    key = message["key"] and bytes(message["key"]).decode()
    bar, changed = dict(doc), False
    for p in PRICES:
        if isinstance(doc.get(p), str):
            text = doc[p].strip(" ")
            if text == "NaN" or (NUMBER.fullmatch(text) and math.isfinite(float(text))):
                bar[p] = float(text)
    if isinstance(doc.get("volume"), float) and math.isfinite(doc["volume"]):
        bar["volume"] = int(doc["volume"])
    elif isinstance(doc.get("volume"), str) and re.fullmatch(r"-?(0|[1-9]\d*)", doc["volume"]):
        bar["volume"] = int(doc["volume"])
    time = parse_time(doc.get("time"))
    if isinstance(doc.get("id"), int) and not isinstance(doc["id"], bool):
        bar["id"] = str(doc["id"])
    elif doc.get("id") is None and time:
        bar["id"] = doc["time"][:10].replace("-", "")
    if time is None and isinstance(bar.get("id"), str) and re.fullmatch(r"\d{8}", bar["id"]):
        try:
            time = dt.datetime.strptime(bar["id"], "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            pass
    symbol = bar.get("symbol") if bar.get("symbol") is not None else key
    fine = (isinstance(symbol, str) and isinstance(bar.get("id"), str) and time and
            all(bar.get(p) is None or type(bar[p]) in (int, float) for p in PRICES) and
            (bar.get("volume") is None or (type(bar["volume"]) is int and abs(bar["volume"]) < 2 ** 63)))
    return (symbol, bar["id"], time.replace(tzinfo=None), *(None if bar.get(p) is None else float(bar[p]) for p in PRICES), bar.get("volume")) if fine else None


def same(a, b):
    return a[:3] == b[:3] and a[7] == b[7] and all(same_float(x, y, 0) for x, y in zip(a[3:7], b[3:7]))


def test_made_up_faults(spark):
    good = {"time": "2024-01-02 00:00:00", "open": 1.5, "high": 2, "low": 1, "close": 1.25, "volume": 100, "id": "20240102", "symbol": "ABC"}
    without = lambda name: {k: v for k, v in good.items() if k != name}
    docs = [{**good, **bad} for bad in (
        {"open": "1.75"}, {"open": " 1e2 "}, {"open": "NaN"}, {"open": "1,5"}, {"open": "Infinity"}, {"open": "01"}, {"open": True}, {"open": [1]}, {"open": "1e999"},
        {"volume": 12.9}, {"volume": -0.5}, {"volume": 1.5e3}, {"volume": 1e30}, {"volume": "12"}, {"volume": "12.5"}, {"volume": " 12"}, {"volume": 2 ** 64},
        {"id": 20240103}, {"id": None}, {"id": 2.5}, {"id": True}, {"time": "02/01/2024"}, {"time": None}, {"time": "", "id": "20240230"}, {"time": None, "id": None},
        {"time": "2024-01-02T00:00:00+07:00", "id": None}, {"time": "bad", "id": 20240105, "close": "3"}, {"symbol": 5, "open": "1"}, {"open": "1", "note": "x" * 3000})]
    docs += [without("id"), without("time"), {**without("symbol"), "open": "2"}]
    messages = [(bytearray(b"KEY"), bytearray(json.dumps(d).encode()), TOPIC, 0, k) for k, d in enumerate(docs)]
    messages += [(None, None, TOPIC, 0, 900), (None, bytearray(b"{"), TOPIC, 0, 901)]
    table = spark.createDataFrame(messages, "key binary, value binary, topic string, partition int, offset long")
    bad = quality.classify(table).where("status = 'quarantined'")
    got = {r.offset: tuple(r[c] for c in quality.REPAIRED_COLUMNS) for r in quality.repair(bad).where("repaired").collect()}
    want = {m[4]: bar for m in messages if (bar := repaired({"key": m[0], "value": m[1]}))}
    assert got.keys() == want.keys() and all(same(got[k], want[k]) for k in want), (got.keys() ^ want.keys())
    assert bad.count() == len(messages) and len(want) > 12


def test_landed_messages(spark, sf01, odd, tmp_path):
    for folder in (sf01, odd):
        write_repaired_split(spark, folder, f"{tmp_path}/good", f"{tmp_path}/bad")
        bad = {(r.partition, r.offset) for r in spark.read.parquet(f"{tmp_path}/bad").collect()}
        kept = spark.read.parquet(f"{tmp_path}/good").select("partition", "offset", "repaired").collect()
        got = {(r.partition, r.offset): tuple(r[c] for c in quality.REPAIRED_COLUMNS) for r in repair_quarantined_bars(spark, folder).collect()}
        messages = {(m["partition"], m["offset"]): m for m in rows(folder, "bar_messages") if m["topic"] == TOPIC}
        assert {(r.partition, r.offset) for r in kept if r.repaired} == set(got) and got
        assert bad | {(r.partition, r.offset) for r in kept} == set(messages)
        for key, bar in got.items():
            assert same(bar, repaired(messages[key]))
        assert not any(repaired(messages[key]) for key in bad)
