"""The way from a vendor's text export to the topic."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from barlake.operators.coercion import split_records
from barlake.plans.vendor import publish_vendor_export
from barlake.sinks.outputs import land_messages
from barlake.sources.vendor import MALFORMED, read_vendor_export, write_vendor_export

SCHEMA = "symbol string, time timestamp, open double, high double, low double, close double, volume long, source_file string"
TIME = dt.datetime(2024, 1, 2, 17, 30)
# Symbols made up to hold everything that a text format can lose.
SYMBOLS = ["ABC", "", " A ", "a,b", 'say "x"', '"', "two\nlines", "cr\r\nlf", "tab\t", "\\", "#1", "NULL", "Đồng", '"",']


def test_export_to_messages(spark, tmp_path):
    prices = [0.1 + 0.2, 1e-7, 23.15, 1.7976931348623157e308, math.nan]
    rows = [(s, TIME, prices[k % 5], 2.0, 3.0, 4.0, 2 ** 62 + k, "f") for k, s in enumerate(SYMBOLS)]
    refused = [("R", TIME, None, 2.0, 3.0, 4.0, 1, "f"), ("R,\n", TIME, 1.0, 2.0, 3.0, 4.0, None, "f")]
    write_vendor_export(spark.createDataFrame(rows + refused + rows[:1], SCHEMA), f"{tmp_path}/export")
    publish_vendor_export(spark, f"{tmp_path}/export", f"{tmp_path}/rejected", lambda m: land_messages(m, f"{tmp_path}/topic"))
    sent = [(r.topic, bytes(r.key).decode(), json.loads(bytes(r.value))) for r in spark.read.parquet(f"{tmp_path}/topic").collect()]
    want = [("md.bars.eod", s, {"time": "2024-01-02 17:30:00", "open": o, "high": h, "low": lo, "close": c, "volume": v, "id": "20240102", "symbol": s})
            for s, _, o, h, lo, c, v, _ in rows + rows[:1]]
    key = lambda m: (m[1], repr(m[2]))
    assert repr(sorted(sent, key=key)) == repr(sorted(want, key=key))
    left = {(r.symbol, r.reason) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert left == {("R", "open"), ("R,\n", "volume")}


def test_a_failed_send_fails_the_job(spark, tmp_path):
    write_vendor_export(spark.createDataFrame([("A", TIME, 1.0, 2.0, 3.0, 4.0, 1, "f")], SCHEMA), f"{tmp_path}/export")

    def refuse(messages):
        raise ConnectionError("no broker")

    with pytest.raises(ConnectionError):
        publish_vendor_export(spark, f"{tmp_path}/export", f"{tmp_path}/rejected", refuse)


def test_every_record_is_typed_or_rejected(spark, tmp_path):
    # Made-up lines with fields in another order, missing and surplus fields, and values that are no numbers.
    (tmp_path / "export.csv").write_text(
        "volume,time,symbol,open,high,low,close\n"
        "10,2024-01-02 00:00:00,A,1,2,3,4\n"
        "10,2024-01-02 00:00:00,B,1,2\n"
        "10,2024-01-02 00:00:00,C,1,2,3,4,5\n"
        "10.5,2024-01-02 00:00:00,D,1,2,3,4\n"
        "10,02/01/2024,E,1,2,3,4\n"
        "10,2024-01-02 00:00:00,F,1d,2,3,4\n"
        "10,2024-01-02 00:00:00,,1,2,3,4\n")
    typed, rejected = split_records(read_vendor_export(spark, f"{tmp_path}/export.csv"), MALFORMED)
    assert [(r.symbol, r.open, r.volume, r.id) for r in typed.collect()] == [("A", 1.0, 10, "20240102")]
    assert sorted((r.symbol or "", r.reason) for r in rejected.collect()) == [
        ("", "symbol"), ("B", "malformed"), ("C", "malformed"), ("D", "volume"), ("E", "time"), ("F", "open")]
