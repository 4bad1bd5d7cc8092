"""Bar typing by name and by position, lenient and strict."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators.coercion import typed_bars


def test_by_position_lenient(spark):
    # Made-up vendor export rows, all text, with one bad price and one bad volume.
    rows = [("2024-01-02 00:00:00", "23.15", "23.6", "22.95", "23.4", "1000"),
            ("2024-01-03 00:00:00", "x", "23.6", "22.95", "23.4", "12.5")]
    df = spark.createDataFrame(rows, "c0 string, c1 string, c2 string, c3 string, c4 string, c5 string")
    out = typed_bars(df, by_position=True, symbol="ABC").collect()
    assert [r["id"] for r in out] == ["20240102", "20240103"]
    assert out[0]["open"] == 23.15 and out[0]["volume"] == 1000 and out[0]["symbol"] == "ABC"
    assert out[1]["open"] is None and out[1]["volume"] is None
    assert out[0]["time"] == dt.datetime(2024, 1, 2)


def test_by_name_strict_raises(spark):
    df = spark.createDataFrame([("2024-01-02", "bad", "1", "1", "1", "5", "ABC")],
                               "time string, open string, high string, low string, close string, volume string, symbol string")
    with pytest.raises(Exception):
        typed_bars(df, lenient=False).collect()
    compat = typed_bars(df, compat=True).schema
    assert compat["open"].dataType.typeName() == "float" and compat["volume"].dataType.typeName() == "integer"



def test_history_csv_reads_with_declared_schema(spark, tmp_path):
    from barlake.sources.tables import read_history_files
    # Made-up vendor CSV: columns in another order, one malformed price.
    path = tmp_path / "ABC_2024-01.csv"
    path.write_text("source_file,volume,close,low,high,open,time,symbol\n"
                    "f.csv,1000,23.4,22.95,23.6,23.15,2024-01-02 00:00:00,ABC\n"
                    "f.csv,900,oops,22.9,23.5,23.1,2024-01-03 00:00:00,ABC\n")
    rows = read_history_files(spark, str(path), fmt="csv").orderBy("time").collect()
    assert rows[0]["open"] == 23.15 and rows[0]["volume"] == 1000 and rows[0]["symbol"] == "ABC"
    assert rows[1]["close"] is None and rows[1]["open"] == 23.1
    assert rows[0]["time"] == dt.datetime(2024, 1, 2)


def test_missing_source_file_comes_from_the_file_path(spark, tmp_path):
    from barlake.sources.tables import read_history_files
    # Made-up vendor CSV without a source_file column.
    path = tmp_path / "XYZ_2024-02.csv"
    path.write_text("symbol,time,open,high,low,close,volume\nXYZ,2024-02-01,1.0,1.2,0.9,1.1,10\n")
    row = read_history_files(spark, str(path), fmt="csv").collect()[0]
    assert row["source_file"].endswith("XYZ_2024-02.csv") and row["volume"] == 10
