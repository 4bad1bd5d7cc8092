"""Writers: the database MERGE statement used by the keyed JDBC upsert."""

from __future__ import annotations


def test_merge_statement_prefers_newer_rows():
    from barlake.sinks.outputs import merge_statement
    sql = merge_statement("avg_by_day", "avg_by_day_staging", ["symbol", "id", "avg_by_day", "_ts", "_offset"],
                          ["symbol", "id"], ["_ts", "_offset"])
    assert sql.startswith("MERGE INTO avg_by_day t USING avg_by_day_staging s ON (t.symbol = s.symbol AND t.id = s.id)")
    assert "WHEN MATCHED AND ((s._ts > t._ts) OR (s._ts = t._ts AND s._offset > t._offset)) THEN UPDATE SET" in sql
    assert "avg_by_day = s.avg_by_day" in sql and "symbol = s.symbol" not in sql.split("UPDATE SET")[1].split("WHEN")[0]


def test_keyed_upsert_reads_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from barlake.sinks.keyed import KeyedTable
    table = KeyedTable(str(tmp_path / "t"), ("k",), ("v",), partition=lambda: F.col("k") % 10)
    table.upsert(spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v")), 0)
    plans = []
    original = table._resolve

    def capture(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return original(rows)

    table._resolve = capture
    table.upsert(spark.createDataFrame([(3, 2), (14, 2)], "k long, v int"), 1)
    assert any("isin" in p.lower() or " in (" in p.lower() for p in plans)
    rows = {r["k"]: r["v"] for r in table.read(spark).collect()}
    assert len(rows) == 100 and rows[3] == 2 and rows[14] == 2 and rows[4] == 1
