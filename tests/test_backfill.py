"""Result tables recomputed from landed history."""

from __future__ import annotations

import datetime as dt

from barlake.plans.history import backfill_result_tables
from barlake.session import use_utc


def test_backfill_uses_the_latest_revision_and_can_run_again(spark, tmp_path):
    use_utc(spark)
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    # Made-up bars: a row loaded twice, a revised row, a missing volume, and a second symbol.
    bars = [("AAA", day(2), 1.0, 4.0, 1.0, 2.0, 100, "a/2024-01"), ("AAA", day(2), 1.0, 4.0, 1.0, 2.0, 100, "a/2024-01"),
            ("AAA", day(3), 2.0, 2.0, 2.0, 2.0, 7, "a/2024-01"), ("AAA", day(3), 3.0, 3.0, 1.0, 1.0, 50, "a/2024-01.rev1"),
            ("AAA", day(4), 1.0, 1.0, 1.0, 1.0, None, "a/2024-01"), ("BBB", day(2), 5.0, 5.0, 5.0, 9.0, 10, "b/2024-01")]
    schema = "symbol string, time timestamp, open double, high double, low double, close double, volume long, source_file string"
    spark.createDataFrame(bars, schema).write.parquet(f"{tmp_path}/bar_history.parquet")
    read = lambda name, *columns: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/{name}").select(*columns).collect()))
    for _ in range(2):
        counts = {r.table: r.rows for r in backfill_result_tables(spark, str(tmp_path), f"{tmp_path}/out").collect()}
        assert read("avg_by_day", "symbol", "id", "avg_by_day") == [
            ("AAA", "20240102", 2.0), ("AAA", "20240103", 2.0), ("AAA", "20240104", 1.0), ("BBB", "20240102", 6.0)]
        assert read("trend_by_day", "symbol", "id", "trend") == [
            ("AAA", "20240102", "Up"), ("AAA", "20240103", "Down"), ("AAA", "20240104", "Down"), ("BBB", "20240102", "Up")]
        assert read("volume_by_month", "symbol", "month", "total_by_month") == [("AAA", 1, 150), ("BBB", 1, 10)]
        windows = read("mutation_check", "symbol", "total_volume")
        assert sum(total or 0 for _, total in windows) == 160 and {s for s, _ in windows} == {"AAA", "BBB"}
        assert counts == {"avg_by_day": 4, "trend_by_day": 4, "volume_by_month": 2, "mutation_check": len(windows)}
