"""Batch jobs over landed vendor history: loading, range selection, checks, gaps,
publishing, the codec round trip and the backfill of the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.bar_math import ohlc_mean, trend
from barlake.operators import history as hist
from barlake.operators import messages as msg
from barlake.operators import quality
from barlake.operators.publish import bar_messages
from barlake.operators.windows import window_volume_stats
from barlake.plans.common import table, valid_bars
from barlake.schema import PRICE_FIELDS
from barlake.session import run_folder, use_utc
from barlake.sinks.tables import overwrite_table
from barlake.sources.tables import read_history_files, table_path

# Lower bound of the registered history selections.
RANGE_START = "2023-01-01"

# DuckDB statement of the typed history with its date id.
LOAD_HISTORY_SQL = """
SELECT symbol, time, open, high, low, close, volume,
       strftime(timezone('UTC', time), '%Y%m%d') AS id, source_file
FROM bar_history
"""

# DuckDB statement of the weekday gaps in landed history.
HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT symbol, CAST(timezone('UTC', time) AS DATE) AS day FROM bar_history WHERE time IS NOT NULL),
s AS (SELECT symbol, min(day) AS first, max(day) AS last FROM d GROUP BY symbol),
c AS (SELECT symbol, CAST(g.generate_series AS DATE) AS missing_date
      FROM s, generate_series(CAST(s.first AS TIMESTAMP), CAST(s.last AS TIMESTAMP), INTERVAL 1 DAY) AS g)
SELECT symbol, missing_date FROM c
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = c.symbol AND d.day = c.missing_date)
"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history read with the declared schema, every row kept, plus the date id."""
    use_utc(spark)
    rows = read_history_files(spark, table_path(data_dir, "bar_history"))
    return hist.with_date_key(rows)


def history_range(spark: SparkSession, data_dir: str, symbols=None, start=RANGE_START, end=None) -> DataFrame:
    """History rows of the chosen symbols with dates in [start, end] (end: today).

    Without an explicit list, the symbols of the symbol list are chosen, as a
    semi-join against that table.
    """
    rows = table(spark, data_dir, "bar_history")
    chosen = table(spark, data_dir, "symbols") if symbols is None else symbols
    return hist.in_range(rows, chosen, start, end)


def publish_history(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Keyed JSON messages for landed history bars in range (all symbols by default);
    repeated rows are published again, rows without a time are skipped."""
    rows = hist.in_range(table(spark, data_dir, "bar_history"), symbols, start, end)
    return bar_messages(rows)


def encode_decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """History bars encoded as messages and decoded again; equal to the input when the codec is lossless."""
    rows = table(spark, data_dir, "bar_history").where(F.col("time").isNotNull())
    decoded = msg.decode(bar_messages(rows), keep=())
    return decoded.select("symbol", "time", *PRICE_FIELDS, "volume", "id")


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per history row and rule it breaks."""
    return hist.rule_violations(table(spark, data_dir, "bar_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays without a history bar between each symbol's first and last bar."""
    return hist.weekday_gaps(table(spark, data_dir, "bar_history"))


def orphan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols used by trades, history or valid bars but missing from the symbol list."""
    sources = {
        "trades": table(spark, data_dir, "trades").select("symbol"),
        "bar_history": table(spark, data_dir, "bar_history").select("symbol"),
        "bar_messages": valid_bars(spark, data_dir).select("symbol"),
    }
    return quality.orphan_symbols(sources, table(spark, data_dir, "symbols"))


def backfill_result_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Recompute the four result tables from landed history and write them.

    History is first reduced to one bar per (symbol, id) (revisions win) and these bars are
    written once, for all four tables to read. The per-bar means and trends, the monthly
    volumes and the five-day surge windows are written with overwrite, so a rerun leaves
    every table as it was. Returns the
    row count of each written table, read back from storage.
    """

    use_utc(spark)
    work = run_folder(spark, "backfill")
    folder = folder or work
    overwrite_table(hist.revised_history(table(spark, data_dir, "bar_history")), f"{work}/bars")
    bars = spark.read.parquet(f"{work}/bars")
    outputs = {
        "avg_by_day": bars.select("symbol", "id", "time",
                                  ohlc_mean(F.col("open"), F.col("high"), F.col("low"), F.col("close")).alias("avg_by_day")),
        "trend_by_day": bars.select("symbol", "id", "time", "open", "close",
                                    trend(F.col("open"), F.col("close")).alias("trend")),
        "volume_by_month": bars.groupBy("symbol", F.month("time").alias("month"))
                               .agg(F.try_sum("volume").alias("total_by_month")),
        "mutation_check": window_volume_stats(bars),
    }
    written = []
    for name, df in outputs.items():
        path = f"{folder}/{name}"
        overwrite_table(df, path)
        written.append(spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"),
                                                                          F.col("count").alias("rows")))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def write_clean_history(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Split landed history: rows breaking no rule to ``clean_path``, offending rows with
    their rules to ``quarantine_path``. Both are rewritten whole on every run."""

    ruled = hist.with_rules(table(spark, data_dir, "bar_history")).persist()
    overwrite_table(ruled.where(F.size("rules") == 0).drop("rules"), clean_path)
    overwrite_table(ruled.where(F.size("rules") > 0), quarantine_path)
    ruled.unpersist()
