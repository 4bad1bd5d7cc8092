"""Batch jobs over current bars: one bar per (symbol, id), the last valid message in
topic order, so replays and corrections are resolved before any analytic runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.bar_math import trend
from barlake.operators import history as hist
from barlake.operators import performance, sequence
from barlake.operators.resample import daily_to_monthly_bars, month_start
from barlake.plans.common import current_bars, decoded_messages, table
from barlake.sinks.tables import overwrite_table

# Number of symbols listed per month by the monthly volume ranking.
TOP_SYMBOLS = 10


def volume_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current bar: the mean volume of the symbol's previous five bars and the surge flag."""
    bars = current_bars(spark, data_dir).select("symbol", "id", "time", "volume")
    return sequence.with_volume_baseline(bars)


def returns_after_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price returns over the five bars after a volume surge, against those after ordinary bars."""
    bars = current_bars(spark, data_dir).select("symbol", "id", "time", "volume", "close")
    return sequence.returns_after_surges(sequence.with_volume_baseline(bars))


def surge_screen_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose most recent bar (greatest time, then id) is a volume surge."""
    flagged = volume_surge(spark, data_dir)
    latest = flagged.groupBy("symbol").agg(
        F.max_by(F.struct("id", "time", "volume", "baseline", "surge"), F.struct("time", "id")).alias("_b"))
    return (latest.where(F.col("_b.surge"))
            .select("symbol", "_b.id", "_b.time", "_b.volume", "_b.baseline"))


def volume_ewma(spark: SparkSession, data_dir: str, alpha: float = sequence.EWMA_ALPHA) -> DataFrame:
    """Exponentially weighted moving average of daily volume per symbol."""
    return sequence.volume_ewma(current_bars(spark, data_dir), alpha)


def resample_bars_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly OHLCV bars per symbol from current daily bars."""
    return daily_to_monthly_bars(current_bars(spark, data_dir))


def monthly_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month (yyyyMM of the id), the number of Up and Down days."""
    bars = current_bars(spark, data_dir)
    labelled = bars.select("symbol", F.substring("id", 1, 6).alias("month"),
                           trend(F.col("open"), F.col("close")).alias("trend"))
    return labelled.groupBy("symbol", "month").agg(
        F.count_if(F.col("trend") == "Up").alias("up_days"),
        F.count_if(F.col("trend") == "Down").alias("down_days"))


def _with_listing(bars: DataFrame, spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Attach one column of the symbol list; unknown symbols get NULL.

    The symbol list is a scan of a small table, so the planner broadcasts it on its
    size estimate (and adaptive execution does so at run time otherwise).
    """
    listing = table(spark, data_dir, "symbols").select("symbol", column)
    return bars.join(listing, "symbol", "left")


def sector_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume and symbol count per sector and calendar month (NULL sector kept)."""
    bars = _with_listing(current_bars(spark, data_dir), spark, data_dir, "sector")
    return (bars.groupBy("sector", month_start(F.col("time")).alias("month_start"))
            .agg(F.try_sum("volume").alias("total_volume"), F.count_distinct("symbol").alias("symbols")))


def market_breadth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and trading day (bar id), how many symbols rose, fell or had no trend."""
    bars = _with_listing(current_bars(spark, data_dir), spark, data_dir, "exchange")
    labelled = bars.select("exchange", "id", trend(F.col("open"), F.col("close")).alias("trend"))
    return labelled.groupBy("exchange", "id").agg(
        F.count_if(F.col("trend") == "Up").alias("up"),
        F.count_if(F.col("trend") == "Down").alias("down"),
        F.count_if(F.col("trend").isNull()).alias("unknown"))


def top_symbols_by_monthly_volume(spark: SparkSession, data_dir: str, top: int = TOP_SYMBOLS) -> DataFrame:
    """For each calendar month, the symbols with the largest total volume, ranked.

    Volumes are summed per (symbol, month) first, so the ranking window sees one row
    per symbol and month, never individual bars.
    """
    bars = current_bars(spark, data_dir)
    totals = (bars.groupBy("symbol", month_start(F.col("time")).alias("month_start"))
              .agg(F.try_sum("volume").alias("total_volume"))
              .where(F.col("total_volume").isNotNull()))
    rank = F.row_number().over(Window.partitionBy("month_start").orderBy(F.desc("total_volume"), F.asc("symbol")))
    ranked = totals.withColumn("rank", rank)
    return ranked.where(F.col("rank") <= top).select("month_start", "rank", "symbol", "total_volume")


def merge_history_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per (symbol, id) from landed history, overridden by stream bars."""
    return hist.merge_messages_with_history(table(spark, data_dir, "bar_history"), decoded_messages(spark, data_dir))


def price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the return, volatility and deepest fall of its closing price over history and live bars together."""
    return performance.price_performance(merge_history_with_stream(spark, data_dir))


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily price index per sector over history and live bars together, equally weighted."""
    bars = merge_history_with_stream(spark, data_dir).select("symbol", "id", "close")
    return performance.price_index(_with_listing(bars, spark, data_dir, "sector"), "sector")


def history_stream_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that both the landed history and the topic carry, with each field on which they disagree."""
    return hist.overlap_mismatches(table(spark, data_dir, "bar_history"), current_bars(spark, data_dir))


def bars_outside_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars dated before their symbol's listing or on/after its delisting."""
    return hist.outside_listing(current_bars(spark, data_dir), table(spark, data_dir, "symbols"))


def write_merged_bars(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the merged history-and-stream bar table keyed on (symbol, id), partitioned
    by the bar's month. Each key lives in exactly one month, and the months present are
    replaced whole, so a rerun leaves the table unchanged."""

    merged = merge_history_with_stream(spark, data_dir).withColumn("month", F.substring("id", 1, 6))
    overwrite_table(merged, path, ("month",))
