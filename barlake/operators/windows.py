"""Volume statistics over time buckets: epoch-aligned five-day windows and Monday weeks.

Each is one hash aggregation keyed by (symbol, bucket) with partial aggregation,
so the shuffle carries one partial row per group and map task. A volume total beyond
64 bits is NULL, here and in every other volume sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bar_math import SURGE_FACTOR, surge_flag

# Length of the original consumer's tumbling volume windows, aligned to 1970-01-01 00:00 UTC.
WINDOW_DURATION = "5 days"


def window_volume_stats(bars: DataFrame, duration: str = WINDOW_DURATION,
                        factor: float = SURGE_FACTOR) -> DataFrame:
    """Per (symbol, window): total and mean of non-NULL volumes, and the flag
    total >= factor * mean (which, for non-negative volumes, holds exactly when the
    window has at least five counted bars or totals 0). Works on a stream too,
    where a watermark on ``time`` closes windows."""
    stats = (bars.groupBy("symbol", F.window("time", duration).alias("window"))
             .agg(F.try_sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume")))
    return stats.select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_volume", "avg_volume",
        surge_flag(F.col("total_volume"), F.col("avg_volume"), factor).alias("mutation_check"))


def with_window_stats(bars: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Attach to every bar its own window's bounds, volume total and mean.

    The statistics are a partial (map-side) aggregation per (symbol, window), so
    replays of one bar never meet in a single task; the join back to the bars is an
    equi-join that adaptive execution splits when one window holds many rows. Every
    bar keeps exactly one row.
    """
    framed = (bars.withColumn("_w", F.window("time", duration))
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))
    stats = (framed.groupBy("symbol", "window_start")
             .agg(F.try_sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume")))
    return framed.join(stats, ["symbol", "window_start"], "inner").select(
        *bars.columns, "window_start", "window_end", "total_volume", "avg_volume")


def week_start(time_col) -> F.Column:
    """Monday 00:00 UTC of the week holding ``time``."""
    return F.date_trunc("week", time_col)


def weekly_volume_stats(bars: DataFrame, factor: float = SURGE_FACTOR) -> DataFrame:
    """Per (symbol, calendar week starting Monday): volume total and mean, bar count
    and the surge flag. In a stream, a seven-day window offset to Mondays is used so
    that the watermark can close weeks."""
    if bars.isStreaming:
        bucket = F.window("time", "7 days", "7 days", "4 days")
        grouped = bars.groupBy("symbol", bucket.alias("week"))
        start, end = F.col("week.start"), F.col("week.end")
    else:
        grouped = bars.groupBy("symbol", week_start(F.col("time")).alias("week_start"))
        start = F.col("week_start")
        end = start + F.expr("INTERVAL 7 DAYS")
    stats = grouped.agg(F.try_sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume"),
                        F.count(F.lit(1)).alias("bars"))
    return stats.select(
        "symbol", start.alias("week_start"), end.alias("week_end"),
        "total_volume", "avg_volume", "bars",
        surge_flag(F.col("total_volume"), F.col("avg_volume"), factor).alias("mutation_check"))
