"""Sketch-based statistics over trades, for trade volumes too large to count exactly.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable partial
aggregates, so each map task summarises its rows and only the sketches shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Relative standard deviation of the distinct-count sketch (1%: errors near 5% are
# about five standard deviations away).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Share of all trade rows that makes a symbol heavy.
HEAVY_SHARE = 0.01


def symbols_per_day(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC date: the estimated number of distinct symbols, and the exact row count."""
    return (trades.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"),
                 F.count(F.lit(1)).alias("trades")))


def qty_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol over unique trades with a qty: exact count and approximate median
    and 95th percentile of qty (each an actual qty of the symbol)."""
    # Re-deliveries repeat the whole trade, so a hash distinct removes them.
    with_qty = trades.select("trade_id", "symbol", "qty").where(F.col("qty").isNotNull()).distinct()
    agg = with_qty.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("qty", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("symbol", "n", F.col("_q")[0].alias("p50_qty"), F.col("_q")[1].alias("p95_qty"))


def heavy_symbols(trades: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all trade rows (repeats included).

    Per-symbol counts are exact and cheap: partial aggregation leaves one row per
    symbol and map task. The total comes from a window over that per-symbol table,
    whose size is the number of symbols, not the number of trades.
    """
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    shares = counts.select("symbol", (F.col("_n") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)
