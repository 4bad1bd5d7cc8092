"""Per-symbol sequences over daily bars: the previous-bars volume baseline and the EWMA.

Both order one symbol's bars in time, so they partition by symbol. A symbol has at
most one current bar per trading day, so a partition holds a bounded series (about
250 rows per year) however large the trade data behind the bars grows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.bar_math import SURGE_FACTOR, surge_flag

# Number of earlier bars the surge baseline averages.
BASELINE_BARS = 5
# Default smoothing factor of the volume EWMA.
EWMA_ALPHA = 0.2


def with_volume_baseline(bars: DataFrame, order: tuple[str, ...] = ("time", "id"),
                         lookback: int = BASELINE_BARS, factor: float = SURGE_FACTOR) -> DataFrame:
    """Add ``baseline``, the mean of the non-NULL volumes of the ``lookback`` bars just
    before each bar (rows, not days; NULL with fewer earlier bars or all NULL), and
    ``surge``: volume >= factor * baseline, false when either is NULL."""
    prior = Window.partitionBy("symbol").orderBy(*order).rowsBetween(-lookback, -1)
    baseline = F.when(F.count(F.lit(1)).over(prior) == lookback, F.avg("volume").over(prior))
    return (bars.withColumn("baseline", baseline)
            .withColumn("surge", surge_flag(F.col("volume"), F.col("baseline"), factor)))


def returns_after_surges(bars: DataFrame, horizons: int = 5) -> DataFrame:
    """Mean return from a bar's close to the close 1 to ``horizons`` bars later, after surges and after ordinary bars.

    ``bars`` have ``close`` and ``surge``. Pairs in which a close isn't a finite number above 0 are left out.
    """
    order = Window.partitionBy("symbol").orderBy("time", "id")
    later = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(order).alias("later")) for h in range(1, horizons + 1)))
    pairs = bars.select("surge", "close", later.alias("pairs")).select("surge", "close", F.inline("pairs"))
    usable = lambda price: (F.col(price) > 0) & (F.col(price) < float("inf"))
    return pairs.where(usable("close") & usable("later")).groupBy("surge", "horizon").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("later") > F.col("close")).alias("risen"), F.avg(F.col("later") / F.col("close") - 1).alias("mean_return"))


def _ewma_frame(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["time", "id"], kind="stable")
        # adjust=False is the recurrence; ignore_na=True keeps the level through NULL volumes.
        pdf["ewma"] = pdf["level"].ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
        return pdf[["symbol", "id", "time", "volume", "ewma"]]
    return run


EWMA_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("volume", T.StringType()),
    T.StructField("ewma", T.DoubleType()),
])


def volume_ewma(bars: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially weighted moving average of volume per symbol, in (time, id) order.

    The first non-NULL volume starts the average; each later one updates it as
    alpha * volume + (1 - alpha) * previous; a NULL volume keeps it; before the first
    volume it is NULL. The recurrence runs per symbol in ``applyInPandas`` (Arrow
    batches), since it has no closed form that stays exact over long series.
    """
    # pandas turns a nullable integer into a float, so the volume itself travels as text.
    return (bars.select("symbol", "id", "time", F.col("volume").cast("string").alias("volume"),
                        F.col("volume").cast("double").alias("level"))
            .groupBy("symbol")
            .applyInPandas(_ewma_frame(alpha), EWMA_SCHEMA)
            .withColumn("volume", F.col("volume").cast("long")))
