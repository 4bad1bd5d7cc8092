"""Return, volatility and deepest fall of price series, from summaries that merge.

A summary of one stretch of a series holds its first, last, highest and lowest close, the count, mean and
squared deviations of its returns, and its deepest fall. Two neighbouring stretches merge into the summary
of both, so a long series is summed up in parts wherever its bars lie, and only summaries come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY = ("STRUCT<bars: BIGINT, first: DOUBLE, last: DOUBLE, high: DOUBLE, low: DOUBLE, fall: DOUBLE, "
           "returns: BIGINT, mean: DOUBLE, squares: DOUBLE>")


def _moments(a: Column, b: Column) -> Column:
    """Count, mean and squared deviations of two sets of returns together."""
    n = a["returns"] + b["returns"]
    apart = b["mean"] - a["mean"]
    part = F.when(n > 0, b["returns"] / n).otherwise(0.0)
    return F.struct(n.alias("returns"), (a["mean"] + apart * part).alias("mean"),
                    (a["squares"] + b["squares"] + apart * apart * a["returns"] * part).alias("squares"))


def merged(a: Column, b: Column) -> Column:
    """The summary of stretch ``a`` followed by stretch ``b``; an empty stretch changes nothing."""
    between = F.struct(F.lit(1).cast("bigint").alias("returns"), (b["first"] / a["last"] - 1).alias("mean"), F.lit(0.0).alias("squares"))
    together = F.transform(F.array(_moments(_moments(a, between), b)), lambda m: F.struct(
        (a["bars"] + b["bars"]).alias("bars"), a["first"].alias("first"), b["last"].alias("last"),
        F.greatest(a["high"], b["high"]).alias("high"), F.least(a["low"], b["low"]).alias("low"),
        F.greatest(a["fall"], b["fall"], 1 - b["low"] / a["high"]).alias("fall"),
        m["returns"].alias("returns"), m["mean"].alias("mean"), m["squares"].alias("squares")))[0]
    return F.when(a["bars"] == 0, b).when(b["bars"] == 0, a).otherwise(together).cast(SUMMARY)


def summary(stretches: Column) -> Column:
    """The summary of an array of neighbouring summaries in order."""
    nothing = F.struct(*(F.lit(0).alias(name) for name in ("bars", "first", "last", "high", "low", "fall", "returns", "mean", "squares"))).cast(SUMMARY)
    return F.reduce(stretches, nothing, merged)


def usable_close(bars: DataFrame) -> DataFrame:
    """The bars whose close is a finite number above 0."""
    return bars.where((F.col("close") > 0) & (F.col("close") < float("inf")))


def price_performance(bars: DataFrame) -> DataFrame:
    """Per symbol: ``bars``, ``first_close``, ``last_close``, ``total_return``, ``volatility`` (sample standard deviation
    of the returns from bar to bar, NULL for fewer than two) and ``max_drawdown``.

    Bars without a finite close above 0 are skipped. The others are ordered by time and id. Each symbol and year
    is summed up by itself, then the years.
    """
    close = F.col("close")
    one = F.struct(F.lit(1).alias("bars"), *(close.alias(name) for name in ("first", "last", "high", "low")),
                   *(F.lit(0).alias(name) for name in ("fall", "returns", "mean", "squares"))).cast(SUMMARY)
    # A symbol has one bar a trading day, so a year is a short list.
    years = (usable_close(bars).groupBy("symbol", F.year("time").alias("year"))
             .agg(F.array_sort(F.collect_list(F.struct("time", "id", one.alias("summary")))).alias("days"))
             .select("symbol", "year", summary(F.col("days.summary")).alias("summary")))
    whole = years.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("year", "summary"))).alias("years")).select(
        "symbol", F.inline(F.array(F.struct(summary(F.col("years.summary")).alias("s")))))
    return whole.select(
        "symbol", "s.bars", F.col("s.first").alias("first_close"), F.col("s.last").alias("last_close"),
        (F.col("s.last") / F.col("s.first") - 1).alias("total_return"),
        F.when(F.col("s.returns") > 1, F.sqrt(F.col("s.squares") / (F.col("s.returns") - 1))).alias("volatility"),
        F.col("s.fall").alias("max_drawdown"))


def price_index(bars: DataFrame, group: str, start: float = 100.0) -> DataFrame:
    """An equally weighted price index of each ``group`` of symbols: ``members`` and ``index_level`` for each ``id`` with bars.

    The level is ``start`` on a group's first id and then moves by the mean return of its members, each from its own
    previous bar. A symbol's first bar has no return, so symbols join and leave without a jump. Bars without a finite
    close above 0 are skipped. NULL is a group of its own.
    """
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("id"))
    returns = usable_close(bars).select(group, "id", (F.col("close") / previous - 1).alias("change"))
    # One row a group and day from here on.
    days = returns.groupBy(group, "id").agg(F.count("*").alias("members"), F.avg("change").alias("change"))
    so_far = Window.partitionBy(group).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(F.coalesce(1 + F.col("change"), F.lit(1.0))).over(so_far)
    return days.select(group, "id", "members", (start * growth).alias("index_level"))
