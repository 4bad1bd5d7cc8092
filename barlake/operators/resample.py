"""Roll trades up into OHLCV bars, and daily bars up into monthly bars.

Trades are first made unique per trade_id with a hash aggregation keyed by the
trade's values, led by trade_id: a high-cardinality, evenly spread key, so the
largest table shuffles without skew.
The OHLCV aggregate that follows is keyed by (symbol, bucket) and runs with partial
aggregation, so even a hot symbol sends only one partial row per bucket and map
task through the second shuffle. Open and close are ``min_by``/``max_by`` over an
exact (ts, trade_id) ordering struct; Spark runs that as a sort-based partial
aggregation, so each map task sorts its own rows and only partial rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.codec import date_key

TRADE_COLUMNS = ("trade_id", "symbol", "venue", "ts", "price", "qty", "side", "condition", "received_at")


def unique_trades(trades: DataFrame, columns: tuple[str, ...] = TRADE_COLUMNS) -> DataFrame:
    """One row per trade_id. Re-deliveries are identical copies; should copies ever
    differ, the earliest received wins (then the smallest values, for determinism)."""
    rest = [c for c in columns if c not in ("trade_id", "received_at")]
    order = F.struct(F.col("received_at"), *[F.col(c) for c in rest])
    kept = [c for c in columns if c != "trade_id"]
    first = trades.groupBy("trade_id").agg(F.min_by(F.struct(*kept), order).alias("_t"))
    return first.select("trade_id", *[F.col(f"_t.{c}").alias(c) for c in kept])


def _ohlcv(grouped, price: str = "price", qty: str = "qty", order: Column | None = None):
    return grouped.agg(
        F.min_by(F.col(price), order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), order).alias("close"),
        F.try_sum(qty).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def priced_trades(trades: DataFrame) -> DataFrame:
    """Unique trades with a price, reduced to the columns bars need.

    A re-delivered trade repeats every value of the first delivery, so a plain
    ``distinct`` over the needed columns removes it. That is a hash aggregation with
    partial aggregation on fixed columns, cheaper than resolving copies by arrival
    time, which needs sort-based aggregation (see :func:`unique_trades`).
    """
    cols = ("trade_id", "symbol", "ts", "price", "qty")
    return trades.select(*cols).where(F.col("price").isNotNull()).distinct()


def trades_to_daily_bars(trades: DataFrame) -> DataFrame:
    """Daily OHLCV bars per (symbol, UTC date), with the date id.

    open/close are the prices of the first/last trade by (ts, trade_id); volume sums
    qty (NULL ignored); trade_count counts unique priced trades.
    """
    priced = priced_trades(trades).withColumn("day", F.to_date("ts"))
    bars = _ohlcv(priced.groupBy("symbol", "day"), order=F.struct("ts", "trade_id"))
    time = F.to_timestamp(F.col("day"))
    return bars.select("symbol", date_key(time).alias("id"), time.alias("time"),
                       "open", "high", "low", "close", "volume", "trade_count")


def late_trade_corrections(trades: DataFrame) -> DataFrame:
    """Daily bars that trades received after their day's end have changed, as they are with all trades.

    The first version of a bar has the trades received before the next UTC midnight; a bar without any appears
    too. ``late_trades`` counts the priced trades that the first version lacked. Both versions come from one
    aggregation over unique trades, so the trades are read and shuffled as for the daily bars alone.
    """
    cols = ("trade_id", "symbol", "ts", "price", "qty")
    unique = (trades.select(*cols, "received_at").where(F.col("price").isNotNull())
              .groupBy(*cols).agg(F.min("received_at").alias("received_at")))
    day = F.to_date("ts")
    known = F.col("received_at") < F.to_timestamp(F.date_add(day, 1))
    order = F.struct("ts", "trade_id")
    versions = []
    for prefix, chosen in (("first_", known), ("", F.lit(True))):
        price, qty = F.when(chosen, F.col("price")), F.when(chosen, F.col("qty"))
        versions += [F.min_by("price", F.when(chosen, order)).alias(f"{prefix}open"), F.max(price).alias(f"{prefix}high"),
                     F.min(price).alias(f"{prefix}low"), F.max_by("price", F.when(chosen, order)).alias(f"{prefix}close"),
                     F.try_sum(qty).alias(f"{prefix}volume")]
    bars = unique.groupBy("symbol", day.alias("day")).agg(*versions, F.count_if(~known).alias("late_trades"), F.count_if(known).alias("_known"))
    changed = F.col("_known") == 0
    for name in ("open", "high", "low", "close", "volume"):
        changed = changed | ~F.col(f"first_{name}").eqNullSafe(F.col(name))
    time = F.to_timestamp(F.col("day"))
    return bars.where(changed).select("symbol", date_key(time).alias("id"), time.alias("time"), "open", "high", "low", "close", "volume", "late_trades")


def trades_to_interval_bars(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per (symbol, interval bucket aligned to the epoch); empty buckets
    give no row."""
    priced = priced_trades(trades)
    grouped = priced.groupBy("symbol", F.window("ts", interval).alias("bucket"))
    bars = _ohlcv(grouped, order=F.struct("ts", "trade_id"))
    return bars.select("symbol", F.col("bucket.start").alias("bar_start"), F.col("bucket.end").alias("bar_end"),
                       "open", "high", "low", "close", "volume", "trade_count")


def trades_to_daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per (symbol, UTC date) over unique priced trades
    with a qty: sum(price * qty) / sum(qty), with the traded volume and trade count.
    A day whose quantities add up to 0 has no average (NULL)."""
    priced = priced_trades(trades).where(F.col("qty").isNotNull())
    day = F.to_date("ts")
    daily = priced.groupBy("symbol", day.alias("day")).agg(
        F.sum(F.col("price") * F.col("qty")).alias("_notional"),
        F.try_sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))
    time = F.to_timestamp(F.col("day"))
    return daily.select("symbol", date_key(time).alias("id"),
                        F.try_divide("_notional", "volume").alias("vwap"), "volume", "trade_count")


def month_start(time: Column) -> Column:
    """First day of a timestamp's UTC month, as a date."""
    return F.trunc(F.to_date(time), "month")


def daily_to_monthly_bars(bars: DataFrame) -> DataFrame:
    """Monthly OHLCV bars per symbol from daily bars.

    open is the first bar's open and close the last bar's close in (time, id) order;
    high/low are the extremes (NULL ignored, NaN above every number); volume sums
    volumes; bars counts daily bars.
    """
    order = F.struct("time", "id")
    grouped = bars.groupBy("symbol", month_start(F.col("time")).alias("month_start"))
    return grouped.agg(
        F.min_by(F.col("open"), order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by(F.col("close"), order).alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
