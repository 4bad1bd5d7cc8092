"""Buyer- and seller-initiated volume from trades, missing sides inferred from price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.codec import date_key
from barlake.operators.resample import unique_trades

BUY, SELL = "B", "S"


def daily_order_flow(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC date, the volume that buyers and sellers initiated, and the volume of unknown side.

    A trade without a side takes that of the last price move: up is a buy, down a sale. Moves within a day are
    followed day by day, so a symbol with very many trades spreads over its days; what the price did between
    days, and the last move before each day, come from one row a day.
    """
    usable = (unique_trades(trades, ("trade_id", "symbol", "ts", "price", "qty", "side", "received_at"))
              .where(F.col("price").isNotNull() & ~F.isnan("price") & F.col("qty").isNotNull()).withColumn("day", F.to_date("ts")))
    move = lambda price, before: F.when(price > before, BUY).when(price < before, SELL)
    inside = Window.partitionBy("symbol", "day").orderBy("ts", "trade_id")
    moved = usable.withColumn("moved", move(F.col("price"), F.lag("price").over(inside)))
    moved = moved.withColumn("moved", F.last("moved", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.struct("ts", "trade_id")
    days = moved.groupBy("symbol", "day").agg(F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"), F.max_by("moved", order).alias("end"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    days = days.withColumn("opened", move(F.col("first"), F.lag("last").over(by_day)))
    earlier = F.last(F.coalesce("end", "opened"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    sided = moved.join(days.select("symbol", "day", F.coalesce("opened", earlier).alias("before")), ["symbol", "day"])
    given = F.coalesce(F.col("side").isin(BUY, SELL), F.lit(False))
    sided = sided.select("symbol", "day", "qty", given.alias("given"), F.when(given, F.col("side")).otherwise(F.coalesce("moved", "before")).alias("side"))
    volume = lambda chosen: F.try_sum(F.when(chosen, F.col("qty")).otherwise(0))
    return sided.groupBy("symbol", date_key(F.to_timestamp("day")).alias("id")).agg(
        volume(F.col("side") == BUY).alias("buy_volume"), volume(F.col("side") == SELL).alias("sell_volume"),
        volume(F.col("side").isNull()).alias("unknown_volume"), volume(~F.col("given") & F.col("side").isNotNull()).alias("inferred_volume"))
