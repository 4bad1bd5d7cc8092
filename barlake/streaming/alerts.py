"""Volume alerts during the day, from the trade stream.

A symbol is reported at the first trade with which its volume of the day reaches five times the mean volume of
its five daily bars before. Late trades count at their own time, so they can add, move or withdraw an alert.

Trades are summed up by minute, minutes by day. A batch reads again only the trades of the minutes it touches, the
minutes of the days it touches, and single minutes of the days that its volumes make or break an alert for. Every
table holds complete values for its keys, so a rerun of a batch repeats nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.bar_math import surge_flag
from barlake.functions.codec import date_key
from barlake.operators.resample import month_start
from barlake.operators.sequence import BASELINE_BARS, with_volume_baseline
from barlake.schema import TRADES
from barlake.session import run_folder, use_utc
from barlake.sinks.keyed import BatchFolder, KeyedTable
from barlake.sources.topic import landed_table_stream
from barlake.streaming import jobs

TOTAL = "decimal(38, 0)"
TRADE = "trade_id bigint, symbol string, ts timestamp, qty bigint, month date"
MINUTE = f"symbol string, minute timestamp, total {TOTAL}, peak {TOTAL}"
DAY = f"symbol string, id string, time timestamp, volume bigint, peak {TOTAL}"
ALERT = "symbol string, id string, alerted_at timestamp, volume_so_far bigint, baseline double"


def plus(before: str, now: str) -> Column:
    """The sum of two volumes, of which either can be NULL for none."""
    return F.coalesce(F.col(before) + F.col(now), before, now).cast(TOTAL)


class IntradayAlerts:
    """One row for each symbol and day whose running volume has reached its threshold."""

    def __init__(self, folder: str):
        self.trades = BatchFolder(f"{folder}/trades", ("month",))
        self.minutes = KeyedTable(f"{folder}/minutes", ("symbol", "minute"), partition=lambda: date_key(F.date_trunc("week", "minute")))
        self.days = KeyedTable(f"{folder}/days", ("symbol", "id"), partition=jobs.bar_partition)
        self.alerts = KeyedTable(f"{folder}/alerts", ("symbol", "id"), partition=jobs.bar_partition)

    def _running(self, minutes: DataFrame) -> DataFrame:
        """The unique trades of ``minutes``, each with the volume of its minute so far."""
        spark = minutes.sparkSession
        # One row for each month that a batch touches. The times let the scan skip the files of other batches.
        months = minutes.groupBy(month_start(F.col("minute")).alias("month")).agg(F.unix_seconds(F.min("minute")).alias("first"), F.unix_seconds(F.max("minute")).alias("last")).collect()
        inside = [(F.col("month") == m.month) & F.col("ts").between(F.timestamp_seconds(F.lit(m.first)), F.timestamp_seconds(F.lit(m.last + 60))) for m in months]
        stored = (self.trades.read(spark, TRADE).where(reduce(or_, inside, F.lit(False))).drop("month")
                  .withColumn("minute", F.date_trunc("minute", "ts")))
        so_far = Window.partitionBy("symbol", "minute").orderBy("ts", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
        return (stored.join(minutes, ["symbol", "minute"], "left_semi").distinct()
                .withColumn("running", F.sum(F.col("qty").cast(TOTAL)).over(so_far).cast(TOTAL)))

    def _minutes_of(self, days: DataFrame) -> DataFrame:
        """The minutes of the rows (symbol, id) of ``days``, each with the day's volume before it."""
        stored = self.minutes.neighbours(days.select("symbol", F.to_timestamp("id", "yyyyMMdd").alias("minute")), MINUTE)
        earlier = Window.partitionBy("symbol", "id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
        return (stored.withColumn("id", date_key(F.col("minute"))).join(days, ["symbol", "id"])
                .withColumn("before", F.sum("total").over(earlier).cast(TOTAL)))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of trades."""
        priced = batch.where("price is not null").select("trade_id", "symbol", "ts", "qty", month_start(F.col("ts")).alias("month")).persist()
        try:
            if not priced.isEmpty():
                self._take_in(priced, batch_id)
        finally:
            priced.unpersist()

    def _take_in(self, priced: DataFrame, batch_id: int) -> None:
        spark = priced.sparkSession
        self.trades.write_once(spark, batch_id, lambda: priced.hint("rebalance", "month"))
        minutes = priced.select("symbol", F.date_trunc("minute", "ts").alias("minute")).distinct()
        self.minutes.upsert(self._running(minutes).groupBy("symbol", "minute").agg(
            F.sum(F.col("qty").cast(TOTAL)).cast(TOTAL).alias("total"), F.max("running").alias("peak")), batch_id)

        days = priced.select("symbol", date_key(F.col("ts")).alias("id")).distinct()
        self.days.upsert(self._minutes_of(days).groupBy("symbol", "id").agg(
            F.to_timestamp(F.to_date(F.min("minute"))).alias("time"), F.sum("total").try_cast("bigint").alias("volume"),
            F.max(plus("before", "peak")).alias("peak")), batch_id)

        # A day's volume counts for the day itself and in the baselines of the next bars.
        bars = self.days.read(spark, DAY).join(days.select("symbol").distinct(), "symbol", "left_semi").join(
            days.withColumn("new", F.lit(True)), ["symbol", "id"], "left")
        reach = Window.partitionBy("symbol").orderBy("time", "id").rowsBetween(-BASELINE_BARS, 0)
        judged = with_volume_baseline(bars).withColumn("new", F.bool_or("new").over(reach)).where("new").select("symbol", "id", "baseline", "peak").persist()
        try:
            found = self._first_trades(judged.where(surge_flag(F.col("peak"), F.col("baseline"))).drop("peak"))
            refuted = self.alerts.matching(judged, ALERT).where("alerted_at is not null").select("symbol", "id").join(found, ["symbol", "id"], "left_anti")
            self.alerts.upsert(found.unionByName(refuted, allowMissingColumns=True), batch_id)
        finally:
            judged.unpersist()

    def _first_trades(self, days: DataFrame) -> DataFrame:
        """For days (symbol, id, baseline) that reach their threshold, the trade that does so first."""
        minute = self._minutes_of(days).where(surge_flag(plus("before", "peak"), F.col("baseline"))).groupBy("symbol", "id", "baseline").agg(
            F.min("minute").alias("minute"), F.min_by("before", "minute").alias("before"))
        trades = self._running(minute.select("symbol", "minute")).join(minute, ["symbol", "minute"]).withColumn("volume", plus("before", "running"))
        return trades.where(surge_flag(F.col("volume"), F.col("baseline"))).groupBy("symbol", "id", "baseline").agg(
            F.min("ts").alias("alerted_at"), F.min_by("volume", F.struct("ts", "trade_id")).try_cast("bigint").alias("volume_so_far")).select(
            "symbol", "id", "alerted_at", "volume_so_far", "baseline")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.alerts.read(spark, ALERT).where("alerted_at is not null")


def stream_intraday_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols and days whose volume reached five times the recent daily mean, with the moment it did."""
    use_utc(spark)
    folder = run_folder(spark, "intraday_alerts")
    table = IntradayAlerts(f"{folder}/table")
    trades = landed_table_stream(spark, data_dir, "trades", TRADES)
    jobs.await_first_failure({"intraday_alerts": jobs.start_upsert(trades, table, f"{folder}/checkpoint", interval=None)})
    return table.read(spark)
