"""Streamed volume aggregates that stay right when bars are corrected or late.

Both tables are updated from ``foreachBatch``. What a batch changes is worked out from the state before it and
written once; the state tables then take it in, each exactly once. A rerun of a batch therefore repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.bar_math import surge_flag
from barlake.operators import messages as msg
from barlake.operators.resample import month_start
from barlake.operators.windows import WINDOW_DURATION
from barlake.schema import MESSAGES
from barlake.session import run_folder, use_utc
from barlake.sinks.keyed import BatchFolder, KeyedTable, SummedTable
from barlake.sources.topic import landed_table_stream
from barlake.streaming import jobs

TOTAL = "decimal(38, 0)"
BAR = "symbol string, id string, time timestamp, volume bigint, _ts timestamp, _offset bigint, _partition int"
MONTH = f"symbol string, month_start date, total {TOTAL}, counted bigint, bars bigint"
WINDOW = f"symbol string, window_start timestamp, total {TOTAL}, counted bigint, on_time bigint, late bigint"
PROGRESS = "bucket timestamp, first_sent timestamp, _rank bigint"
REVISION = ("symbol string, window_start timestamp, window_end timestamp, revision bigint, total_volume bigint, "
            "avg_volume double, mutation_check boolean")


class CorrectedVolumes:
    """Monthly volume of current bars. A correction takes the replaced bar out of its month and adds the new one."""

    def __init__(self, folder: str):
        self.bars = jobs.bar_table(f"{folder}/bars")
        self.changes = BatchFolder(f"{folder}/changes")
        self.months = SummedTable(f"{folder}/months", ("symbol", "month_start"), partition=lambda: F.date_format("month_start", "yyyyMM"))

    def _changes(self, batch: DataFrame) -> DataFrame:
        order = F.struct("_ts", "_offset", "_partition")
        newest = batch.groupBy("symbol", "id").agg(F.max_by(F.struct("time", "volume"), order).alias("new"), F.max(order).alias("new_order"))
        stored = self.bars.matching(batch, BAR).select("symbol", "id", F.struct("time", "volume").alias("old"), order.alias("old_order"))
        entry = lambda bar, sign: F.struct(bar["time"].alias("time"), bar["volume"].alias("volume"), F.lit(sign).alias("sign"))
        entries = newest.join(stored, ["symbol", "id"], "left").where("old is null or new_order > old_order").select(
            "symbol", F.inline(F.array_compact(F.array(entry(F.col("new"), 1), F.when(F.col("old").isNotNull(), entry(F.col("old"), -1))))))
        return entries.groupBy("symbol", month_start(F.col("time")).alias("month_start")).agg(
            F.sum(F.col("volume").cast(TOTAL) * F.col("sign")).cast(TOTAL).alias("total"),
            F.sum(F.when(F.col("volume").isNotNull(), F.col("sign")).otherwise(0)).alias("counted"), F.sum("sign").alias("bars"))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            changes = self.changes.write_once(batch.sparkSession, batch_id, lambda: self._changes(batch))
            self.bars.upsert(batch, batch_id)
            self.months.upsert(changes, batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """``symbol``, ``month_start``, ``total_volume`` (NULL if no bar has a volume) and ``bars`` of months with bars."""
        return self.months.read(spark, MONTH).where("bars > 0").select(
            "symbol", "month_start", F.when(F.col("counted") > 0, F.col("total").try_cast("bigint")).alias("total_volume"), "bars")


class WindowRevisions:
    """Five-day volume windows: a first row when the window closes, and one more for every bar that is late.

    A window closes at the first message, of any symbol, whose bar lies a minute or more past its end. Batches must
    bring the messages in the order in which they were sent; where one batch ends and the next begins is all the same.
    """

    def __init__(self, folder: str):
        self.windows = SummedTable(f"{folder}/windows", ("symbol", "window_start"), partition=lambda: F.date_format("window_start", "yyyyMM"))
        # When the bars first reached each window: one row a window of the calendar.
        self.progress = KeyedTable(f"{folder}/progress", ("bucket",), ("_rank",))
        self.revisions = BatchFolder(f"{folder}/revisions")

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = lambda time: F.window(time, WINDOW_DURATION)["start"]
        bars = batch.select("symbol", "volume", "_ts", "_partition", "_offset", start(F.col("time")).alias("window_start"),
                            start(F.col("time") - F.expr("interval 1 minute")).alias("bucket")).persist()
        try:
            reached = bars.groupBy("bucket").agg(F.min("_ts").alias("first_sent")).withColumn("_rank", -F.unix_micros("first_sent"))
            before, state = self.progress.read(spark, PROGRESS), self.windows.read(spark, WINDOW)
            known = before.withColumn("earlier", F.lit(True)).unionByName(reached.withColumn("earlier", F.lit(False)))
            calendar = bars.select("window_start").union(state.select("window_start")).distinct()
            closed = calendar.join(F.broadcast(known), F.col("bucket") >= F.col("window_start") + F.expr(f"interval {WINDOW_DURATION}"), "left").groupBy(
                "window_start").agg(F.min("first_sent").alias("closed_at"), F.coalesce(F.bool_or("earlier"), F.lit(False)).alias("was_closed"))
            is_late = F.coalesce(F.col("_ts") > F.col("closed_at"), F.lit(False))
            placed = bars.join(F.broadcast(closed), "window_start").withColumn("is_late", is_late)
            volume, one = F.col("volume").cast(TOTAL), F.lit(1).cast("bigint")
            sums = lambda rows: rows.groupBy("symbol", "window_start").agg(
                F.sum(volume).cast(TOTAL).alias("total"), F.count("volume").alias("counted"),
                F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late"))
            self.revisions.write_once(spark, batch_id, lambda: self._revisions(state, closed, sums(placed.where("not is_late")), placed.where("is_late").select(
                "symbol", "window_start", volume.alias("total"), F.col("volume").isNotNull().cast("bigint").alias("counted"),
                F.lit(0).cast("bigint").alias("on_time"), one.alias("late"), "_ts", "_partition", "_offset")))
            self.windows.upsert(sums(placed), batch_id)
            self.progress.upsert(reached, batch_id)
        finally:
            bars.unpersist()

    @staticmethod
    def _revisions(state: DataFrame, closed: DataFrame, on_time: DataFrame, late: DataFrame) -> DataFrame:
        """First rows of the windows that close now, and a row for each late bar, from running sums."""
        keys = "symbol", "window_start"
        first = state.unionByName(on_time).groupBy(*keys).agg(*(F.sum(c).cast(state.schema[c].dataType).alias(c) for c in ("total", "counted", "on_time", "late")))
        steps = first.unionByName(late, allowMissingColumns=True).join(F.broadcast(closed.where("closed_at is not null")), "window_start")
        # The sums so far have no send time, so they come first.
        so_far = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_ts"), "_partition", "_offset").rowsBetween(Window.unboundedPreceding, 0)
        running = steps.select(*keys, "_ts", "was_closed", "on_time", *(F.sum(c).over(so_far).alias(f"all_{c}") for c in ("total", "counted", "late")))
        total = F.col("all_total").try_cast("bigint")
        mean = F.try_divide(F.col("all_total").cast("double"), F.col("all_counted"))
        return running.where("_ts is not null or (not was_closed and on_time > 0)").select(
            *keys, (F.col("window_start") + F.expr(f"interval {WINDOW_DURATION}")).alias("window_end"), F.col("all_late").alias("revision"),
            total.alias("total_volume"), mean.alias("avg_volume"), surge_flag(total, mean).alias("mutation_check"))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.revisions.read(spark, REVISION)


def _run(spark: SparkSession, data_dir: str, job: str, make: type) -> DataFrame:
    use_utc(spark)
    folder = run_folder(spark, job)
    result = make(f"{folder}/table")
    decoded = jobs.decoded_stream(landed_table_stream(spark, data_dir, "bar_messages", MESSAGES))
    jobs.await_first_failure({job: jobs.start_upsert(jobs.volume_stream(decoded), result, f"{folder}/checkpoint", interval=None)})
    return result.read(spark)


def stream_corrected_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume per symbol over current bars, kept right through replays and corrections."""
    return _run(spark, data_dir, "corrected_volume", CorrectedVolumes)


def stream_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day volume windows with a numbered revision for every late bar."""
    return _run(spark, data_dir, "window_revisions", WindowRevisions)
