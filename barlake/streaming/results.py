"""The four result tables fed by one decoded stream, and their restart from the commit log.

Each micro-batch is decoded once and updates all four tables. Every table applies a batch exactly once, also
when the job dies between two tables and the batch runs again. Running totals are in the tables, not in a
query's checkpoint, so a query that has lost its checkpoint goes on where the commit log says it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.bar_math import surge_flag
from barlake.operators import messages as msg
from barlake.operators import topic
from barlake.operators.windows import WINDOW_DURATION
from barlake.plans.common import decoded_messages, table
from barlake.schema import MESSAGES, RESULT_QUERIES
from barlake.session import run_folder, use_utc
from barlake.sinks.keyed import SummedTable
from barlake.sinks.outputs import TRIGGER_INTERVAL, trigger
from barlake.sources.topic import landed_table_stream
from barlake.streaming import jobs

TOTAL = "decimal(38, 0)"
COLUMNS = {
    "avg_by_day": "symbol string, id string, time timestamp, avg_by_day double",
    "trend_by_day": "symbol string, id string, time timestamp, open double, close double, trend string",
    "volume_by_month": f"symbol string, month int, total {TOTAL}",
    "mutation_check": f"symbol string, window_start timestamp, window_end timestamp, total {TOTAL}, counted bigint",
}


class ResultTables:
    """Per-bar means and trends of current bars, monthly volumes, and five-day volume windows, in ``folder``."""

    def __init__(self, folder: str):
        self.tables = {
            "avg_by_day": jobs.bar_table(f"{folder}/avg_by_day"),
            "trend_by_day": jobs.bar_table(f"{folder}/trend_by_day"),
            "volume_by_month": SummedTable(f"{folder}/volume_by_month", ("symbol", "month"), partition=lambda: F.col("month")),
            "mutation_check": SummedTable(f"{folder}/mutation_check", ("symbol", "window_start", "window_end"),
                                          partition=lambda: F.date_format("window_start", "yyyyMM")),
        }

    def create(self, spark: SparkSession) -> None:
        """Create the tables that are not there yet, without rows."""
        for name, result in self.tables.items():
            result.create(spark, COLUMNS[name])

    @staticmethod
    def changes(name: str, decoded: DataFrame) -> DataFrame:
        """What decoded messages add to a table."""
        if name == "avg_by_day":
            return jobs.avg_by_day_stream(decoded)
        if name == "trend_by_day":
            return jobs.trend_by_day_stream(decoded)
        bars, volume = msg.valid_bars(decoded), F.col("volume").cast(TOTAL)
        if name == "volume_by_month":
            return bars.groupBy("symbol", F.month("time").alias("month")).agg(F.sum(volume).cast(TOTAL).alias("total"))
        return bars.groupBy("symbol", F.window("time", WINDOW_DURATION).alias("w")).agg(
            F.sum(volume).cast(TOTAL).alias("total"), F.count("volume").alias("counted")).select(
            "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "counted")

    def updater(self, *names: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that brings the named tables (all by default) up to date from one decoding."""
        def update(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                for name in names or self.tables:
                    self.tables[name].upsert(self.changes(name, batch), batch_id)
            finally:
                batch.unpersist()
        return update

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A result table with the columns of its batch job; windows are as far as their bars have come."""
        rows = self.tables[name].read(spark, COLUMNS[name])
        total = F.col("total").try_cast("bigint") if "total" in rows.columns else None
        if name == "volume_by_month":
            return rows.select("symbol", "month", total.alias("total_by_month"))
        if name == "mutation_check":
            mean = F.try_divide(F.col("total").cast("double"), F.col("counted"))
            return rows.select("symbol", "window_start", "window_end", total.alias("total_volume"), mean.alias("avg_volume"),
                               surge_flag(total, mean).alias("mutation_check"))
        return rows


def start_result_tables(decoded: DataFrame, tables: ResultTables, checkpoint: str, *names: str,
                        interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """One query that decodes each message once and updates the named tables (all four by default)."""
    tables.create(decoded.sparkSession)
    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(tables.updater(*names))
    return trigger(writer.queryName("-".join(names) or "result_tables"), interval).start()


def stream_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all four result tables from one decoding of the topic; returns the current surge windows."""
    use_utc(spark)
    folder = run_folder(spark, "shared_results")
    tables = ResultTables(folder)
    decoded = jobs.decoded_stream(landed_table_stream(spark, data_dir, "bar_messages", MESSAGES))
    jobs.await_first_failure({"result_tables": start_result_tables(decoded, tables, f"{folder}/_checkpoint", interval=None)})
    return tables.read(spark, "mutation_check")


def resume(tables: ResultTables, starts: dict[str, str], stream_from: Callable[[str], DataFrame], folder: str,
           interval: str | None = TRIGGER_INTERVAL) -> dict[str, StreamingQuery]:
    """Start each query of ``starts`` (name to starting-offsets text) with a new checkpoint under ``folder``.

    ``stream_from`` gives the topic from such offsets on, for example :func:`barlake.sources.topic.kafka_stream`.
    The tables keep what the earlier queries had committed, so totals and open windows go on.
    """
    return {name: start_result_tables(jobs.decoded_stream(stream_from(offsets)), tables, f"{folder}/{name}", name, interval=interval)
            for name, offsets in starts.items()}


def resume_streams_from_commits(spark: SparkSession, data_dir: str, tables: ResultTables | None = None) -> DataFrame:
    """Restart the four queries at the offsets that the commit log tells, and bring their tables up to date.

    Without ``tables`` the state at the last commits is rebuilt from the landed topic first. Returns where each
    query started and how many messages it had to process.
    """
    folder = run_folder(spark, "resumed")
    messages = table(spark, data_dir, "bar_messages")
    found = topic.starting_offsets(messages, table(spark, data_dir, "offset_commits"))
    starts = {row.query_name: row.starting_offsets for row in found.collect()}  # one row a query
    if tables is None:
        tables = ResultTables(f"{folder}/tables")
        for name in RESULT_QUERIES:
            earlier = decoded_messages(spark, data_dir)
            tables.updater(name)(earlier.where(~topic.from_offsets(earlier, starts[name])), -1)

    def stream_from(offsets: str) -> DataFrame:
        landed = landed_table_stream(spark, data_dir, "bar_messages", MESSAGES)
        return landed.where(topic.from_offsets(landed, offsets))

    jobs.await_first_failure(resume(tables, starts, stream_from, f"{folder}/_checkpoints", interval=None))
    return found
