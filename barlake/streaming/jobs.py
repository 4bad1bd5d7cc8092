"""Structured Streaming jobs over the bar topic and the trade feed.

Every job has two layers:

* a builder, ``<name>_stream(decoded)``, that turns a streaming DataFrame into the
  result stream with the same operators the batch jobs use, and
* a runner, ``stream_<name>(spark, data_dir)``, that reads a landed copy of the
  topic as a stream, runs the query to completion with its own checkpoint in the
  shared folder, and returns the written result table.

In production the same builders are started on :func:`barlake.sources.topic.kafka_stream`
with a five-second trigger (see :func:`start_result_queries`).

Keyed result tables are upserted from ``foreachBatch`` (:class:`~barlake.sinks.keyed.KeyedTable`);
append-only results use the exactly-once Parquet file sink.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.functions.bar_math import SURGE_FACTOR, ohlc_mean, surge_flag, trend
from barlake.operators import messages as msg
from barlake.operators import history as hist
from barlake.operators import quality, windows
from barlake.operators.resample import month_start
from barlake.operators.publish import bar_messages
from barlake.operators.sequence import BASELINE_BARS, with_volume_baseline
from barlake.plans.messages import decode_messages
from barlake.schema import MESSAGES, TRADES
from barlake.session import run_folder, use_utc
from barlake.sinks.keyed import KeyedTable, path_exists
from barlake.sinks.outputs import TRIGGER_INTERVAL, append_folder, console, trigger
from barlake.sources.tables import read_table
from barlake.sources.topic import landed_table_stream

# Event-time watermark delay of the streaming queries.
WATERMARK_DELAY = "1 minute"
# Buckets of symbols in each month of a keyed bar table.
SYMBOL_BUCKETS = 4
# Columns that order messages of one bar key: send time, then offset.
BAR_ORDER = ("_ts", "_offset", "_partition")


# ---------------------------------------------------------------- building blocks

def decoded_stream(messages: DataFrame) -> DataFrame:
    """Messages on the bar topic, decoded, with partition, offset and send time."""
    return msg.decode(msg.on_topic(messages), keep=("partition", "offset", "timestamp"))


def bar_table(path: str) -> KeyedTable:
    """A result table keyed on (symbol, id), newest message wins, partitioned by the bar's
    month (the first six characters of the id) and a bucket of its symbol, so a batch
    rewrites only its own symbols' share of the months it touches."""
    return KeyedTable(path, ("symbol", "id"), BAR_ORDER, partition=bar_partition)


def bar_partition() -> Column:
    return F.concat_ws("-", F.substring("id", 1, 6), F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS)).cast("string"))


def _with_order(bars: DataFrame, *cols) -> DataFrame:
    return bars.select(*cols, F.col("timestamp").alias("_ts"), F.col("offset").alias("_offset"),
                       F.col("partition").alias("_partition"))


def start_upsert(stream: DataFrame, table: KeyedTable | SurgeTable, checkpoint: str, mode: str = "append",
                 interval: str | None = TRIGGER_INTERVAL, name: str | None = None) -> StreamingQuery:
    """Upsert every micro-batch of ``stream`` into ``table``."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(table.upsert))
    if name:
        writer = writer.queryName(name)
    return trigger(writer, interval).start()


def _finish(query: StreamingQuery) -> None:
    """Wait for a run-to-completion query; a failure is raised, never swallowed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return landed_table_stream(spark, data_dir, "bar_messages", MESSAGES)


# ---------------------------------------------------------------- builders

def avg_by_day_stream(decoded: DataFrame) -> DataFrame:
    bars = msg.valid_bars(decoded)
    mean = ohlc_mean(F.col("open"), F.col("high"), F.col("low"), F.col("close")).alias("avg_by_day")
    return _with_order(bars, "symbol", "id", "time", mean)


def trend_by_day_stream(decoded: DataFrame) -> DataFrame:
    bars = msg.valid_bars(decoded)
    return _with_order(bars, "symbol", "id", "time", "open", "close",
                       trend(F.col("open"), F.col("close")).alias("trend"))


def raw_archive_stream(decoded: DataFrame) -> DataFrame:
    """Decoded bars with the constant tag column ``test``."""
    bars = msg.valid_bars(decoded)
    return _with_order(bars, *msg.BAR_COLUMNS, F.lit("test").alias("test"))


def volume_by_month_stream(decoded: DataFrame) -> DataFrame:
    """Running volume per symbol and month number (years merged); emits changed totals.
    Late bars are counted: the key holds no event time, so nothing is dropped."""
    bars = msg.valid_bars(decoded)
    return bars.groupBy("symbol", F.month("time").alias("month")).agg(F.try_sum("volume").alias("total_by_month"))


def volume_by_year_month_stream(decoded: DataFrame) -> DataFrame:
    bars = msg.valid_bars(decoded)
    return (bars.groupBy("symbol", month_start(F.col("time")).alias("month_start"))
            .agg(F.try_sum("volume").alias("total_volume")))


def mutation_check_stream(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Five-day windows per symbol, each emitted once after the watermark passes its end."""
    return windows.window_volume_stats(msg.valid_bars(decoded).withWatermark("time", delay))


def trading_week_stream(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Monday-aligned weekly statistics, each week emitted once it closes."""
    return windows.weekly_volume_stats(msg.valid_bars(decoded).withWatermark("time", delay))


def window_join_stream(decoded: DataFrame, delay: str = WATERMARK_DELAY,
                       duration: str = windows.WINDOW_DURATION) -> DataFrame:
    """The surge check built like the original consumer: every bar joined to its
    window's aggregate (a stream-stream join with state on both sides), the flag
    computed per joined row, and identical rows collapsed. Equal to
    :func:`mutation_check_stream`, with three stateful operators instead of one."""
    bars = msg.valid_bars(decoded).withWatermark("time", delay)
    stats = (bars.groupBy("symbol", F.window("time", duration).alias("window"))
             .agg(F.try_sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume")))
    per_bar = bars.select(F.col("symbol").alias("bar_symbol"), F.window("time", duration).alias("bar_window"))
    joined = per_bar.join(stats, (F.col("bar_symbol") == F.col("symbol")) & (F.col("bar_window") == F.col("window")))
    flagged = joined.select("symbol", "window", "total_volume", "avg_volume",
                            surge_flag(F.col("total_volume"), F.col("avg_volume")).alias("mutation_check"))
    return flagged.dropDuplicates().select(
        "symbol", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "total_volume", "avg_volume", "mutation_check")


def replay_dedup_stream(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """First message per (symbol, time); the watermark bounds the deduplication state."""
    bars = msg.valid_bars(decoded).withWatermark("time", delay)
    return bars.dropDuplicates(["symbol", "time"]).select("symbol", "time", "partition", "offset")


def bar_archive_stream(decoded: DataFrame) -> DataFrame:
    """Every valid bar with its message's send time and its month, for a
    month-partitioned archive that batch jobs read instead of re-parsing the topic."""
    bars = msg.valid_bars(decoded)
    return bars.select("partition", "offset", "timestamp", *msg.BAR_COLUMNS,
                       month_start(F.col("time")).alias("month_start"))


def quarantine_stream(messages: DataFrame) -> DataFrame:
    """Messages that are not valid bars, with the reason and the raw text."""
    classified = quality.classify(msg.on_topic(messages))
    return (classified.where(F.col("status") == quality.STATUS_QUARANTINED)
            .select("partition", "offset", "reason", F.col("raw_value").alias("value")))


def trade_bars_stream(trades: DataFrame, interval: str = "1 minute", delay: str = WATERMARK_DELAY) -> DataFrame:
    """One-minute OHLCV bars from a trade stream, each emitted when the watermark
    passes its end. Re-delivered trades are dropped while their time is within the
    watermark."""
    unique = (trades.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["trade_id"])
              .where(F.col("price").isNotNull()))
    order = F.struct("ts", "trade_id")
    bars = unique.groupBy("symbol", F.window("ts", interval).alias("bucket")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.try_sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))
    return bars.select("symbol", F.col("bucket.start").alias("bar_start"), F.col("bucket.end").alias("bar_end"),
                       "open", "high", "low", "close", "volume", "trade_count")


def published_bars_stream(trades: DataFrame, interval: str = "1 day", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Trade bars of ``interval`` (daily by default, UTC days), each encoded as a keyed
    JSON bar message once the watermark closes it: the producer side of the topic."""
    bars = trade_bars_stream(trades, interval, delay).withColumnRenamed("bar_start", "time")
    return bar_messages(bars.select("symbol", "time", "open", "high", "low", "close", "volume"))


def start_kafka_publish(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                        interval: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Write a stream of ``topic``/``key``/``value`` messages to Kafka; a failed send
    fails the query. Needs the spark-sql-kafka connector on the classpath."""
    writer = (messages.writeStream.format("kafka").outputMode("append")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint))
    return trigger(writer, interval).start()


class SurgeTable:
    """Current bars and their surge flags, kept up to date by micro-batches.

    Each batch is upserted into a table of current bars in message order. Then the
    baselines of the symbols it touched are computed again over all their bars, with the
    batch operator, and those that changed are upserted. A late bar, a correction or an old
    message that arrives last therefore leaves what a batch run over the whole topic would
    give, while a batch of new bars rewrites only the latest month.
    """

    FLAGS = "symbol string, id string, time timestamp, volume long, baseline double, surge boolean"

    def __init__(self, path: str, lookback: int = BASELINE_BARS, factor: float = SURGE_FACTOR):
        self.bars = bar_table(f"{path}/bars")
        self.flags = KeyedTable(f"{path}/flags", ("symbol", "id"), partition=bar_partition)
        self.lookback, self.factor = lookback, factor

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            self.bars.upsert(batch, batch_id)
            current = self.bars.read(batch.sparkSession).select("symbol", "id", "time", "volume")
            symbols = batch.select("symbol").distinct()
            flags = with_volume_baseline(current.join(symbols, "symbol", "left_semi"), lookback=self.lookback, factor=self.factor)
            self.flags.upsert(flags.subtract(self.read(batch.sparkSession).join(symbols, "symbol", "left_semi")), batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.flags.read(spark, self.FLAGS)


def volume_stream(decoded: DataFrame) -> DataFrame:
    """The volume of each arriving bar, with its message order, for a :class:`SurgeTable`."""
    return _with_order(msg.valid_bars(decoded), "symbol", "id", "time", "volume")


def merged_bar_table(path: str) -> KeyedTable:
    """The merged bar table: one bar per (symbol, id) from landed history and the topic,
    the winner chosen by the candidates' ordering struct (topic bars over history)."""
    return KeyedTable(path, ("symbol", "id"), ("_ord",), partition=lambda: F.substring(F.col("id"), 1, 6))


def seed_merged_bars(table: KeyedTable, history: DataFrame) -> None:
    """Load landed history into the merged bar table (idempotent: reloading changes nothing).

    Each load gets its own negative stamp, so it never reuses the staged rows of a
    micro-batch or of an earlier load.
    """
    table.upsert(hist.history_merge_rows(history), -time.time_ns())


def merged_bars_stream(decoded: DataFrame) -> DataFrame:
    """Topic bars as upserts into the merged bar table."""
    return hist.message_merge_rows(decoded)


# ---------------------------------------------------------------- production entry point

def start_result_queries(decoded: DataFrame, folder: str, interval: str | None = TRIGGER_INTERVAL
                         ) -> dict[str, StreamingQuery]:
    """Start the consumer's four result queries on one decoded stream, each with its own
    checkpoint under ``folder``: per-bar means and trends (upserts), monthly volume
    (update mode, upserts) and five-day surge windows (append). Tables that are not there yet are created first."""
    month_table = KeyedTable(f"{folder}/volume_by_month", ("symbol", "month"), partition=lambda: F.col("month"))
    spark = decoded.sparkSession
    for table, stream in ((bar_table(f"{folder}/avg_by_day"), avg_by_day_stream), (bar_table(f"{folder}/trend_by_day"), trend_by_day_stream),
                          (month_table, volume_by_month_stream)):
        table.create(spark, stream(decoded).schema)
    if not path_exists(spark, f"{folder}/mutation_check"):
        spark.createDataFrame([], mutation_check_stream(decoded).schema).write.parquet(f"{folder}/mutation_check")
    return {
        "avg_by_day": start_upsert(avg_by_day_stream(decoded), bar_table(f"{folder}/avg_by_day"),
                                   f"{folder}/_checkpoints/avg_by_day", interval=interval, name="avg_by_day"),
        "trend_by_day": start_upsert(trend_by_day_stream(decoded), bar_table(f"{folder}/trend_by_day"),
                                     f"{folder}/_checkpoints/trend_by_day", interval=interval, name="trend_by_day"),
        "volume_by_month": start_upsert(volume_by_month_stream(decoded), month_table,
                                        f"{folder}/_checkpoints/volume_by_month", mode="update",
                                        interval=interval, name="volume_by_month"),
        "mutation_check": append_folder(mutation_check_stream(decoded), f"{folder}/mutation_check",
                                        f"{folder}/_checkpoints/mutation_check", interval=interval,
                                        name="mutation_check"),
    }


def await_first_failure(started: dict[str, StreamingQuery]) -> None:
    """Wait until all ``started`` queries end; when one fails, stop the others and raise its failure.

    Other queries of the session play no part, whether they run, have ended or have failed.
    """
    running = list(started.values())
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in started.values():
            if query.isActive:
                query.stop()


# ---------------------------------------------------------------- runs over a landed topic

def stream_avg_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, id), the newest bar's OHLC mean, upserted as the topic streams by."""
    folder = run_folder(spark, "avg_by_day")
    table = bar_table(f"{folder}/table")
    stream = avg_by_day_stream(decoded_stream(_messages(spark, data_dir)))
    query = start_upsert(stream, table,
                         f"{folder}/checkpoint", interval=None)
    _finish(query)
    return table.read(spark, stream.schema).select("symbol", "id", "time", "avg_by_day")


def stream_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, id), the newest bar's Up/Down label, upserted as the topic streams by."""
    folder = run_folder(spark, "trend_by_day")
    table = bar_table(f"{folder}/table")
    stream = trend_by_day_stream(decoded_stream(_messages(spark, data_dir)))
    query = start_upsert(stream, table,
                         f"{folder}/checkpoint", interval=None)
    _finish(query)
    return table.read(spark, stream.schema).select("symbol", "id", "time", "open", "close", "trend")


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (symbol, id), the newest decoded bar with the tag column, upserted."""
    folder = run_folder(spark, "raw_archive")
    table = bar_table(f"{folder}/stock_1")
    stream = raw_archive_stream(decoded_stream(_messages(spark, data_dir)))
    query = start_upsert(stream, table,
                         f"{folder}/checkpoint", interval=None)
    _finish(query)
    return table.read(spark, stream.schema).select(*msg.BAR_COLUMNS, "test")


def stream_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume per symbol and month number, updated in place each micro-batch."""
    folder = run_folder(spark, "volume_by_month")
    table = KeyedTable(f"{folder}/table", ("symbol", "month"), partition=lambda: F.col("month"))
    stream = volume_by_month_stream(decoded_stream(_messages(spark, data_dir)))
    query = start_upsert(stream, table,
                         f"{folder}/checkpoint", mode="update", interval=None)
    _finish(query)
    return table.read(spark, stream.schema).select("symbol", F.col("month").cast("int").alias("month"), "total_by_month")


def stream_volume_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running volume per symbol and calendar month, updated in place each micro-batch."""
    folder = run_folder(spark, "volume_by_year_month")
    table = KeyedTable(f"{folder}/table", ("symbol", "month_start"),
                       partition=lambda: F.date_format("month_start", "yyyyMM"))
    stream = volume_by_year_month_stream(decoded_stream(_messages(spark, data_dir)))
    query = start_upsert(stream, table,
                         f"{folder}/checkpoint", mode="update", interval=None)
    _finish(query)
    return table.read(spark, stream.schema).select("symbol", "month_start", "total_volume")


def _append_run(spark: SparkSession, job: str, stream: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    folder = run_folder(spark, job)
    query = append_folder(stream, f"{folder}/table", f"{folder}/checkpoint", partition_by, interval=None)
    _finish(query)
    return spark.read.schema(stream.schema).parquet(f"{folder}/table")


def stream_mutation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day surge windows per symbol, appended once each window closes."""
    return _append_run(spark, "mutation_check", mutation_check_stream(decoded_stream(_messages(spark, data_dir))))


def stream_trading_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume statistics per symbol, appended once each week closes."""
    out = _append_run(spark, "trading_week_stats", trading_week_stream(decoded_stream(_messages(spark, data_dir))))
    return out.select("symbol", "week_start", "week_end", "total_volume", "avg_volume", "bars", "mutation_check")


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-day surge check through a stream-stream join and deduplication."""
    return _append_run(spark, "window_join", window_join_stream(decoded_stream(_messages(spark, data_dir))))


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per (symbol, time), deduplicated within the watermark."""
    return _append_run(spark, "replay_dedup", replay_dedup_stream(decoded_stream(_messages(spark, data_dir))))


def stream_bar_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded bars appended to a month-partitioned Parquet folder, exactly once."""
    out = _append_run(spark, "bar_archive", bar_archive_stream(decoded_stream(_messages(spark, data_dir))),
                      ("month_start",))
    return out.select("partition", "offset", *msg.BAR_COLUMNS, "month_start")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid bars, appended to the quarantine table with their reason."""
    return _append_run(spark, "quarantine", quarantine_stream(_messages(spark, data_dir)))


def stream_resample_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute trade bars, appended as the watermark closes them."""
    use_utc(spark)
    trades = landed_table_stream(spark, data_dir, "trades", TRADES)
    return _append_run(spark, "resample_trades", trade_bars_stream(trades))


def stream_volume_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars flagged against the symbol's previous five bars, updated as the topic streams by."""
    folder = run_folder(spark, "volume_surge")
    table = SurgeTable(f"{folder}/table")
    _finish(start_upsert(volume_stream(decoded_stream(_messages(spark, data_dir))), table, f"{folder}/checkpoint", interval=None))
    return table.read(spark).select("symbol", "id", "time", "volume", "baseline", "surge")


def stream_merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bar table: seeded from landed history, then kept up to date by the topic stream."""
    use_utc(spark)
    folder = run_folder(spark, "merged_bars")
    table = merged_bar_table(f"{folder}/table")
    seed_merged_bars(table, read_table(spark, data_dir, "bar_history"))
    stream = merged_bars_stream(decoded_stream(_messages(spark, data_dir)))
    _finish(start_upsert(stream, table, f"{folder}/checkpoint", interval=None))
    return table.read(spark, stream.schema).select(*msg.BAR_COLUMNS, "origin")


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every decoded bar of each micro-batch untruncated; returns the decoded bars."""
    folder = run_folder(spark, "console_preview")
    decoded = decoded_stream(_messages(spark, data_dir))
    _finish(console(decoded.select("partition", "offset", *msg.BAR_COLUMNS), f"{folder}/checkpoint", interval=None))
    return decode_messages(spark, data_dir)


def run_all_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the result tables, start the four result queries on one decoded stream, run them over the landed
    topic, stop on the first failure, and report the rows in each result table."""
    folder = run_folder(spark, "result_tables")
    started = start_result_queries(decoded_stream(_messages(spark, data_dir)), folder, interval=None)
    await_first_failure(started)
    counts = [spark.read.schema("symbol string").parquet(f"{folder}/{name}").groupBy().count().select(F.lit(name).alias("table"), "count")
              for name in started]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumnRenamed("count", "rows")
