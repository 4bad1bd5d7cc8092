"""Batch jobs over every decoded bar message: the consumer's four analytics and the
views that decode, check and bucket the topic. Each takes (spark, data_dir), where
``data_dir`` holds the landed tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.bar_math import ohlc_mean, ohlc_mean_float32, trend
from barlake.operators import messages as msg
from barlake.operators import quality, topic, windows
from barlake.operators.resample import month_start
from barlake.plans.common import decoded_messages, table, valid_bars
from barlake.schema import PRICE_FIELDS
from barlake.session import run_folder
from barlake.sinks.tables import overwrite_table

DECODED_COLUMNS = ("partition", "offset", "symbol", "id", "time", *PRICE_FIELDS, "volume")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of every message on the bar topic, keyed by partition and offset."""
    return decoded_messages(spark, data_dir, keep=("partition", "offset")).select(*DECODED_COLUMNS)


def decode_messages_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same decoding with the original consumer's narrow types (FLOAT prices, INT volume)."""
    return msg.narrow(decode_messages(spark, data_dir))


def avg_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid bar message: the mean of open, high, low and close."""
    bars = valid_bars(spark, data_dir)
    mean = ohlc_mean(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return bars.select("partition", "offset", "symbol", "id", "time", mean.alias("avg_by_day"))


def avg_by_day_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price mean in the original consumer's 32-bit arithmetic: prices and partial sums as floats.

    Validity is judged on the wide decoding, which the narrow one does not change.
    """
    bars = msg.narrow(valid_bars(spark, data_dir))
    mean = ohlc_mean_float32(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return bars.select("partition", "offset", "symbol", "id", "time", mean.alias("avg_by_day"))


def trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid bar message: Up when it closed above its open, else Down (NULL prices give NULL)."""
    bars = valid_bars(spark, data_dir)
    return bars.select("partition", "offset", "symbol", "id", "time", "open", "close",
                       trend(F.col("open"), F.col("close")).alias("trend"))


def volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per symbol and month number 1-12, all years merged (the original consumer's grouping)."""
    bars = valid_bars(spark, data_dir)
    return (bars.groupBy("symbol", F.month("time").alias("month"))
            .agg(F.try_sum("volume").alias("total_by_month")))


def volume_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per symbol and calendar month, years kept apart."""
    bars = valid_bars(spark, data_dir)
    return (bars.groupBy("symbol", month_start(F.col("time")).alias("month_start"))
            .agg(F.try_sum("volume").alias("total_volume")))


def mutation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day epoch-aligned volume windows per symbol with the original consumer's flag."""
    return windows.window_volume_stats(valid_bars(spark, data_dir))


def bars_with_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bar with its five-day window and that window's volume total and mean."""
    bars = valid_bars(spark, data_dir).select("partition", "offset", "symbol", "time", "volume")
    return windows.with_window_stats(bars)


def trading_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume statistics and the surge flag per symbol over Monday-to-Monday weeks."""
    return windows.weekly_volume_stats(valid_bars(spark, data_dir))


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per (symbol, time): the first message in topic order."""
    decoded = decoded_messages(spark, data_dir)
    return msg.first_bars(decoded).select("symbol", "time", "partition", "offset", "id",
                                          *PRICE_FIELDS, "volume")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message marked good or quarantined, with the first reason."""
    messages = msg.on_topic(table(spark, data_dir, "bar_messages"))
    return quality.classify(messages).select("partition", "offset", "status", "reason")


def compat_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose narrow (32-bit) decoding loses information, one row per field."""
    return quality.compat_mismatches(decode_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bars that arrive behind a one-minute event-time watermark."""
    return topic.late_bars(decoded_messages(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, offset and time ranges and key statistics per topic partition."""
    return topic.partition_stats(table(spark, data_dir, "bar_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each result query's last commit trails each partition's end."""
    return topic.consumer_lag(table(spark, data_dir, "bar_messages"), table(spark, data_dir, "offset_commits"))


def restart_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per result query, the messages still to process after a stop, with the batch id to resume at."""
    return topic.pending_messages(table(spark, data_dir, "bar_messages"), table(spark, data_dir, "offset_commits"))


def write_quarantine_split(spark: SparkSession, data_dir: str, good_path: str, quarantine_path: str) -> None:
    """Route every topic message in one pass: valid bars to ``good_path`` (replacing the
    months they cover), the rest with their raw text and reason to ``quarantine_path``
    (rewritten whole). Bad messages never stop the job, and a rerun changes nothing."""

    messages = msg.on_topic(table(spark, data_dir, "bar_messages"))
    classified = quality.classify(messages).persist()
    good = classified.where(F.col("status") == quality.STATUS_GOOD).select(
        *DECODED_COLUMNS, month_start(F.col("time")).alias("month_start"))
    bad = classified.where(F.col("status") == quality.STATUS_QUARANTINED).select(
        "partition", "offset", "reason", F.col("raw_value").alias("value"))
    overwrite_table(good, good_path, ("month_start",))
    overwrite_table(bad, quarantine_path)
    classified.unpersist()


def write_repaired_split(spark: SparkSession, data_dir: str, good_path: str, quarantine_path: str) -> None:
    """Like :func:`write_quarantine_split`, with quarantined bars repaired where the producer's typing rules allow.

    ``good_path`` gets the valid bars and the repaired ones, marked in ``repaired``; the other messages stay in
    ``quarantine_path`` with their raw text and reason. A rerun changes nothing.
    """
    classified = quality.classify(msg.on_topic(table(spark, data_dir, "bar_messages"))).persist()
    judged = quality.repair(classified.where(F.col("status") == quality.STATUS_QUARANTINED)).persist()
    good = classified.where(F.col("status") == quality.STATUS_GOOD).withColumn("repaired", F.lit(False)).unionByName(
        judged.where("repaired"), allowMissingColumns=True)
    overwrite_table(good.select(*DECODED_COLUMNS, "repaired", month_start(F.col("time")).alias("month_start")), good_path, ("month_start",))
    overwrite_table(judged.where("not repaired").select("partition", "offset", "reason", F.col("raw_value").alias("value")), quarantine_path)
    judged.unpersist()
    classified.unpersist()


def repair_quarantined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars recovered from quarantined messages; they are written onward with the good ones."""
    folder = run_folder(spark, "repaired_bars")
    write_repaired_split(spark, data_dir, f"{folder}/good", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/good").where("repaired").select(*DECODED_COLUMNS)
