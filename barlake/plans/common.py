"""Shared inputs of the batch plans: decoded topic messages and current bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import messages as msg
from barlake.session import use_utc
from barlake.sources.tables import read_table

MESSAGE_META = ("partition", "offset", "timestamp")


def decoded_messages(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = MESSAGE_META) -> DataFrame:
    """bar_messages on the bar topic, decoded; ``keep`` lists message columns carried along."""
    use_utc(spark)
    return msg.decode(msg.on_topic(read_table(spark, data_dir, "bar_messages")), keep=keep)


def valid_bars(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every valid bar message (replays included)."""
    return msg.valid_bars(decoded_messages(spark, data_dir, keep))


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per (symbol, id): the last valid message in topic order."""
    return msg.current_bars(decoded_messages(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
