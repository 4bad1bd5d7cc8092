"""Bars -> keyed JSON messages for the bar topic (the producer side of the codec)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.codec import date_key, encode_bar
from barlake.schema import BAR_TOPIC


def bar_messages(bars: DataFrame, topic: str = BAR_TOPIC) -> DataFrame:
    """One message per bar: ``topic``, ``key`` (the symbol as UTF-8) and ``value``
    (the bar as UTF-8 JSON, with the id derived from time when the bars lack one).

    Keying by symbol sends each symbol to one topic partition, in order.
    """
    id_ = F.col("id") if "id" in bars.columns else date_key(F.col("time"))
    value = encode_bar(F.col("time"), F.col("open"), F.col("high"), F.col("low"), F.col("close"),
                       F.col("volume"), id_, F.col("symbol"))
    return bars.select(F.lit(topic).alias("topic"), F.col("symbol").cast("binary").alias("key"), value.alias("value"))
