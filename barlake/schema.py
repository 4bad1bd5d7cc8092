"""Declared schemas. Nothing is inferred: every source is read with one of these."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic the daily bars are published on.
BAR_TOPIC = "md.bars.eod"

# The four result tables of the streaming consumer, by query name.
RESULT_QUERIES = ("avg_by_day", "trend_by_day", "volume_by_month", "mutation_check")

PRICE_FIELDS = ("open", "high", "low", "close")

# JSON payload of a bar message. ``time`` is kept as text and parsed with explicit
# formats afterwards, so that only the accepted spellings become timestamps. ``id``
# and ``symbol`` are read as variants, so that only JSON strings are taken (a JSON
# number there is of the wrong kind, where a string field would turn it into text).
MESSAGE_JSON = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("id", T.VariantType()),
    T.StructField("symbol", T.VariantType()),
])

# Raw topic records, as a Kafka source or a landed copy of the topic delivers them.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A typed daily bar (wide schema: 64-bit prices and volume).
BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# Landed vendor history files.
HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_file", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("status", T.StringType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "bar_messages": MESSAGES,
    "bar_history": HISTORY,
    "trades": TRADES,
    "symbols": SYMBOLS,
    "offset_commits": OFFSET_COMMITS,
}
