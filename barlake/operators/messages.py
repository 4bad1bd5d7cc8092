"""Topic messages -> typed bars, and the standard selections over them.

``decode`` is one ``from_json`` per message plus column expressions. The bar
selections are aggregations with partial (map-side) aggregation: replays of a bar
collapse before the shuffle, and the shuffle key (symbol, id) or (symbol, time) has
one group per bar, so a hot symbol spreads over all of its days. The winning row
travels as a struct, so Spark runs them sort-based within each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.codec import (json_string, parse_bar_time, parse_payload, payload_fields, payload_text,
                                    strict_price)
from barlake.schema import BAR_TOPIC, PRICE_FIELDS

BAR_COLUMNS = ("symbol", "id", "time", "open", "high", "low", "close", "volume")
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def on_topic(messages: DataFrame, topic: str = BAR_TOPIC) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def decode(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode ``key``/``value`` records into typed bars.

    value is read as UTF-8 JSON. Prices must be JSON numbers (a bare NaN gives NaN,
    a quoted number NULL); volume a JSON integer that fits 64 bits; time one of the
    accepted spellings (:data:`~barlake.functions.codec.TIME_FORMATS`), as UTC; id
    and symbol JSON strings. symbol is the payload's symbol, else the key as UTF-8.
    A field of the wrong kind is NULL. A NULL, empty or
    non-JSON value gives NULL in every field except symbol. ``keep`` names message
    columns carried through (partition, offset, timestamp, ...).
    """
    parsed = messages.select(*keep, F.col("key"), parse_once(payload_text(F.col("value"))))
    raw = payload_fields(F.col("_text"))
    prices = [strict_price(F.col(f"_d.{p}"), raw[p]).alias(p) for p in PRICE_FIELDS]
    return parsed.select(
        *keep,
        F.coalesce(json_string(F.col("_d.symbol")), F.col("key").cast("string")).alias("symbol"),
        json_string(F.col("_d.id")).alias("id"),
        parse_bar_time(F.col("_d.time")).alias("time"),
        *prices,
        F.col("_d.volume").alias("volume"),
    )


def parse_once(text: Column, with_fields: bool = False) -> Column:
    """Columns ``_text`` (the payload) and ``_d`` (the parsed struct), and ``_raw`` (its
    fields as text) when asked, produced by a generator.

    Filters on decoded fields (such as the valid-bar test) would otherwise be pushed
    below the projection with the parse copied into them, parsing each message once
    per referenced field. A generator is a boundary the optimizer does not push
    through, so every message is parsed exactly once.
    """
    parts = [text.alias("_text"), parse_payload(text).alias("_d")]
    if with_fields:
        parts.append(payload_fields(text).alias("_raw"))
    return F.inline(F.array(F.struct(*parts)))


def narrow(bars: DataFrame) -> DataFrame:
    """The original consumer's narrow types: 32-bit float prices (nearest float) and a 32-bit
    volume, NULL when the volume does not fit."""
    volume = F.col("volume")
    return bars.select(
        *[F.col(c).cast("float").alias(c) if c in PRICE_FIELDS
          else F.when(volume.between(INT32_MIN, INT32_MAX), volume.cast("int")).alias(c) if c == "volume"
          else F.col(c)
          for c in bars.columns])


def is_valid(symbol: Column | None = None, id_: Column | None = None, time: Column | None = None) -> Column:
    """A decoded message is a valid bar when symbol, id and time are all present."""
    symbol = F.col("symbol") if symbol is None else symbol
    id_ = F.col("id") if id_ is None else id_
    time = F.col("time") if time is None else time
    return symbol.isNotNull() & id_.isNotNull() & time.isNotNull()


def valid_bars(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid())


def topic_order() -> Column:
    """Topic order of messages: send time, then offset (partition breaks exact ties)."""
    return F.struct(F.col("timestamp"), F.col("offset"), F.col("partition"))


def current_bars(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One bar per (symbol, id): the valid bar of the last message in topic order.

    Replays and corrections are resolved by ``max_by`` in one hash aggregation;
    ``decoded`` must carry timestamp, offset and partition.
    """
    fields = [c for c in BAR_COLUMNS if c not in ("symbol", "id")] + list(extra)
    latest = (valid_bars(decoded)
              .groupBy("symbol", "id")
              .agg(F.max_by(F.struct(*fields), topic_order()).alias("_b")))
    return latest.select("symbol", "id", *[F.col(f"_b.{c}").alias(c) for c in fields])


def first_bars(decoded: DataFrame) -> DataFrame:
    """One bar per (symbol, time): the first message in topic order, so replays and
    later corrections are dropped."""
    fields = ["partition", "offset", "id", *PRICE_FIELDS, "volume"]
    first = (valid_bars(decoded)
             .groupBy("symbol", "time")
             .agg(F.min_by(F.struct(*fields), topic_order()).alias("_b")))
    return first.select("symbol", "time", *[F.col(f"_b.{c}").alias(c) for c in fields])
