"""Coerce loosely typed bar rows (vendor exports, CSV with text columns) to the bar schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.codec import date_key

# Positional layout of a vendor export: time, open, high, low, close, volume.
EXPORT_COLUMNS = ("time", "open", "high", "low", "close", "volume")

BAR_TYPES = {"time": T.TimestampType(), "open": T.DoubleType(), "high": T.DoubleType(), "low": T.DoubleType(),
             "close": T.DoubleType(), "volume": T.LongType(), "id": T.StringType(), "symbol": T.StringType()}
COMPAT_TYPES = {**BAR_TYPES, "open": T.FloatType(), "high": T.FloatType(), "low": T.FloatType(),
                "close": T.FloatType(), "volume": T.IntegerType()}


def typed_bars(df: DataFrame, by_position: bool = False, lenient: bool = True, compat: bool = False,
               symbol: str | None = None) -> DataFrame:
    """Typed bars from ``df``.

    ``by_position`` binds the first six columns as time, open, high, low, close,
    volume (a vendor export); otherwise columns bind by name. ``lenient`` turns a value
    that does not convert into NULL (``try_cast``); strict mode raises on it. A
    missing id is derived from time as yyyyMMdd; ``symbol`` fills a missing symbol
    column. ``compat`` gives the narrow 32-bit types of the original consumer.
    """
    types = COMPAT_TYPES if compat else BAR_TYPES
    if by_position:
        df = df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, EXPORT_COLUMNS)],
                       *df.columns[len(EXPORT_COLUMNS):])
    def convert(name):
        col, target = F.col(name), types[name]
        return (col.try_cast(target) if lenient else col.cast(target)).alias(name)
    out = df.select(*[convert(c) for c in EXPORT_COLUMNS if c in df.columns],
                    *[convert(c) for c in ("id", "symbol") if c in df.columns])
    if "id" not in out.columns:
        out = out.withColumn("id", date_key(F.col("time")))
    if "symbol" not in out.columns:
        out = out.withColumn("symbol", F.lit(symbol).cast("string"))
    return out.select("symbol", "id", *EXPORT_COLUMNS)


# Text forms that stand for a number: a plain or exponential decimal, NaN or an infinity, and for a volume whole digits.
PRICE_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$|^NaN$|^[+-]?Infinity$"
VOLUME_TEXT = r"^[+-]?\d+$"


def untyped_field(records: DataFrame) -> Column:
    """The first field of a text record that can't be typed, or NULL: a missing symbol, a time, price or volume that
    is empty or doesn't convert."""
    typed = {name: F.col(name).try_cast(BAR_TYPES[name]).isNotNull() for name in EXPORT_COLUMNS}
    for name in EXPORT_COLUMNS[1:]:
        typed[name] = typed[name] & F.col(name).rlike(VOLUME_TEXT if name == "volume" else PRICE_TEXT)
    typed = {"symbol": F.col("symbol").isNotNull(), **typed}
    return F.coalesce(*(F.when(~F.coalesce(fine, F.lit(False)), F.lit(name)) for name, fine in typed.items()))


def split_records(records: DataFrame, malformed: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed bars, rejected records) of text records; together they are all records.

    A rejected record keeps its text fields and says in ``reason`` which one can't be typed. ``malformed`` names
    the column that holds the text of records that couldn't be parsed at all.
    """
    broken = F.col(malformed).isNotNull() if malformed else F.lit(False)
    judged = records.withColumn("reason", F.when(broken, F.lit("malformed")).otherwise(untyped_field(records)))
    return typed_bars(judged.where("reason is null")), judged.where("reason is not null")
