"""Data-quality views: message quarantine, narrow/wide decoding differences and
symbols missing from the symbol list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.codec import json_string, parse_bar_time, payload_fields, payload_text, strict_price
from barlake.operators.messages import INT32_MAX, INT32_MIN, is_valid, parse_once
from barlake.schema import PRICE_FIELDS

REASON_NOT_JSON = "not_json"
REASON_BAD_FIELD = "bad_field"
REASON_MISSING_FIELD = "missing_field"
STATUS_GOOD = "good"
STATUS_QUARANTINED = "quarantined"

PAYLOAD_FIELDS = ("time", "open", "high", "low", "close", "volume", "id", "symbol")


def classify(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each message and give the first reason it is not a valid bar.

    'not_json': the value is NULL, empty or not a JSON object; 'bad_field': a field
    is present and not JSON null, yet decodes to NULL (quoted price, non-integer or
    out-of-range volume, unreadable time); 'missing_field': symbol, id or time is
    NULL after decoding; else NULL. A bare NaN price is no reason. Besides reason and
    status, the decoded bar and the raw text come along, so one pass feeds both the
    good-bar output and the quarantine table.
    """
    base = messages.select(*keep, "key", parse_once(payload_text(F.col("value"))))
    raw = payload_fields(F.col("_text"))
    decoded = {
        "symbol": json_string(F.col("_d.symbol")),
        "id": json_string(F.col("_d.id")),
        "time": parse_bar_time(F.col("_d.time")),
        "volume": F.col("_d.volume"),
        **{p: strict_price(F.col(f"_d.{p}"), raw[p]) for p in PRICE_FIELDS},
    }
    # A message whose every field decodes is a good bar. Only the others need the
    # payload's raw fields, so that second parse sits in the branch for them.
    complete = F.lit(True)
    bad = F.lit(False)
    for name in PAYLOAD_FIELDS:
        complete = complete & decoded[name].isNotNull()
        bad = bad | (raw[name].isNotNull() & decoded[name].isNull())
    symbol = F.coalesce(decoded["symbol"], F.col("key").cast("string"))
    diagnosis = (F.when(raw.isNull(), F.lit(REASON_NOT_JSON))
                 .when(bad, F.lit(REASON_BAD_FIELD))
                 .when(~is_valid(symbol, decoded["id"], decoded["time"]), F.lit(REASON_MISSING_FIELD)))
    reason = F.when(complete, F.lit(None).cast("string")).otherwise(diagnosis)
    out = base.select(
        *keep,
        symbol.alias("symbol"), decoded["id"].alias("id"), decoded["time"].alias("time"),
        *[decoded[p].alias(p) for p in PRICE_FIELDS], decoded["volume"].alias("volume"),
        reason.alias("reason"), F.col("_text").alias("raw_value"))
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit(STATUS_GOOD))
                          .otherwise(F.lit(STATUS_QUARANTINED)))


# What the repair reads besides the fields' text: whether these were JSON strings or numbers.
FIELD_KINDS = "ARRAY<STRUCT<volume: VARIANT, id: VARIANT, symbol: VARIANT>>"
JSON_INTEGER = r"^-?(?:0|[1-9][0-9]*)$"
JSON_NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
REPAIRED_COLUMNS = ("symbol", "id", "time", *PRICE_FIELDS, "volume")


def repair(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages (rows of :func:`classify`) with the bar that the producer's typing rules recover, and
    ``repaired``: whether it is a valid bar now.

    A price quoted as a JSON number or NaN becomes that number, a volume with a fraction is cut toward zero, a
    volume quoted as a whole number becomes that number, and a whole-number id becomes its digits. A missing id
    is the date at the start of a readable time; a missing or unreadable time is midnight of the date in the id.
    Values that were readable stay, and any other fault keeps the message in quarantine.
    """
    text = F.col("raw_value")
    kinds = F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), FIELD_KINDS), F.lit(0))
    # A generator, so that each payload is parsed once.
    parts = quarantined.select("*", F.inline(F.array(F.struct(payload_fields(text).alias("_raw"), kinds.alias("_kind")))))
    raw, quoted = F.col("_raw"), lambda name: F.schema_of_variant(F.col(f"_kind.{name}")) == "STRING"

    fixed = {}
    for p in PRICE_FIELDS:
        number = F.trim(raw[p])
        value = F.when(number.rlike(JSON_NUMBER), number.try_cast("double"))
        fixed[p] = F.coalesce(p, F.when(F.abs(value) < float("inf"), value), F.when(number == "NaN", F.lit(float("nan"))))
    volume = raw["volume"]
    whole = F.when(volume.rlike("[eE]"), volume.try_cast("double").try_cast("bigint")).otherwise(
        F.regexp_extract(volume, r"^-?\d+", 0).try_cast("bigint"))
    fixed["volume"] = F.coalesce("volume", F.when(F.when(quoted("volume"), volume.rlike(JSON_INTEGER)).otherwise(volume.rlike(JSON_NUMBER)), whole))
    own_id = F.coalesce("id", F.when(~quoted("id") & raw["id"].rlike(JSON_INTEGER), raw["id"]))
    date_of_time = F.when(raw["id"].isNull() & F.col("time").isNotNull(), F.regexp_replace(F.substring(raw["time"], 1, 10), "-", ""))
    fixed["id"] = F.coalesce(own_id, date_of_time)
    fixed["time"] = F.coalesce("time", F.when(own_id.rlike(r"^\d{8}$"), F.try_to_timestamp(own_id, F.lit("yyyyMMdd"))))

    good = is_valid(F.col("symbol"), fixed["id"], fixed["time"]) & (raw["symbol"].isNull() | quoted("symbol"))
    for name, value in fixed.items():
        good = good & (raw[name].isNull() | value.isNotNull())
    others = [c for c in quarantined.columns if c not in fixed]
    return parts.select(*others, *(value.alias(name) for name, value in fixed.items()), F.coalesce(good, F.lit(False)).alias("repaired"))


def compat_mismatches(decoded: DataFrame) -> DataFrame:
    """One row per (message, field) where the narrow decoding differs from the wide one:
    'volume' when the wide volume does not fit 32 bits, a price name when the price is
    a number that its nearest 32-bit float does not equal exactly."""
    checks = [F.when(F.col("volume").isNotNull() & ~F.col("volume").between(INT32_MIN, INT32_MAX),
                     F.struct(F.lit("volume").alias("field"), F.col("volume").cast("double").alias("wide_value")))]
    for p in PRICE_FIELDS:
        price = F.col(p)
        differs = price.isNotNull() & ~F.isnan(price) & (price.cast("float").cast("double") != price)
        checks.append(F.when(differs, F.struct(F.lit(p).alias("field"), price.alias("wide_value"))))
    exploded = decoded.select("partition", "offset", F.explode(F.array(*checks)).alias("_m"))
    return exploded.where(F.col("_m").isNotNull()).select("partition", "offset", "_m.field", "_m.wide_value")


def orphan_symbols(sources: dict[str, DataFrame], symbols: DataFrame) -> DataFrame:
    """Per (source, symbol) absent from the symbol list (exact match): the row count.

    Counting runs with partial aggregation, so a source contributes one row per
    symbol before the anti-join against the (small) symbol list.
    """
    counted = None
    for name, df in sources.items():
        part = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), "symbol", "rows")
        counted = part if counted is None else counted.unionByName(part)
    listed = symbols.select("symbol")
    return counted.join(listed, "symbol", "left_anti").select("source", "symbol", "rows")
