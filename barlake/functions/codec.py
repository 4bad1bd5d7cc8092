"""Column expressions of the bar message codec: JSON payload <-> typed bar.

All of it is built-in Spark SQL (``from_json``, ``to_json``, datetime parsing), so
decoding stays inside whole-stage code generation and needs no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schema import MESSAGE_JSON, PRICE_FIELDS

# The accepted spellings of a bar's ``time`` field: date and time, date only, and
# ISO 8601 with a zone offset (converted to UTC; seconds and their fraction may be absent,
# and the offset may be Z or lack its colon or minutes). Anything else becomes NULL.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?(?:Z|[+-]\d\d(?::?\d\d)?)$"

# Output format of ``time`` in published messages.
PUBLISH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Format of the bar id: the bar's UTC date.
DATE_KEY_FORMAT = "yyyyMMdd"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse the JSON payload into the declared struct.

    Absent fields, JSON nulls and values of the wrong kind become NULL; unknown
    fields are ignored. A NULL, empty or malformed payload gives NULL fields.
    """
    return _only(F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_JSON)))


def payload_fields(text: Column) -> Column:
    """The payload's top-level fields as raw text, or NULL if it is not a JSON object.

    A JSON null gives a NULL map value; a bare NaN or Infinity comes back quoted.
    """
    return _only(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<MAP<STRING,STRING>>"))


def _only(parsed: Column) -> Column:
    """The one element of a parsed list, else NULL.

    A payload is parsed as the only element of a JSON list, since the JSON reader ignores
    text after an object but not inside a list. The parse runs once, in the inner list.
    """
    return F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def json_string(field: Column) -> Column:
    """A parsed JSON field's text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(field, "$", "string"))


def parse_bar_time(text: Column) -> Column:
    """Parse ``time`` text with the accepted formats, as UTC; NULL when none matches."""
    hours_only = F.regexp_replace(text, r"(T.*[+-]\d\d)$", "$1:00")
    colon = F.regexp_replace(hours_only, r"(T.*[+-]\d\d)(\d\d)$", "$1:$2")
    iso = F.regexp_replace(colon, r"(T\d\d:\d\d)([Z+-])", "$1:00$2")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIME_FORMATS],
                      F.when(text.rlike(ISO_TIME), iso.try_cast("timestamp")))


def strict_price(parsed: Column, raw: Column) -> Column:
    """A decoded price, NULL when a quoted text such as "NaN" produced a non-finite value.

    Spark's JSON reader turns the quoted strings "NaN" and "Infinity" into numbers;
    only a bare NaN/Infinity token is a JSON number here. Finite values pass as is,
    and the raw text is only looked at for the rare non-finite ones.
    """
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    # The raw text sits in a branch value, so it is evaluated only for non-finite rows.
    checked = F.when(raw.startswith('"'), parsed).otherwise(F.lit(None).cast("double"))
    return F.when(non_finite, checked).otherwise(parsed)


def date_key(ts: Column) -> Column:
    """The bar id: a timestamp's UTC date as yyyyMMdd."""
    return F.date_format(ts, DATE_KEY_FORMAT)


def encode_bar(time: Column, open_: Column, high: Column, low: Column, close: Column,
               volume: Column, id_: Column, symbol: Column) -> Column:
    """Encode a bar as a UTF-8 JSON object (binary).

    NULL fields are written as JSON null and a non-finite price as a bare
    NaN/Infinity token, so that :func:`parse_payload` reads back the same values.
    Doubles are written in their shortest round-trip form.
    """
    doc = F.to_json(
        F.struct(
            F.date_format(time, PUBLISH_TIME_FORMAT).alias("time"),
            open_.alias("open"), high.alias("high"), low.alias("low"), close.alias("close"),
            volume.alias("volume"), id_.alias("id"), symbol.alias("symbol"),
        ),
        {"ignoreNullFields": "false"},
    )
    fields = "|".join(PRICE_FIELDS)
    bare = F.regexp_replace(doc, f'("(?:{fields})":)"(NaN|-?Infinity)"', "$1$2")
    return bare.cast("binary")
