"""Vendor text exports: comma-separated bars in which every field is text.

Fields follow RFC 4180: quoted where they hold commas, quotes or line breaks, with quotes doubled. An
empty field is NULL and a quoted empty one is the empty text, so both survive. A quoted line break keeps a
file from being split, so an export should come in many files; Spark reads them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.codec import PUBLISH_TIME_FORMAT
from barlake.schema import PRICE_FIELDS

EXPORT_FIELDS = ("symbol", "time", *PRICE_FIELDS, "volume")
MALFORMED = "_malformed"
RECORDS_PER_FILE = 1_000_000
# Stands for an empty field while a file is parsed; the noncharacter appears in no text.
NO_VALUE = "￿"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_vendor_export(bars: DataFrame, path: str) -> None:
    """``bars`` as a vendor export: times in UTC to the second, NULL as an empty field, NaN as text."""
    text = [F.date_format("time", PUBLISH_TIME_FORMAT).alias(c) if c == "time" else F.col(c).cast("string").alias(c) for c in EXPORT_FIELDS]
    (bars.select(*text).write.options(**FORMAT, quoteAll="false", nullValue="", emptyValue='""')
     .option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path))


def read_vendor_export(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export as text columns named by its header, and ``_malformed``: the text of a record with
    too few or too many fields, else NULL. All files must have the same header; another one stops the read."""
    reader = spark.read.options(**FORMAT, multiLine="true", nullValue=NO_VALUE, emptyValue="", enforceSchema="false",
                                columnNameOfCorruptRecord=MALFORMED, maxCharsPerColumn="-1")
    names = reader.csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in [*names, MALFORMED])
    return reader.schema(schema).csv(path)
