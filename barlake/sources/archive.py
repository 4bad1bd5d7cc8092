"""The decoded bar archive: valid bars landed once by the archive stream, partitioned by month.

Batch jobs that would otherwise parse the whole topic read typed columns from here,
and a month range prunes partitions at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schema import BAR

ARCHIVE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    *BAR.fields,
    T.StructField("month_start", T.DateType()),
])


def read_bar_archive(spark: SparkSession, path: str, first_month: dt.date | str | None = None,
                     last_month: dt.date | str | None = None) -> DataFrame:
    """Archived valid bars (replays included), optionally only months in [first, last].

    The rows carry partition, offset and send time, so
    :func:`barlake.operators.messages.current_bars` and
    :func:`~barlake.operators.messages.first_bars` apply to them directly.
    """
    bars = spark.read.schema(ARCHIVE).parquet(path)
    if first_month is not None:
        bars = bars.where(F.col("month_start") >= F.to_date(F.lit(str(first_month))))
    if last_month is not None:
        bars = bars.where(F.col("month_start") <= F.to_date(F.lit(str(last_month))))
    return bars
