"""Batch readers for the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schema import HISTORY, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name, binding its declared schema by column name.

    Column pruning and filter pushdown reach the scan, so callers just select and filter.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_history_files(spark: SparkSession, path: str, fmt: str = "parquet",
                       schema: T.StructType = HISTORY, options: dict | None = None) -> DataFrame:
    """Read landed vendor history files (Parquet, CSV or JSON) with the declared bar schema.

    Columns bind by name; nothing is inferred. Parquet and JSON readers bind a declared
    schema by name themselves. CSV files must carry a header row: they are read as
    text columns named by the header, and each declared column is converted by name
    (a value that does not convert becomes NULL; a missing column is NULL). A row
    without a ``source_file`` gets the path of the file it was read from.
    """
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("inferSchema", "false")
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        text = reader.csv(path)
        present = set(text.columns)
        rows = text.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in present
                              else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields],
                           F.col("_metadata.file_path").alias("_file"))
    else:
        reader = spark.read.schema(schema).format(fmt)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        rows = reader.load(path).withColumn("_file", F.col("_metadata.file_path"))
    if "source_file" in schema.fieldNames():
        # Files without a source_file column are attributed to the file they came from.
        rows = rows.withColumn("source_file", F.coalesce(F.col("source_file"), F.col("_file")))
    return rows.drop("_file")
