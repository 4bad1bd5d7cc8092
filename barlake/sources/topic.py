"""The bar topic as a stream: Kafka in production, or a landed copy of the topic.

Both give the same columns (key, value, topic, partition, offset, timestamp,
timestampType), so the decoding and analytics downstream do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.schema import BAR_TOPIC, MESSAGES


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = BAR_TOPIC,
                 starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``. Needs the spark-sql-kafka
    connector for the running Spark and Scala version on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema=MESSAGES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landed in ``folder`` whose names match ``file_glob``.

    A file source needs a folder, so a single landed table is selected by its name.
    Each file is read once; the checkpoint remembers which files were processed.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_table_stream(spark: SparkSession, data_dir: str, name: str, schema=MESSAGES) -> DataFrame:
    """A landed table (``<data_dir>/<name>.parquet``) read as a stream; all of its rows
    arrive in the first micro-batch."""
    return file_stream(spark, data_dir, f"{name}.parquet", schema)
