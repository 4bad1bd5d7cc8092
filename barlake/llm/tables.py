"""Readers of the corpus tables and the cut of long lineages."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from barlake.session import run_folder, shared_root


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` (``documents``, ``labels``, ``conversations``, ...)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialise(table: DataFrame) -> DataFrame:
    """``table`` computed once into the shared checkpoint folder, so that a lost executor costs no
    recomputation and every later read sees the same rows."""
    shared_root(table.sparkSession)
    return table.checkpoint(eager=True)


def free_shuffles(spark: SparkSession, pause: float = 0.2) -> None:
    """Let Spark delete the shuffle files of tables that nothing refers to any more.

    It does so once the driver's garbage is collected, which a driver with much memory may put off until the
    disks are full.
    """
    for _ in range(2):  # Java lets go of its side a moment after Python
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)


def written(table: DataFrame, job: str) -> DataFrame:
    """``table`` as a Parquet table in the shared folder: smaller than a checkpoint where rows are many, and without
    the shuffle files behind it."""
    spark, path = table.sparkSession, run_folder(table.sparkSession, job)
    schema = table.schema
    table.write.parquet(path)
    del table
    free_shuffles(spark, pause=1)
    return spark.read.schema(schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
