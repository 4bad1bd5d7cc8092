"""Batch writers for derived tables: rewritten whole or by partition, so reruns are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the table at ``path``.

    With ``partition_by``, only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); without, the whole table is. Writing the same
    rows again leaves the table as it was.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
