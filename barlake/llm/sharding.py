"""Contiguous shards of nearly equal byte size.

Rows are dealt into sorted ranges of their key. Each range adds up its own sizes; a prefix sum over
those few totals gives the place of every range, and a running sum inside a range the place of every
row. A row belongs to the shard in which the middle of its bytes falls, so each cut lies within half
a row of its target.

Rows with equal keys stay in input order. Null keys come first. A null size counts as 0. More shards
than rows leave some shards empty, and so may one row larger than a whole target. An empty table gives
an empty result. Added columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import corpus_table, materialise, shuffle_partitions

SHARDS = 16


def contiguous_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1, rising with ``key``) and ``slot``, the row's place in it."""
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*columns).alias("row"), F.col(key).alias("key"),
                         F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
                         F.monotonically_increasing_id().alias("arrival"))
    ranges = materialise(packed.repartitionByRange(shuffle_partitions(rows.sparkSession), "key", "arrival")
                         .withColumn("range", F.spark_partition_id()))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("range_start"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("range_rank"),
        F.greatest(F.sum("bytes").over(everywhere), F.lit(1)).alias("total"))

    inside = Window.partitionBy("range").orderBy("key", "arrival")
    start = F.col("range_start") + F.sum("size").over(inside) - F.col("size")
    # One row for each range: the number of ranges is a setting, whatever the data.
    placed = ranges.join(F.broadcast(totals), "range").select(
        "row", (F.col("range_rank") + F.row_number().over(inside) - 1).alias("rank"),
        F.least(F.lit(shards - 1), F.floor((2 * start + F.col("size")) / (2 * F.col("total")) * shards))
        .cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal size."""
    sized = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return contiguous_shards(sized, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
