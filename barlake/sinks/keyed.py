"""A Parquet table with one row per key, upserted in place by micro-batches.

Each micro-batch (from ``foreachBatch``) is reduced to one row per key, merged with
the rows already stored in the table partitions it touches, and those partitions
are rewritten with dynamic partition overwrite; untouched partitions are pruned at
the scan and not written. Partitions are derived from the key (for bar tables the bar's month),
so a key always lives in one partition and a batch of new bars rewrites only the
latest months.

Replays of a batch after a failure are harmless:

* The merged rows are first written to a staging folder stamped with the query and the batch id.
  If the job dies while partitions are being replaced, the rerun of the same batch
  finds the complete staged rows and only repeats the replacement.
* If the batch already landed, merging it again picks the same winner per key, so
  the table does not change.

Which row wins for a key is decided by ``order`` columns kept in the table (for
topic bars: send time, then offset), so a replayed or late message never overrides
a newer one, whatever batch it arrives in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
BATCH = "_batch"
GENERATION = "_generation"
# The partition of keys without a partition value; Parquet folders can't tell "" from NULL.
NO_PART = "none"
# The local property in which Spark names the running streaming query.
QUERY_ID = "sql.streaming.queryId"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class KeyedTable:
    """One row per ``keys``; the row with the greatest ``order`` wins.

    ``partition`` maps the key columns to the partition value (a Column); by default
    the table is one partition. ``order`` defaults to the generation of the streaming
    query and its micro-batch id, which suits tables fed by update-mode aggregates whose
    rows carry complete new values. The generation rises when a query with a new
    checkpoint takes over, because its batch ids start again from 0.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = (GENERATION, BATCH),
                 partition: Callable[[], Column] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition = partition or (lambda: F.lit("all"))
        self.staging = f"{self.path}__staging"

    def _resolve(self, rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in self.order])).alias("_row"))
        return best.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in cols])

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table (the ``foreachBatch`` function).

        The batch is persisted while it is used, so the source is read and decoded (and
        stateful operators run) once per batch, not once per action.
        """
        batch.persist()
        try:
            if not batch.isEmpty():
                self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty(QUERY_ID) or ""
        staged_query, staged_batch, generation = self._stamp(spark)
        if (staged_query, staged_batch) != (query, batch_id):
            generation += staged_query != query
            merged = self._resolve(self._placed(batch).withColumn(GENERATION, F.lit(generation).cast("bigint"))
                                   .withColumn(BATCH, F.lit(batch_id).cast("bigint")))
            merged = self._resolve(self._stored(merged, merged.schema).unionByName(merged)) if path_exists(spark, self.path) else merged
            stamp = F.struct(F.lit(query).alias("query"), F.lit(batch_id).cast("bigint").alias("batch"),
                             F.lit(generation).cast("bigint").alias("generation"))
            merged.withColumn("_stamp", stamp).write.mode("overwrite").parquet(self.staging)
        staged = spark.read.parquet(self.staging).drop("_stamp")
        # One task writes a partition, so each batch leaves one file there.
        (staged.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def _placed(self, rows: DataFrame) -> DataFrame:
        part = self.partition().cast("string")
        return rows.withColumn(PART, F.when(part != "", part).otherwise(NO_PART))

    def _stored(self, placed: DataFrame, schema) -> DataFrame:
        """The stored rows of the partitions that ``placed`` rows touch.

        These are a short list, bounded by the table's partition count (months for bar tables). As literal values
        they prune partitions at the scan, so only those partitions are read.
        """
        touched = [row[0] for row in placed.select(PART).distinct().collect()]
        return placed.sparkSession.read.schema(schema).parquet(self.path).where(F.col(PART).isin(touched))

    def neighbours(self, rows: DataFrame, schema: str) -> DataFrame:
        """The table's rows in the partitions that ``rows`` fall into; ``schema`` gives the columns."""
        spark = rows.sparkSession
        return self._stored(self._placed(rows), schema).drop(PART) if path_exists(spark, self.path) else spark.createDataFrame([], schema)

    def matching(self, rows: DataFrame, schema: str) -> DataFrame:
        """The table's rows with the keys of ``rows``; ``schema`` gives the columns."""
        spark, keys = rows.sparkSession, self._placed(rows.select(*self.keys).distinct())
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        stored = self._stored(keys, schema)
        return stored.join(keys, [stored[k].eqNullSafe(keys[k]) for k in self.keys], "left_semi").drop(PART)

    def create(self, spark: SparkSession, schema) -> None:
        """Create the table without rows if it is not there."""
        if not path_exists(spark, self.path):
            self._placed(spark.createDataFrame([], schema)).write.partitionBy(PART).parquet(self.path)

    def _stamp(self, spark: SparkSession) -> tuple[str | None, int | None, int]:
        """Query, batch and generation of the last completely staged merge."""
        if not path_exists(spark, f"{self.staging}/_SUCCESS"):
            return None, None, 0
        found = spark.read.parquet(self.staging).select("_stamp.*").first()
        return (found.query, found.batch, found.generation) if found else (None, None, 0)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current table: one row per key (bookkeeping columns dropped).

        A table that has received no rows yet reads as empty with ``schema``.
        """
        if schema is None:
            return spark.read.parquet(self.path).drop(PART, BATCH, GENERATION)
        empty = spark.createDataFrame([], schema)
        return spark.read.schema(empty.schema).parquet(self.path).drop(PART) if path_exists(spark, self.path) else empty


class SummedTable(KeyedTable):
    """One row per ``keys`` whose other columns are running sums.

    A micro-batch brings what to add; NULL adds nothing. The staged rows of a batch hold its finished sums, so a
    rerun adds nothing twice, and a new query goes on from the sums that an earlier one left.
    """

    def _resolve(self, rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in (*self.keys, PART, BATCH, GENERATION)]
        return rows.groupBy(*self.keys, PART).agg(
            *(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums), F.max(BATCH).alias(BATCH), F.max(GENERATION).alias(GENERATION)).select(*rows.columns)


class BatchFolder:
    """Rows that each micro-batch adds for good: a folder for every batch, written once however often the batch reruns."""

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)

    def write_once(self, spark: SparkSession, batch_id: int, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows of this batch, made only if it has not written them before."""
        query = spark.sparkContext.getLocalProperty(QUERY_ID) or ""
        folder = f"{self.path}/batch={query}_{batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            make().write.mode("overwrite").partitionBy(*self.partition_by).parquet(folder)
        return spark.read.parquet(folder)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        empty = spark.createDataFrame([], schema)
        return spark.read.schema(empty.schema).parquet(self.path).drop("batch") if path_exists(spark, self.path) else empty
