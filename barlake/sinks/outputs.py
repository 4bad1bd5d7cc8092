"""Writers for the topic, append-only folders, the console and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.schema import BAR_TOPIC

# Trigger interval of the streaming result queries.
TRIGGER_INTERVAL = "5 seconds"


def publish(messages: DataFrame, bootstrap_servers: str, topic: str = BAR_TOPIC,
            options: dict | None = None) -> None:
    """Write ``key``/``value`` messages to a Kafka topic in one batch job.

    A failed send fails the job (the error is raised, never skipped). Needs the
    spark-sql-kafka connector on the classpath.
    """
    writer = (messages.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def land_messages(messages: DataFrame, path: str) -> None:
    """Append messages to a landed copy of the topic (Parquet), e.g. for offline replay."""
    messages.write.mode("append").parquet(path)


def trigger(writer: DataStreamWriter, interval: str | None = TRIGGER_INTERVAL) -> DataStreamWriter:
    """A processing-time trigger, or with ``interval`` None one run over everything
    available (backfills and tests)."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def append_folder(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                  interval: str | None = TRIGGER_INTERVAL, name: str | None = None):
    """Append a stream to a Parquet folder, exactly once (the file sink's log and the
    checkpoint record every committed batch)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return trigger(writer, interval).start()


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch, untruncated. Rows pass through the driver one partition at a time."""
    print(f"Batch {batch_id}\n" + " | ".join(batch.columns))
    for row in batch.toLocalIterator():
        print(" | ".join("NULL" if value is None else str(value) for value in row))


def console(stream: DataFrame, checkpoint: str, mode: str = "append", interval: str | None = TRIGGER_INTERVAL):
    """Print each micro-batch whole."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(print_rows)
    return trigger(writer, interval).start()


def jdbc_append(batch: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000,
                partitions: int | None = None) -> None:
    """Insert a batch into a JDBC table (the consumer's original sink)."""
    if partitions:
        batch = batch.coalesce(partitions)
    batch.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


# Columns and primary keys of the result tables in a database (volumes widened to BIGINT).
RESULT_TABLES = {
    "stock_1": ("symbol VARCHAR(16), id VARCHAR(50), time TIMESTAMP, open DOUBLE PRECISION, high DOUBLE PRECISION, "
                "low DOUBLE PRECISION, close DOUBLE PRECISION, volume BIGINT, test VARCHAR(50)", "symbol, id"),
    "avg_by_day": ("symbol VARCHAR(16), id VARCHAR(50), time TIMESTAMP, avg_by_day DOUBLE PRECISION", "symbol, id"),
    "trend_by_day": ("symbol VARCHAR(16), id VARCHAR(50), time TIMESTAMP, open DOUBLE PRECISION, "
                     "close DOUBLE PRECISION, trend VARCHAR(50)", "symbol, id"),
    "volume_by_month": ("symbol VARCHAR(16), month INTEGER, total_by_month BIGINT", "symbol, month"),
    "mutation_check": ("symbol VARCHAR(16), window_start TIMESTAMP, window_end TIMESTAMP, total_volume BIGINT, "
                       "avg_volume DOUBLE PRECISION, mutation_check BOOLEAN", "symbol, window_start"),
}


def create_statement(table: str) -> str:
    """Plain DDL for one result table: Spark's own table creation declares no keys."""
    columns, key = RESULT_TABLES[table]
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns}, PRIMARY KEY ({key}))"


def create_result_tables(spark, url: str, properties: dict) -> None:
    """Create the result tables in a database if they do not exist."""
    _execute(spark, url, properties, *map(create_statement, RESULT_TABLES))


def _execute(spark, url: str, properties: dict, *statements: str) -> None:
    """Run SQL statements in a database over one connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        for text in statements:
            statement = connection.createStatement()
            statement.executeUpdate(text)
            statement.close()
    finally:
        connection.close()


def start_jdbc_append(stream: DataFrame, url: str, table: str, properties: dict, checkpoint: str,
                      mode: str = "append", interval: str | None = TRIGGER_INTERVAL):
    """Insert every micro-batch of ``stream`` into a database table. Inserts are
    at-least-once: a replayed batch inserts again, so keyed tables should be fed
    through an upsert instead."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: jdbc_append(batch, url, table, properties)))
    return trigger(writer, interval).start()


def merge_statement(table: str, staging: str, columns: list[str], keys: list[str],
                    order: list[str] | None = None) -> str:
    """A standard SQL MERGE of ``staging`` into ``table`` on ``keys``. With ``order``,
    a matched row is replaced only by a newer one (compared column by column)."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    newer = ""
    if order:
        terms, equal = [], []
        for c in order:
            terms.append(" AND ".join([*equal, f"s.{c} > t.{c}"]))
            equal.append(f"s.{c} = t.{c}")
        newer = " AND (" + " OR ".join(f"({t})" for t in terms) + ")"
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    return (f"MERGE INTO {table} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED{newer} THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})")


def jdbc_upsert(batch: DataFrame, url: str, table: str, keys: list[str], properties: dict,
                order: list[str] | None = None, staging: str | None = None) -> None:
    """Upsert a micro-batch into a database table keyed on ``keys``.

    The batch is reduced to one row per key (the greatest ``order`` wins), written to
    a staging table, and merged in one statement, so a replayed batch leaves the
    table unchanged. Needs a database with MERGE (for example PostgreSQL 15+).
    """
    if order:
        rest = [c for c in batch.columns if c not in keys]
        batch = (batch.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
                 .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))
    else:
        batch = batch.dropDuplicates(keys)
    staging = staging or f"{table}_staging"
    batch.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(batch.sparkSession, url, properties, merge_statement(table, staging, batch.columns, list(keys), order))
