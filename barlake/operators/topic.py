"""Topic bookkeeping: partition statistics, late messages, consumer lag and resume points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.codec import payload_fields, payload_text
from barlake.operators.messages import valid_bars
from barlake.schema import BAR_TOPIC, RESULT_QUERIES
from barlake.session import shared_root

WATERMARK_DELAY_SECONDS = 60


def not_a_json_object():
    """True when a message value is NULL, empty or not a JSON object."""
    return payload_fields(payload_text(F.col("value"))).isNull()


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): message count, offset and send-time range, NULL keys,
    distinct non-NULL keys (byte equality) and values that are not JSON objects."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_sent"),
        F.max("timestamp").alias("last_sent"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(not_a_json_object()).alias("bad_values"),
    )


def late_bars(decoded: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, slices: int | None = None) -> DataFrame:
    """Valid bars that arrive behind the event-time watermark.

    For each valid bar, W is the largest ``time`` among valid bars sent strictly
    earlier (over all partitions and symbols) minus the delay. A bar is late when
    time < W.

    The running maximum is a distributed prefix scan that stays balanced under
    bursts: messages are first reduced to one row per send time (partial
    aggregation), those rows are cut into ``slices`` ranges of equal size at
    approximate quantiles of the send time, a window inside each slice gives the
    maximum of earlier send times there, and a table of one row per slice gives the
    maximum of all earlier slices. Each bar then meets its send time's watermark in
    an equi-join.
    """
    spark = decoded.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bars = valid_bars(decoded).select("partition", "offset", "symbol", "time", "timestamp")
    # One row per send time, materialised once in the shared checkpoint folder: the
    # quantiles, the slice windows and the slice maxima all read it, so the topic is
    # decoded once for it instead of once per use.
    shared_root(spark)
    per_sent = (bars.groupBy("timestamp").agg(F.max("time").alias("_m"))
                .withColumn("_us", F.unix_micros("timestamp"))).checkpoint(eager=True)
    # Slice bounds: ``slices - 1`` quantiles of the send time, a list bounded by ``slices``.
    probabilities = [i / slices for i in range(1, slices)]
    bounds = sorted(set(per_sent.approxQuantile("_us", probabilities, 1.0 / (10 * slices)))) if slices > 1 else []
    bound_array = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    sliced = per_sent.withColumn("_slice", F.size(F.filter(bound_array, lambda b: b <= F.col("_us"))))
    inside = Window.partitionBy("_slice").orderBy("_us").rowsBetween(Window.unboundedPreceding, -1)
    running = sliced.withColumn("_inside", F.max("_m").over(inside))
    per_slice = sliced.groupBy("_slice").agg(F.max("_m").alias("_slice_max"))
    # One row per slice.
    prior = per_slice.select(
        "_slice", F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"))
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    marks = (running.join(F.broadcast(prior), "_slice", "left")
             .select("timestamp", (F.greatest("_prior", "_inside") - delay).alias("watermark")))
    lag = F.floor((F.unix_micros("watermark") - F.unix_micros("time")) / F.lit(1_000_000)).cast("bigint")
    return (bars.join(marks, "timestamp", "inner")
            .where(F.col("watermark").isNotNull() & (F.col("time") < F.col("watermark")))
            .select("partition", "offset", "symbol", "time", "watermark", lag.alias("lag_seconds")))


def _query_partitions(messages: DataFrame, queries=RESULT_QUERIES, topic: str = BAR_TOPIC) -> DataFrame:
    """Every (query, partition) pair of the topic, with the partition's end offset.

    The queries are a short fixed list, expanded with a generator, not a join.
    """
    ends = (messages.where(F.col("topic") == topic)
            .groupBy("partition").agg(F.max("offset").alias("end_offset")))
    names = F.array(*[F.lit(q) for q in queries])
    return ends.select(F.explode(names).alias("query_name"), "partition", "end_offset")


def last_commits(commits: DataFrame, topic: str = BAR_TOPIC) -> DataFrame:
    """Per (query, partition): the committed offset of the highest batch. Repeated
    commit rows are copies, so they need no separate removal."""
    return (commits.where(F.col("topic") == topic)
            .groupBy("query_name", "partition")
            .agg(F.max_by("committed_offset", "batch_id").alias("committed_offset")))


def consumer_lag(messages: DataFrame, commits: DataFrame, queries=RESULT_QUERIES) -> DataFrame:
    """How far each query's last commit trails the end of each partition; a partition
    with nothing committed lags by end_offset + 1."""
    pairs = _query_partitions(messages, queries)
    joined = pairs.join(last_commits(commits), ["query_name", "partition"], "left")
    lag = F.coalesce(F.col("end_offset") - F.col("committed_offset"), F.col("end_offset") + 1)
    return joined.select("query_name", "partition", "end_offset", "committed_offset", lag.alias("lag"))


def resume_points(messages: DataFrame, commits: DataFrame, queries=RESULT_QUERIES) -> DataFrame:
    """Per (query, partition): the offset to resume from (last committed + 1, or 0)
    and the batch id to resume with (highest batch + 1, or 0)."""
    on_topic = commits.where(F.col("topic") == BAR_TOPIC)
    next_batch = on_topic.groupBy("query_name").agg((F.max("batch_id") + 1).alias("resume_batch_id"))
    pairs = _query_partitions(messages, queries)
    return (pairs.join(last_commits(commits), ["query_name", "partition"], "left")
            .join(next_batch, "query_name", "left")
            .select("query_name", "partition",
                    F.coalesce(F.col("committed_offset") + 1, F.lit(0)).alias("resume_offset"),
                    F.coalesce("resume_batch_id", F.lit(0)).cast("bigint").alias("resume_batch_id")))


def pending_messages(messages: DataFrame, commits: DataFrame, queries=RESULT_QUERIES) -> DataFrame:
    """One row per (query, message) still to process after a restart: offsets at or
    after the query's resume offset for the partition.

    The resume table has one row per (query, partition); each message meets it on
    its partition with a range condition, at most one row per query.
    """
    # One row per (query, partition): bounded by the topic's partition count, so it is
    # broadcast and the messages are never shuffled.
    resume = F.broadcast(resume_points(messages, commits, queries).withColumnRenamed("partition", "_rp"))
    topic_messages = messages.where(F.col("topic") == BAR_TOPIC).select("partition", "offset")
    cond = (F.col("partition") == F.col("_rp")) & (F.col("offset") >= F.col("resume_offset"))
    return topic_messages.join(resume, cond, "inner").select("query_name", "partition", "offset", "resume_batch_id")


def starting_offsets(messages: DataFrame, commits: DataFrame, queries=RESULT_QUERIES, topic: str = BAR_TOPIC) -> DataFrame:
    """One row per query: ``starting_offsets``, the text that tells a topic stream where to go on after the last commit
    (every partition of the topic, 0 where nothing was committed), and the number of ``messages`` from there on."""
    # A short list: the partitions of the topic.
    partitions = F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"), "resume_offset")))
    texts = resume_points(messages, commits, queries).groupBy("query_name").agg(F.to_json(F.create_map(F.lit(topic), partitions)).alias("text"))
    pending = pending_messages(messages, commits, queries).groupBy("query_name").agg(F.count("*").alias("pending"))
    names = messages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, queries))).alias("query_name"))
    return names.join(texts, "query_name", "left").join(pending, "query_name", "left").select(
        "query_name", F.coalesce("text", F.lit(f'{{"{topic}":{{}}}}')).alias("starting_offsets"), F.coalesce("pending", F.lit(0)).alias("messages"))


def from_offsets(messages: DataFrame, offsets: str, topic: str = BAR_TOPIC) -> Column:
    """Whether a message is at or after its partition's entry in a ``starting_offsets`` text (no entry: always)."""
    start = F.from_json(F.lit(offsets), "MAP<STRING, MAP<STRING, BIGINT>>")[topic][messages["partition"].cast("string")]
    return messages["offset"] >= F.coalesce(start, F.lit(0))
