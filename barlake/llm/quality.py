"""Quality rules: text statistics and a log-likelihood ratio against a trusted corpus.

Two multinomials over hashed n-grams are counted: one over documents labelled good and not toxic, one
over the whole corpus. The score of a document is its mean log ratio between them for an n-gram, so
length does not matter. One fixed threshold decides every document the same way. An n-gram is one or
two neighbouring words, each reduced to its last three characters: endings, punctuation and case tell
prose from junk and are shared by words never seen before.

That mean does not show a few insults in normal prose, so a second ratio of the same kind compares documents
labelled toxic with those labelled clean, over hashed whole words. Only strong evidence counts there: a word
whose ratio is weak weighs nothing, so ordinary words neither hide insults nor add up to a verdict. A document
fails if its mean weight for a word is too high.

The corpus counts cover every document. The trusted side is a sample of up to ``TRUSTED_DOCUMENTS``
labelled documents, and the toxic and clean sides have as many at most. Without trusted documents every score
is 0; without toxic ones no word has a weight. Long texts are judged whole. Null and empty texts have no words,
all statistics 0, and fail the rules. Repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import WORD, let, words
from barlake.llm.tables import corpus_table

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 10_000
MIN_SCORE = -0.25
TOXIC_BUCKETS = 1 << 20
# A word has a weight if at least this many toxic documents hold it, this many times as often as clean ones do.
TOXIC_DOCUMENTS, TOXIC_RATIO = 5, 20
# The least weight for one word in a hundred.
MAX_TOXICITY = math.log(TOXIC_RATIO) / 100
# ASCII characters that are neither letters nor apostrophes.
BETWEEN_PLAIN_WORDS = r"[\x00-\x26\x28-\x40\x5B-\x60\x7B-\x7F]+"
# Positions take the low bits of a packed (hash, position); a text may have 2^27 words.
POSITION_BITS = 27


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``found``."""
    position = lambda packed: packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3),
                          lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    packed = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long"))))

    def equal(a: Column, b: Column) -> Column:
        same = F.shiftrightunsigned(a, POSITION_BITS) == F.shiftrightunsigned(b, POSITION_BITS)
        for k in range(3):
            same &= F.get(found, position(a) + k) == F.get(found, position(b) + k)
        return F.coalesce(same, F.lit(False))

    repeats = lambda packed: F.array_sort(F.transform(
        F.filter(packed, lambda x, i: equal(x, F.get(packed, i + 1)) | ((i > 0) & equal(x, F.get(packed, F.greatest(i - 1, F.lit(0)))))),
        position))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    none = F.lit(0).cast("long")
    # Most texts repeat no window and need no sorting.
    return F.when(F.size(found) < 3, none).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(let(packed(hashes), lambda p: let(repeats(p), covered)))))


def text_statistics(text: Column, found: Column) -> dict[str, Column]:
    """The base statistics, by name, of a text and its words."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(found).cast("long"),
        "word_chars": F.length(F.array_join(found, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(found),
    }


def ngram_buckets(found: Column) -> Column:
    """The hashed n-grams of the words ``found``, one entry each time."""
    endings = F.transform(found, lambda w: F.substring(w, -3, 3))
    bucket = lambda *parts: F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return let(endings, lambda e: F.concat(F.transform(e, lambda w: bucket(w)),
                                           F.transform(e, lambda w, i: bucket(w, F.coalesce(F.get(e, i + 1), F.lit(""))))))


def fit_log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """log(trusted / corpus) of each bucket, smoothed by one count."""
    trusted = (labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(1)))
    # At most TRUSTED_DOCUMENTS ids.
    counts = (docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
              .select(F.explode_outer(ngram_buckets(words(F.col("text")))).alias("bucket"), "trusted")
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted")).collect())
    total, good = sum(r.corpus for r in counts), sum(r.trusted for r in counts)
    ratios = [0.0] * BUCKETS
    if good:
        for r in (r for r in counts if r.bucket is not None):
            ratios[r.bucket] = math.log((r.trusted + 1) / (good + BUCKETS)) - math.log((r.corpus + 1) / (total + BUCKETS))
    return ratios


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation and digits."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_PLAIN_WORDS, -1)


def word_buckets(text: Column) -> Column:
    """The hashed plain words of a text, one entry each time."""
    return F.transform(F.array_remove(plain_words(text), ""), lambda w: F.xxhash64(w).bitwiseAND(F.lit(TOXIC_BUCKETS - 1)).cast("int"))


def fit_toxic_ratios(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """log(toxic / clean) of the buckets of words that tell the two apart, by the documents that hold them."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    sampled = sample(1).unionByName(sample(0))
    sizes = {r.toxic: r["count"] for r in sampled.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return {}
    # At most 2 * TRUSTED_DOCUMENTS ids.
    counts = (docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
              .select("toxic", F.explode(F.array_distinct(word_buckets(F.col("text")))).alias("bucket"))
              .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    ratio = (F.col("toxic") + 0.5) / (sizes[1] + 1) * (sizes.get(0, 0) + 1) / (F.col("clean") + 0.5)
    telling = counts.where((F.col("toxic") >= TOXIC_DOCUMENTS) & (ratio >= TOXIC_RATIO)).select("bucket", F.log(ratio).alias("ratio"))
    return {r.bucket: r.ratio for r in telling.orderBy("bucket").collect()}


def score(found: Column, log_ratios: list[float]) -> Column:
    """Mean log ratio of the n-grams of the words ``found``; 0 without words."""
    table = F.from_json(F.lit(json.dumps([round(x, 5) for x in log_ratios])), "array<double>")
    return let(ngram_buckets(found), lambda buckets: F.coalesce(F.try_divide(
        F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(table, b)), F.size(buckets)), F.lit(0.0)))


def toxicity(text: Column, ratios: dict[int, float]) -> Column:
    """Mean weight of the words of a text, from the ``ratios`` of their buckets; 0 without words."""
    if not ratios:
        return F.lit(0.0)
    weights = F.map_from_arrays(F.lit([*ratios]), F.lit([*ratios.values()]))
    return let(word_buckets(text), lambda found: F.coalesce(F.try_divide(F.aggregate(
        F.filter(found, lambda b: b.isin(*ratios)), F.lit(0.0), lambda total, b: total + F.element_at(weights, b)), F.size(found)), F.lit(0.0)))


def judgement(text: Column, log_ratios: list[float], toxic_ratios: dict[int, float] | None = None) -> Column:
    """A struct of the statistics of a text, its score, its toxicity and the verdict ``kept``."""
    stats = let(words(text), lambda found: F.struct(
        *(c.alias(name) for name, c in text_statistics(text, found).items()), score(found, log_ratios).alias("score"),
        toxicity(text, toxic_ratios or {}).alias("toxicity")))

    def verdict(s: Column) -> Column:
        failed = (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEATED_PERCENT * s.n_words)
        return F.struct(*(s[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "toxicity")),
            failed.alias("base_failed"), (~failed & (s.toxicity <= MAX_TOXICITY) & (s.score >= MIN_SCORE)).alias("kept"))

    return let(stats, verdict)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    return docs.where(judgement(F.col("text"), fit_log_ratios(docs, labels), fit_toxic_ratios(docs, labels)).kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, score and verdict of every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels")
    verdict = judgement(F.col("text"), fit_log_ratios(docs, labels), fit_toxic_ratios(docs, labels))
    return docs.select("doc_id", verdict.alias("quality")).select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score", "toxicity")))
