"""Phrases of two to five words that occur together more often than their parts would by chance.

Three passes over the texts count words, then pairs of frequent words, then longer phrases all of whose
pairs are frequent; a phrase is never more frequent than its parts, so nothing is missed. Every task counts
the phrases of its texts in counting quotient filters, which Spark gathers by slices of their quotients and
merges. A phrase that is everywhere is one counter in each filter, so no task receives its occurrences.

A word id is a 64-bit hash of language and word, checked to be unique for every frequent word. Which words
and pairs are frequent reaches the tasks as a table of ``TABLE_BITS`` bits, whatever the corpus; entries
that share a bit only cost time, since counts are exact.

Phrases stay within a piece of text between punctuation marks or line breaks, and A-Z count as lower case.
Null and empty texts have no words, a null language is ``und``, repeated rows count again, and whole texts are
read, however long. An empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import quotient_filter
from barlake.llm.tables import corpus_table, materialise

LONGEST, LEAST_COUNT, PHRASES = 5, 100, 2000
TABLE_BITS = 24
# Words of the corpus for each slice of a filter, and entries that a task holds before it adds them up.
SLICE_WORDS, ENTRIES_HELD = 1 << 22, 1 << 22
CHUNK_BYTES = 1 << 25
RANK_GROUPS = 64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# 0: part of a word, 1: space, 2: end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Words:
    """The words of some texts in one language: ``codes`` (a number for each word in turn), ``joined`` (whether
    the next one follows in the same piece), and the distinct ``words`` with their ``ids``."""

    def __init__(self, language: str, texts: list[bytes], seed: int):
        data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        kind = KIND[data]
        inside = kind == 0
        before = np.r_[False, inside[:-1]]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
        piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        offsets = np.r_[0, np.cumsum(ends - starts)]
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.language, self.words = language, found.dictionary
        self.codes = found.indices.to_numpy().astype(np.int64)
        self.joined = piece[1:] == piece[:-1]
        key = hashlib.md5(f"{seed}:{language}".encode()).hexdigest()[:16]
        names = np.array([*self.words.to_pylist(), None], object)[:-1]
        self.ids = pd.util.hash_array(names, hash_key=key, categorize=False) if len(names) else np.zeros(0, np.uint64)


def _words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[Words]:
    """The words of ``lang`` and ``text``, in chunks of one language."""
    for batch in batches:
        for language in pc.unique(batch.column(0)).to_pylist():
            texts, size = [], 0
            for text in batch.column(1).filter(pc.equal(batch.column(0), language)):
                texts.append(text.as_buffer().to_pybytes())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield Words(language, texts, seed)
                    texts, size = [], 0
            yield Words(language, texts, seed)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))


def vocabulary(docs: DataFrame, seed: int, least: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of the frequent words, the number of ``words`` with that id, and for each
    language a row without a word that has its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _words(batches, seed):
            counts = np.bincount(found.codes, minlength=len(found.ids))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[found.ids, np.uint64(0)].view(np.int64)), pa.array([found.language] * (len(counts) + 1), pa.string()),
                pa.array([*found.words.to_pylist(), None], pa.binary()), pa.array(np.r_[counts, len(found.codes)])], names=["id", "lang", "word", "n"])

    counted = _texts(docs).mapInArrow(run, "id long, lang string, word binary, n long").repartition("id").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    words = counted.where("word is not null").groupBy("id").agg(F.max(F.struct("n", "lang", "word")).alias("most"), F.count("*").alias("words"))
    return materialise(words.where(F.col("most.n") >= least).select("id", "most.lang", F.col("most.word").cast("string").alias("word"), "most.n", "words")
                       .unionByName(counted.where("word is null").select("id", "lang", F.col("word").cast("string").alias("word"), "n", F.lit(1).cast("long").alias("words"))))


def _table(hashes: DataFrame) -> np.ndarray:
    """A bit for every value that the first ``TABLE_BITS`` bits of ``hash`` can take, set if one has it."""
    cell = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bits = hashes.select(F.shiftright(cell, 5).alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) % 32 as int))").alias("bit"))
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    # At most 2 ** (TABLE_BITS - 5) rows.
    found = bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    table[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[hashes >> np.uint64(64 - TABLE_BITS)]


def counted_phrases(docs: DataFrame, seed: int, lengths: range, possible: Callable[[Words], np.ndarray], slice_bits: int, least: int) -> DataFrame:
    """``ids`` (of the words) and ``n`` of every phrase of these ``lengths`` that occurs ``least`` times.

    ``possible`` says of each word and the next whether they may be in a phrase.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _words(batches, seed):
            open_ = possible(found) & found.joined if len(found.codes) > 1 else np.zeros(0, bool)
            at, name = np.flatnonzero(open_), np.zeros(len(found.codes), np.int64)
            name[at] = found.codes[at]
            parts, filters = [], []
            for length in range(2, lengths.stop):
                if length > 2:
                    at = at[(at + length - 2 < len(open_))]
                    at = at[open_[at + length - 2]]
                if not len(at):
                    break
                _, first, same, counts = np.unique(name[at] * len(found.ids) + found.codes[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                name[at] = same
                if length in lengths:
                    ids = found.ids[found.codes[at[first][:, None] + np.arange(length)]]
                    for number, block in quotient_filter.packed(*quotient_filter.merged(quotient_filter.permuted(ids), counts), slice_bits):
                        parts.append(length << 32 | number)
                        filters.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(filters, pa.binary())], names=["part", "filter"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size = None, [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            entries, counts = zip(*held)
            return quotient_filter.merged(np.concatenate(entries), np.concatenate(counts))

        def frequent() -> Iterator[pa.RecordBatch]:
            entries, counts = added()
            entries, counts = entries[counts >= least], counts[counts >= least]
            ids = quotient_filter.restored(entries).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * ids.shape[1], pa.array(ids.ravel())),
                pa.array(entries[:, 0].view(np.int64)), pa.array(counts)], names=["ids", "hash", "n"])

        for batch in batches:
            for part, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held and part != current:
                    yield from frequent()
                    held, size = [], 0
                current = part
                held.append(quotient_filter.unpacked(block.as_buffer()))
                size += len(held[-1][1])
                if size > ENTRIES_HELD:
                    held = [added()]
                    size = 0
        if held:
            yield from frequent()

    filters = _texts(docs).mapInArrow(run, "part long, filter binary")
    return materialise(filters.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "ids array<long>, hash long, n long"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, phrases: int = PHRASES, longest: int = LONGEST) -> DataFrame:
    """The first ``phrases`` phrases of each ``lang`` by score: ``rank``, ``phrase``, ``a`` (how often it occurs), ``l`` and
    ``r`` (its two parts), ``n`` (words of the language) and ``score``.

    The score is floor(1000 * a * n / (l * r)) at the cut with the least score. A phrase that never occurs outside a
    longer one of up to ``longest`` words is left out.
    """
    for seed in count():
        words = vocabulary(docs, seed, least)
        if words.where("words > 1").isEmpty():
            break
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where("word is not null")
    slice_bits = max(0, math.ceil(math.log2((totals.agg(F.sum("total")).first()[0] or 1) / SLICE_WORDS)))
    table = _table(words.select(F.col("id").alias("hash")))

    def frequent_words(found: Words) -> np.ndarray:
        frequent = _look_up(table, found.ids)[found.codes]
        return frequent[:-1] & frequent[1:]

    pairs = counted_phrases(docs, seed, range(2, 3), frequent_words, slice_bits, least)
    pair_table = _table(pairs.select("hash"))

    def frequent_pairs(found: Words) -> np.ndarray:
        return _look_up(pair_table, found.ids[found.codes[:-1]] + quotient_filter.mixed(found.ids[:, None])[found.codes[1:]])

    found = pairs.unionByName(counted_phrases(docs, seed, range(3, longest + 1), frequent_pairs, slice_bits, least)).select("ids", F.col("n").alias("a"))
    size = F.size("ids")
    longer = (found.where(size > 2).select(F.explode(F.array(F.slice("ids", F.lit(1), size - 1), F.slice("ids", F.lit(2), size - 1))).alias("ids"), "a")
              .groupBy("ids").agg(F.max("a").alias("within")))
    spelled = (found.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"), F.min("lang").alias("lang"))
               .select("ids", "lang", F.array_join("words.word", " ").alias("phrase")))
    kept = (found.join(longer, "ids", "left").where("within is null or within < a").drop("within")
            .join(spelled.join(totals.withColumnRenamed("total", "n"), "lang"), "ids"))
    parts = found.unionByName(words.select(F.array("id").alias("ids"), F.col("n").alias("a")))
    part = lambda side, name: parts.select(F.col("ids").alias(side), F.col("a").alias(name))
    cut = F.col("k")
    exact = "cast(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) as decimal(38, 0)) div (cast(l as decimal(17, 0)) * cast(r as decimal(17, 0)))"
    scored = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
              .withColumns({"left": F.slice("ids", F.lit(1), cut), "right": F.slice("ids", cut + 1, size - cut)})
              .join(part("left", "l"), "left").join(part("right", "r"), "right")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))
    best = F.desc("score"), F.desc("a"), "phrase"
    # The first of each group of phrases before the first of a language, which one task ranks.
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).where(F.col("rank") <= phrases)
    return (near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= phrases)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of the documents in every language."""
    return collocations(corpus_table(spark, data_dir, "documents"))
