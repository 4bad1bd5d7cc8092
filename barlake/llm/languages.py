"""Language identification as inference of a mixture of languages.

Every language is a distribution over hashed byte trigrams of lower-case text. A document is a mixture:
expectation-maximisation estimates how much of it each language explains. Languages join the mixture one
by one, largest first, as long as the log-likelihood gains more than a penalty for each added language.
The prediction is the largest language of the chosen set, the score its proportion.

The distributions are counted over a sample of up to ``TRAINING_DOCUMENTS`` labelled documents a language.
Documents without a letter, null texts among them, are ``und`` with score 0, and so is everything if no
labelled document exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.bpe import slices
from barlake.llm.tables import corpus_table

BUCKETS = 1 << 15
TRAINING_DOCUMENTS = 2_000
UNDETERMINED = "und"
ROUNDS = 12
PENALTY = 8.0
SMOOTHING = 0.5


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed trigrams of a text and how often each occurs."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA77 ^ data[2:] * 0xC2B2AE3D) * np.uint32(0x27D4EB2F) >> 17
    return np.unique(codes, return_counts=True)


def mix(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages (columns) by expectation-maximisation, and the log-likelihood."""
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(ROUNDS if len(share) > 1 else 0):
        share = share * ((counts / (likelihoods @ share)) @ likelihoods) / counts.sum()
    return share, float(counts @ np.log(likelihoods @ share))


def identify(text: str | None, names: list[str], likelihoods: np.ndarray) -> tuple[str, float, list[str]]:
    """The main language, its proportion, and all languages of the text."""
    if not text or not names or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, []
    codes, counts = trigrams(text)
    table = likelihoods[codes]
    order = np.argsort(-mix(table, counts)[0], kind="stable")
    chosen, share, best = order[:1], np.ones(1), mix(table[:, order[:1]], counts)[1]
    for size in range(2, len(order) + 1):
        wider, gained = mix(table[:, order[:size]], counts)
        if gained - best <= PENALTY * np.log(counts.sum()):
            break
        chosen, share, best = order[:size], wider, gained
    main = int(np.argmax(share))
    return names[chosen[main]], min(1.0, float(share[main])), [names[k] for k in chosen]


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Language names and P(trigram | language) from rows of ``doc_id``, ``text`` and ``lang``.

    The sample keeps the rows whose id hashes below the share that gives ``documents`` a language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.empty((BUCKETS, 0))
    share = F.element_at(F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, documents / sizes[n])))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, counts = trigrams(text)
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[codes] += counts
        for lang, total in totals.items():
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes, pa.int32()), pa.array(total[codes])],
                                             names=["lang", "code", "n"])

    # At most BUCKETS rows a language.
    table = sample.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(names)), SMOOTHING)
    counts[table["code"], table["lang"].map(names.index)] += table["n"]
    return names, counts / counts.sum(0)


def predict(docs: DataFrame, names: list[str], likelihoods: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` (the chosen set) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast((names, likelihoods))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch):
                langs, scores, sets = zip(*(identify(t, *shared.value) for t in few.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                                  pa.array(sets, pa.list_(pa.string()))], names=["doc_id", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predicted, f"doc_id {kind}, lang_pred string, score double, languages array<string>")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    found = predict(docs, *fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
