"""From landed documents to packed training sequences.

Five stages, each over everything its predecessor kept: quality rules, near-duplicate removal, removal of
repeated passages, pseudonyms for personal data, and packing. ``run`` writes every stage to the shared
folder and reads it again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import near_duplicates, packing, pseudonyms, quality, repeats
from barlake.llm.tables import corpus_table
from barlake.session import run_folder

# About fifty words: shorter shared strings, such as names, titles and licence lines, stay.
PASSAGE_BYTES = 200
PSEUDONYM_KEY = "barlake"


def with_text(docs: DataFrame, row: str, text: Column) -> DataFrame:
    """The columns of documents with a new text and, where there is one, a new character count."""
    new = {"text": text, "n_chars": F.length(text)}
    names = docs.schema[row].dataType.names if row else docs.columns
    kinds = {f.name: f.dataType for f in (docs.schema[row].dataType if row else docs.schema)}
    return docs.select(*((new[n].cast(kinds[n]) if n in new else F.col(f"{row}.`{n}`" if row else f"`{n}`")).alias(n) for n in names))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, corpus_table(spark, data_dir, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return with_text(repeats.remove_repeats(docs, PASSAGE_BYTES, as_text=True), "row", F.col("kept"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return with_text(docs, "", pseudonyms.pseudonymise(F.col("text"), PSEUDONYM_KEY))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in training sequences."""
    return packing.packed_pieces(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("repeated passages", passage_removal),
    ("personal data", personal_data),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir``."""
    docs, folder = corpus_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
