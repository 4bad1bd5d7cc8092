"""Document fingerprints: Merkle trees over pieces, paragraphs and sections.

Sections end at blank lines, paragraphs at line ends, and pieces at words chosen by their hash, one in eight.
A piece therefore depends on its own words alone: a word put in changes the piece around it and no other.
A node's hash covers its children, so two texts are equal when their roots are, and where they differ the
branches with different hashes lead to the edits. The fingerprint is the root with its leaves, the hashes of
the pieces, in tree order, from which the branches between follow. Likeness is the share of equal leaves.

Null texts count as empty; an empty text has one empty section. Long texts are covered whole. Equal texts have
equal fingerprints, so repeated rows do too; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.columns import let
from barlake.llm.tables import corpus_table, shuffle_partitions

BLANK_LINE = r"\n[\x20\t\r]*\n"
# A word with the white space after it, or the white space that a paragraph begins with.
TOKEN = r"\S++\s*+|\s++"
WORDS_A_PIECE = 8
PIECE_DIGITS = 10


def pieces(paragraph: Column) -> Column:
    """The text of a paragraph, cut after the words whose hash is a multiple of ``WORDS_A_PIECE``."""
    tokens = F.regexp_extract_all(paragraph, F.lit(TOKEN), F.lit(0))
    ends = lambda found: F.array_compact(F.transform(found, lambda w, i: F.when(
        (F.xxhash64(F.rtrim(w)).bitwiseAND(F.lit(WORDS_A_PIECE - 1)) == 0) | (i == F.size(found) - 1), i + 1)))
    between = lambda found: let(ends(found), lambda at: F.transform(at, lambda end, k: let(
        F.when(k > 0, F.get(at, F.greatest(k - 1, F.lit(0)))).otherwise(0),
        lambda start: F.array_join(F.slice(found, start + 1, end - start), ""))))
    return let(tokens, between)


def merkle_tree(text: Column) -> Column:
    """array<struct<hash, paragraphs: array<struct<hash, pieces: array<string>>>>>, a section each."""
    leaf = lambda piece: F.lpad(F.hex(F.xxhash64(piece)), 16, "0")
    paragraph = lambda line: let(F.transform(pieces(line), leaf), lambda leaves: F.struct(
        F.sha2(F.array_join(leaves, ""), 256).alias("hash"), leaves.alias("pieces")))
    section = lambda paragraphs: F.struct(
        F.sha2(F.array_join(paragraphs.hash, ""), 256).alias("hash"), paragraphs.alias("paragraphs"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), BLANK_LINE, -1),
                       lambda s: let(F.transform(F.split(s, "\n", -1), paragraph), section))


def fingerprint(text: Column) -> Column:
    """Root hash, then the pieces: '.' between pieces, ',' between paragraphs, ';' between sections.

    The root also covers the text itself, for the white space of blank lines is in no section.
    """
    text = F.coalesce(text, F.lit(""))
    leaves = lambda tree: F.array_join(F.transform(tree, lambda s: F.array_join(
        F.transform(s.paragraphs, lambda p: F.array_join(F.transform(p.pieces, lambda x: F.right(x, F.lit(PIECE_DIGITS))), ".")), ",")), ";")
    return let(merkle_tree(text), lambda tree: F.concat(
        F.sha2(F.concat(F.array_join(tree.hash, ""), F.sha2(text, 256)), 256), F.lit(":"), leaves(tree)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common pieces in the larger of two fingerprints; 1 for equal roots."""
    pieces = lambda f: F.array_distinct(F.array_remove(F.split(F.substring_index(f, ":", -1), "[.,;]"), ""))
    shared = lambda x, y: F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y), F.lit(1))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), F.lit(1.0)).otherwise(
        let(pieces(a), lambda x: let(pieces(b), lambda y: shared(x, y))))


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Numbers of the (section, paragraph) branches of tree ``after`` that tree ``before`` does not have."""
    known = lambda tree: F.flatten(F.transform(tree, lambda s: s.paragraphs.hash))
    branches = lambda hashes: F.flatten(F.transform(after, lambda s, i: F.when(
        F.exists(before, lambda old: old.hash == s.hash), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.filter(F.transform(s.paragraphs, lambda p, j: F.when(
            ~F.array_contains(hashes, p.hash), F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull()))))
    return let(known(before), branches)


def with_next(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with the ``value`` of the next row by ``key`` as ``name``; the first row follows the last.

    Rows are dealt into ranges of the key cut at quantiles. The first row of each range is also sent to
    the range before it, so one shuffle is enough. Rows of equal keys follow each other by value; null
    keys come first.
    """
    parts = shuffle_partitions(rows.sparkSession)
    quantiles = rows.agg(F.min(key), F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()
    bounds = sorted({quantiles[0], *(quantiles[1] or [])} - {None}) or [0]
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)
    # Binary search for the last bound that is not above the key.
    found = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= F.col(key), at + step).otherwise(at))
    part = F.greatest(found - 1, F.lit(0))
    last = len(bounds) - 1
    places = lambda p: F.when(F.col(key) == F.get(table, p), F.array(
        F.struct(p.alias("part"), F.lit(0).alias("guest")),
        F.struct(F.when(p == 0, last).otherwise(p - 1).alias("part"), F.when(p == 0, 2).otherwise(1).alias("guest")))
    ).otherwise(F.array(F.struct(p.alias("part"), F.lit(0).alias("guest"))))
    dealt = rows.select(F.struct(*rows.columns).alias("row"), F.explode(let(part, places)).alias("place"))
    order = Window.partitionBy("place.part").orderBy("place.guest", f"row.{key}", F.xxhash64(f"row.{value}"))
    return (dealt.select("row", "place", F.lead(f"row.{value}").over(order).alias("next"))
            .where("place.guest = 0").select("row.*", F.col("next").alias(name)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = with_next(docs, "doc_id", "text", "following").select(
        "doc_id", size.cast("long").alias("n_chars"), "text", "following",
        F.concat(F.left("text", size - half), F.left("following", half)).alias("edited"))
    printed = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                            F.array(*(fingerprint(F.col(c)) for c in ("text", "edited", "following"))).alias("prints"))
    own, changed, following = (F.get("prints", F.lit(i)) for i in range(3))
    return printed.select("doc_id", "n_chars", "edited_sha256", own.alias("fingerprint"), changed.alias("edited_fingerprint"),
                          likeness(own, changed).alias("near_edited"), likeness(own, following).alias("near_next"))
