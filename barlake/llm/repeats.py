"""Removal of byte strings that an earlier document already has, by distributed prefix doubling.

A byte is removed if a string of ``length`` bytes that covers it also starts in a document with a
smaller id. Positions are ranked by the string that starts there, Spark brings equal ranks together,
and only positions whose string also occurs in another document are ranked again by a longer one:

1. Rank positions by a short string. Only positions chosen by content take part: the ones with the least
   hash in some window of ``length`` bytes, about one byte in 18. Equal windows choose equal positions.
2. Where a short string occurs in several documents, compare the longest string around the position
   that any window through it can reach. If an earlier document has the same, all those windows repeat.
3. Where only a part of it can repeat, the short string must at least repeat with half of the rest on its
   left or its right. There, rank every window through the position by its whole ``length``.

Ranks are fingerprints of the strings: 96 bits in the first steps, 64 in the last. A task first settles the positions of its own documents,
so of copies and shared passages one occurrence a task is shuffled, however many documents hold them.

Null texts count as empty. Documents without an id come last. Rows with one id never remove each
other's text. Texts shorter than ``length`` stay whole, as does the first document with any passage.
Long texts are read in overlapping parts, so memory is bounded by ``PART_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.hashing import BASE, Fingerprints
from barlake.llm.tables import corpus_table, shuffle_partitions, written

LENGTH = 50
PART_BYTES = 1 << 21
LAST_ID = (1 << 63) - 1
POSITIONS = "part int, name binary, around binary, doc binary, version binary, at binary"
FINDINGS = "doc long, version int, start long, end long, open boolean"


class Positions(NamedTuple):
    """Parallel arrays: short rank, rank of the surroundings, document, its version, byte offset.

    The rank of the surroundings holds 16 bits for the left and for the right extension of the short
    string, 0 where the text ends before, and 32 bits for everything that a window can reach.
    """

    name: np.ndarray
    around: np.ndarray
    doc: np.ndarray
    version: np.ndarray
    at: np.ndarray

    def take(self, chosen: np.ndarray) -> Positions:
        return Positions(*(column[chosen] for column in self))

    @classmethod
    def join(cls, parts: Iterable[Positions]) -> Positions:
        return cls(*(np.concatenate(c) for c in zip(cls.empty(), *parts)))

    @classmethod
    def empty(cls) -> Positions:
        return cls(*(np.empty(0, t) for t in (np.uint32, np.uint64, np.int64, np.int32, np.int64)))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - width + size], values[width - size :]) if width > size else values


def parts_of(texts: Iterable[bytes], length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(text number, offset, first and last own byte, bytes) of overlapping parts."""
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text)), PART_BYTES):
            low, end = max(0, start - 2 * length), min(len(text), start + PART_BYTES)
            yield number, low, start, end, text[low : end + 2 * length]


def chosen_positions(docs: np.ndarray, versions: np.ndarray, texts: list[bytes], length: int) -> Positions:
    """The content-chosen positions of some documents."""
    found, group, size = [], [], 0
    for part in parts_of(texts, length):
        group.append(part)
        size += len(part[4])
        if size >= PART_BYTES:
            found.append(_chosen(docs, versions, texts, group, length))
            group, size = [], 0
    return Positions.join([*found, _chosen(docs, versions, texts, group, length)])


def _chosen(docs: np.ndarray, versions: np.ndarray, texts: list[bytes], group: list, length: int) -> Positions:
    data = np.frombuffer(b"".join(p[4] for p in group), np.uint8)
    if len(data) < length:
        return Positions.empty()
    short = length // 3
    width = length - short + 1
    prints = Fingerprints(data)
    name = prints.of(slice(0, len(data) - short + 1), slice(short, None))
    order = (name >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = sliding(np.minimum, order, width)
    number, offset, first, last, sizes = np.array([(n, o, a, b, len(d)) for n, o, a, b, d in group], np.int64).T
    begins = np.cumsum(sizes) - sizes
    for end in np.cumsum(sizes).tolist():  # no window reaches into the next text
        least[max(0, end - length + 1) : end] = 0
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(sliding(np.maximum, np.r_[edge, least, edge], width) == order)
    part = np.searchsorted(begins, at, "right") - 1
    place = at - begins[part] + offset[part]
    own = (place >= first[part]) & (place < last[part])
    at, part, place = at[own], part[own], place[own]
    whole = np.fromiter(map(len, texts), np.int64, len(texts))[number[part]]
    before, after = np.minimum(place, length - short), np.minimum(whole - place, length)
    around = (prints.of(at - before, at + after) ^ (before * 4096 + after).astype(np.uint64) * np.uint64(BASE)) >> np.uint64(32)
    half = (length - short + 1) // 2
    for fits, start, end, shift in ((before >= half, at - half, at + short, 48), (after >= short + half, at, at + short + half, 32)):
        rank = prints.of(np.where(fits, start, at), np.where(fits, end, at)) >> np.uint64(48) | np.uint64(1)
        around |= np.where(fits, rank, np.uint64(0)) << np.uint64(shift)
    return Positions((name[at] >> np.uint64(32)).astype(np.uint32), around, docs[number[part]], versions[number[part]], place)


def settle(found: Positions) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the positions whose surroundings an earlier document has, and of the remaining ones."""
    if not len(found.name):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((found.doc, found.around, found.name))
    name, around, doc = found.name[order], found.around[order], found.doc[order]
    first = np.r_[True, (name[1:] != name[:-1]) | (around[1:] != around[:-1])]
    repeated = np.empty(len(doc), bool)
    repeated[order] = doc > doc[np.flatnonzero(first)][np.cumsum(first) - 1]
    return repeated, ~repeated


def in_several(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mask of the entries whose key occurs in another document."""
    order = np.argsort(keys, kind="stable")
    mask = np.zeros(len(keys), bool)
    if len(keys):
        starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        least, most = (f.reduceat(doc[order], starts) for f in (np.minimum, np.maximum))
        mask[order] = np.repeat(least != most, np.diff(np.r_[starts, len(keys)]))
    return mask


def undecided(found: Positions) -> tuple[Positions, np.ndarray, np.ndarray]:
    """The positions whose short string repeats in another document with its left or right extension,
    and for each whether the left and whether the right one does."""
    found = found.take(in_several(found.name, found.doc))
    name = found.name.astype(np.uint64) << np.uint64(16)
    sides = [found.around >> np.uint64(shift) & np.uint64(0xFFFF) for shift in (48, 32)]
    left, right = ((side > 0) & in_several(name | side, found.doc) for side in sides)
    either = left | right
    return found.take(either), left[either], right[either]


def _deal(found: Positions, parts: int) -> pa.RecordBatch:
    """Positions as one row for each part, which their short rank decides."""
    part = (found.name % np.uint32(parts)).astype(np.min_scalar_type(parts))
    found = found.take(np.argsort(part, kind="stable"))
    sizes = np.bincount(part, minlength=parts)
    used = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)[used]
    columns = [[column[a:b].tobytes() for a, b in zip(ends - sizes[used], ends)] for column in found]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                      names=["part", *Positions._fields])


def _findings(found: Positions, start: np.ndarray, end: np.ndarray, open_: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (found.doc, found.version, start, end, open_)],
                                      names=["doc", "version", "start", "end", "open"])


def _compare(positions: DataFrame, parts: int, before: int, after: int, last: bool) -> DataFrame:
    """Settle equal ranks across all documents.

    An ``open`` row asks for the windows that start from ``start`` to ``end`` to be ranked.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [c.dtype for c in Positions.empty()]
        found = Positions.join(Positions(*(np.frombuffer(b"".join(batch.column(i + 1).to_pylist()), kind)
                                           for i, kind in enumerate(kinds))) for batch in batches)
        settled = found.around == 0  # a task found an earlier document among its own
        repeated, rest = settle(found.take(~settled))
        shared = found.take(~settled)
        yield _findings(found.take(settled), *(lambda f: (f.at - before, f.at + after))(found.take(settled)), np.zeros(settled.sum(), bool))
        done = shared.take(repeated)
        yield _findings(done, done.at - before, done.at + after, np.zeros(len(done.at), bool))
        if not last:
            shared, left, right = undecided(shared.take(rest))
            half = (before + 1) // 2
            yield _findings(shared, shared.at - np.where(left, before, before - half), shared.at - np.where(right, 0, half),
                            np.ones(len(shared.at), bool))

    return positions.repartitionById(parts, "part").mapInArrow(compared, FINDINGS)


def _local(found: Positions, step: int = 1) -> Positions:
    """Positions with those settled inside the task marked and spread evenly.

    Of a run of neighbouring settled positions, the first, the last and every ``step``-th stay: their
    strings of ``step`` bytes cover the same text.
    """
    repeated, _ = settle(found)
    spread = found.doc.astype(np.uint64) * np.uint64(BASE) >> np.uint64(32)
    marked = found._replace(name=np.where(repeated, spread, found.name).astype(np.uint32),
                            around=np.where(repeated, np.uint64(0), found.around | np.uint64(1)))
    if step == 1 or not repeated.any():
        return marked
    at = np.flatnonzero(repeated)
    first = np.r_[True, (np.diff(at) > 1) | (np.diff(found.at[at]) != 1) | (np.diff(found.doc[at]) != 0)]
    rank = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    keep = ~repeated
    keep[at[(rank % step == 0) | np.r_[first[1:], True]]] = True
    return marked.take(keep)


def _bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, start and end of every span in a column of lists."""
    start, end = (x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten())
    return np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), start, end


def runs_of(sizes: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs that spans cover in rows of these sizes: first run of each row and of the end, starts, ends."""
    base = np.cumsum(sizes + 1) - sizes - 1  # a gap after each row, so that no run reaches into the next
    start, end = (base[row] + np.clip(x, 0, sizes[row]) for x in (start, end))
    order = np.argsort(start, kind="stable")
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
    apart = start[1:] > end[:-1]
    first, last = (np.flatnonzero(np.r_[edges][: len(row)]) for edges in ((True, apart), (apart, True)))
    row = row[first]
    return np.searchsorted(row, np.arange(len(sizes) + 1)), start[first] - base[row], end[last] - base[row]


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc``, ``version`` and ``spans`` (start, end) of the bytes to remove, for rows of ``doc``, ``version``, ``text``.

    Spans may overlap and reach beyond the ends of a text.
    """
    parts = shuffle_partitions(docs.sparkSession)
    short = length // 3

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _deal(_local(chosen_positions(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _bytes(batch.column(2)), length)), parts)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], _bytes(batch.column(2))
            row, start, end = _spans(batch.column(3))
            sizes = np.array([max(0, len(text) - length + 1) for text in texts], np.int64)
            runs, start, end = runs_of(sizes, row, start, end + 1)
            for doc, version, text, a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1)), texts, runs[:-1], runs[1:]):
                starts = np.concatenate([np.arange(*run) for run in zip(start[a:b], end[a:b])])
                for low in range(0, len(text), PART_BYTES):
                    here = starts[(starts >= low) & (starts < low + PART_BYTES)] - low
                    if here.size:
                        name = Fingerprints(np.frombuffer(text[low : low + PART_BYTES + length], np.uint8)).of(here, here + length)
                        found.append(Positions((name >> np.uint64(32)).astype(np.uint32), name & np.uint64(0xFFFFFFFF), np.full(len(name), doc), np.full(len(name), version, np.int32), here + low))
            yield _deal(_local(Positions.join(found), length), parts)

    first = written(_compare(docs.select("doc", "version", "text").mapInArrow(chosen, POSITIONS), parts, length - short, length, last=False),
                    "repeats")
    pending = first.where("open").groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("at"))
    second = written(_compare(docs.join(pending, ["doc", "version"]).select("doc", "version", "text", "at").mapInArrow(windows, POSITIONS),
                              parts, 0, length, last=True), "repeats")
    return (first.where("not open").unionByName(second).groupBy("doc", "version")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def cut(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """The bytes outside the runs from ``starts`` to ``ends``."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])) if starts else text


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``row`` (all input columns), ``kept`` (the remaining bytes) and ``removed`` (the maximal removed runs).

    ``as_text`` gives ``kept`` as a string, without characters that a cut has broken.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"),
                        F.hash("text").alias("version"), "text")
    spans = repeated_spans(keyed, length)
    schema = f"row {docs.schema.simpleString()}, kept {'string' if as_text else 'binary'}, removed array<struct<start:long,end:long>>"

    def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _bytes(batch.column(1))
            runs, start, end = runs_of(np.fromiter(map(len, texts), np.int64, len(texts)), *_spans(batch.column(2)))
            starts, ends = start.tolist(), end.tolist()
            kept = [cut(text, starts[a:b], ends[a:b]) for text, a, b in zip(texts, runs[:-1].tolist(), runs[1:].tolist())]
            removed = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], names=["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(runs, pa.int32()), removed)],
                names=["row", "kept", "removed"])

    # The text travels once, inside the row.
    return keyed.select("row", "doc", "version").join(spans, ["doc", "version"], "left").select("row", "row.text", "spans").mapInArrow(trimmed, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what stays."""
    trimmed = remove_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    size: Column = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return trimmed.select("row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
