"""Packing of tokenised documents into training sequences by best-fit decreasing.

Every document is encoded, ended with a separator token, and cut into pieces only where it exceeds one
sequence. Pieces are then packed longest first, each into the open sequence that it fills best. A
segment tree over the remaining capacities finds that sequence in logarithmic time.

Spark deals the pieces evenly into packs of up to ``PIECES_PER_PACK``; each pack is filled by itself,
which leaves at most a few sequences of each pack partly empty. Null and empty texts are one separator
token long. Repeated rows are packed each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.bpe import Vocabulary, slices, vocabulary_path, worker_encoder
from barlake.llm.tables import corpus_table, materialise, written

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
PIECES_PER_PACK = 250_000


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, sequence: int) -> None:
        self.at[remaining].append(sequence)
        self._change(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (remaining, sequence) with the least capacity of at least ``length``."""
        count, node = self.count, self.leaves + length
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._change(remaining, -1)
        return remaining, self.at[remaining].pop()

    def _change(self, remaining: int, by: int) -> None:
        node = self.leaves + remaining
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """(sequence, offset) for each of ``lengths``, which fall from longest to shortest."""
    sequences, opened = OpenSequences(capacity), 0
    for length in lengths:
        found = sequences.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        remaining, sequence = found
        if remaining > length:
            sequences.add(remaining - length, sequence)
        yield sequence, capacity - remaining


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: number, start, length and checksum, with ``ids`` on request.

    In a document of several pieces all but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches):
        encoder = worker_encoder(shared)
        for batch in batches:
            for few in slices(batch):
                rows = []
                for row, ids in enumerate(encoder.encode(few.column(1).to_pylist())):
                    ids = np.append(ids, np.int32(SEPARATOR)).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        part = ids[max(0, end - capacity) if piece else 0 : end]
                        rows.append((row, piece, end - len(part), len(part), crc32(part.tobytes()), part))
                columns = list(zip(*rows)) or [()] * 6
                arrays = [few.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()),
                          *(pa.array(c, pa.int64()) for c in columns[2:5])]
                if with_ids:
                    arrays.append(pa.array([p.astype(np.int32) for p in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_pack: int = PIECES_PER_PACK) -> DataFrame:
    """``pieces`` (any columns, ``length`` among them) with ``sequence_id`` and ``offset``.

    Their ``ids``, if any, stay aside while the others are placed, so a task's memory holds no tokens.
    """
    if "ids" in pieces.columns:
        whole = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
        return pack(whole.drop("ids"), capacity, pieces_per_pack).join(whole.select("_piece", "ids"), "_piece").drop("_piece")
    pieces = materialise(pieces)
    packs = max(1, math.ceil(pieces.count() / pieces_per_pack))
    columns = pieces.columns

    def fill(batches):
        frames = list(batches)
        if not frames:
            return
        # At most about pieces_per_pack rows; the full order makes a repeated task give the same result.
        rows = pd.concat(frames, ignore_index=True)
        order = [c for c in columns if c != "length"]
        rows = rows.sort_values(["length", *order], ascending=[False, *[True] * len(order)], kind="stable")
        placed = np.array(list(best_fit_decreasing(rows["length"].tolist(), capacity)), np.int64).reshape(-1, 2)
        yield rows.assign(sequence_id=placed[:, 0] + (TaskContext.get().partitionId() << 32), offset=placed[:, 1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(packs, *columns).mapInPandas(fill, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences of pieces packed with their ``ids``; one has at most ``capacity`` pieces."""
    return packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"))


def packed_pieces(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` with its sequence and place, and its token ``ids`` on request."""
    return pack(token_pieces(docs, vocabulary or vocabulary_path(), with_ids=with_ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(corpus_table(spark, data_dir, "documents"))
