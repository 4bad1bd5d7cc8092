"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation may open with one system turn and then alternates user and assistant turns, ending
with an assistant turn. Every turn is kept (free), given another role (2), or deleted (3); missing user or
assistant turns are inserted without text (2). Blank turns and turns that repeat an earlier one must go,
and a turn that stops in mid-sentence costs 1 if it stays. Of equally cheap repairs the one whose edits
(``D``, ``I``, ``K``, ``R``) come first in the alphabet is taken.

Spark gathers each conversation in one partition and sorts it from its last turn to its first. The task
then streams over Arrow batches with only the costs of finishing from each role in hand. Each turn leaves
a back-pointer of four letters; reading these backwards gives the edits in the order of the turns. What a
giant conversation leaves goes to the task's own spill file, so memory does not grow with it.

A null role or text counts as one space. Turns without a number come first, and turns with equal numbers
are in the order of role and text; null ids form one conversation. Whole texts are read, however long. An
empty table gives an empty result, and other columns are left out.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
RELABEL, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# The last role so far ("" at the start) and the role that a changed or inserted turn then takes.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
PAIRS = {"su", "ua", "au"}
# Costs of ending after each role, and the edits that do it.
AT_END = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}, {"": "", "s": "I", "u": "I", "a": ""}
SPILL_BYTES = 16 << 20
ROWS_OUT = 1000

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@cache
def _step(ahead: tuple[int, ...], initial: str, must_go: bool, extra: int) -> tuple[int, tuple[int, ...], str]:
    """Costs from each last role before a turn, given those after it: their least, the rest above it, and the best edits."""
    after, options = dict(zip(FOLLOWING, ahead)), {}
    for last, role in FOLLOWING.items():
        options[last] = {"D": DELETE + after[last]}
        if not must_go:
            options[last]["R"] = RELABEL + extra + after[role]
            if initial and last + initial in {"s", "u", *PAIRS}:
                options[last]["K"] = extra + after[initial]
    plain = {last: min(found.values()) for last, found in options.items()}
    best = {last: min(plain[last], INSERT + plain[role], 2 * INSERT + plain[FOLLOWING[role]]) for last, role in FOLLOWING.items()}
    edits = ""
    for last, role in FOLLOWING.items():
        options[last]["I"] = INSERT + best[role]
        edits += min(edit for edit, cost in options[last].items() if cost == best[last])
    least = min(best.values())
    return least, tuple(cost - least for cost in best.values()), edits


class _Backlog:
    """Turns with their back-pointers, to be read again from the last one put in."""

    def __init__(self):
        self.turns, self.size, self.file, self.marks = [], 0, None, []

    def put(self, role: str, text: str, edits: str) -> None:
        self.turns.append((role, text, edits))
        self.size += len(text) + 64
        if self.size > SPILL_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.marks.append(self.file.tell())
            pickle.dump(self.turns, self.file)
            self.turns, self.size = [], 0

    def backwards(self) -> Iterator[tuple[str, str, str]]:
        yield from reversed(self.turns)
        for mark in reversed(self.marks):
            self.file.seek(mark)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class _Conversation:
    """One conversation, taken in from its last turn to its first."""

    def __init__(self, name):
        self.name, self.backlog = name, _Backlog()
        self.cost, self.ahead = 0, tuple(AT_END[0].values())
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.next_initial = None

    def take(self, turn: int | None, role: str, text: str, repeats: bool) -> None:
        said, initial = text.rstrip(SPACE), role[:1]
        cut = bool(said) and not repeats and not said.endswith(SENTENCE_ENDS)
        self.blank += not said
        self.duplicate += bool(said) and repeats
        self.truncated += cut
        self.illegal += self.next_initial is not None and initial + self.next_initial not in PAIRS
        self.next_initial = initial
        if turn is not None and turn != self.first:
            self.last, self.first, self.numbers = turn if self.last is None else self.last, turn, self.numbers + 1
        least, self.ahead, edits = _step(self.ahead, initial if initial in ("s", "u", "a") else "", not said or repeats, CUT_SHORT * cut)
        self.cost += least
        self.backlog.put(role, text, edits)

    def edited(self) -> Iterator[tuple[str, str, str]]:
        """The edit, role and text of every turn in order, deleted and inserted ones included."""
        last, order = "", {role: k for k, role in enumerate(FOLLOWING)}
        for role, text, edits in self.backlog.backwards():
            while edits[order[last]] == "I":
                last = FOLLOWING[last]
                yield "I", ROLES[last], ""
            edit = edits[order[last]]
            if edit == "R":
                role = ROLES[FOLLOWING[last]]
            yield edit, role, text
            if edit != "D":
                last = role[:1]
        while AT_END[1][last]:
            last = FOLLOWING[last]
            yield "I", ROLES[last], ""

    def report(self) -> tuple:
        audit, digest, between = bytearray(), hashlib.sha256(), ""
        for edit, role, text in self.edited():
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
                between = "\n"
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        cost = self.cost + self.ahead[0]
        return (self.name, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit.decode(), digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for name, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.name != name:
                if current:
                    yield current
                current = _Conversation(name)
            current.take(*turn)
    if current:
        yield current


def _by_conversation(turns: DataFrame, work: Callable[[_Conversation], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``work`` gives for every conversation, with its id in front."""
    said = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), said("role"), said("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).orderBy(F.asc_nulls_first("turn"))
    ordered = rows.withColumn("repeats", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("repeats"))
    schema = turns.select("conv_id").where("false").selectExpr("conv_id").schema
    for field in columns.split(", "):
        schema = schema.add(*field.split(" "))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds, rows = to_arrow_schema(schema), []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
        for conversation in _conversations(batches):
            for row in work(conversation):
                rows.append(row)
                if len(rows) == ROWS_OUT:
                    yield pack()
                    rows = []
        if rows:
            yield pack()

    return ordered.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id``, ``place``
    (from 0), ``role``, ``text`` and ``edit`` (``I`` inserted, ``K`` kept, ``R`` given another role)."""
    def work(conversation: _Conversation) -> Iterator[tuple]:
        staying = (found for found in conversation.edited() if found[0] != "D")
        for place, (edit, role, text) in enumerate(staying):
            yield conversation.name, place, role, text, edit

    return _by_conversation(turns, work, "place long, role string, text string, edit string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` pairs of neighbours whose roles may not follow each other.
    """
    return _by_conversation(turns, lambda conversation: iter([conversation.report()]), REPORT)
