"""Speaker roles of plain-text transcripts by a hidden Markov model, and their canonical chat form.

Each line of a transcript either starts a turn of some role or continues one; these are the hidden
states. What shows is the speaker marker at the start of the line, if any, whether the line asks a
question, its length and whether it follows a blank line. The Viterbi path through a transcript gives
its turns even where markers are missing, unknown or only show that the speaker changes.

Null and empty transcripts have no turns and an empty canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = (*ROLES, *(f"+{r}" for r in ROLES))  # a plus continues the turn
SPEAKERS = {
    "system": "system", "instructions": "system", "user": "user", "human": "user", "question": "user", "q": "user",
    "customer": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant",
}
MARKER = re.compile(r"\s*(?:(?:[#*\[(]+\s*)?([A-Za-z][\w ]{0,20}?)\s*[\])*]*\s*:[* ]*|([-–—>]+)\s+)")
SMOOTHING = 0.5


def observe(line: str, after_blank: bool) -> tuple[tuple[str, ...], int]:
    """The features of a line, and where its text starts after the marker. An unknown name may be the text's own, so it stays."""
    marker = MARKER.match(line)
    speaker = "none" if not marker else "dash" if marker[2] else SPEAKERS.get(marker[1].lower(), "name")
    text = line[marker.end() :] if marker else line
    length = "blank" if not text.strip() else "short" if len(text) < 80 else "long"
    return (f"marker={speaker}", f"length={length}", f"question={text.rstrip().endswith('?')}", f"after_blank={after_blank}"), (
        0 if speaker in ("none", "name") else marker.end())


def observations(text: str) -> list[tuple[tuple[str, ...], int]]:
    lines = text.split("\n")
    return [observe(line, i > 0 and not lines[i - 1].strip()) for i, line in enumerate(lines)]


class SpeakerModel:
    """Log-probabilities from counts of (kind, state, value)."""

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        table = lambda kind, values: np.array([[counts.get((kind, s, v), 0) + SMOOTHING for v in values] for s in STATES])
        normal = lambda t: np.log(t / t.sum(1, keepdims=True))
        self.follow = normal(table("next", STATES))
        first = np.array([counts.get(("first", s, ""), 0) + SMOOTHING * (s in ROLES) + 1e-9 for s in STATES])
        self.first = np.log(first / first.sum())
        self.emit: dict[str, np.ndarray] = {}
        values = sorted({v for kind, _, v in counts if kind == "line"})
        for name in {v.split("=")[0] for v in values}:
            same = [v for v in values if v.split("=")[0] == name]
            self.emit |= dict(zip(same, normal(table("line", same)).T))

    def path(self, seen: list[tuple[str, ...]]) -> list[str]:
        """The most likely states (Viterbi)."""
        unknown = np.zeros(len(STATES))
        came = np.zeros((len(seen), len(STATES)), np.int8)
        best = self.first
        for i, features in enumerate(seen):
            if i:
                options = best[:, None] + self.follow
                came[i] = options.argmax(0)
                best = options.max(0)
            best = best + sum(self.emit.get(f, unknown) for f in features)
        state, states = int(best.argmax()), []
        for i in reversed(range(len(seen))):
            states.append(STATES[state])
            state = came[i, state]
        return states[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Role and text of each turn, without speaker markers."""
        if not text:
            return []
        seen, found = observations(text), []
        for line, state, (_, start) in zip(text.split("\n"), self.path([f for f, _ in seen]), seen):
            if state in ROLES or not found:
                found.append((state.lstrip("+"), [line[start:]]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(lines).strip("\n")} for role, lines in found]


def fit(labelled: DataFrame) -> SpeakerModel:
    """A model from transcripts of ``text`` with the true ``states`` of their lines."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts["first", states[0], ""] += 1
                counts.update(("next", a, b) for a, b in pairwise(states))
                counts.update(("line", s, f) for s, (features, _) in zip(states, observations(text)) for f in features)
        kinds, states, values = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (kinds, states, values)), pa.array(counts.values(), pa.int64())],
                                         names=["kind", "state", "value", "n"])

    rows = (labelled.where("text is not null and size(states) > 0").select("text", "states")
            .mapInArrow(count, "kind string, state string, value string, n long").groupBy("kind", "state", "value").agg(F.sum("n").alias("n")))
    # States times feature values: some dozens of rows.
    return SpeakerModel({(r.kind, r.state, r.value): r.n for r in rows.collect()})


def render(turns: list[dict[str, str]]) -> str:
    """The canonical chat form: a role line, the text and an end mark for each turn."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel, id_col: str) -> DataFrame:
    """``id_col``, ``turns`` (role, text) and ``chat`` (the canonical form) of every row of ``text``."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [shared.value.turns(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, pa.list_(turn)), pa.array(map(render, turns), pa.string())],
                                             names=[id_col, "turns", "chat"])

    kind = transcripts.schema[id_col].dataType.simpleString()
    return transcripts.select(id_col, "text").mapInArrow(parse, f"`{id_col}` {kind}, turns array<struct<role:string,text:string>>, chat string")
