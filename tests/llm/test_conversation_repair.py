"""The repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re

from barlake.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile("(s?(ua)+)?")


def fault(rows, k):
    role, text = rows[k][1:]
    said = text.rstrip(" \t\n\x0b\x0c\r")
    return "blank" if not said else "duplicate" if (role, text) in [r[1:] for r in rows[:k]] else "truncated" if said[-1] not in ".!?" else ""


def cheapest(rows):
    """(cost, audit, digest) by trying every edit, cheapest first."""
    best = None
    limit = 3 * len(rows)

    def go(k, cost, audit, done):
        nonlocal best
        if cost > limit or (best and cost > best[0]):
            return
        if k == len(rows) and SOUND.fullmatch("".join(r[:1] for r, _ in done)):
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()
            best = min(best or (cost, audit, digest), (cost, audit, digest))
        for role in ("user", "assistant"):
            go(k, cost + 2, audit + "I", [*done, (role, "")])
        if k < len(rows):
            role, text = rows[k][1:]
            found = fault(rows, k)
            go(k + 1, cost + 3, audit + "D", done)
            if found not in ("blank", "duplicate"):
                cut = found == "truncated"
                go(k + 1, cost + cut, audit + "K", [*done, (role, text)])
                for other in ("user", "assistant"):
                    go(k + 1, cost + 2 + cut, audit + "R", [*done, (other, text)])

    go(0, 0, "", [])
    return best


def made_up(seed, count=60):
    """Short conversations made up for the test, with odd roles, blanks, repeats and missing numbers."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for _ in range(rng.randint(1, 4)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                         rng.choice(["Yes.", "No!", "well", " \n", None, "Yes."]), "clash"))
    return rows


def test_reports_equal_a_search_over_all_edits(spark):
    rows = made_up(3)
    found = {r.conv_id: r for r in conversation_repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 60
    for conv in found:
        turns = sorted(((-1 if t is None else t, r or " ", x or " ") for c, t, r, x, _ in rows if c == conv))
        report = found[conv]
        assert (report.cost, report.audit, report.repaired_sha256) == cheapest(turns), turns
        faults = [fault(turns, k) for k in range(len(turns))]
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = "".join(r[:1] for _, r, _ in turns)
        assert report.illegal == sum(roles[k : k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1))
        numbers = {t for t, _, _ in turns if t >= 0}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_and_spilled_conversations(spark, monkeypatch):
    turns = [(7, k, "user" if k % 2 == 0 or k == 31 else "assistant", f"Number {k}.", "") for k in range(60)]
    table = spark.createDataFrame(turns, SCHEMA)
    plain = [tuple(r) for r in conversation_repair.repaired_turns(table).orderBy("place").collect()]
    assert [r[2] for r in plain] == ["user", "assistant"] * 30 and plain[31][3:] == ("Number 31.", "R")
    # The same turns, with next to nothing held in memory.
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 200)
    talk = conversation_repair._Conversation(7)
    for _, turn, role, text, _ in reversed(turns):
        talk.take(turn, role, text, False)
    assert talk.backlog.marks
    assert [(7, k, role, text, edit) for k, (edit, role, text) in enumerate(talk.edited())] == plain


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_reports(empty).count() == conversation_repair.repaired_turns(empty).count() == 0
