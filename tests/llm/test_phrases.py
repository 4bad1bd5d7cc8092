"""Phrases and their counters against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from barlake.llm import phrases, quotient_filter

SCHEMA = "text string, lang string, n long"


def plain(rows, least, top):
    """The best phrases by counting every one in Python."""
    counts, totals, out = Counter(), Counter(), []
    for text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in frequent.items():
        if any(b >= a and q[0] == lang and len(q) > len(words) + 1 and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))) for q, b in frequent.items()):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], totals[lang], score))
    ranked = []
    for lang in {o[0] for o in out}:
        own = sorted((o for o in out if o[0] == lang), key=lambda o: (-o[6], -o[2], o[1].encode()))[:top]
        ranked += [(o[0], rank, *o[1:]) for rank, o in enumerate(own, 1)]
    return sorted(ranked)


def test_equal_to_plain_counting(spark):
    rng = random.Random(5)
    words = ["Price", "bar", "the", "é", "of", "volume", "x" * 40, "surge", "ÀB"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", " the bar of "]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "vi", None]), 1) for _ in range(300)]
    rows += [(None, "en", 1), ("", None, 1), (" .,\n", "en", 1), ("alone", "xx", 1), rows[0], rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((20, 2000), (60, 7)):
        found = sorted(tuple(r) for r in phrases.collocations(table, least, top).collect())
        assert found == plain(rows, least, top) and found
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_are_lossless():
    rng = np.random.default_rng(2)
    for length in (2, 5):
        for size, bits in ((0, 0), (1, 0), (1, 3), (5000, 0), (5000, 4)):
            ids = rng.integers(0, 1 << 64, (size, length), np.uint64)
            ids[size // 2 :] = ids[: size - size // 2]
            counts = rng.integers(1, 400, size)
            entries, sums = quotient_filter.merged(quotient_filter.permuted(ids), counts)
            blocks = [quotient_filter.unpacked(block) for _, block in quotient_filter.packed(entries, sums, bits)]
            want = Counter()
            for row, n in zip(ids.tolist(), counts.tolist()):
                want[tuple(row)] += n
            got = {tuple(row): n for e, c in blocks for row, n in zip(quotient_filter.restored(e).tolist(), c.tolist())}
            assert got == want
    # Different n-grams whose permuted first number is the same keep their own counters.
    entries = np.array([[7, 1], [7, 2], [7, 1]], np.uint64)
    assert quotient_filter.merged(entries, np.array([1, 2, 3]))[1].tolist() == [4, 2]
