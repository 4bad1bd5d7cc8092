"""Texts come back whole from encoding, pseudonyms, transcripts and packed sequences."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import bpe, packing, pseudonyms, transcripts


def test_words_with_equal_hashes_get_their_own_tokens():
    # Two words whose polynomial hashes modulo 2 ** 64 agree for every odd base.
    turns = [bin(k).count("1") % 2 for k in range(2048)]
    one, two = ("".join("ab"[t ^ flip] for t in turns) for flip in (0, 1))
    library = Tokenizer.from_file(bpe.vocabulary_path())
    encoder = bpe.Encoder(bpe.Vocabulary.load(bpe.vocabulary_path()))
    for texts in ([one, two], [two], [f"{one} {two}", one]):
        assert [x.tolist() for x in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_dates_and_secrets_can_be_undone(spark):
    rng = random.Random(3)
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=rng.randrange(15000)) for _ in range(120)]
    texts = [f"Seen {d:%m/%d/%Y}." for d in days] + [f"Seen {d:%d/%m/%Y}." for d in days]
    # Secrets made up for the test, some with few letters, which a pseudonym may lose, or with one beyond f.
    texts += ["token=" + "".join(rng.choice("0123456789" + letters) for _ in range(15)) + letters[0] for letters in ("a", "f", "z", "abcdef") for _ in range(40)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    new = rows.select("text", pseudonyms.pseudonymise(F.col("text"), "key").alias("new")).cache()
    found = new.select("text", "new", pseudonyms.pseudonymise(F.col("new"), "key", undo=True).alias("old")).collect()
    assert [r.old for r in found] == [r.text for r in found]
    assert sum(r.text == r.new for r in found) < 3 and len({r.new for r in found}) == len({r.text for r in found})


def test_words_before_a_colon_stay(spark):
    talk = "User: hello there?\nAssistant: yes"
    model = transcripts.fit(spark.createDataFrame([(talk, ["user", "assistant"])] * 9, "text string, states array<string>"))
    # Chat turns made up for the test.
    for text in ("Note: prices are delayed.", "User: When?\nMonday: closed.\nAssistant: Warning: none"):
        turns = model.turns(text)
        for words in ("Note: prices are delayed." if text.startswith("Note") else "Monday: closed.", "Warning: none" if "Warning" in text else ""):
            assert words in "\n".join(t["text"] for t in turns)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_sequences_decode_to_the_documents(spark, capacity):
    # Extra columns, null and repeated rows.
    texts = ["one", None, "", "two words", "two words", "é" * 50, "a long text " * 40]
    docs = spark.createDataFrame([(k, t, 1.5) for k, t in enumerate(texts)], "doc_id long, text string, offset double")
    vocabulary = bpe.vocabulary_path()
    packed = packing.pack(packing.token_pieces(docs, vocabulary, capacity, with_ids=True), capacity).cache()
    assert packing.sequences(packed).where(F.size("ids") > capacity).isEmpty()
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    ids: dict[int, list[int]] = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        ids.setdefault(r.doc_id, []).extend(r.ids)
    library = bpe.Vocabulary.load(vocabulary)
    assert all(tokens[-1] == packing.SEPARATOR for tokens in ids.values())
    assert {k: library.decode(tokens[:-1]) for k, tokens in ids.items()} == {k: t or "" for k, t in enumerate(texts)}
