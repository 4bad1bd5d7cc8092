"""Byte-level BPE encoding and decoding by speculation and verification.

Most words of a corpus repeat, and for most of them a greedy longest match already is the BPE
encoding. So a chunk of text is split into words with array operations, each distinct word gets a
greedy proposal, and one array check tests every adjacent pair of proposed tokens: a token sequence
is the BPE encoding of its bytes exactly when no adjacent pair would have merged differently. Only
the words that fail are merged pair by pair.

Null and empty texts encode to no tokens. Strings of special tokens inside a text become their ids,
as the public ``tokenizers`` library does by default. Long texts are cut at single spaces between
words, where the encoding never reaches across, so memory stays bounded by ``CHUNK_CHARS``.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from barlake.llm.tables import corpus_table

VOCABULARY_FILE = "byte_bpe_50k.json"
CHUNK_CHARS = 1 << 20
CACHED_WORDS = 400_000
NO_MERGE = np.int64(1 << 62)
HASH_BASE = 0x9E3779B97F4A7C15
SHORT_WORD = 64
WORD_GAP = "\u0100"  # no byte, so no match reaches across it
OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode White_Space outside the general category Z.
CONTROL_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_symbols() -> dict[str, int]:
    """The printable stand-in character of each byte in vocabulary files, as text -> byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    table[list(CONTROL_SPACES)] = SPACE
    return table


class Vocabulary:
    """Tokens in merge order: the 256 bytes first, then one token per merge rule."""

    def __init__(self, spec: dict):
        symbols = _byte_symbols()
        ids = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        names = sorted((c for c in symbols), key=lambda c: symbols[c])
        order = {c: i for i, c in enumerate(names)}
        left, right = list(range(256)), list(range(256))
        pairs: dict[int, int] = {}
        for a, b in merges:
            if a + b not in order:
                order[a + b] = len(order)
                left.append(order[a])
                right.append(order[b])
            pairs.setdefault(order[a] << 32 | order[b], order[a + b])
        self.left, self.right = np.array(left, np.int64), np.array(right, np.int64)
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_tokens = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.bytes = [bytes(symbols[c] for c in name) for name in order]
        self.ids = np.array([ids[name] for name in order], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.text_of = {int(i): b for i, b in zip(self.ids, self.bytes)}
        self.text_of |= {i: text.encode() for text, i in self.special.items()}
        self.classes = _character_classes()
        # A token that BPE never builds from its own bytes can't be proposed.
        self.longest_match = {b: t for t, b in enumerate(self.bytes) if t < 256 or self.merge(b) == [t]}
        self.byte_joins = np.full((256, 256), NO_MERGE)
        for key, token in pairs.items():
            if key >> 32 < 256 and key & 0xFFFFFFFF < 256:
                self.byte_joins[key >> 32, key & 0xFFFFFFFF] = token
        self.matcher: ahocorasick.Automaton | None = None
        self.encoder: Encoder | None = None

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: apply the earliest merge rule, leftmost first, until none applies."""
        tokens: list[int] = list(word)
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        pairs = self.pairs
        heap = [(t, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if (t := pairs.get(a << 32 | b))]
        heapq.heapify(heap)
        while heap:
            token, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = token, -1
            after[i] = k = after[j]
            if k < len(tokens):
                before[k] = i
                if t := pairs.get(token << 32 | tokens[k]):
                    heapq.heappush(heap, (t, i, token, tokens[k]))
            if (h := before[i]) >= 0 and (t := pairs.get(tokens[h] << 32 | token)):
                heapq.heappush(heap, (t, h, tokens[h], token))
        return [t for t in tokens if t >= 0]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of all words: the tokens one after another, and the word of each."""
        if self.matcher is None:
            self.matcher = ahocorasick.Automaton()
            for token, t in self.longest_match.items():
                self.matcher.add_word(token.decode("latin-1"), t)
            self.matcher.make_automaton()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(WORD_GAP.join([w.decode("latin-1") for w in words]))),
                            np.int64).reshape(-1, 2)
        return found[:, 1], np.repeat(np.arange(len(words)), sizes + 1)[found[:, 0]]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each pair of neighbouring tokens apart.

        Undoes the merges of both tokens from the latest to the earliest. If the parts that
        touch at any moment could merge before the rule just undone, BPE would have joined them.
        """
        apart = np.ones(len(a), bool)
        live, limit = np.arange(len(a)), np.full(len(a), NO_MERGE)
        while live.size:
            clash = self.join(a, b) < limit
            apart[live[clash]] = False
            undo_left = a > b
            go_on = ~clash & (np.maximum(a, b) >= 256)
            limit = np.where(undo_left, a, b + 1)[go_on]
            a, b = np.where(undo_left, self.right[a], a)[go_on], np.where(undo_left, b, self.left[b])[go_on]
            live = live[go_on]
        return apart

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or NO_MERGE."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_tokens[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Exact BPE of many words side by side, one merge a word and step: tokens and the word of each."""
        long = [k for k, w in enumerate(words) if len(w) > SHORT_WORD]
        for k in long:
            tokens = self.merge(words[k])
            yield np.array(tokens, np.int64), np.full(len(tokens), k)
        short = [w if len(w) <= SHORT_WORD else b"" for w in words]
        tokens = np.frombuffer(b"".join(short), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, short), np.int64, len(short)))
        joined = np.full(len(tokens), NO_MERGE)
        joined[:-1] = np.where(owner[1:] == owner[:-1], self.byte_joins[tokens[:-1], tokens[1:]], NO_MERGE)
        while len(tokens):
            first = np.r_[True, owner[1:] != owner[:-1]]
            starts = np.flatnonzero(first)
            group = np.cumsum(first) - 1
            best = np.minimum.reduceat(joined, starts)
            done = (best == NO_MERGE)[group]
            yield tokens[done], owner[done]
            hits = np.flatnonzero((joined == best[group]) & ~done)
            at = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]] if hits.size else hits
            tokens[at] = joined[at]
            keep = ~done
            keep[at + 1] = False
            place = np.cumsum(keep)[at] - 1
            tokens, owner, joined = tokens[keep], owner[keep], joined[keep]
            for i in (place, place[place > 0] - 1):
                i = i[i + 1 < len(tokens)]
                joined[i] = np.where(owner[i] == owner[i + 1], self.join(tokens[i], tokens[i + 1]), NO_MERGE)
            if len(tokens):
                joined[-1] = NO_MERGE

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each word: proposals, one check of all neighbours, merges where it fails."""
        tokens, owner = self.propose(words)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.zeros(len(words), bool)
        failed[owner[inside[~self.compatible(tokens[inside], tokens[inside + 1])]]] = True
        again = np.flatnonzero(failed)
        right = ~failed[owner]
        parts = [(tokens[right], owner[right]), *((t, again[o]) for t, o in self.merge_words([words[k] for k in again.tolist()]))]
        tokens, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(owner, kind="stable")
        ids = self.ids[tokens[order]].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 shows as replacement characters."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", errors="replace")


class Encoder:
    """Encodes batches of texts; keeps the tokens of words it has met, up to CACHED_WORDS."""

    def __init__(self, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS):
        self.vocabulary, self.chunk_chars = vocabulary, chunk_chars
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.known: dict[str, tuple[int, ...]] = {}
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _segments(self, text: str) -> Iterator[str | int]:
        parts = self.special.split(text) if self.special and any(s in text for s in self.vocabulary.special) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.vocabulary.special[part]
                continue
            start = 0
            while len(part) - start > self.chunk_chars:
                cut = re.compile(r"(?<=\S) (?=\S)").search(part, start + self.chunk_chars)
                if not cut:
                    break
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as int32 arrays."""
        waiting: list[list[str | int]] = []
        size = 0
        for text in texts:
            waiting.append(list(self._segments(text)) if text else [])
            size += len(text or "")
            if size >= self.chunk_chars:
                yield from self._flush(waiting)
                waiting, size = [], 0
        yield from self._flush(waiting)

    def _flush(self, waiting: list[list[str | int]]) -> Iterator[np.ndarray]:
        encoded: list[np.ndarray] = []
        group: list[str] = []
        size = 0
        for part in chain.from_iterable(waiting):
            if isinstance(part, str) and part:
                group.append(part)
                size += len(part)
                if size >= self.chunk_chars:
                    encoded += self._encode_segments(group)
                    group, size = [], 0
        encoded += self._encode_segments(group) if group else []
        following = iter(encoded)
        for parts in waiting:
            arrays = [np.array([p], np.int32) if isinstance(p, int) else next(following) for p in parts if p != ""]
            yield arrays[0] if len(arrays) == 1 else np.concatenate([np.empty(0, np.int32), *arrays])

    def _word_starts(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where words start: runs of letters, digits or other signs with one space before them,
        runs of white space without their last character, and the contractions 's 't 're 've 'm 'll 'd."""
        kind = self.vocabulary.classes[codes]
        first = np.zeros(len(codes) + 1, bool)
        first[firsts] = first[-1] = True
        turn = first[:-1].copy()
        turn[1:] |= kind[1:] != kind[:-1]
        space = kind == SPACE
        joined = np.zeros(len(codes), bool)
        joined[1:] = (codes[:-1] == 0x20) & ~first[1:-1]
        starts = turn & (space | ~joined)
        starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
        quotes = np.flatnonzero((codes == 0x27) & starts)
        if quotes.size:
            ends = np.append(firsts[1:], len(codes))[np.searchsorted(firsts, quotes, "right") - 1]
            padded = np.append(codes, [0, 0])
            one, two = np.where(quotes + 1 < ends, padded[quotes + 1], 0), np.where(quotes + 2 < ends, padded[quotes + 2], 0)
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            for found, length in ((quotes[short], 2), (quotes[long], 3)):
                starts[found + 1] = False
                rest = found + length
                starts[rest[rest < len(codes)]] = True
        return np.flatnonzero(starts)

    def _powers(self, size: int) -> None:
        if len(self.powers) < size:
            inverse = pow(HASH_BASE, -1, 1 << 64)
            grow = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            self.powers, self.inverses = grow(HASH_BASE), grow(inverse)

    @staticmethod
    def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each value among the distinct ones, and where each of these comes first."""
        number, distinct = pd.factorize(values)
        first = np.empty(len(distinct), np.int64)
        first[number[::-1]] = np.arange(len(number))[::-1]
        return number, first

    def _encode_segments(self, parts: list[str]) -> list[np.ndarray]:
        text = "".join(parts)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        firsts = np.cumsum([0, *map(len, parts[:-1])])
        starts = self._word_starts(codes, firsts)
        ends = np.append(starts[1:], len(codes))
        self._powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.powers[: len(codes)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        word, sample = self._distinct(hashes)
        # Words with equal hashes must be equal in every character.
        lengths = ends - starts
        like = sample[word]
        if (lengths != lengths[like]).any() or (codes != codes[np.arange(len(codes)) + np.repeat(starts[like] - starts, lengths)]).any():
            word, sample = self._distinct(np.array([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], object))
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        words = [text[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, self.vocabulary.encode_words([w.encode("utf-8", "surrogatepass") for w in new])))
        tokens = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int32, int(sizes.sum()))
        offsets = np.cumsum(sizes) - sizes
        lengths = sizes[word]
        before = np.cumsum(lengths) - lengths
        out = flat[np.repeat(offsets[word] - before, lengths) + np.arange(int(lengths.sum()))]
        return np.split(out, before[np.searchsorted(starts, firsts[1:])])


def worker_encoder(shared: Broadcast) -> Encoder:
    """The encoder of this Python worker for a broadcast vocabulary; its known words outlast a task."""
    vocabulary = shared.value
    if vocabulary.encoder is None:
        vocabulary.encoder = Encoder(vocabulary)
    return vocabulary.encoder


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) for every row; null text gives an empty array."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))

    def encode(batches):
        encoder = worker_encoder(shared)
        for batch in batches:
            for few in slices(batch):
                ids = list(encoder.encode(few.column(1).to_pylist()))
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([few.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)],
                                                 names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``text`` for every row of ``ids``; null or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))

    def decode(batches):
        vocabulary = shared.value
        for batch in batches:
            for few in slices(batch):
                texts = [vocabulary.decode(ids or ()) for ids in few.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, text string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A record batch in pieces of a few rows, so that lists of long texts stay small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and the decoded text."""
    docs = corpus_table(spark, data_dir, "documents")
    shared = spark.sparkContext.broadcast(Vocabulary.load(vocabulary or vocabulary_path()))

    def digest(batches):
        encoder = worker_encoder(shared)
        vocabulary = encoder.vocabulary
        decimals = {i: str(i) for i in vocabulary.text_of}
        for batch in batches:
            for few in slices(batch):
                rows = []
                for ids in encoder.encode(few.column(1).to_pylist()):
                    ids = ids.tolist()
                    joined = ",".join(map(decimals.__getitem__, ids))
                    rows.append((len(ids), sha256(joined.encode()).hexdigest(),
                                 sha256(vocabulary.decode(ids).encode()).hexdigest()))
                count, digests, decoded = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [few.column(0), pa.array(count, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
