"""Counting quotient filters: lossless compact counters of n-grams of 64-bit word ids.

An n-gram is a row of ids. Adding a mix of the other ids to the first one permutes the n-grams, spreads
them evenly, and can be undone. The upper bits of that first number are the quotient, which a filter does
not store: for every quotient it has one bit for each of its entries and a closing bit. The lower bits and
the other ids are the remainder, stored in full, so different n-grams never share a counter. Counts take a
byte, and more only from 255 on. Entries are sorted, so filters of the same slice of quotients merge.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

HEADER = struct.Struct("<BBBIII")
MIX = np.uint64(0x9E3779B97F4A7C15)
LARGE = 255


def mixed(ids: np.ndarray) -> np.ndarray:
    """The number that the ids after the first (one row each) add to it."""
    value = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        value = (value ^ column) * MIX
        value ^= value >> np.uint64(32)
    return value


def permuted(ids: np.ndarray) -> np.ndarray:
    return np.column_stack([ids[:, 0] + mixed(ids[:, 1:]), ids[:, 1:]])


def restored(entries: np.ndarray) -> np.ndarray:
    return np.column_stack([entries[:, 0] - mixed(entries[:, 1:]), entries[:, 1:]])


def merged(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Permuted n-grams sorted, with the counts of equal ones added up."""
    if not len(entries):
        return entries, counts
    order = np.argsort(entries[:, 0], kind="stable")
    sorted_ = entries[order]
    new = np.r_[True, (sorted_[1:] != sorted_[:-1]).any(1)]
    if (new[1:] & (sorted_[1:, 0] == sorted_[:-1, 0])).any():  # different n-grams with one first number
        order = np.lexsort(entries.T[::-1])
        sorted_ = entries[order]
        new = np.r_[True, (sorted_[1:] != sorted_[:-1]).any(1)]
    return sorted_[new], np.add.reduceat(counts[order], np.flatnonzero(new))


def packed(entries: np.ndarray, counts: np.ndarray, slice_bits: int) -> Iterator[tuple[int, bytes]]:
    """The filter of merged ``entries``, cut into slices by the first ``slice_bits`` bits."""
    slices = (entries[:, 0] >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else np.zeros(len(entries), np.int64)
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]]) if len(entries) else []
    for start, end in zip(starts, [*starts[1:], len(entries)]):
        number, size = int(slices[start]), end - start
        # Whole bytes of remainder, and about as many quotients as entries.
        width = next(w for w in range(9) if 0 <= 64 - slice_bits - 8 * w and (1 << (64 - slice_bits - 8 * w)) <= max(8 * size, 256))
        first = entries[start:end, 0]
        quotients = 64 - slice_bits - 8 * width
        quotient = (first >> np.uint64(8 * width)).astype(np.int64) & ((1 << quotients) - 1) if quotients else np.zeros(size, np.int64)
        runs = np.zeros((1 << quotients) + size, bool)
        runs[quotient + np.arange(size)] = True
        low = np.ascontiguousarray(first).view(np.uint8).reshape(size, 8)[:, :width]
        few, many = np.minimum(counts[start:end], LARGE).astype(np.uint8), counts[start:end][counts[start:end] >= LARGE]
        yield number, b"".join([
            HEADER.pack(entries.shape[1], slice_bits, width, number, size, len(many)), np.packbits(runs).tobytes(), low.tobytes(),
            entries[start:end, 1:].tobytes(), few.tobytes(), many.astype(np.int64).tobytes()])


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The permuted n-grams and counts of a slice."""
    length, slice_bits, width, number, size, larger = HEADER.unpack_from(block)
    quotients, at = 64 - slice_bits - 8 * width, HEADER.size

    def take(kind: type, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(block, kind, count, at)
        at += found.nbytes
        return found

    runs = np.unpackbits(take(np.uint8, ((1 << quotients) + size + 7) // 8))
    quotient = np.flatnonzero(runs) - np.arange(size)
    first = np.zeros((size, 8), np.uint8)
    first[:, :width] = take(np.uint8, size * width).reshape(size, width)
    first = first.view(np.uint64)[:, 0]
    if quotients or slice_bits:
        first = first + (((number << quotients) + quotient.astype(np.uint64)) << np.uint64(8 * width) if width < 8 else np.uint64(0))
    rest = take(np.uint64, size * (length - 1)).reshape(size, length - 1)
    counts = take(np.uint8, size).astype(np.int64)
    counts[counts == LARGE] = take(np.int64, larger)
    return np.column_stack([first, rest]), counts
