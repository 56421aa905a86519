"""Words and word shingles of whole text columns, computed in numpy.

A word is a run of ASCII letters, digits and bytes outside ASCII; letters
A-Z are lower-cased. The functions take Arrow columns as Spark's
``mapInArrow`` hands them over, read their UTF-8 bytes in place and work in
windows, so a text of any length needs little memory beyond its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Every byte as it counts in a word: lower-cased, or a space between words.
WORD_BYTES = bytes(
    (b + 32 if 65 <= b <= 90 else b) if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
WINDOW = 1 << 20

_LOWERED = np.frombuffer(WORD_BYTES, dtype=np.uint8)
_IS_WORD = _LOWERED != 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(_LOWERED.astype(np.uint64) + np.uint64(1))


def power_table(n: int, base: int) -> np.ndarray:
    """Powers of a base from 0 to ``n`` - 1, modulo 2 to the 64."""
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS = power_table(WINDOW, _BASE)
_INVERSES = power_table(WINDOW, pow(_BASE, -1, 1 << 64))


class Words(NamedTuple):
    """Words of several texts in order; text i has words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(text: str | None) -> list[bytes]:
    """Words of one text as lower-cased UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(first, after - first)
            first = after


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte positions and 64-bit hashes of the words of texts laid end to end."""
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    position, window = 0, WINDOW
    while position < len(data):
        stop = min(position + window, len(data))
        inside = _IS_WORD[data[position:stop]]
        borders = offsets[np.searchsorted(offsets, position, "right") : np.searchsorted(offsets, stop, "left")] - position
        if stop < len(data):  # end where no word is cut
            gaps = np.flatnonzero(~inside[-4096:])
            last = max(len(inside) - min(4096, len(inside)) + gaps[-1] + 1 if len(gaps) else 0, borders[-1] if len(borders) else 0)
            if not last:
                window *= 2
                continue
            inside, borders = inside[:last], borders[borders < last]
        n = len(inside)
        first, final = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        final[:-1] &= ~inside[1:]
        first[borders] = inside[borders]
        final[borders - 1] = inside[borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
        fits = n <= WINDOW
        powers = _POWERS[:n] if fits else power_table(n, _BASE)
        inverses = _INVERSES if fits else power_table(n, pow(_BASE, -1, 1 << 64))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[position : position + n]] * powers, out=sums[1:])
        parts.append((starts + position, ends + position, mix((sums[ends] - sums[starts]) * inverses[starts])))
        position, window = position + n, WINDOW
    if not parts:
        return Words(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets, "left"))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text that each stands in.

    A text of fewer words has one shingle of all its words; a text without
    words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        runs += hashes[i : i + n] * factors[i]
    texts = np.repeat(np.arange(len(counts)), counts)
    whole = texts[:n] == texts[size - 1 :][:n]
    runs, owners = mix(runs[whole]), texts[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = [(hashes[bounds[i] : bounds[i + 1]] * factors[: counts[i]]).sum(dtype=np.uint64) for i in short]
        runs = np.concatenate([runs, mix(np.array(single, dtype=np.uint64))])
        owners = np.concatenate([owners, short])
    return runs, owners
