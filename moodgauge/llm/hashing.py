"""Deterministic 64-bit hashes of bytes, words and runs of words, computed for whole batches with numpy."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
# Bytes that separate words: the space and the controls from tab to carriage return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for every byte, never 0.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... ``count - 1``, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each run, equal for equal runs anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_MULTIPLIER, len(values)), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and where each text's words begin and end; texts lie at ``offsets`` of ``data``."""
    inside = ~SEPARATORS[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = (BYTE_VALUES[LOWER] if fold_case else BYTE_VALUES)[data]
    return run_hashes(values, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and the text each belongs to.

    A text of fewer words has one run: all its words. A text without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][text]
    return run_hashes(words, starts, np.minimum(starts + size, bounds[1:][text])), text


def numbered(items: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Tell repeated items of a group apart by their number, so that a set of them keeps their counts."""
    order = np.lexsort((items, group))
    new = np.ones(len(items), bool)
    new[1:] = (items[order][1:] != items[order][:-1]) | (group[order][1:] != group[order][:-1])
    at = np.arange(len(items))
    number = np.empty(len(items), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(items + number * np.uint64(_MULTIPLIER))
