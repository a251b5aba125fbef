"""Elias-Fano code of a monotone sequence, read through memory maps."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Code non-decreasing, non-negative integers in about 2 + log2(largest / length) bits each.

    The low bits stand in ``low``.  The high bits are unary: bit ``high part + index`` of ``high`` is
    set for each value.  ``ranks`` counts the set bits before each 64-bit word of ``high``.
    """
    values = np.asarray(values, np.int64)
    shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
    bits = np.zeros(-(-((int(values[-1]) >> shift) + len(values)) // 64) * 64, bool)
    bits[(values >> shift) + np.arange(len(values))] = True
    high = np.packbits(bits, bitorder="little").view("<u8")
    ranks = np.cumsum(np.bitwise_count(high), dtype=np.int64)
    low = (values & (1 << shift) - 1).astype(np.min_scalar_type((1 << shift) - 1))
    return {"low": low, "high": high, "ranks": np.concatenate([[0], ranks[:-1]]), "shift": np.array([shift])}


def decode(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at the given indices."""
    word = np.searchsorted(code["ranks"], at, side="right") - 1
    left, bits, place = at - code["ranks"][word], code["high"][word], word * 64
    for width in (32, 16, 8, 4, 2, 1):  # halve the word around the wanted set bit
        below = np.bitwise_count(bits & np.uint64((1 << width) - 1))
        beyond = left >= below
        left = left - below * beyond
        bits = bits >> (beyond * np.uint64(width))
        place = place + beyond * width
    shift = int(code["shift"][0])
    return (place - at << shift) | code["low"][at]
