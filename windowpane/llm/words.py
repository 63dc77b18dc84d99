"""Stable 64-bit hashes of a text's words and of runs of words, for whole arrays at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), 0x20]] = True


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < size:
        size = max(size, 1 << 16)
        factors = np.full(size, _BASE, np.uint64)
        inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        factors[0] = inverses[0] = 1
        _POWERS, _INVERSES = np.cumprod(factors), np.cumprod(inverses)
    return _POWERS, _INVERSES


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one byte positions of the words between ASCII white space."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes; equal words have equal hashes in every process."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words (none if there are fewer)."""
    count = len(words) - length + 1
    if count <= 0:
        return words[:0]
    runs = words[:count].copy()
    for k in range(1, length):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return mixed(runs)


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]
