"""Rabin-Karp hashes of all words or windows of a text at once, modulo 2**64.

A hash is a polynomial in an odd base whose coefficients are scrambled symbols. Different
sequences share a 64-bit hash with a chance of about one in 1.8e19 for each pair.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that spreads them evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SYMBOLS = scramble(np.arange(1, 257, dtype=np.uint64) * BASE)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def powers(n: int) -> np.ndarray:
    """BASE to the power of 0 to ``n - 1``."""
    out = np.full(n, BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``symbols[i:i + length]`` for every i where that fits."""
    if len(symbols) < length:
        return np.empty(0, dtype=np.uint64)
    count = len(symbols) - length + 1
    power = lambda n: np.uint64(pow(int(BASE), n, 1 << 64))
    total, done = np.zeros(count, dtype=np.uint64), 0
    part, size = symbols, 1
    while True:
        if length & size:
            total += power(done) * part[done:done + count]
            done += size
        if done == length:
            return total
        part = part[:-size] + power(size) * part[size:]
        size *= 2


def word_hashes(text: bytes) -> np.ndarray:
    """The scrambled hash of each word of ``text``; ASCII white space separates words."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = ~SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    at = np.flatnonzero(inside)
    word = np.cumsum(first)[at] - 1
    place = at - starts[word]
    values = SYMBOLS[raw[at]] * powers(int(place.max()) + 1)[place]
    return scramble(np.add.reduceat(values, np.searchsorted(at, starts)))
