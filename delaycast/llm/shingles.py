"""Word and shingle hashes of whole text batches, computed without a loop over words.

Words are runs of bytes between ASCII white space.  A word's hash comes from
prefix sums of a polynomial in the bytes' random codes, a shingle's hash from
its words' hashes.  All arithmetic is modulo 2**64, so equal words and
shingles get equal hashes everywhere; different ones agree with a chance of
about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .corpus import SLICE_BYTES, worker_helper

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_GAP = ord("A")  # free, as no capital is left in lower-cased text


def byte_map(drop: bytes = b"") -> np.ndarray:
    """Lower-cases A-Z and turns white space and the bytes of ``drop`` into gaps."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(SPACES + drop)] = _GAP
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    tables = lambda size: (_powers(_BASE, size), _powers(_INVERSE, size))
    usual = SLICE_BYTES + 4096
    return worker_helper("powers", lambda: tables(usual)) if count <= usual else tables(count)  # a longer text is rare


@dataclass
class Shingles:
    """Shingle hashes of several texts in text order; ``offsets`` separates the texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    words: np.ndarray  # number of words of each text


def shingle(data: np.ndarray, offsets: np.ndarray, size: int, table: np.ndarray) -> Shingles:
    """Shingles of ``size`` consecutive words for each text of a slice.

    A text with fewer words, but at least one, has its whole word sequence as
    the only shingle.  ``table`` is a `byte_map`.
    """
    chars = table[data]
    inside = np.zeros(len(chars) + 2, np.int8)
    np.not_equal(chars, _GAP, out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[chars] * up[:len(chars)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.repeat(first[:-1] - at[:-1], shingles) + np.arange(at[-1])
    stop = np.repeat(first[1:], shingles)
    hashes = np.zeros(at[-1], np.uint64)
    for place in range(size):
        index = begin + place
        within = index < stop
        hashes += np.where(within, words[np.minimum(index, len(words) - 1)] * _PLACES[place], np.uint64(0)) \
            if len(words) else np.uint64(0)
    return Shingles(mix(hashes), at, counts)
