"""Patched frame-of-reference coding of integers in blocks.

A block subtracts its minimum and stores the differences with one bit width,
chosen so that a given share of them fits.  The high bits of the others go into
an exception list that patches the block when it is read.  Block starts are
indexed, so any block can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
FITTING = 0.9

#: One entry for each block: where its bits start, its minimum, its bit width
#: and the number of exceptions up to and including it.
BLOCK_INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("patched", "<u8")])


def _pack(gaps: np.ndarray, width: int) -> np.ndarray:
    """Low ``width`` bits of each value, 32 values of a lane in ``width`` 32-bit words."""
    lanes = np.ascontiguousarray(gaps.reshape(len(gaps), 32, -1).transpose(1, 0, 2))
    lanes &= np.uint32((1 << width) - 1)
    words = np.zeros((width, *lanes.shape[1:]), "<u4")
    for place, values in enumerate(lanes):
        word, shift = divmod(place * width, 32)
        words[word] |= values << np.uint32(shift)
        if shift + width > 32:
            words[word + 1] |= values >> np.uint32(32 - shift)
    return np.ascontiguousarray(words.transpose(1, 0, 2)).reshape(len(gaps), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(len(packed), width, -1).transpose(1, 0, 2))
    lanes = np.empty((32, *words.shape[1:]), np.uint32)
    for place in range(32):
        word, shift = divmod(place * width, 32)
        lanes[place] = words[word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[place] |= words[word + 1] << np.uint32(32 - shift)
    lanes &= np.uint32((1 << width) - 1)
    return lanes.transpose(1, 0, 2).reshape(len(packed), -1)


def encode(values: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Code unsigned 32-bit values; returns the block index, the bits and the exceptions."""
    count = -(-len(values) // BLOCK)
    padded = np.empty(count * BLOCK, np.uint32)
    padded[:len(values)] = values
    padded[len(values):] = values[-1] if len(values) else 0
    blocks = padded.reshape(count, BLOCK)
    index = np.zeros(count, BLOCK_INDEX)
    if not count:
        return index.tobytes(), b"", b""
    index["least"] = blocks.min(axis=1)
    gaps = blocks - index["least"][:, None]
    fits = np.partition(gaps, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    index["width"] = np.frexp(fits.astype(np.float64))[1]
    over = gaps.astype(np.uint64) >> index["width"][:, None].astype(np.uint64)
    at = np.flatnonzero(over)
    index["patched"] = np.cumsum((over != 0).sum(axis=1))
    sizes = index["width"].astype(np.uint64) * (BLOCK // 8)
    index["start"] = np.cumsum(sizes) - sizes
    bits = np.empty(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"][index["width"] > 0]):
        chosen = np.flatnonzero(index["width"] == width)
        packed = _pack(gaps[chosen], int(width))
        bits[index["start"][chosen][:, None].astype(np.int64) + np.arange(packed.shape[1])] = packed
    exceptions = at.astype("<u4").tobytes() + over.ravel()[at].astype("<u4").tobytes()
    return index.tobytes(), bits.tobytes(), exceptions


def decode(index: bytes, bits: bytes, exceptions: bytes, count: int) -> np.ndarray:
    """The ``count`` values that `encode` was given."""
    entries, stored = np.frombuffer(index, BLOCK_INDEX), np.frombuffer(bits, np.uint8)
    gaps = np.zeros((len(entries), BLOCK), np.uint32)
    for width in np.unique(entries["width"][entries["width"] > 0]):
        chosen = np.flatnonzero(entries["width"] == width)
        packed = stored[entries["start"][chosen][:, None].astype(np.int64) + np.arange(int(width) * BLOCK // 8)]
        gaps[chosen] = _unpack(packed, int(width))
    at, high = np.frombuffer(exceptions, "<u4").reshape(2, -1)
    gaps.ravel()[at] |= high << entries["width"][at // BLOCK]
    return (gaps + entries["least"][:, None]).ravel()[:count]


def decode_block(index: bytes, bits: bytes, exceptions: bytes, number: int) -> np.ndarray:
    """One block alone, found by its entry in the index (the last may be padded)."""
    entries = np.frombuffer(index, BLOCK_INDEX)
    entry = entries[number:number + 1].copy()
    start, before = int(entry["start"][0]), int(entries["patched"][number - 1]) if number else 0
    at, high = np.frombuffer(exceptions, "<u4").reshape(2, -1)[:, before:int(entry["patched"][0])]
    entry["start"] = 0
    own = np.stack([at - np.uint32(number * BLOCK), high]).astype("<u4").tobytes()
    return decode(entry.tobytes(), bits[start:start + int(entry["width"][0]) * BLOCK // 8], own, BLOCK)
