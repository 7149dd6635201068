"""Words of many texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_rng = np.random.default_rng(7)
# A random number per byte, the same for a letter in either case; zero marks white space.
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
BYTE_VALUE[[9, 10, 11, 12, 13, 32]] = 0


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@cache
def slice_powers(base: np.uint64) -> np.ndarray:
    """The powers that a slice of texts needs, reckoned once."""
    return powers(base, SLICE_BYTES)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of whole texts: first text, words per text, word hashes, last byte of each word.

    ``texts`` is a binary column without nulls.  Words are runs of anything but
    the six ASCII white-space bytes; A-Z count as a-z.
    """
    texts = texts.cast(pa.binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        cuts = offsets[first:last + 1] - offsets[first]
        letters = data[offsets[first]:offsets[last]]
        value = BYTE_VALUE[letters]
        rising, falling = (slice_powers(b)[:len(value)] if len(value) <= SLICE_BYTES else powers(b, len(value)) for b in (BASE, INVERSE))
        inside = value != 0
        before = np.r_[False, inside]  # whether the byte before is part of the same text's word
        before[cuts] = False
        after = np.r_[inside[1:], False, False][:len(inside) + 1]
        after[cuts[1:][cuts[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[:len(inside)])
        sums = np.r_[np.uint64(0), np.cumsum(value * rising, dtype=np.uint64)]
        hashes = scramble((sums[ends + 1] - sums[starts]) * falling[starts])
        yield first, np.diff(np.searchsorted(starts, cuts)), hashes, letters[ends]
        first = last


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the largest value where the text ends before."""
    out = np.full(len(words), np.uint64(2**64 - 1))
    n = len(words) - width + 1
    if n > 0:
        total = np.zeros(n, np.uint64)
        for i, factor in enumerate(powers(BASE, width)):
            total += words[i:i + n] * factor
        out[:n] = scramble(total) >> np.uint64(1)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    out[left < width] = np.uint64(2**64 - 1)
    return out


def minimisers(windows: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the least hash of some ``span`` windows in a row."""
    if not len(windows):
        return np.zeros(0, np.int64)
    padded = np.r_[windows, np.full(max(0, span - len(windows)), np.uint64(2**64 - 1))]
    found = np.lib.stride_tricks.sliding_window_view(padded, span).argmin(1)
    found = np.unique(found + np.arange(len(found)))
    return found[padded[found] != np.uint64(2**64 - 1)]
