"""Words of texts: SQL patterns, and hashes of all words of a batch at once.

Two definitions are in use. A *run* is anything between white space
(``[^\\x20\\x09-\\x0D]+``). A *term* is a run of ASCII letters and digits and of
all characters beyond ASCII. Upper-case A-Z count as lower case in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUES[_SPACE] = 0
_BASE = np.uint64(0xD1342543DE82EF95)
_ORDER = np.array([0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into pieces of about ``limit`` bytes, whole texts each.

    Yields (first row, row after the last, lower-cased bytes, row offsets into them);
    a NULL text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, _LOWER[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        first = last


def run_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every run, and the byte after its last."""
    inside = np.append(~_SPACE[data], False)
    breaks = ~inside
    breaks[offsets[:-1]] = True
    begins = inside[:-1] & np.append(True, ~inside[:-2] | breaks[1:-1]) if len(data) else inside[:-1]
    return np.flatnonzero(begins), np.flatnonzero(inside[:-1] & breaks[1:]) + 1


def run_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs in order, and each row's offsets into them."""
    starts, _ = run_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    powers = np.multiply.accumulate(np.full(int(gaps.max()) + 1, _BASE))
    values = _BYTE_VALUES[data[starts[0]:]] * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mixed(out * _ORDER[i % 5] + words[i:len(words) - n + 1 + i])
    return out


def set_hash(members: np.ndarray) -> np.int64:
    """One hash for a set of hashes, whatever their order."""
    return mixed(np.array([np.add.reduce(mixed(members + np.uint64(1))), len(members)], np.uint64)).sum().view(np.int64)
