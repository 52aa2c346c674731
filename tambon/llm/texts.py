"""Whole texts as byte arrays: words, word hashes and word n-grams of an Arrow
string column, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text that are hashed together; a longer single text is taken whole.
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset where each text starts,
    with the end of the last; a null text is empty."""
    binary = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    if data is None or not len(binary):
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts of about `most` bytes together, as (first, end)."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(end, texts)
        first = end


class Words:
    """Words of a run of texts: `hashes`, byte range `starts`/`ends` in `data`,
    and `bounds`, the number of the first word of each text with the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, lower: bool = False):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data = data
        inside = np.ones(256, bool)
        inside[np.frombuffer(separators, np.uint8)] = False
        word = inside[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | cut[1:-1]
        stops[:-1] &= ~word[1:] | cut[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def grams(self, size: int) -> np.ndarray:
        """A hash of the `size` words from each word on; the last size - 1
        of a text reach beyond it and are for the caller to leave out."""
        return grams(self.hashes, size)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(hashes), np.uint64)
    weight = 1
    for step in range(min(size, len(hashes))):
        out[: len(hashes) - step] += hashes[step:] * np.uint64(weight)
        weight = weight * _BASE & _MASK
    return mix(out)
