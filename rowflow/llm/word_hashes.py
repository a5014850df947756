"""64-bit hashes of words and of runs of words, computed for whole Arrow arrays of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words; every other byte belongs to one.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 18

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of an odd number and of its inverse, both modulo 2**64."""
    size = 1 << max(_WINDOW.bit_length(), count.bit_length())
    return _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (one more entry marks the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start (one more entry marks the end).

    ``lower`` takes A-Z as a-z. Texts are read in windows that end between
    words, so memory grows with the number of words only.
    """
    data, offsets = text_bytes(texts)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    hashes, starts, at = [], [], 0
    text_starts = np.zeros(len(data) + 1, bool)
    text_starts[offsets] = True
    while at < len(data):
        end = min(len(data), at + _WINDOW)
        while end < len(data) and _IN_WORD[data[end]] and not text_starts[end]:
            step = np.flatnonzero(~_IN_WORD[data[end : end + 4096]] | text_starts[end : min(end + 4096, len(data))])
            end = min(len(data), end + (int(step[0]) if len(step) else 4096))
        part = data[at:end]
        word = _IN_WORD[part]
        edge = text_starts[at : end + 1]
        first = word & (edge[:-1] | ~np.concatenate([[False], word[:-1]]))
        last = word & (edge[1:] | ~np.concatenate([word[1:], [False]]))
        up, down = powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[part] * up[: len(part)])])
        begin = np.flatnonzero(first)
        hashes.append(mixed((sums[np.flatnonzero(last) + 1] - sums[begin]) * down[begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; of all words, if there are fewer."""
    length = min(length, len(words))
    if not length:
        return np.empty(0, np.uint64)
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_BASE) + words[i : i + len(runs)]
    return mixed(runs)
