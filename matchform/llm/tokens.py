"""Words and shingles of whole texts as arrays of 64-bit hashes, for operators that work on batches in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text handled at once, to bound a worker's memory

_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some documents in one row: document i has words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the documents' bytes, as given
    bounds: np.ndarray  # where each document begins in them, and the end
    start: np.ndarray  # where each word begins
    length: np.ndarray  # its bytes
    first: np.ndarray
    hashes: np.ndarray  # of the word in lower case

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of documents of about ``limit`` bytes: their bytes and bounds. Nulls come as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of documents that lie one after another in ``data``."""
    n = len(data)
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = bounds[(bounds > 0) & (bounds < n)]
    begins[edges] = word[edges]  # a word does not run on into the next document
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(data, bounds, start, start, first, np.zeros(0, np.uint64))
    length = np.add.reduceat(word, start, dtype=np.int64)
    nth = np.arange(start[0], n) - np.repeat(start, np.diff(np.append(start, n)))
    power = np.cumprod(np.full(int(nth.max()) + 1, _BASE, np.uint64))
    value = (LOWER[data[start[0]:]].astype(np.uint64) + np.uint64(1)) * power[nth] * word[start[0]:]
    return Words(data, bounds, start, length, first, mix(np.add.reduceat(value, start - start[0])))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, repeats included, and each document's first one.

    A document of fewer words has one shingle with all of them, one without words has none.
    """
    counts = words.counts()
    total = len(words.hashes)
    power = np.cumprod(np.full(width, _STEP, np.uint64))
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    runs = np.zeros(total, np.uint64)
    for k in range(width):
        runs += padded[k:k + total] * power[k]
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        runs[words.first[i]] = (words.hashes[words.first[i]:words.first[i + 1]] * power[:counts[i]]).sum(dtype=np.uint64)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], made)
    return mix(runs[at]), first


def document_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each document's values; ``first`` bounds them."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
