"""Word shingles of many texts at once, as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Bytes of text handled at once; bounds a worker's memory whatever the batch size.
CHUNK_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with about CHUNK_BYTES of text each, and their texts; NULL is empty."""
    texts = batch.column(column)
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        part = batch.slice(start, stop - start)
        yield part, [t or b"" for t in part.column(column).to_pylist()]
        start = stop


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the number of words of each text."""
    split = [t.lower().split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for ws in split for w in ws]
    return (pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)), counts


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has its whole sequence as the one shingle; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    reach = max(0, len(hashes) - width + 1)
    runs = np.zeros(reach, np.uint64)
    for i in range(width):
        runs += mixed(hashes[i : i + reach] * factors[i])
    runs = mixed(runs)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(runs[at : at + n - width + 1]))
        elif n:
            short = mixed(hashes[at : at + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets
