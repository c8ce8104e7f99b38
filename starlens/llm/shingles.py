"""Sets of word shingles: one set of 64-bit hashes per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starlens.llm.wordarrays import BASE, Words, hash_words, mix, row_chunks, text_bytes

SHINGLE_WORDS = 5


def shingle_hashes(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, row of each) of every run of ``width`` words; a row with fewer words has its whole sequence."""
    n = np.diff(words.rows)
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    rows = np.repeat(np.arange(len(n)), runs)
    starts = np.repeat(words.rows[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    sizes = np.minimum(n, width)[rows]
    padded = np.concatenate([words.hashes, np.zeros(width, dtype=np.uint64)])
    hashes = sizes.astype(np.uint64)
    for place in range(width):
        hashes = np.where(place < sizes, mix(hashes * BASE + padded[starts + place]), hashes)
    return hashes, rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct shingles of each row in ascending order."""
    hashes, rows = shingle_hashes(hash_words(data, offsets))
    at = np.searchsorted(rows, np.arange(len(offsets)))
    sets = [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(offsets) - 1)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else hashes), np.concatenate([[0], np.cumsum(sizes)])


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity per set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes ^ BASE), dtype=np.uint64)])
    sizes = np.diff(offsets)
    ids = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))
    return np.where(sizes > 0, ids | np.uint64(1), np.uint64(0)).view(np.int64)


def chunked_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, hashes, offsets) for parts of every batch, whose ``text`` column is read."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in row_chunks(offsets):
            yield batch.slice(first, last - first), *shingle_sets(data, offsets[first : last + 1])
