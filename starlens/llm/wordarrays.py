"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Only A to Z are lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, so that temporary arrays stay small.
CHUNK_BYTES = 4 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_random = np.random.default_rng(20)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows in them, without copying the texts."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not wide and not pa.types.is_string(texts.type):
        texts, wide = texts.cast(pa.large_string()), True
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        yield first, max(last, first + 1)
        first = max(last, first + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers_of_base(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, from 1 on, modulo 2 ** 64."""
    powers = np.full(n, BASE)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """Words of a range of rows: 64-bit hashes, byte positions, and ``rows[i]:rows[i + 1]`` for row i's words."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the rows that ``offsets`` delimits in ``data``; positions count from the first row's start."""
    text, row_at = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = ~SPACES[text]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = row_at[:-1][row_at[:-1] < len(text)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    letters = LOWER[text[inside]]
    at = np.flatnonzero(opens[inside])
    lengths = np.diff(at, append=len(letters))
    powers = powers_of_base(int(lengths.max()))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    hashes = mix(np.add.reduceat(BYTE_CODES[letters] * powers[place], at))
    return Words(hashes, starts, lengths, np.searchsorted(starts, row_at))
