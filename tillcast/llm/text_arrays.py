"""Whole texts as NumPy arrays inside Spark tasks.

The operators that read every word of a corpus run in ``mapInArrow``.  These
helpers view an Arrow text column as bytes and find and hash its words without
a Python loop over words.  A batch is worked through in runs of rows of about
``BLOCK_BYTES`` of text, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
#: A set element keeps this many bits of its hash; the rest hold the row within a run.
SET_BITS = 48

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of a table with more columns, given by name and type."""
    more = ", ".join(f"{name} {kind}" for name, kind in added.items())
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


@dataclass
class Texts:
    """A run of rows: their bytes end to end, and where each row begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return _LOWER[self.data]


@dataclass
class Words:
    """Words of a run: byte spans, hashes, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_runs(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Views of a string column, some rows at a time; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column), row + (1 << (64 - SET_BITS)) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def split_words(texts: Texts, lower: bool = True, separators: np.ndarray = _SPACE) -> Words:
    """Find and hash the words: longest runs of bytes that are no separators.

    Hashes are polynomials over the bytes, taken from one running sum, so the
    cost is a few array passes whatever the number of words.
    """
    inside = ~separators[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    here = np.append(inside, False)
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    up, down = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[texts.data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def shingle_sets(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row.

    Returns the elements, sorted by row and then by value, and the row bounds.
    A row with fewer words than ``width`` has its whole sequence as its only
    element; one without words has none.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    last = np.repeat(words.first[1:], counts)
    place = np.arange(n)
    total = np.zeros(n, np.uint64)
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    for k in range(width):
        factor = np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        total += np.where(place + k < last, padded[k:k + n], np.uint64(0)) * factor
    whole = np.repeat(counts < width, counts)
    keep = np.where(whole, place == np.repeat(words.first[:-1], counts), place + width <= last)
    total += np.where(whole, np.repeat(counts, counts), 0).astype(np.uint64)
    spare = np.uint64(64 - SET_BITS)
    keys = (words.rows().astype(np.uint64) << np.uint64(SET_BITS)) | (mix(total) >> spare)
    keys = np.sort(keys[keep])
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(SET_BITS))
    return keys & np.uint64((1 << SET_BITS) - 1), bounds
