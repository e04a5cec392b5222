"""Words of an Arrow text column as flat numpy arrays.

Words are the runs between ASCII white space (space, tab to carriage return).  They are found and hashed on
the column's UTF-8 bytes, so no Python string is made for a word.  All functions take one chunk of rows at a
time; ``text_chunks`` cuts batches so that a chunk holds about ``CHUNK_BYTES`` of text or one longer document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Word boundaries of a chunk: bytes ``start[i]:end[i]`` are word i; row r has words ``first[r]:first[r+1]``."""
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches: Iterator[pa.RecordBatch], text: int | str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about CHUNK_BYTES of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = column_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    if not len(starts):
        return np.zeros(0, np.int64)
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(before[-1] + sizes[-1])


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> Words:
    """Find the words of every row: the runs of bytes that ``separators`` (a flag for each byte value) doesn't mark."""
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    space = separators[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = True
    before[1:-1] = space[:-1]
    start_mask, after = before[:-1].copy(), np.append(space[1:], True)
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    start_mask[inner] = True
    after[inner - 1] = True
    start, end = np.flatnonzero(start_mask & ~space), np.flatnonzero(after & ~space) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z.

    The polynomial hash of a slice is a difference of running sums, divided by the power at its start.
    """
    if not len(words.start):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[words.data]
    values *= up[:len(values)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[words.start] + (words.end - words.start).astype(np.uint64))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word; runs may cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def shingle_sets(words: Words, hashes: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has its whole word sequence as its one shingle; a row without words has none.
    """
    runs = hash_runs(hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            row = np.sort(runs[a:b - size + 1])
            sets.append(row[np.append(True, row[1:] != row[:-1])])
        elif b > a:
            sets.append(hash_runs(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def row_hashes(column: pa.Array, separators: np.ndarray = _SPACE, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column, and the number of the first word of each row (and the end).

    Texts are read in pieces of about CHUNK_BYTES that end between words, so a very long text takes few bytes a word.
    """
    data, offsets = column_bytes(column)
    hashes, starts, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(separators[data[end - CHUNK_BYTES:end]])
            if len(gaps):
                end += int(gaps[-1]) + 1 - CHUNK_BYTES
                break
            end += CHUNK_BYTES  # a word that is longer than a piece
        piece = data[start:end]
        words = split_words(piece, offsets[(offsets > start) & (offsets < start + len(piece))] - start, separators)
        hashes.append(hash_words(words, fold_case))
        starts.append(words.start + start)
        start += len(piece)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
