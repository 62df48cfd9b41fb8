"""Vectorised work on Arrow batches of text: words, hashes, shingles and whole groups.

Texts stay UTF-8 bytes in one array per batch, so finding words and hashing
them costs a few array passes instead of a Python step per word. Words are
runs of bytes outside ``SPACES``; a null text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return separate words.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lower-cases the letters A-Z and leaves every other byte alone.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_FACTORS = (2 * np.random.default_rng(21).integers(1, 1 << 62, 64, dtype=np.uint64)) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, giving memory back to the system at the end of each task.

    Python workers outlive their tasks and take turns, so an executor would
    otherwise hold what each of them needed at its largest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of ``column`` and the offset at which each text starts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes together: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word's number for each text (one more at the end)."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors)
    return table


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Combine each run of ``size`` word values within a text.

    A text with fewer words gives its whole sequence as one window, one
    without words none. Returns the combined values, the word each window
    starts at, and where each text's windows start.
    """
    counts = np.diff(first)
    padded = np.concatenate([values, np.zeros(size, np.uint64)])
    joined = np.zeros(len(values), np.uint64)
    for j in range(size):
        joined += padded[j : j + len(values)] * _WORD_FACTORS[j]
    keep = np.ones(len(values), bool)
    for j in range(1, size):
        keep[first[1:][counts > j] - j] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = counts[short].astype(np.uint64) * np.uint64(_BASE)
        for j in range(size - 1):
            whole += np.where(counts[short] > j, padded[first[short] + j], 0).astype(np.uint64) * _WORD_FACTORS[j]
        joined[first[short]] = whole
    return mix(joined[keep]), np.flatnonzero(keep), np.concatenate([[0], np.cumsum(keep)])[first]


def list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of number lists without nulls, and the offset of each list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of lists: row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no run of equal ``key`` is cut.

    Yields a table and the row each run starts at, with the row count at the
    end. Memory holds one batch and one run.
    """
    held: list[pa.RecordBatch] = []

    def table_of(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start, last = 0, int(edges[-1]) if len(edges) else 0
        if held:
            if held[-1][key][-1].as_py() == keys[0]:
                start = int(edges[0]) if len(edges) else len(keys)
                held.append(batch.slice(0, start))
                if not len(edges):
                    continue
            yield table_of(held)
        if last > start:
            yield table_of([batch.slice(start, last - start)])
        held = [batch.slice(last)]
    if held:
        yield table_of(held)
