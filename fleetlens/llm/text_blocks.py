"""Vectorised text work inside Spark tasks: blocks of UTF-8 bytes, word spans and rolling hashes in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that one numpy step works on; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_class(characters: bytes) -> np.ndarray:
    """Lookup table over byte values: True for the given ones."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = byte_class(b" \t\n\v\f\r")

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """Hashes of any byte or item spans of a sequence in constant time each, from running sums modulo 2**64."""

    def __init__(self, seed: int) -> None:
        self._table = np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, BLOCK_BYTES + 1)
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
            for name, base in (("_powers", _MULTIPLIER), ("_inverses", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over bytes, or over ready 64-bit hashes of items; input of :meth:`spans`."""
        self._grow(len(data) + 1)
        values = self._table[data] if data.dtype == np.uint8 else data
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end); equal contents have equal hashes wherever they stand."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def windows(self, sums: np.ndarray, size: int) -> np.ndarray:
        """Hash of every span of ``size`` neighbours, by start."""
        n = max(0, len(sums) - size)
        return mix((sums[size:] - sums[:n]) * self._inverses[:n]) if n else np.zeros(0, np.uint64)


class TextBlock:
    """Some whole texts as one byte array. ``offsets[i]:offsets[i + 1]`` is text i; a NULL text is empty."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> None:
        self.rows, self.data, self.offsets = rows, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and per text the index of its first word (one more entry at the end)."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self.offsets), np.int64)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        first, last = edges[edges < len(self.data)], edges[edges > 0] - 1
        begins[first] = inside[1:-1][first]
        ends[last] = inside[1:-1][last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.offsets])


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut Arrow batches into blocks of whole texts of about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, places, values = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            low, high = offsets[start], offsets[stop]
            yield TextBlock(batch.slice(start, stop - start), data[low:high], offsets[start : stop + 1] - low)
            start = stop


def map_blocks(rows: DataFrame, compute: Callable[[TextBlock], dict], schema: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``compute`` to each block of the column ``text``; it returns the output columns by name."""
    names = [part.split()[0] for part in schema.split(",")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for block in text_blocks(batches, limit=limit):
                out = compute(block)
                yield pa.RecordBatch.from_arrays([pa.array(out[name]) if isinstance(out[name], (np.ndarray, list)) else out[name] for name in names], names)

    return rows.mapInArrow(task, schema)


def labels_of(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Number equal keys alike, from 0 in order of first appearance; and how many there are."""
    codes, distinct = pd.factorize(keys)
    return codes, len(distinct)


def first_places(codes: np.ndarray, n: int) -> np.ndarray:
    """Position of the first row of each code of :func:`labels_of`."""
    out = np.empty(n, np.int64)
    out[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return out


def recurring(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    codes, n = labels_of(keys)
    return (np.bincount(codes, minlength=n) > 1)[codes]
