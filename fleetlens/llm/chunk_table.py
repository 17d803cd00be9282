"""Token ids of texts through a table of distinct chunks: each distinct chunk is encoded once, ids are joined back by position."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fleetlens.llm.text_blocks import SpanHash, first_places, labels_of


class Ragged:
    """Rows of different lengths in one flat array that grows."""

    def __init__(self, dtype: type) -> None:
        self.flat, self.used = np.zeros(1 << 16, dtype), 0
        self.starts, self.lengths, self.rows = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64), 0

    def extend(self, rows: list) -> None:
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        values = np.concatenate([np.asarray(row, self.flat.dtype) for row in rows]) if self.flat.dtype != np.uint8 else np.frombuffer(b"".join(rows), np.uint8)
        while self.used + len(values) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        while self.rows + len(rows) > len(self.starts):
            self.starts, self.lengths = (np.concatenate((x, np.zeros_like(x))) for x in (self.starts, self.lengths))
        self.flat[self.used : self.used + len(values)] = values
        self.starts[self.rows : self.rows + len(rows)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[self.rows : self.rows + len(rows)] = lengths
        self.used, self.rows = self.used + len(values), self.rows + len(rows)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given rows one after another, and where each starts in the result (one more entry at the end)."""
        lengths = self.lengths[rows]
        places = np.concatenate(([0], np.cumsum(lengths)))
        index = np.repeat(self.starts[rows] - places[:-1], lengths)
        index += np.arange(len(index))
        return self.flat[index], places


class ChunkTable:
    """Encodes chunks of texts, each distinct one once per worker process.

    ``encode`` gets distinct chunks as (bytes, opens its text) and returns one row per column of ``columns`` for each.
    The table is emptied when it holds ``limit`` chunks, so its memory is bounded; results don't depend on that.
    """

    def __init__(self, encode: Callable[[list[tuple[bytes, bool]]], tuple[list, ...]], columns: tuple[type, ...], limit: int = 600_000) -> None:
        self._encode, self._dtypes, self._limit, self._hashes = encode, columns, limit, SpanHash(seed=10)
        self._clear()

    def _clear(self) -> None:
        # sorted hashes with the row of each: a dict of as many Python numbers takes ten times the memory
        self._keys, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.columns = tuple(map(Ragged, self._dtypes))

    def rows_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Table row of every chunk ``data[start:end]``; ``opens`` tells those that open a text."""
        if len(self._rows) > self._limit:
            self._clear()
        keys = self._hashes.spans(self._hashes.sums(data), starts, ends) ^ opens.astype(np.uint64)
        codes, n = labels_of(keys)
        first = first_places(codes, n)
        order = np.argsort(keys[first])
        wanted = keys[first[order]]
        places = np.searchsorted(self._keys, wanted)
        there = np.append(self._keys, np.uint64(0))[places] == wanted
        there &= places < len(self._keys)
        known = np.full(n, -1, np.int64)
        known[order[there]] = self._rows[places[there]]
        if len(missing := np.flatnonzero(known < 0)):
            at = first[missing]
            text = data.tobytes()
            columns = self._encode([(text[a:b], o) for a, b, o in zip(starts[at].tolist(), ends[at].tolist(), opens[at].tolist(), strict=True)])
            known[missing] = np.arange(len(self._rows), len(self._rows) + len(missing))
            fresh = order[~there]
            self._keys = np.insert(self._keys, places[~there], keys[first[fresh]])
            self._rows = np.insert(self._rows, places[~there], known[fresh])
            for column, rows in zip(self.columns, columns, strict=True):
                column.extend(rows)
        return known[codes]


def cut_texts(cuts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks between cuts: starts, ends, whether each opens its text, and each text's first chunk (one more at the end)."""
    cuts = cuts.copy()
    cuts[offsets[:-1][offsets[:-1] < len(cuts)]] = True
    starts = np.flatnonzero(cuts)
    first = np.searchsorted(starts, offsets)
    opens = np.zeros(len(starts), bool)
    opens[first[:-1][np.diff(offsets) > 0]] = True
    return starts, np.append(starts[1:], len(cuts)).astype(np.int64)[: len(starts)], opens, first
