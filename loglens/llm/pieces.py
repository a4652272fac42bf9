"""Encoding many texts at once through a cache of distinct pieces.

Tokenizers cut a text into pieces (words, mostly) that are encoded independently. Here a stretch of
texts is handled as one array of code points: its pieces are found and hashed with numpy, and only
pieces that a Python worker has not met before are encoded; ids are then gathered in text order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loglens.llm.words import RUN_BYTES, mix

#: Distinct pieces a worker remembers before it starts afresh; bounds memory, not results.
CACHE_PIECES = 150_000

_BASE = 0xD6E8FEB86659FD95
_tables: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least n positions."""
    if not _tables or len(_tables[0]) < n:
        _tables.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
            table[0] = 1
            _tables.append(np.multiply.accumulate(table))
    return _tables


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate values[start : start + size] for every start."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


class PieceEncoder:
    """Base of the encoders; subclasses say where pieces begin and encode new ones."""

    def __init__(self) -> None:
        self._forget()

    def points_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the concatenated texts, and where each text starts, with the end."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        return points, np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)

    def piece_starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def encode_pieces(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, concatenated, and how many each piece has."""
        raise NotImplementedError

    def runs(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For stretches of texts (null: empty): index of the first one, ids in text order, each text's number of ids."""
        for first, slots, bounds in self._stretches(texts):
            sizes = self._starts[slots + 1] - self._starts[slots]
            yield first, gather(self._ids, self._starts[slots], sizes), np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        found = [np.zeros(0, np.int64)]
        for _, slots, bounds in self._stretches(texts):
            ends = np.cumsum(self._starts[slots + 1] - self._starts[slots])
            found.append(np.diff(np.concatenate([[0], ends])[bounds]))
        return np.concatenate(found)

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._starts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _slots_of(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._slots) > CACHE_PIECES:
            self._forget()
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        slots = np.array([self._slots.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            ids, sizes = self.encode_pieces(points, starts[where[new]], ends[where[new]])
            slots[new] = len(self._slots) + np.arange(len(new))
            self._slots.update(zip([keys[i] for i in new], slots[new].tolist(), strict=True))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        return slots[which]

    def _stretches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        first, batch, size = 0, [], 0
        for k in range(len(texts)):
            batch.append(texts[k].as_py() or "")
            size += len(batch[-1])
            if size >= RUN_BYTES or k == len(texts) - 1:
                points, bounds = self.points_of(batch)
                if len(points):
                    starts = self.piece_starts(points, bounds)
                    ends = np.append(starts[1:], len(points))
                    up, down = _powers(len(points) + 1)
                    sums = np.zeros(len(points) + 1, np.uint64)
                    np.cumsum(mix(points + np.uint64(1)) * up[: len(points)], out=sums[1:])
                    hashes = mix((sums[ends] - sums[starts]) * down[starts])
                    yield first, self._slots_of(hashes, points, starts, ends), np.searchsorted(starts, bounds)
                else:
                    yield first, np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
                first, batch, size = k + 1, [], 0
