"""Vectorised splitting of many texts into words with 64-bit word hashes.

Texts are handled as UTF-8 bytes in runs of a few hundred kilobytes, so memory stays small
whatever the size of an Arrow batch; a single longer text forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least n positions."""
    if len(_powers.get("up", ())) < n:
        size = max(n, RUN_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
        if n > 8 * RUN_BYTES:
            return _powers.pop("up"), _powers.pop("down")
    return _powers["up"], _powers["down"]


@dataclass
class Run:
    """Words of consecutive texts: `doc` counts texts from `first`; starts and ends are byte offsets into `data`."""

    first: int
    n_docs: int
    data: np.ndarray
    doc_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process; `lower` folds A-Z first."""
        return self.span_hashes(self.starts, [self.ends], lower)[0]

    def span_hashes(self, starts: np.ndarray, ends: list[np.ndarray], lower: bool = False) -> list[np.ndarray]:
        """Hashes of the bytes from each start to each of several ends."""
        up, down = _power_table(len(self.data) + 1)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[: len(self.data)], out=sums[1:])
        return [mix((sums[end] - sums[starts]) * down[starts]) for end in ends]

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)

    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, with the number of all words at the end."""
        return np.concatenate([[0], np.cumsum(self.word_counts())])


def word_runs(texts: pa.Array, separators: np.ndarray = _SPACES) -> Iterator[Run]:
    """Split texts (null: empty) into words, the longest stretches free of separator bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(part) + 1, bool)
        np.logical_not(separators[part], out=inside[:-1])
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        for edge in bounds[:-1][bounds[:-1] < bounds[1:]]:
            begins[edge] = inside[edge]
            if edge:
                stops[edge - 1] = inside[edge - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        doc = np.searchsorted(bounds, starts, "right") - 1
        yield Run(first, last - first, part, bounds, starts, ends, doc)
        first = last


def shingles(words: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive words of one text, and the index of each one's first word."""
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(words) - width + 1
    at = np.flatnonzero(doc[:n] == doc[width - 1 :])
    total = words[at]
    for k in range(1, width):
        total = mix(total) + words[at + k]
    return mix(total), at
