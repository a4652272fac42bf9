"""Byte-level BPE over many texts at once: every distinct piece is encoded once."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np

from loglens.llm.pieces import PieceEncoder

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(1)
def _character_classes() -> np.ndarray:
    import regex

    classes = np.zeros(0x110000, np.uint8)
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for value, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for match in regex.finditer(pattern, known):
            classes[np.frombuffer(match[0].encode("utf-32-le"), np.uint32)] = value
    return classes


def split_points(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in concatenated texts; `bounds` are the texts' starts and the end."""
    kind = _character_classes()[points]
    n = len(points)
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = True
    last = np.zeros(n, bool)
    last[edges[1:] - 1] = True
    last[-1:] = True
    space = kind == _SPACE
    # the last blank of a run stands apart when a word follows; if it is a plain space, the word takes it
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    before_word &= ~last
    begins |= before_word
    taken = np.flatnonzero(before_word & (points == 32)) + 1
    begins[taken] = False
    for quote in np.flatnonzero((points == 39) & begins & ~last).tolist():
        end = bounds[np.searchsorted(bounds, quote, "right")]
        tail = "".join(map(chr, points[quote + 1 : min(quote + 3, end)]))
        size = 2 if tail[:1] in ("s", "t", "m", "d") else 3 if tail in ("re", "ve", "ll") else 0
        if size:
            begins[quote + 1 : quote + size] = False
            if quote + size < end:
                begins[quote + size] = begins[quote + size] or kind[quote + size] == _LETTER
    return np.flatnonzero(begins)


class ByteEncoder(PieceEncoder):
    """Ids of whole texts under a vocabulary of ranked byte strings (a .tiktoken file).

    A .json file of the same name, if there is one, lists added tokens such as <|endoftext|>. Where a text holds one, it
    has that token's own id, and the parts around it are split like texts of their own.
    """

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._added: dict[str, int] = {}
        if os.path.exists(description := path.removesuffix(".tiktoken") + ".json"):
            with open(description, encoding="utf-8") as described:
                self._added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        self._encode = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def piece_starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        inside, edges = np.zeros(len(points), bool), [bounds]
        for token in self._added:
            found = np.flatnonzero(points[: max(0, len(points) - len(token) + 1)] == ord(token[0]))
            for k, letter in enumerate(token):
                found = found[points[found + k] == ord(letter)]
            found = found[np.searchsorted(bounds, found, "right") == np.searchsorted(bounds, found + len(token) - 1, "right")]
            edges += [found, found + len(token)]
            for k in range(1, len(token)):
                inside[found + k] = True
        starts = split_points(points, np.sort(np.concatenate(edges)))
        return starts[~inside[starts]]

    def encode_pieces(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces = [points[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        ids = [[self._added[piece]] if piece in self._added else self._encode(piece) for piece in pieces]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64)


@lru_cache(2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a vocabulary file; kept between tasks."""
    return ByteEncoder(path)
