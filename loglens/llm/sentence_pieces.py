"""SentencePiece BPE encoding and decoding by merge rounds over flat arrays.

Texts fall into segments at every place that no piece of the vocabulary spans, so segments merge
independently. In each round every unfinished segment merges its best-scored pair of neighbours,
the leftmost among equals, which is the order of the sentencepiece library; then arrays are
compacted, until no segment holds a known pair.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.pieces import PieceEncoder, gather

_MARK = "▁"
_NONE = np.int64(1 << 62)

#: Segments with more symbols merge one by one over a heap, as their many rounds would each touch all symbols.
LONG_SEGMENT = 96


class SentencePieceEncoder(PieceEncoder):
    """Encodes and decodes with a BPE model that has byte fallback and adds a leading space."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.begin, self.end, self._byte_0 = model.bos_id(), model.eos_id(), model.piece_to_id("<0x00>")
        known = {pieces[i]: i for i in plain}
        chars = sorted({c for p in known for c in p})
        self._char = np.zeros(0x110000, np.int32)
        self._char[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self._symbol = np.array([-1] + [known[c] for c in chars], np.int64)
        self._joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        number = {c: k for k, c in enumerate(chars, 1)}
        scores = np.array([model.get_score(i) for i in range(len(model))])
        rank = np.unique(-scores, return_inverse=True)[1]
        merges = {}
        for piece, i in known.items():
            for k in range(1, len(piece)):
                self._joined[number[piece[k - 1]], number[piece[k]]] = True
                if piece[:k] in known and piece[k:] in known:
                    merges[known[piece[:k]] << 32 | known[piece[k:]]] = i
        self._pairs = np.array(sorted(merges), np.int64)
        self._merged = np.array([merges[k] for k in self._pairs.tolist()], np.int64)
        self._order = rank[self._merged].astype(np.int64)
        self._merges = {k: (int(rank[i]), i) for k, i in merges.items()}
        surface = [b""] * len(model)
        for i in plain:
            surface[i] = pieces[i].replace(_MARK, " ").encode()
        surface[self._byte_0 : self._byte_0 + 256] = [bytes([b]) for b in range(256)]
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._surface_size = np.array([len(x) for x in surface], np.int64)
        self._surface_start = np.cumsum(self._surface_size) - self._surface_size

    def points_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return super().points_of([(_MARK + x).replace(" ", _MARK) if x else x for x in texts])

    def piece_starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        chars = self._char[points]
        begins = np.ones(len(points), bool)
        begins[1:] = ~self._joined[chars[:-1], chars[1:]]
        begins[bounds[:-1][bounds[:-1] < len(points)]] = True
        return np.flatnonzero(begins)

    def encode_pieces(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        symbols = self._symbol[self._char[gather(points, starts, sizes)]]
        segment = np.repeat(np.arange(len(starts)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for k in np.flatnonzero((symbols[np.cumsum(sizes) - sizes] < 0) & (sizes == 1)).tolist():
            spelled = chr(points[starts[k]]).encode("utf-8", "replace")
            done.append((np.frombuffer(spelled, np.uint8).astype(np.int64) + self._byte_0, np.full(len(spelled), k)))
        for k in np.flatnonzero(sizes > LONG_SEGMENT).tolist():
            ids = self._merge_long(symbols[segment == k].tolist())
            done.append((np.array(ids, np.int64), np.full(len(ids), k)))
        short = (symbols >= 0) & (sizes[segment] <= LONG_SEGMENT)
        done += self._merge_rounds(symbols[short], segment[short])
        ids, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(starts))

    def _merge_rounds(self, symbols: np.ndarray, segment: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        done = [(symbols[:0], segment[:0])]
        while len(symbols):
            firsts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            found = (self._pairs[at] == pairs) & (segment[:-1] == segment[1:])
            best = np.full(len(symbols), _NONE)
            best[:-1][found] = (self._order[at] << 32 | np.arange(len(pairs)))[found]
            best = np.minimum.reduceat(best, firsts)
            open_ = best != _NONE
            left = best[open_] & 0xFFFFFFFF
            symbols[left] = self._merged[at[left]]
            going = np.repeat(open_, np.diff(np.append(firsts, len(symbols))))
            done.append((symbols[~going], segment[~going]))
            going[left + 1] = False
            symbols, segment = symbols[going], segment[going]
        return done

    def _merge_long(self, symbols: list[int]) -> list[int]:
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (found := self._merges.get(pair := symbols[i] << 32 | symbols[j])):
                heapq.heappush(queue, (found[0], i, pair, j))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while queue:
            _, i, pair, j = heapq.heappop(queue)
            if symbols[i] < 0 or after[i] != j or symbols[i] << 32 | symbols[j] != pair:
                continue
            symbols[i], symbols[j] = self._merges[pair][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s >= 0]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one document's ids, as UTF-8; the space added in encoding is taken off again."""
        text = gather(self._surface, self._surface_start[ids], self._surface_size[ids]).tobytes()
        return text[1:] if text[:1] == b" " else text


@lru_cache(2)
def sentence_piece_encoder(path: str) -> SentencePieceEncoder:
    """The worker's encoder for a model file; kept between tasks."""
    return SentencePieceEncoder(path)


def encode_documents(docs: DataFrame, model: str, with_ids: bool = True) -> DataFrame:
    """Ids with begin and end ids, the decoded text, and digests of both, per document.

    Returns doc_id, n_tokens, ids (array<int>, null unless with_ids), decoded (likewise),
    ids_sha256 (over little-endian unsigned 32-bit ids) and decoded_sha256 (over UTF-8). A null text
    is empty: its ids are begin and end. Repeated rows are returned each time; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentence_piece_encoder(model)
        for batch in batches:
            for first, ids, sizes in encoder.runs(batch.column(1)):
                rows, end = [], 0
                for size in sizes.tolist():
                    own = ids[end : end + size]
                    end += size
                    whole = np.concatenate([[encoder.begin], own, [encoder.end]]).astype("<u4")
                    text = encoder.decode(own)
                    rows.append((len(whole), whole.astype(np.int32) if with_ids else None, text.decode("utf-8", "replace") if with_ids else None, hashlib.sha256(whole).hexdigest(), hashlib.sha256(text).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.list_(pa.int32()), pa.string(), pa.string(), pa.string()), strict=True)]
                yield pa.record_batch([batch.column(0).slice(first, len(sizes)), *columns], ["doc_id", "n_tokens", "ids", "decoded", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, decoded string, ids_sha256 string, decoded_sha256 string")
