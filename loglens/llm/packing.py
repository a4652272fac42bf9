"""Packing documents into fixed-length training sequences with little padding.

Pieces of documents are counted by length. Patterns of two to four lengths that fill a sequence
exactly get repeat counts by non-negative least squares on that histogram; the counts are rounded
down, and what they leave is packed best fit first. All planning works on the histogram of at most
`capacity` lengths; documents themselves are numbered and placed by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import byte_encoder
from loglens.llm.tables import stage

#: Companions tried for each length when patterns are enumerated.
CHOICES = 12
STEPS = 400
WEIGHT = 2
#: Shares of the fitted repeat counts that are tried.
SHARES = (1.0, 0.9, 0.75, 0.5, 0.25)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's ids and `end_id` into pieces of `capacity`; only the first piece may be shorter.

    `part` is the task and `place` counts the task's pieces of the same length, so the table must be
    staged before it is used twice. A null text is empty and gives one piece that holds `end_id`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, ids, sizes in encoder.runs(batch.column(1)):
                rows, end = [], 0
                for doc_id, size in zip(doc_ids[first : first + len(sizes)], sizes.tolist(), strict=True):
                    whole = np.append(ids[end : end + size], np.uint32(end_id)).astype("<u4")
                    end += size
                    start, stop = 0, len(whole) % capacity or capacity
                    while start < len(whole):
                        length = stop - start
                        rows.append((doc_id, -(-start // capacity), start, length, zlib.crc32(whole[start:stop]), part, int(seen[length])))
                        seen[length] += 1
                        start, stop = stop, stop + capacity
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)], [x.split()[0] for x in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def exact_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Sets of two, three or four present lengths that sum to `capacity`, one per row, filled up with zeros."""
    lengths = np.flatnonzero(present)
    lengths = lengths[(lengths > 0) & (lengths < capacity)]
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    found = [np.stack([lengths, capacity - lengths, 0 * lengths, 0 * lengths], 1)]
    steps = np.linspace(0.08, 0.92, CHOICES)
    for share in steps:
        second = np.maximum(1, ((capacity - lengths) * share).astype(np.int64))
        found.append(np.stack([lengths, second, capacity - lengths - second, 0 * lengths], 1))
        third = np.maximum(1, (capacity - lengths - second) // 2)
        found.append(np.stack([lengths, second, third, capacity - lengths - second - third], 1))
    rows = np.sort(np.concatenate(found), 1)[:, ::-1]
    rows = rows[(rows >= 0).all(1) & (rows[:, 1] > 0)]
    return np.unique(rows[(present[rows] | (rows == 0)).all(1)], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose used lengths come closest to `counts` in least squares.

    Longer pieces weigh more, since what is left of them is harder to place afterwards.
    """
    weight = (np.arange(len(counts)) / len(counts)) ** WEIGHT
    real = patterns > 0
    used = lambda x: np.bincount(patterns[real], np.repeat(x, real.sum(1)), len(counts))
    gain = lambda r: np.where(real, r[patterns], 0).sum(1)
    bound = np.ones(len(patterns))
    for _ in range(20):
        bound = gain(weight * used(bound))
        norm = np.abs(bound).max()
        bound /= norm
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(STEPS):
        new = np.maximum(0, ahead + gain(weight * (counts - used(ahead))) / (1.05 * norm))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which lengths, using every piece of the histogram exactly once.

    The fit may spend short pieces that the rest would need as filling, so smaller shares of its repeat
    counts are tried too, and the plan with the fewest sequences is taken.
    """
    counts = counts.astype(np.int64)
    counts[0] = 0
    patterns = exact_patterns(counts[:capacity] > 0, capacity)
    repeats = fit_repeats(patterns, counts[:capacity]) if len(patterns) else np.zeros(0)
    plans = [_plan(counts, patterns, np.floor(share * repeats + 1e-6).astype(np.int64), capacity) for share in SHARES]
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def _plan(counts: np.ndarray, patterns: np.ndarray, repeats: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    left, plan = counts.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        lengths = patterns[k][patterns[k] > 0]
        kinds, times = np.unique(lengths, return_counts=True)
        n = int(min(repeats[k], (left[kinds] // times).min()))
        if n > 0:
            left[kinds] -= n * times
            plan.append((n, tuple(lengths.tolist())))
    return plan + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Longest pieces first, each into the fullest sequence that still takes it; equal cases move together."""
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                times, held, lengths, room = n, None, (), capacity
            else:
                held, lengths = open_by_room[room].pop()
                times = held
                if not open_by_room[room]:
                    del open_by_room[room]
            each = min(room // length, n)
            filled = min(times, n // each)
            n -= filled * each
            open_by_room.setdefault(room - each * length, []).append((filled, lengths + (length,) * each))
            if held and held > filled:
                open_by_room.setdefault(room, []).append((held - filled, lengths))
    return [group for groups in open_by_room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each staged piece its sequence and its offset there; sequences are gapless from 0."""
    tallies = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    slots, base = [], 0
    used = np.zeros(capacity + 1, np.int64)
    for n, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, int(used[length]), base, offset))
            used[length] += n
            offset += length
        base += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    first_of = np.searchsorted(slots[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            length, rank = table["length"].to_numpy(), table["place"].to_numpy() + table["before"].to_numpy()
            slot = np.zeros(len(length), np.int64)
            for kind in np.unique(length).tolist():
                own = length == kind
                low, high = first_of[kind], first_of[kind + 1]
                slot[own] = low + np.searchsorted(slots[low:high, 1], rank[own], "right") - 1
            out = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            out = out.append_column("sequence_id", pa.array(slots[slot, 2] + rank - slots[slot, 1]))
            yield from out.append_column("offset", pa.array(slots[slot, 3])).to_batches()

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(before, ["part", "length"]).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row per piece.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32,
    sequence_id and offset. Null and empty texts hold only `end_id`; repeated rows are packed each
    time; an empty table gives no rows; other columns are ignored.
    """
    return pack(stage(tokenized_pieces(docs, vocabulary, capacity, end_id), "pieces"), capacity)
