"""Exact top-k search by inner product, in three phases with a uniform threshold.

Every row's score is a sum over two lists, one per half of the coordinates. First each block of rows
gives, per query, the scores of the entries that lead its local lists; from them follows a cutoff that
the k-th best score cannot fall below. A row whose halves both stay below half the cutoff cannot reach
it, so second, only entries beyond that uniform threshold are kept, and third their exact scores are
compared. Both passes multiply both halves of a block: the threshold limits what leaves a block, not
the multiplication. Rows and queries meet as packed blocks, never one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stage

BLOCK = 4096
_PACKED = "block long, dim int, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector exists and holds only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def pack_vectors(vectors: DataFrame, scale: float, size: int = BLOCK) -> DataFrame:
    """Blocks of up to `size` rows (id long, vector) of one dimension, as floor(scale * component) in doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), batch.column(1)
            dims = np.diff(lists.offsets.to_numpy())
            for dim in np.unique(dims).tolist():
                own = np.flatnonzero(dims == dim)
                flat = np.floor(lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(own), dim)
                for at in range(0, len(own), size):
                    rows = [number], [dim], [ids[own[at : at + size]].tobytes()], [flat[at : at + size].tobytes()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "dim", "ids", "vectors"])
                    number += 1

    return vectors.mapInArrow(pack, _PACKED)


def _halves(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.frombuffer(vectors).reshape(-1, dim)
    return np.frombuffer(ids, np.int64), matrix[:, : dim // 2], matrix[:, dim // 2 :]


def _leading_scores(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Exact scores, best first, of the entries that lead a block's two lists, for each query."""
    for frame in pairs:
        for row in frame.itertuples():
            query_ids, *queries = _halves(row.query_ids, row.query_vectors, row.dim)
            ids, *rows = _halves(row.ids, row.vectors, row.dim)
            lists = [q @ r.T for q, r in zip(queries, rows, strict=True)]
            top = min(k, len(ids))
            lead = np.concatenate([np.argpartition(-x, top - 1, 1)[:, :top] for x in lists], 1)
            lead.sort(1)
            scores = np.take_along_axis(lists[0], lead, 1) + np.take_along_axis(lists[1], lead, 1)
            scores[:, 1:][lead[:, 1:] == lead[:, :-1]] = -np.inf
            scores[ids[lead] == query_ids[:, None]] = -np.inf
            scores = -np.sort(-scores, 1)[:, :k]
            scores = np.pad(scores, ((0, 0), (0, k - scores.shape[1])), constant_values=-np.inf)
            yield pd.DataFrame({"query_id": query_ids, "query_block": row.query_block, "scores": list(scores)})


def _entries(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Entries of each block that reach their query's cutoff, at most the k best of a query."""
    for frame in pairs:
        for row in frame.itertuples():
            query_ids, *queries = _halves(row.query_ids, row.query_vectors, row.dim)
            ids, *rows = _halves(row.ids, row.vectors, row.dim)
            known = dict(zip(row.cutoff_ids, row.cutoffs, strict=True))
            cutoff = np.array([known[q] for q in query_ids.tolist()])
            first, second = (q @ r.T for q, r in zip(queries, rows, strict=True))
            limit = cutoff[:, None] / 2
            query, entry = np.nonzero((first >= limit) | (second >= limit))
            score = first[query, entry] + second[query, entry]
            keep = (score >= cutoff[query]) & (ids[entry] != query_ids[query])
            query, entry, score = query[keep], entry[keep], score[keep]
            order = np.lexsort((ids[entry], -score, query))
            query, entry, score = query[order], entry[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k
            yield pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[entry[best]], "score": score[best].astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """Each query's k highest integer inner products over all other rows; ties go to the smaller id.

    vectors: id long, vector array; components x count as floor(scale * x), and scores stay exact
    below 2**53. Queries are the rows where `is_query` holds, once per id. Null vectors and those with
    a null or non-finite component take no part; vectors of different dimensions do not meet. Returns
    query_id, rank (from 1), vec_id, score; fewer rows if a query has fewer candidates.
    """
    rows = vectors.where(F.col("id").isNotNull() & usable(F.col("vector")))
    blocks = stage(pack_vectors(rows, scale), "vector-blocks")
    queries = pack_vectors(rows.where(is_query).dropDuplicates(["id"]), scale)
    queries = stage(queries.toDF("query_block", "dim", "query_ids", "query_vectors"), "query-blocks")
    meetings = blocks.select("block", "dim").join(queries.select("query_block", "dim"), "dim")
    pairs = stage(meetings, "block-pairs").join(blocks, ["block", "dim"]).join(queries, ["query_block", "dim"])

    leading = pairs.mapInPandas(lambda x: _leading_scores(x, k), "query_id long, query_block long, scores array<double>")
    per_block = F.greatest(F.lit(1), F.ceil(k / F.col("n")).cast("int"))
    n_blocks = meetings.groupBy("query_block").agg(F.count("*").alias("n"))
    bounds = leading.join(n_blocks, "query_block").groupBy("query_block", "query_id").agg(
        F.max(F.element_at("scores", k)).alias("one_block"), F.min(F.element_at("scores", per_block)).alias("all_blocks")
    )
    cutoffs = bounds.groupBy("query_block").agg(
        F.collect_list(F.struct("query_id", F.greatest("one_block", "all_blocks").alias("cutoff"))).alias("bounds")
    )
    cutoffs = stage(cutoffs.select("query_block", F.col("bounds.query_id").alias("cutoff_ids"), F.col("bounds.cutoff").alias("cutoffs")), "cutoffs")

    found = pairs.join(cutoffs, "query_block").mapInPandas(lambda x: _entries(x, k), "query_id long, vec_id long, score long")
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k).alias("best"))
    ranked = ranked.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
