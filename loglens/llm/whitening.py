"""Whitening of vectors along their leading directions of variance.

Every task reduces its centred rows block by block to one triangular matrix R with the same covariance; the
few matrices left are reduced in the same way. The singular values and right singular vectors of the last R
(see `bidiagonal`) give variances and directions without ever forming the covariance matrix, which would
square its condition number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.bidiagonal import leading_directions
from loglens.llm.tables import stage

BLOCK = 4096
#: Matrices that are reduced on the driver; more go through further tasks first.
LAST = 16


def _rows(vectors: pa.Array, dims: int, kind: type) -> Iterator[tuple[int, np.ndarray]]:
    values = np.asarray(vectors.flatten()).reshape(-1, dims)
    for at in range(0, len(values), BLOCK):
        yield at, values[at : at + BLOCK].astype(kind)


def _triangle(rows: DataFrame, mean: np.ndarray) -> DataFrame:
    """Rows of one triangular matrix per task that has the covariance of the task's rows less the mean."""
    dims = len(mean)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, dims))
        for batch in batches:
            for _, values in _rows(batch.column(0), dims, np.float64):
                triangle = np.linalg.qr(np.vstack([triangle, values - mean]), mode="r")
        if len(triangle):
            yield pa.record_batch([pa.array(list(triangle), pa.list_(pa.float64()))], ["vector"])

    return rows.select("vector").mapInArrow(reduce, "vector array<double>")


def _exact_deviation(values: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sum)^2 over dimensions; null beyond 64 bits."""
    bound = (n * int(np.abs(values).max(initial=0)) + max(map(abs, sums))) ** 2 * len(sums)
    if bound < 1 << 63:
        return ((n * values - np.array(sums)) ** 2).sum(1).tolist()
    exact = ((n * values.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return [x if x < 1 << 63 else None for x in exact.tolist()]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of every vector along the leading directions of variance, each of variance 1.

    vectors: id, vector. Components of a vector become floor(scale * x), at most 2**40 in size. Mean and
    directions are fitted over the distinct results. Returns a row for each vector and component (from 1, by falling variance): id,
    component, n (distinct vectors), deviation (exact sum over dimensions of (n * x - sum)^2, null if it
    outgrows 64 bits), whitened, explained (share of the variance) and identity_error (how far the
    covariance of the whitened distinct vectors is from the identity at most). Null vectors and such with
    null or non-finite components are left out, and so are those of another length than the commonest
    (the longer one of two equally common). Repeated rows are returned each time. Directions without
    variance have no rows, so that a single distinct vector or an empty table gives none; other columns are
    ignored.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    limit = float(1 << 40)
    scaled = F.transform("vector", lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))).cast("long"))
    whole = stage(vectors.where(finite & (F.size("vector") > 0)).select("id", scaled.alias("vector")), "whole-vectors")
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"id {whole.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = whole.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).limit(1).collect()
    if not lengths:
        return whole.sparkSession.createDataFrame([], schema)
    dims = lengths[0].dims
    whole = whole.where(F.size("vector") == dims)
    fitted = stage(whole.select("vector").distinct(), "distinct-vectors")
    totals = fitted.agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("vector")[d].cast("decimal(38,0)")) for d in range(dims)]).alias("sums")).first()
    n, sums = totals.n, [int(x) for x in totals.sums]
    mean = np.array([x / n for x in sums])

    triangles = stage(_triangle(fitted, mean), "triangles")
    last = _triangle(triangles.repartition(LAST), np.zeros(dims)).collect()
    stacked = np.vstack([np.array([r.vector for r in last]).reshape(-1, dims), np.zeros((dims, dims))])
    values, directions = leading_directions(np.linalg.qr(stacked, mode="r"), components)
    kept = int((values[:components] > values[:1] * 1e-20).sum())
    if not kept:
        return whole.sparkSession.createDataFrame([], schema)
    turn = directions[:, :kept] / np.sqrt(values[:kept] / n)
    explained = values[:kept] / values.sum()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept + 1))
        for batch in batches:
            for _, rows in _rows(batch.column(0), dims, np.float64):
                white = np.hstack([(rows - mean) @ turn, np.ones((len(rows), 1))])
                total += white.T @ white
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    parts = fitted.mapInArrow(products, "total array<double>")
    moments = np.array(parts.agg(F.array(*[F.sum(F.col("total")[k]) for k in range((kept + 1) ** 2)])).first()[0]).reshape(kept + 1, kept + 1) / n
    covariance = moments[:kept, :kept] - np.outer(moments[kept, :kept], moments[kept, :kept])
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _rows(batch.column(1), dims, np.int64):
                m = len(rows)
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(at, at + m), kept)))
                deviation = pa.array(_exact_deviation(rows, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(m), kept)))
                columns = [np.tile(np.arange(1, kept + 1, dtype=np.int32), m), np.full(m * kept, n), deviation, ((rows - mean) @ turn).ravel(), np.tile(explained, m), np.full(m * kept, error)]
                yield pa.record_batch([ids, *[pa.array(x) for x in columns]], ["id", *names])

    return whole.mapInArrow(project, schema)
