"""Clusters of vectors around centroids, with the nearest centroid found by a threshold algorithm.

For every dimension the centroids lie in a list sorted by their value there. From a vector's own value each
list is walked outward, nearest entries first; every centroid met anywhere gets its exact distance. A
centroid not met yet is at least as far off in each dimension as the next entry of its list, so the walk
ends once the sum of these squared gaps exceeds the best exact distance. All arithmetic is on integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stage

#: Vectors handled at once.
BLOCK = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie."""
    n, dims, k = len(vectors), vectors.shape[1], len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, 0)
    far = np.int64(1) << 29
    edged = np.concatenate([np.full((1, dims), -far), values, np.full((1, dims), far)])
    ids = np.concatenate([np.full((1, dims), k), order, np.full((1, dims), k)])
    column = np.arange(dims)
    # entries left of `right` are smaller than the vector's value
    right = np.stack([1 + np.searchsorted(values[:, d], vectors[:, d]) for d in range(dims)], 1)
    left = right - 1
    best, winner = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    met, active = np.zeros((n, k + 1), bool), np.arange(n)
    while len(active):
        own, low, high = vectors[active], left[active], right[active]
        down, up = own - edged[low, column], edged[high, column] - own
        go_up = up < down
        seen = np.where(go_up, ids[high, column], ids[low, column])
        left[active], right[active] = low - ~go_up * (low > 0), high + go_up * (high <= k)
        new = np.zeros((len(active), k + 1), bool)
        new[np.arange(len(active))[:, None], seen] = True
        new &= ~met[active]
        met[active] |= new
        row, centroid = np.nonzero(new[:, :k])
        distance = np.full((len(active), k), np.iinfo(np.int64).max)
        distance[row, centroid] = ((own[row] - centroids[centroid]) ** 2).sum(1)
        found, at = distance.min(1), distance.argmin(1)
        closer = (found < best[active]) | ((found == best[active]) & (at < winner[active]))
        best[active[closer]], winner[active[closer]] = found[closer], at[closer]
        gap = np.minimum(own - edged[left[active], column], edged[right[active], column] - own)
        active = active[((gap**2).sum(1) <= best[active]) & ~met[active, :k].all(1)]
    return winner, best


def _blocks(vectors: pa.Array, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offsets and integer matrices of at most BLOCK vectors."""
    values = np.asarray(vectors.flatten()).reshape(-1, dims)
    for at in range(0, len(values), BLOCK):
        yield at, values[at : at + BLOCK]


def _assigner(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, vectors in _blocks(batch.column(1), centroids.shape[1]):
                cluster, distance = nearest(vectors, centroids)
                yield pa.record_batch([batch.column(0).slice(at, len(vectors)), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def _summer(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the sum of each cluster's vectors in every dimension, then their number; slot = cluster * (dims + 1) + dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, vectors in _blocks(batch.column(1), dims):
                cluster, _ = nearest(vectors, centroids)
                sums[:, dims] += np.bincount(cluster, minlength=k)
                for c in range(k):
                    sums[c, :dims] += vectors[cluster == c].sum(0)
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    return add


def whole_components(vector: Column, dims: int, scale: int) -> Column:
    """floor(scale * x) of every component; null unless there are `dims` of them, all finite.

    Components are taken as at most 2**27 in size after scaling, so that distances stay exact.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    limit = 1 << 27
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(limit)), F.least(F.lit(float(limit)), x.cast("double") * scale))).cast("long"))
    return F.when((F.size(vector) == dims) & ~bad, scaled)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors around k centroids over a fixed number of rounds.

    vectors: id, vector. Components become floor(scale * x). The first centroids are the k vectors whose
    id has the smallest sha256 of `seed:id`; each round assigns all vectors and moves every non-empty
    centroid to the floor of its vectors' mean. Returns id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256 (of the components joined by
    commas). Null vectors, others than `dims` long and such with null or non-finite components are left out;
    repeated rows count each time; fewer than k vectors make fewer centroids; an empty table gives no
    rows; other columns are ignored.
    """
    whole = stage(vectors.select("id", whole_components(F.col("vector"), dims, scale).alias("vector")).where("vector is not null"), "whole-vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r.vector for r in whole.orderBy(start.asc_nulls_last(), "vector").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(-1, dims)
    schema = "id " + whole.schema["id"].dataType.simpleString() + ", cluster int, distance long"
    for _ in range(rounds if first else 0):
        # exact for any number of vectors; k * (dims + 1) numbers reach the driver
        sums = whole.mapInArrow(_summer(centroids), "slot long, total long").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        totals = {r.slot: int(r.total) for r in sums.collect()}
        for c, at in enumerate(range(0, len(totals), dims + 1)):
            if n := totals[at + dims]:
                centroids[c] = [totals[at + d] // n for d in range(dims)]
    if not first:
        centroids = np.zeros((1, dims), np.int64)
    assigned = stage(whole.mapInArrow(_assigner(centroids), schema), "assigned")
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    # k numbers; Spark's sum fails rather than wraps if they outgrow 64 bits
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = [F.array(*[F.lit(x) for x in values])[F.col("cluster")] for values in ([sums.get(c, 0) for c in range(len(centroids))], digests)]
    inertia = F.lit(sum(sums.values())).cast("long")
    return assigned.select("id", "cluster", "distance", of_cluster[0].cast("long").alias("cluster_inertia"), inertia.alias("inertia"), of_cluster[1].alias("centroid_sha256"))
