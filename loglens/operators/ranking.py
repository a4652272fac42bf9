"""Row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    by: Sequence[str] = (),
    n_parts: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1, 2, 3, ... following ``order`` within each ``by`` group.

    ``order`` must be a total order. A range-partitioned sort on
    ``(*by, *order)`` spreads rows (and a hot group) over many tasks; a row's
    number is its index inside its sorted partition, minus the index of its
    group's first row there, plus the group's rows in earlier partitions.
    The sorted rows are checkpointed to the shared checkpoint folder first, so
    both passes see exactly the same partitions. The offsets table has one
    row per (partition, group start). Without ``by`` that is one row per
    partition, which is broadcast, so that the sorted rows stay where they
    are; with ``by`` the planner picks the join. ``n_parts`` sets how many
    tasks share the sort (default: the session's shuffle partitions), so that
    a caller who knows the number of rows can bound what one task sorts.
    """
    by = list(by)
    if n_parts is None:
        ordered = df.orderBy(*by, *order)
    else:
        ordered = df.repartitionByRange(n_parts, *by, *order).sortWithinPartitions(*by, *order)
    rows = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)).withColumn(
        "_index", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    per_part = rows.groupBy("_part", *by).agg(F.min("_index").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *by, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = rows.join(offsets if by else F.broadcast(offsets), ["_part", *by])
    position = F.col("_offset") + F.col("_index") - F.col("_first") + F.lit(1)
    return numbered.withColumn(name, position.cast("long")).drop("_mid", "_part", "_index", "_first", "_offset")
