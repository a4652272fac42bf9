"""Small mergeable summaries of each day's messages, and answers for ranges of days from them alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.logs import parsed_lines

#: Size of the sketches: about 1 % error of distinct counts, under 1 % of the rank of a length.
DISTINCT_BITS = 13
LENGTH_ITEMS = 800


def summarize_days(lines: DataFrame) -> DataFrame:
    """Per ``log_date`` with valid lines: ``n_messages`` and sketches of the texts and of their lengths.

    A summary takes some tens of kilobytes however many lines the day has.
    """
    rows = parsed_lines(lines, ["log_date", "message"])
    return rows.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_agg("message", DISTINCT_BITS).alias("texts"),
        F.kll_sketch_agg_bigint(F.length("message").cast("long"), LENGTH_ITEMS).alias("lengths"),
    )


def summaries_by_range(summaries: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each summarized day, the ranges of ``days`` calendar days that end on it.

    Returns ``last_date, n_days, n_messages`` (exact), ``approx_distinct`` and the approximate median and
    99th percentile of message lengths, ``p50`` and ``p99``. Days without a summary add nothing.
    """
    ends = summaries.select(F.col("log_date").alias("last_date"))
    reached = F.explode(F.sequence(F.col("log_date"), F.date_add("log_date", max(days) - 1))).alias("last_date")
    spread = summaries.select("*", reached).join(ends, "last_date")
    width = F.explode(F.array(*[F.lit(n) for n in days])).alias("n_days")
    merged = (
        spread.select("*", width)
        .where(F.datediff("last_date", "log_date") < F.col("n_days"))
        .groupBy("last_date", "n_days")
        .agg(F.sum("n_messages").alias("n_messages"), F.hll_union_agg("texts").alias("texts"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).cast("int").alias(name) for q, name in ((0.5, "p50"), (0.99, "p99"))]
    return merged.select("last_date", "n_days", "n_messages", F.hll_sketch_estimate("texts").alias("approx_distinct"), *quantiles)
