"""Reports over data-anchored intervals of parsed log lines.

Sequences are one ``log_date`` (optionally also per host or per file); see
:mod:`loglens.operators.intervals` for the anchoring rule and the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import interval_label as label_expr
from loglens.functions.clock import epoch_micros, seconds_of_day
from loglens.functions.lines import has_tag
from loglens.operators.intervals import anchored_intervals, assign_intervals, counts_by_interval, fold_intervals, interval_buckets, per_second
from loglens.operators.logs import parsed_lines
from loglens.operators.parse import line_is_valid, parse_logs
from loglens.operators.ranking import number_rows
from loglens.sources.delivered import LINE_KEY


def line_intervals(lines: DataFrame, minutes: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct valid line with the start of its anchored interval.

    Columns: ``source_file, line_no, log_date, *by, ts, interval_start``.
    """
    keys = ["log_date", *[b for b in by if b != "log_date"]]
    rows = parsed_lines(lines, [*keys, "ts"])
    delivered = parse_logs(lines.where(line_is_valid("line")), assume_valid=True)
    return anchored_intervals(rows, keys, minutes, times=delivered).select(*LINE_KEY, *keys, "ts", "interval_start")


def errors_by_interval(
    lines: DataFrame,
    minutes: int = 3,
    by: Sequence[str] = (),
    tag: str = "ERROR",
) -> DataFrame:
    """Valid lines holding ``tag`` anywhere, per anchored interval with at least one.

    Columns: ``log_date, *by, interval_start, n_errors``. Errors are counted
    per second before the fold, so no per-line join is needed.
    """
    keys = ["log_date", *[b for b in by if b != "log_date"]]
    rows = parsed_lines(lines, [*keys, "ts", has_tag("line", tag).alias("_hit")])
    counted = counts_by_interval(rows, keys, {"n_errors": F.col("_hit")}, minutes)
    return counted.where(F.col("n_errors") > 0)


def interval_labels(lines: DataFrame, minutes: int = 3) -> DataFrame:
    """Every anchored interval of each day with its report label."""
    rows = parsed_lines(lines, ["log_date", "ts"])
    intervals = fold_intervals(per_second(rows, ["log_date"]), ["log_date"], minutes)
    return intervals.select("log_date", "interval_start", label_expr("interval_start", minutes).alias("interval_label"))


def anchored_level_distribution(lines: DataFrame, minutes: int = 3) -> DataFrame:
    """Valid lines per (anchored interval, parsed level).

    Per-(day, second, level) counts are joined to the interval that covers
    the second; lines themselves are never joined.
    """
    rows = parsed_lines(lines, ["log_date", "ts", "level"])
    intervals = fold_intervals(per_second(rows, ["log_date"]), ["log_date"], minutes)
    per_level = rows.groupBy("log_date", seconds_of_day("ts").alias("sec"), "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        assign_intervals(per_level, interval_buckets(intervals, ["log_date"], minutes), ["log_date"], minutes)
        .groupBy("interval_start", "level")
        .agg(F.sum("n").cast("long").alias("n_messages"))
    )


def daily_error_peak(errors: DataFrame) -> DataFrame:
    """Per day, the interval with the most errors (earliest start on ties).

    ``errors`` is the small per-interval table; the maximum of
    (count, reversed start) picks the row in one aggregation.
    """
    start_us = epoch_micros("interval_start")
    best = errors.groupBy("log_date").agg(
        F.max(F.struct(F.col("n_errors"), (-start_us).alias("neg"), F.col("interval_start"))).alias("_best")
    )
    return best.select("log_date", F.col("_best.interval_start").alias("interval_start"), F.col("_best.n_errors").alias("n_errors"))


def top_error_intervals(errors: DataFrame, k: int | None = 10) -> DataFrame:
    """Intervals by error count, most first, earlier start on ties; ``rank`` from 1.

    With ``k`` this is a top-k (``TakeOrderedAndProject``): each partition keeps
    only its best ``k`` rows before anything moves, and ranking the k
    survivors is trivial. Without ``k`` every row is ranked by a distributed
    sort (:func:`loglens.operators.ranking.number_rows`).
    """
    order = [F.desc("n_errors"), F.asc("interval_start")]
    if k is None:
        return number_rows(errors, order, "rank").select("rank", "interval_start", "n_errors")
    best = errors.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("rank", F.row_number().over(w).cast("long")).select("rank", "interval_start", "n_errors")


def top_error_intervals_per_host(errors: DataFrame, k: int = 3) -> DataFrame:
    """Each host's ``k`` intervals with the most errors; ``rank`` 1..k within the host.

    The window partitions the per-interval table (at most a few hundred rows
    per host and day), not lines.
    """
    w = Window.partitionBy("host").orderBy(F.desc("n_errors"), F.asc("interval_start"))
    return (
        errors.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("host", "rank", "interval_start", "n_errors")
    )


def error_burst_spans(lines: DataFrame, threshold: int = 5, minutes: int = 3, tag: str = "ERROR") -> DataFrame:
    """Per host and day, maximal runs of consecutive anchored intervals with at least ``threshold`` errors.

    Columns: ``host, log_date, span_start, last_interval_start, n_intervals, n_errors``.
    Every interval of a (host, day) sequence takes part, also those without
    errors, so a quiet interval ends a run. The windows run over the
    per-interval table (a few hundred rows per host and day), not lines.
    """
    keys = ["log_date", "host"]
    rows = parsed_lines(lines, [*keys, "ts", has_tag("line", tag).alias("_hit")])
    intervals = counts_by_interval(rows, keys, {"n_errors": F.col("_hit")}, minutes)
    order = Window.partitionBy(*keys).orderBy("interval_start")
    hot = F.col("n_errors") >= threshold
    marked = intervals.withColumn("_pos", F.row_number().over(order)).withColumn("_hot", hot)
    hot_order = Window.partitionBy(*keys, "_hot").orderBy("interval_start")
    runs = marked.where("_hot").withColumn("_run", F.col("_pos") - F.row_number().over(hot_order))
    return runs.groupBy("host", "log_date", "_run").agg(
        F.min("interval_start").alias("span_start"),
        F.max("interval_start").alias("last_interval_start"),
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum("n_errors").cast("long").alias("n_errors"),
    ).drop("_run")
