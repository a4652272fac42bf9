"""How errors of different instances relate in time.

Errors are a small share of all lines, but a few bad hours or one hot instance may hold most of them.
Lines are therefore first reduced to one row per stretch of time, and order matters only inside a stretch
or between those few rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import clock_window_start, epoch_micros, millis_between
from loglens.functions.lines import has_tag
from loglens.operators.logs import VARIABLE_TOKEN, parsed_lines
from loglens.operators.sessions import BANNER, BLOCK_LINES
from loglens.sources.delivered import LINE_KEY


def error_lines(lines: DataFrame) -> DataFrame:
    """Distinct valid lines logged at ERROR: ``source_file, line_no, host, ts``."""
    rows = parsed_lines(lines.where(has_tag("line", "ERROR")), ["host", "ts", "level"])
    return rows.where(F.col("level") == "ERROR").drop("level")


def upstream_errors(lines: DataFrame, upstream_lines: DataFrame) -> DataFrame:
    """Each ERROR of ``lines`` with the latest ERROR of ``upstream_lines`` that isn't after it.

    Of several upstream errors at that time, the first by file and line number is taken. Errors without
    one keep their row, with nulls. The search runs within each minute; what a minute inherits from
    earlier ones comes from a table with one row per minute.
    """
    minute = F.floor(epoch_micros("ts") / F.lit(60_000_000)).alias("_minute")
    line = F.struct(*LINE_KEY, "host")
    sources = error_lines(upstream_lines).groupBy("ts").agg(F.min(line).alias("_source"))
    sources = sources.select(minute, "ts", F.struct("ts", "_source").alias("_source"), F.lit(None).cast("struct<source_file:string,line_no:int,host:string>").alias("_own"))
    own = error_lines(lines).select(minute, "ts", F.lit(None).cast(sources.schema["_source"].dataType).alias("_source"), line.alias("_own"))
    events = sources.unionByName(own)

    # at equal times the upstream error comes first
    so_far = Window.partitionBy("_minute").orderBy("ts", F.col("_own").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("_within", F.max("_source").over(so_far)).where("_own is not null")
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = events.groupBy("_minute").agg(F.max("_source").alias("_last")).select("_minute", F.max("_last").over(before).alias("_earlier"))
    found = placed.join(minutes, "_minute").withColumn("_up", F.coalesce("_within", "_earlier"))
    return found.select(
        "_own.source_file",
        "_own.line_no",
        "_own.host",
        "ts",
        F.col("_up._source.source_file").alias("upstream_file"),
        F.col("_up._source.line_no").alias("upstream_line_no"),
        F.col("_up._source.host").alias("upstream_host"),
        F.col("_up.ts").alias("upstream_ts"),
        millis_between("ts", "_up.ts").alias("gap_ms"),
    )


def error_bursts(lines: DataFrame, minutes: int = 3, least: int = 5) -> DataFrame:
    """Per host, runs of at least ``least`` ERROR lines at most ``minutes`` apart: ``host, first_ts, last_ts, n_errors``.

    Errors in one slot of that width belong to one run, so a host is ordered by slots (a few hundred a
    day), not by lines.
    """
    gap_ms = 60_000 * minutes
    slot = F.floor(epoch_micros("ts") / F.lit(1000 * gap_ms)).alias("_slot")
    slots = error_lines(lines).groupBy("host", slot).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_errors"))
    in_order = Window.partitionBy("host").orderBy("_slot")
    opens = F.coalesce(millis_between("first_ts", F.lag("last_ts").over(in_order)) > gap_ms, F.lit(True))
    runs = slots.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(in_order))
    bursts = runs.groupBy("host", "_run").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_errors").alias("n_errors"))
    return bursts.where(F.col("n_errors") >= least).drop("_run")


def joint_error_bursts(bursts: DataFrame) -> DataFrame:
    """Pairs of hosts whose bursts overlap: how often, for how long in total, and since when.

    Bursts are listed under each hour that they touch and meet there. A pair counts in the hour in which
    its overlap begins, so it counts once however long it lasts.
    """

    def hour(ts: str):
        return F.floor(epoch_micros(ts) / F.lit(3_600_000_000))

    listed = bursts.withColumn("_hour", F.explode(F.sequence(hour("first_ts"), hour("last_ts"))))
    a, b = (listed.select("_hour", *[F.col(c).alias(f"{c}_{side}") for c in ("host", "first_ts", "last_ts")]) for side in "ab")
    met = a.join(b, "_hour").where("host_a < host_b and first_ts_a <= last_ts_b and first_ts_b <= last_ts_a")
    met = met.withColumn("_from", F.greatest("first_ts_a", "first_ts_b")).where(hour("_from") == F.col("_hour"))
    return met.groupBy("host_a", "host_b").agg(
        F.count(F.lit(1)).alias("n_overlaps"),
        F.sum(millis_between(F.least("last_ts_a", "last_ts_b"), "_from")).alias("overlap_ms"),
        F.min("_from").alias("first_at"),
    )


def error_precursors(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Pairs of consecutive message templates that an ERROR line has followed, and how often.

    Pairs don't reach across sessions or files; unparsable lines are skipped. Lines are ordered within
    blocks of line numbers; only the first and last two of each block are ordered per file, which gives
    a block's first lines their predecessors.
    """
    opens = F.coalesce(F.col("message") == BANNER, F.lit(False))
    template = F.regexp_replace("message", VARIABLE_TOKEN, "<*>")
    rows = parsed_lines(lines, [(F.col("level") == "ERROR").alias("_is_error"), F.struct(template.alias("template"), opens.alias("opens")).alias("_line")])
    rows = rows.withColumn("_block", F.floor(F.col("line_no") / block_lines))

    def with_lead(rows: DataFrame, in_order: Window) -> DataFrame:
        return rows.withColumn("_first", F.lag("_line", 2).over(in_order)).withColumn("_second", F.lag("_line", 1).over(in_order))

    block = Window.partitionBy("source_file", "_block").orderBy("line_no")
    placed = with_lead(rows, block).withColumn("_ends", F.lead("line_no", 2).over(block).isNull())
    edges = placed.where("_first is null or _ends").withColumn("_starts", F.col("_first").isNull())
    completed = with_lead(edges, Window.partitionBy("source_file").orderBy("line_no")).where("_starts")
    leads = placed.where("_first is not null").select("_first", "_second", "_line", "_is_error").unionByName(
        completed.where("_first is not null").select("_first", "_second", "_line", "_is_error")
    )
    leads = leads.where("not _second.opens and not _line.opens")
    counts = leads.groupBy(F.col("_first.template").alias("first_template"), F.col("_second.template").alias("second_template")).agg(
        F.count(F.lit(1)).alias("n_followed"), F.count_if("_is_error").alias("n_errors")
    )
    return counts.where("n_errors > 0").withColumn("error_share", F.col("n_errors") / F.col("n_followed"))


def _segment_starts(n: np.ndarray, k: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments that describe k errors among n lines per hour at the least total cost."""
    lines, errors = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, k))
    cost, pieces, start = np.zeros(len(lines)), np.zeros(len(lines), int), np.zeros(len(lines), int)
    for end in range(1, len(lines)):
        total, hits = lines[end] - lines[:end], errors[end] - errors[:end]
        misses = total - hits
        own = -hits * np.log(np.maximum(hits, 1) / total) - misses * np.log(np.maximum(misses, 1) / total)
        sums = cost[:end] + own + penalty
        near = np.flatnonzero(sums < sums.min() + 1e-9)
        best = near[np.argmin(pieces[near])]
        cost[end], pieces[end], start[end] = sums[best], pieces[best] + 1, best
    found, at = [], len(n)
    while at:
        at = start[at]
        found.append(int(at))
    return found[::-1]


def error_rate_shifts(lines: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per host, the stretches of hours between which its share of ERROR lines changed.

    The hours with lines are cut where that describes the errors best: a stretch costs its negative
    log-likelihood at its own rate plus ``penalty``, so a higher penalty reports fewer changes. Of equal
    cuts the one with fewest stretches is taken, then the one whose last stretch starts earliest. Lines
    are counted per hour first; one host's hours (8,760 a year) are cut in one task.
    """
    hour = clock_window_start("ts", 60).alias("hour")
    hours = parsed_lines(lines, ["host", "ts", "level"]).groupBy("host", hour).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "ERROR").alias("k"))

    def cut(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        starts = _segment_starts(hours["n"].to_numpy(), hours["k"].to_numpy(), penalty)
        segment = np.searchsorted(starts, np.arange(len(hours)), "right")
        return hours.groupby(segment).agg(host=("host", "first"), start_hour=("hour", "first"), end_hour=("hour", "last"), n_lines=("n", "sum"), n_errors=("k", "sum"))

    schema = "host string, start_hour timestamp_ntz, end_hour timestamp_ntz, n_lines long, n_errors long"
    return hours.groupBy("host").applyInPandas(cut, schema).withColumn("error_rate", F.col("n_errors") / F.col("n_lines"))
