"""Data-anchored intervals.

Within a sequence (a day, optionally per host or file), lines are ordered by
time. The first line opens an interval; a later line opens the next one when
its whole second lies more than ``60 * minutes`` seconds after the opening
line's second (so a three-minute interval covers 181 distinct seconds). Lines
of any level open intervals, intervals leave gaps, and the interval is named
by the opening line's full timestamp.

Each anchor depends on the previous one, so no built-in window expresses the
rule. The plan here keeps every step bounded:

1. Reduce lines to one row per (sequence, second of day) with ``min(ts)`` and
   any per-second measures. Partial aggregation runs map-side, so a hot host
   shrinks before the shuffle, and a sequence has at most 86,400 rows however
   large the input grows.
2. Per sequence, fold the sorted seconds with ``aggregate``: open a new
   interval when a second passes the current anchor plus the width, else add
   the second's measures to the open interval.
3. For per-line output, join lines to intervals on (sequence, bucket),
   where a bucket is ``60 * minutes + 1`` seconds wide. Anchors are more
   than the width apart, so a bucket holds at most one anchor and a line's
   anchor sits in its own bucket or the one before: each interval is listed
   under those two buckets, and a range test picks the one covering the line.
   The intervals are counted first: a few are broadcast, so lines stay where
   they are; many are spread with the lines over salted keys, so that a busy
   stretch of a day does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import seconds_of_day
from loglens.session import staged

#: Rows of the interval table up to which it is broadcast (a few dozen bytes each).
BROADCAST_ROWS = 400_000
#: Tasks over which the lines of one bucket are spread beyond that.
SALTS = 16


def _width(minutes: int) -> int:
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    return 60 * minutes


def per_second(
    events: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column] | None = None,
    ts_col: str = "ts",
) -> DataFrame:
    """One row per (keys, second of day): ``sec``, ``first_ts`` and summed measures.

    ``keys`` must pin a single calendar day of ``ts_col`` (for example
    ``log_date`` for parsed lines, or the date of ``ts``).
    """
    measures = measures or {}
    staged = events.select(
        *keys,
        seconds_of_day(ts_col).alias("sec"),
        F.col(ts_col).alias("_ts"),
        *[c.cast("long").alias(n) for n, c in measures.items()],
    )
    return staged.groupBy(*keys, "sec").agg(
        F.min("_ts").alias("first_ts"),
        *[F.sum(n).cast("long").alias(n) for n in measures],
    )


def fold_intervals(
    seconds: DataFrame,
    keys: Sequence[str],
    minutes: int = 3,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Intervals of each sequence from its per-second rows.

    Returns ``*keys, start_sec, interval_start, *measures`` with measures
    summed over the interval. One task folds one sequence, whose size is
    bounded by the 86,400 seconds of a day.
    """
    width = _width(minutes)
    measures = list(measures)
    item_fields = ["sec", "first_ts", *measures]
    collected = seconds.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*item_fields))).alias("_secs")
    )

    def opened(x: Column) -> Column:
        return F.struct(
            x["sec"].alias("start_sec"),
            x["first_ts"].alias("interval_start"),
            *[x[m].alias(m) for m in measures],
        )

    def extended(cur: Column, x: Column) -> Column:
        return F.struct(
            cur["start_sec"].alias("start_sec"),
            cur["interval_start"].alias("interval_start"),
            *[(cur[m] + x[m]).alias(m) for m in measures],
        )

    first = F.element_at("_secs", 1)
    ts_type = seconds.schema["first_ts"].dataType.simpleString()
    interval_type = "struct<start_sec:int,interval_start:{}{}>".format(
        ts_type, "".join(f",{m}:bigint" for m in measures)
    )
    init = F.struct(
        F.array().cast(f"array<{interval_type}>").alias("done"),
        opened(first).alias("cur"),
    )

    def step(acc: Column, x: Column) -> Column:
        return F.when(
            x["sec"] > acc["cur"]["start_sec"] + F.lit(width),
            F.struct(F.array_append(acc["done"], acc["cur"]).alias("done"), opened(x).alias("cur")),
        ).otherwise(F.struct(acc["done"].alias("done"), extended(acc["cur"], x).alias("cur")))

    folded = F.aggregate(
        F.slice("_secs", 2, F.greatest(F.size("_secs"), F.lit(1))),
        init,
        step,
        lambda acc: F.array_append(acc["done"], acc["cur"]),
    )
    return collected.select(*keys, F.inline(folded))


def interval_buckets(intervals: DataFrame, keys: Sequence[str], minutes: int = 3) -> DataFrame:
    """Each interval under the two buckets its seconds can fall in: ``*keys, _bucket, start_sec, interval_start``."""
    span = _width(minutes) + 1
    own = F.floor(F.col("start_sec") / F.lit(span)).cast("long")
    return intervals.select(
        *keys, F.explode(F.array(own, own + 1)).alias("_bucket"), "start_sec", "interval_start"
    )


def assign_intervals(
    rows: DataFrame, buckets: DataFrame, keys: Sequence[str], minutes: int = 3, sec_col: str = "sec", salts: int = 1
) -> DataFrame:
    """Adds ``interval_start`` to rows carrying ``keys`` and a second of day ``sec_col``.

    ``buckets`` comes from :func:`interval_buckets`. With ``salts`` the rows of a bucket are dealt over
    that many join keys, and its intervals repeated under each.
    """
    width = _width(minutes)
    # A non-null key needs no inferred null filter, which would copy the whole
    # time expression into the scan's predicate.
    bucket = F.coalesce(F.floor(F.col(sec_col) / F.lit(width + 1)).cast("long"), F.lit(-1).cast("long"))
    cover = buckets.withColumnRenamed("interval_start", "_start_ts")
    on = [*keys, "_bucket"]
    placed = rows.withColumn("_bucket", bucket)
    if salts > 1:
        placed = placed.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
        cover = cover.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        on = [*on, "_salt"]
    joined = placed.join(cover, on=on, how="inner").where(
        (F.col("start_sec") <= F.col(sec_col)) & (F.col(sec_col) <= F.col("start_sec") + F.lit(width))
    )
    return joined.withColumnRenamed("_start_ts", "interval_start").drop("_bucket", "_salt", "start_sec")


def anchored_intervals(
    events: DataFrame,
    keys: Sequence[str],
    minutes: int = 3,
    ts_col: str = "ts",
    times: DataFrame | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Adds ``interval_start`` to every event (one row per event, order-free).

    ``events`` must have one row per distinct line; ``keys`` name the
    sequence and must include its day. The intervals are written to the
    working folder before the result is returned. They do not depend on
    repeated lines, so ``times`` may give the same keys and times before
    copies were collapsed, which saves a shuffle.
    """
    intervals = fold_intervals(per_second(events if times is None else times, keys, ts_col=ts_col), keys, minutes)
    buckets = staged(interval_buckets(intervals, keys, minutes), "intervals")
    rows = events.withColumn("_sec", F.coalesce(seconds_of_day(ts_col), F.lit(-1)))
    if buckets.count() <= broadcast_rows:
        return assign_intervals(rows, F.broadcast(buckets), keys, minutes, "_sec").drop("_sec")
    return assign_intervals(rows, buckets, keys, minutes, "_sec", SALTS).drop("_sec")


def counts_by_interval(
    events: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column],
    minutes: int = 3,
    ts_col: str = "ts",
) -> DataFrame:
    """Per interval, sums of the given per-event measures: ``*keys, interval_start, *measures``.

    No per-line join is needed: measures are summed per second first and
    carried through the fold.
    """
    seconds = per_second(events, keys, measures, ts_col=ts_col)
    folded = fold_intervals(seconds, keys, minutes, list(measures))
    return folded.drop("start_sec")
