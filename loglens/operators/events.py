"""Typed log events (``app_events``): one clean severity, rendering, reports.

Copies of an event share every column, so de-duplication is a whole-row
``distinct`` over the narrow columns each report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import clock_window_start, truncate_millis
from loglens.functions.patterns import DESIGNATED_PATTERN, instances, longest_instance_chars
from loglens.operators.intervals import counts_by_interval
from loglens.operators.logs import longest_match_by_level
from loglens.operators.parse import format_line, parse_logs

# Severities an event may carry after normalisation.
KNOWN_LEVELS = ("INFO", "WARN", "DEBUG", "ERROR", "TRACE", "FATAL")


def clean_level(raw: str | Column = "level") -> Column:
    """Level with leading/trailing spaces and tabs removed and upper-cased; null if unknown."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    up = F.upper(F.trim(raw, F.lit(" \t")))
    return F.when(up.isin(*KNOWN_LEVELS), up)


def normalize_event_levels(events: DataFrame) -> DataFrame:
    """One row per event: ``event_id, host, ts, raw_level, level``."""
    return events.select(
        "event_id", "host", "ts", F.col("level").alias("raw_level"), clean_level("level").alias("level")
    ).distinct()


def _usable(events: DataFrame, *extra: str | Column) -> DataFrame:
    # Events with a time and a known level, de-duplicated on the columns used.
    rows = events.select("event_id", "host", "ts", clean_level("level").alias("level"), *extra)
    return rows.where(F.col("ts").isNotNull() & F.col("level").isNotNull()).distinct()


def events_count_by_level(events: DataFrame) -> DataFrame:
    """Events per (host, normalised level); an unknown level is its own group."""
    rows = events.select("event_id", "host", clean_level("level").alias("level")).distinct()
    return rows.groupBy("host", "level").agg(F.count(F.lit(1)).alias("n_events"))


def events_level_distribution(events: DataFrame, minutes: int = 3) -> DataFrame:
    """Events per clock-aligned window and normalised level (stray years kept)."""
    rows = _usable(events)
    return rows.groupBy(clock_window_start("ts", minutes).alias("window_start"), "level").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def events_longest_match(events: DataFrame, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """Per normalised level, the longest instance and the longest message holding one that long."""
    found = instances("message", pattern)
    rows = _usable(
        events,
        longest_instance_chars(found).alias("match_chars"),
        F.length("message").cast("int").alias("message_chars"),
    ).where(F.col("message_chars").isNotNull())
    return longest_match_by_level(rows)


def events_error_intervals(events: DataFrame, minutes: int = 3) -> DataFrame:
    """ERROR events per anchored interval of each (host, day of ts), counts above 0."""
    rows = _usable(events).withColumn("_day", F.to_date("ts"))
    counted = counts_by_interval(rows, ["host", "_day"], {"n_errors": F.col("level") == "ERROR"}, minutes)
    return counted.where(F.col("n_errors") > 0).select("host", "interval_start", "n_errors")


def _renderable(events: DataFrame) -> DataFrame:
    rows = events.select("event_id", "ts", "thread", "level", "logger", "message").distinct()
    return rows.where(
        F.col("ts").isNotNull() & F.col("thread").isNotNull() & F.col("level").isNotNull() & F.col("message").isNotNull()
    )


def format_log_lines(events: DataFrame, layout: str = "long", keep_ts: bool = False) -> DataFrame:
    """Events rendered as log lines: ``event_id, log_date, value`` (plus ``ts`` if asked).

    ``layout`` is ``long`` (with logger; a null logger is left out) or
    ``short`` (never a logger). Events without time, thread, level or
    message are skipped.
    """
    if layout not in ("long", "short"):
        raise ValueError("layout must be 'long' or 'short'")
    rows = _renderable(events)
    value = format_line(logger="logger" if layout == "long" else None)
    cols = ["event_id", F.to_date("ts").alias("log_date"), value.alias("value")]
    if keep_ts:
        cols.append("ts")
    return rows.select(*cols)


def parse_roundtrip_check(events: DataFrame) -> DataFrame:
    """Renders events in the long layout, parses them back and compares the fields."""
    rows = _renderable(events)
    rendered = rows.select(
        "*", format_line().alias("line"), F.to_date("ts").alias("log_date")
    )
    back = parse_logs(
        rendered.select(
            "event_id",
            "line",
            "log_date",
            truncate_millis("ts").alias("_ts"),
            F.col("thread").alias("_thread"),
            F.col("level").alias("_level"),
            F.col("logger").alias("_logger"),
            F.col("message").alias("_message"),
        )
    )
    same = (
        F.col("is_valid")
        & (F.col("ts") == F.col("_ts"))
        & (F.col("thread") == F.col("_thread"))
        & (F.col("level") == F.col("_level"))
        & F.col("logger").eqNullSafe(F.col("_logger"))
        & (F.col("message") == F.col("_message"))
    )
    return back.select("event_id", "is_valid", F.coalesce(same, F.lit(False)).alias("same"))
