"""Sessions inside log files: a banner line opens one, the next banner or the file's end closes it.

Numbering sessions needs the order of lines, but a single file may be very large. Lines are therefore
ordered only within blocks of line numbers and reduced to one row per block and session; a second
window over those few rows turns the block-wise numbers into numbers per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import millis_between
from loglens.functions.lines import DEFAULT_TAGS, has_tag, tag_level
from loglens.operators.logs import parsed_lines

BANNER = "Log generator session started..."
FAREWELL = "Shutting down emitter, bye"
BLOCK_LINES = 50_000


def _per_session(rows: DataFrame, measures: dict[str, tuple]) -> DataFrame:
    """One row per session: ``source_file, session_no`` and measures, given as (aggregate, input column).

    ``rows`` holds one row per file line with ``opens`` marking banners. An aggregate is applied to
    lines and again to its own partial results, so only sums, minima and maxima fit.
    """
    block = Window.partitionBy("source_file", "_block").orderBy("line_no")
    placed = rows.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    placed = placed.withColumn("_inside", F.sum(F.col("opens").cast("int")).over(block))
    pieces = placed.groupBy("source_file", "_block", "_inside").agg(*[f(column).alias(name) for name, (f, column) in measures.items()])
    in_file = Window.partitionBy("source_file").orderBy("_block", "_inside")
    numbered = pieces.withColumn("session_no", F.sum((F.col("_inside") > 0).cast("int")).over(in_file).cast("int"))
    return numbered.groupBy("source_file", "session_no").agg(*[f(F.col(name)).alias(name) for name, (f, _) in measures.items()])


def _said(text: str) -> Column:
    return F.coalesce(F.col("message") == text, F.lit(False))


def session_report(lines: DataFrame) -> DataFrame:
    """Per session: its time span, lines per severity tag, and whether it said farewell.

    Lines before a file's first banner form session 0, which has no start time. Unparsable lines
    count as lines but neither open nor end a session.
    """
    columns = ["host", "ts", _said(BANNER).alias("opens"), _said(FAREWELL).alias("ends"), tag_level("line").alias("tag")]
    measures = {
        "host": (F.min, F.col("host")),
        "started_at": (F.max, F.when(F.col("opens"), F.col("ts"))),
        "last_ts": (F.max, F.col("ts")),
        "n_lines": (F.sum, F.lit(1).cast("long")),
        **{f"n_{tag.lower()}": (F.sum, F.coalesce(F.col("tag") == tag, F.lit(False)).cast("long")) for tag in DEFAULT_TAGS},
        "finished": (F.max, F.col("ends")),
    }
    return _per_session(parsed_lines(lines, columns, valid_only=False), measures)


def first_error_after_start(lines: DataFrame, tag: str = "ERROR") -> DataFrame:
    """Per session with a banner: its first parsed line holding ``tag`` and the time from start to it.

    Sessions without such a line keep their row with nulls; the delay is negative when the file's
    clock ran backwards.
    """
    rows = parsed_lines(lines, ["host", "ts", _said(BANNER).alias("opens"), has_tag("line", tag).alias("hit")])
    measures = {
        "host": (F.min, F.col("host")),
        "started_at": (F.max, F.when(F.col("opens"), F.col("ts"))),
        "error": (F.min, F.when(F.col("hit"), F.struct("line_no", "ts"))),
    }
    found = _per_session(rows, measures).where("session_no > 0")
    error_at = F.col("error.ts")
    return found.select(
        "source_file", "session_no", "host", "started_at",
        F.col("error.line_no").alias("error_line_no"), error_at.alias("error_at"),
        millis_between(error_at, F.col("started_at")).alias("delay_ms"),
    )
