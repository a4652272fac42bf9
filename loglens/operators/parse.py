"""Parsing log lines into typed events, and rendering events back into lines.

Two layouts exist, differing only in the logger:

- long:  ``HH:mm:ss.SSS [thread] LEVEL logger - message``
- short: ``HH:mm:ss.SSS [thread] LEVEL - message``

The level is right-padded to five characters. The date of a line is not in
the line; it comes from the file (``log_date``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import clock_text

# One pattern reads both layouts. Groups: clock, thread, level, logger, message.
LINE_PATTERN = r"^(\d{2}:\d{2}:\d{2}\.\d{3}) \[(.*?)\] ([A-Z]+) +(?:([^\s-]\S*) )?-(?: (.*))?$"

# The same layout with a real clock (hour 00-23, minute and second 00-59),
# so validity is a single regex test. Groups are those of LINE_PATTERN.
VALID_LINE_PATTERN = r"^((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}) \[(.*?)\] ([A-Z]+) +(?:([^\s-]\S*) )?-(?: (.*))?$"

PARSED_COLUMNS = ("is_valid", "ts", "thread", "level", "logger", "message")


def _clock_parts(line: Column) -> tuple[Column, Column, Column, Column]:
    h = F.substring(line, 1, 2).cast("int")
    m = F.substring(line, 4, 2).cast("int")
    s = F.substring(line, 7, 2).cast("int")
    ms = F.substring(line, 10, 3).cast("int")
    return h, m, s, ms


def line_is_valid(line: str | Column = "line") -> Column:
    """The line matches the layout and its clock is a real time of day."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(VALID_LINE_PATTERN)


def line_matches_layout(line: str | Column = "line") -> Column:
    """The line has the layout, whatever its clock digits say."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(LINE_PATTERN)


def parse_logs(
    df: DataFrame, line_col: str = "line", date_col: str = "log_date", assume_valid: bool = False
) -> DataFrame:
    """Adds ``is_valid, ts, thread, level, logger, message`` parsed from ``line``.

    ``ts`` is the line's date plus its clock time. Invalid lines get nulls.
    Nothing is trimmed or case-changed: ``Warn`` is invalid, ``TRACE`` valid.
    The logger is null in the short layout; a line ending at ``-`` has an
    empty message.

    With ``assume_valid=True`` the caller has already kept only valid lines
    (see :func:`line_is_valid`): the fields are then computed without the
    validity guard, so the regex is not re-evaluated wherever the optimizer
    inlines ``ts`` (time arithmetic, pushed-down null checks).
    """
    line = F.col(line_col)
    h, m, s, ms = _clock_parts(line)

    def guarded(c: Column) -> Column:
        return c if assume_valid else F.when(F.col("is_valid"), c)

    def group(i: int) -> Column:
        return guarded(F.regexp_extract(line, VALID_LINE_PATTERN, i))

    millis_of_day = ((h * 3600 + m * 60 + s) * 1000 + ms).cast("long")
    ts = F.timestamp_add("MILLISECOND", millis_of_day, F.col(date_col).cast("timestamp_ntz"))
    logger = group(4)
    valid = F.lit(True) if assume_valid else line_is_valid(line)
    return (
        df.withColumn("is_valid", valid)
        .withColumn("ts", guarded(ts))
        .withColumn("thread", group(2))
        .withColumn("level", group(3))
        .withColumn("logger", F.when(logger != "", logger))
        .withColumn("message", group(5))
    )


def format_line(
    ts: str | Column = "ts",
    thread: str | Column = "thread",
    level: str | Column = "level",
    message: str | Column = "message",
    logger: str | Column | None = "logger",
) -> Column:
    """Renders an event as a log line; the inverse of :func:`parse_logs`.

    With ``logger=None`` the short layout is used. In the long layout a null
    logger is dropped together with its following space. Fields are written
    as they are; a level longer than five characters is kept whole.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    head = F.concat(clock_text(c(ts)), F.lit(" ["), c(thread), F.lit("] "), _pad5(c(level)), F.lit(" "))
    if logger is None:
        return F.concat(head, F.lit("- "), c(message))
    lg = c(logger)
    return F.concat(head, F.coalesce(F.concat(lg, F.lit(" ")), F.lit("")), F.lit("- "), c(message))


def _pad5(level: Column) -> Column:
    # rpad would cut a longer level; keep it whole instead.
    return F.when(F.length(level) >= 5, level).otherwise(F.rpad(level, 5, " "))
