"""Tables of delivered log lines.

A collector delivers each line of a log file as a row (`line_id, host,
source_file, line_no, ingested_at, value`). A file line may arrive more than
once: as an exact copy, or re-delivered later under a new `line_id`. Every
copy of a file line carries the same `host` and `value`, so the file line
`(source_file, line_no)` is the unit all reports count.

De-duplication is a shuffle on the file-line key. Callers derive the columns
they need *before* calling :func:`distinct_file_lines`, so the shuffle carries
only those narrow columns and the map side drops copies early.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.lines import clean_line, log_date_from_path

LINE_KEY = ("source_file", "line_no")


def with_line_fields(delivered: DataFrame, default_date: str = "1970-01-01") -> DataFrame:
    """Adds `line` (the value without a leading BOM and one trailing CR) and `log_date`."""
    return delivered.withColumn("line", clean_line("value")).withColumn(
        "log_date", log_date_from_path("source_file", default_date)
    )


def distinct_file_lines(df: DataFrame) -> DataFrame:
    """One row per file line.

    Every column must be equal across the copies of a file line: the key and
    anything derived from ``host``, ``source_file``, ``line_no`` or ``value``.
    Arrival columns (``line_id``, ``ingested_at``) must be aggregated instead
    (see :func:`first_arrivals`). Grouping on all columns keeps this a hash
    aggregation with a map-side partial step; the file-line key makes the
    groups small, so a hot host does not skew it.
    """
    return df.distinct()


def read_log_lines(delivered: DataFrame, default_date: str = "1970-01-01") -> DataFrame:
    """One row per file line: `source_file, line_no, log_date, value` (cleaned)."""
    lines = with_line_fields(delivered, default_date).select(
        "source_file", "line_no", "log_date", F.col("line").alias("value")
    )
    return distinct_file_lines(lines)


def first_arrivals(delivered: DataFrame) -> DataFrame:
    """Collapses copies to one row per file line, keeping the first arrival.

    `line_id` and `ingested_at` come from the earliest `ingested_at` (smaller
    `line_id` on ties); `n_copies` counts every delivered row of the line.
    """
    first = F.min(F.struct("ingested_at", "line_id"))
    return (
        delivered.groupBy(*LINE_KEY)
        .agg(
            first.alias("_first"),
            F.first("host").alias("host"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .select(
            "source_file",
            "line_no",
            F.col("_first.line_id").alias("line_id"),
            "host",
            F.col("_first.ingested_at").alias("ingested_at"),
            "value",
            "n_copies",
        )
    )


def redelivery_summary(delivered: DataFrame) -> DataFrame:
    """Per host: delivered rows, file lines, re-delivered lines and exact copies.

    Copies of one ``line_id`` collapse in a map-side partial aggregation
    first, so even a line delivered millions of times moves as a handful of
    partial rows; the per-file-line and per-host roll-ups then work on
    already small tables.
    """
    per_id = delivered.groupBy("host", "source_file", "line_no", "line_id").agg(F.count(F.lit(1)).alias("rows"))
    per_line = per_id.groupBy("host", "source_file", "line_no").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
    )
    return per_line.groupBy("host").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_file_lines"),
        F.count_if(F.col("ids") >= 2).cast("long").alias("n_redelivered"),
        F.sum(F.col("rows") - F.col("ids")).cast("long").alias("n_exact_copies"),
    )
