"""Incremental ingestion jobs over ``log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.logs import PARSE_LOG_COLUMNS
from loglens.plans import incremental
from loglens.plans.tables import load
from loglens.session import new_run_dir


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests all delivered lines into a fresh log table and quarantine; both read back."""
    root = new_run_dir(spark, "log-table")
    incremental.ingest_lines(load(spark, tables_dir, "log_lines"), root)
    return incremental.read_log_table(spark, root).select(*PARSE_LOG_COLUMNS)


def parsed_lines_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges delivered lines one arrival day at a time into a fresh typed log table."""
    root = new_run_dir(spark, "parsed-lines")
    incremental.backfill_by_day(load(spark, tables_dir, "log_lines"), root, incremental.merge_parsed_lines)
    table = incremental.read_log_table(spark, root)
    return table.select("source_file", "line_no", "is_valid", "ts", "level", "message", "first_ingested_at")


def level_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each arrival day's tagged lines into cumulative per-(day, host, tag) counts."""
    root = new_run_dir(spark, "level-counts")
    incremental.backfill_by_day(load(spark, tables_dir, "log_lines"), root, incremental.merge_level_counts)
    return incremental.read_level_counts(spark, root).select("log_date", "host", "level", F.col("n_messages"))
