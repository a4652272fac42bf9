"""Report-writing jobs over ``log_lines`` and ``app_events``.

Each job writes into a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import events as ev
from loglens.operators import tags
from loglens.plans import reports
from loglens.plans.tables import load
from loglens.session import new_run_dir
from loglens.sources import delivered, text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.with_line_fields(load(spark, tables_dir, "log_lines"))


def type_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.type_count_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def char_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.char_count_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def type_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.type_distribution_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def error_interval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.error_interval_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def sorted_error_interval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sorted_error_interval_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def level_distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_distribution_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def longest_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.longest_match_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def message_chars_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_chars_report(_lines(spark, tables_dir), new_run_dir(spark, "reports"))


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four classic reports into one fresh folder, read back as ``report, key, value``."""
    lines = _lines(spark, tables_dir)
    outcome = reports.run_reports(lines, new_run_dir(spark, "reports"))
    return reports.read_reports(lines, outcome)


def run_configured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight reports with ten-minute intervals, errors tagged first, and a pattern of capital-led units."""
    outcome = reports.run_reports(
        _lines(spark, tables_dir),
        new_run_dir(spark, "reports"),
        reports.ALL_REPORT_NAMES,
        minutes=10,
        wanted=("ERROR", "WARN", "INFO", "DEBUG"),
        pattern="([A-Z][5-9][f-w]){2,9}",
    )
    return reports.read_report_lines(spark, outcome)


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-tag line counts written as a two-file key/value report, read back."""
    counts = tags.count_by_level(_lines(spark, tables_dir))
    report = counts.select(counts.level.alias("key"), counts.n_messages.alias("value"))
    path = text.write_report(report, new_run_dir(spark, "reports"), "LevelCounts", num_files=2)
    return text.read_report(spark, path)


def format_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.format_log_lines(load(spark, tables_dir, "app_events"), layout="long")


def format_log_lines_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.format_log_lines(load(spark, tables_dir, "app_events"), layout="short")


def write_daily_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered events written as one file per day in time order, read back with line numbers."""
    rendered = ev.format_log_lines(load(spark, tables_dir, "app_events"), layout="long", keep_ts=True)
    out = text.write_daily_logs(rendered, new_run_dir(spark, "daily-logs"))
    return text.read_daily_logs(spark, out)


def write_daily_logs_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered events written as several time-ordered files per large day, read back with their positions."""
    rendered = ev.format_log_lines(load(spark, tables_dir, "app_events"), layout="long", keep_ts=True)
    out = text.write_split_daily_logs(rendered, new_run_dir(spark, "split-daily-logs"))
    return text.read_split_daily_logs(spark, out)


def parse_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_roundtrip_check(load(spark, tables_dir, "app_events"))


def normalize_event_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.normalize_event_levels(load(spark, tables_dir, "app_events"))


def events_count_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.events_count_by_level(load(spark, tables_dir, "app_events"))


def events_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.events_level_distribution(load(spark, tables_dir, "app_events"))


def events_longest_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.events_longest_match(load(spark, tables_dir, "app_events"))


def events_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.events_error_intervals(load(spark, tables_dir, "app_events"))
