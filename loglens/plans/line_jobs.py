"""Jobs over the delivered ``log_lines`` table.

Each function takes a session and the folder holding the tables, reads
``log_lines`` and returns the report as a DataFrame (lazily; nothing runs
until an action). The reference SQL for each lives in
:mod:`loglens.plans.line_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import failures, interval_reports, logs, message_index, sessions, summaries, tags, templates, traces
from loglens.plans.tables import load
from loglens.session import new_run_dir, staged
from loglens.sources import delivered


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.with_line_fields(load(spark, tables_dir, "log_lines"))


# Raw-line reports: the tag is found anywhere in the cleaned line.


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file line with its cleaned text and the date in its file name."""
    return delivered.read_log_lines(load(spark, tables_dir, "log_lines"))


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies collapsed to one row per file line, keeping the first arrival."""
    return delivered.first_arrivals(load(spark, tables_dir, "log_lines"))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: delivered rows, file lines, re-delivered lines and exact copies."""
    return delivered.redelivery_summary(load(spark, tables_dir, "log_lines"))


def classify_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file line with the first tag word found anywhere in it."""
    return tags.classify_level(_lines(spark, tables_dir))


def filter_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines holding ERROR anywhere."""
    return tags.filter_tag(_lines(spark, tables_dir), "ERROR")


def token_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each line's sixth whitespace token."""
    return tags.token_length(_lines(spark, tables_dir))


def second_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second of day from each line's leading clock."""
    return tags.line_second_of_day(_lines(spark, tables_dir))


def count_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines per tag."""
    return tags.count_by_level(_lines(spark, tables_dir))


def count_by_level_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines per day and tag."""
    return tags.count_by_level(_lines(spark, tables_dir), by=["log_date"])


def count_by_level_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines per host and tag."""
    return tags.count_by_level(_lines(spark, tables_dir), by=["host"])


def chars_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, the sum of sixth-token lengths."""
    return tags.chars_by_level(_lines(spark, tables_dir))


# Parsed-line reports: the level as logged.


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file line parsed into time, thread, level, logger and message."""
    return logs.parse_log_table(_lines(spark, tables_dir))


def message_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_length(_lines(spark, tables_dir))


def pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.pattern_matches(_lines(spark, tables_dir))


def pattern_match_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.pattern_match_instances(_lines(spark, tables_dir))


def tag_level_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.tag_level_mismatches(_lines(spark, tables_dir))


def parsed_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parsed_level_counts(_lines(spark, tables_dir))


def message_length_stats_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_length_stats_by_level(_lines(spark, tables_dir))


def pattern_lines_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.pattern_lines_by_level(_lines(spark, tables_dir))


def longest_match_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.longest_match_by_parsed_level(_lines(spark, tables_dir))


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.level_distribution(_lines(spark, tables_dir), minutes=3)


def level_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.level_share_by_day(_lines(spark, tables_dir))


def error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.error_rate_by_hour(_lines(spark, tables_dir))


def thread_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.thread_activity(_lines(spark, tables_dir))


def logger_level_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.logger_level_matrix(_lines(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.duplicate_messages(_lines(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.approx_message_length_quantiles(_lines(spark, tables_dir))


def approx_distinct_messages_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.approx_distinct_messages_by_level(_lines(spark, tables_dir))


def file_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.file_time_span(_lines(spark, tables_dir))


def invalid_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.invalid_line_summary(_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.late_arrivals(_lines(spark, tables_dir), limit_ms=3_600_000)


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.out_of_order_lines(_lines(spark, tables_dir))


def message_gaps_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_gaps_by_host(_lines(spark, tables_dir))


# Anchored-interval reports.


def anchored_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.line_intervals(_lines(spark, tables_dir), minutes=3)


def errors_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.errors_by_interval(_lines(spark, tables_dir)).select("interval_start", "n_errors")


def errors_by_interval_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = interval_reports.errors_by_interval(_lines(spark, tables_dir), by=["host"])
    return errs.select("host", "interval_start", "n_errors")


def interval_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.interval_labels(_lines(spark, tables_dir), minutes=3)


def anchored_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.anchored_level_distribution(_lines(spark, tables_dir), minutes=3)


def daily_error_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.daily_error_peak(interval_reports.errors_by_interval(_lines(spark, tables_dir)))


def top_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_reports.top_error_intervals(interval_reports.errors_by_interval(_lines(spark, tables_dir)), k=10)


def top_error_intervals_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    errs = interval_reports.errors_by_interval(_lines(spark, tables_dir), by=["host"])
    return interval_reports.top_error_intervals_per_host(errs, k=3)


def error_burst_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive anchored intervals with at least five ERROR lines, per host and day."""
    return interval_reports.error_burst_spans(_lines(spark, tables_dir), threshold=5)


# Reports that look at neighbouring lines, sessions and arrivals.


def _all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the log generators and of the workers, which have no file in common."""
    return delivered.with_line_fields(load(spark, tables_dir, "log_lines").unionByName(load(spark, tables_dir, "worker_lines")))


def session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_report(_all_lines(spark, tables_dir))


def first_error_after_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.first_error_after_start(_all_lines(spark, tables_dir))


def message_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_template_counts(_all_lines(spark, tables_dir))


def level_mix_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.level_mix_deviation(_lines(spark, tables_dir))


def error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.error_context(_lines(spark, tables_dir), "ERROR", reach=5)


def daily_arrival_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.daily_arrival_progress(_lines(spark, tables_dir))


def stack_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.stack_traces(_lines(spark, tables_dir))


# Reports over errors of several instances and over ranges of days.


def upstream_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worker error with the latest generator error before it."""
    workers = delivered.with_line_fields(load(spark, tables_dir, "worker_lines"))
    return failures.upstream_errors(workers, _lines(spark, tables_dir))


def joint_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of instances whose bursts of errors overlap in time."""
    return failures.joint_error_bursts(staged(failures.error_bursts(_all_lines(spark, tables_dir)), "bursts"))


def message_summary_by_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and message lengths of the last 1, 7 and 30 days before each day, from stored daily summaries."""
    return summaries.summaries_by_range(staged(summaries.summarize_days(_all_lines(spark, tables_dir)), "day-summaries"))


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of consecutive messages after which an error came, with how often it did."""
    return failures.error_precursors(_all_lines(spark, tables_dir))


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours at which each instance's error rate changed."""
    return failures.error_rate_shifts(_all_lines(spark, tables_dir))


def learned_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by template, with names and other changing words found from the messages themselves."""
    return templates.learned_message_templates(_all_lines(spark, tables_dir))


SEARCHES = ("connection refused", "Segment MISMATCH", "lease orders", "eu-west", "状態")


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that hold the words of each search, answered from an index.

    The generators' lines are indexed first; the workers' lines then arrive and are added to it.
    """
    index = new_run_dir(spark, "message-index")
    for table in ("log_lines", "worker_lines"):
        message_index.add_lines(index, delivered.with_line_fields(load(spark, tables_dir, table)))
    return message_index.search(spark, index, SEARCHES)
