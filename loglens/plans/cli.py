"""Command line: run the reports over a folder of text log files.

    python -m loglens.plans.cli --input logs/ --output reports/ [--reports TypeCount,CharCount]
        [--minutes 3] [--tags INFO,WARN,DEBUG,ERROR] [--pattern REGEX]
        [--master local[8]] [--default-date 1970-01-01] [--num-files 2]

Every report goes to its own folder under ``--output``; an unknown report name
stops the run before anything is written, and a report whose folder exists
is skipped while the others run. The exit status is 1 when any report failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.lines import DEFAULT_TAGS, clean_line
from loglens.functions.patterns import DESIGNATED_PATTERN
from loglens.plans import reports
from loglens.session import build_session
from loglens.sources.delivered import with_line_fields
from loglens.sources.text import read_log_files, read_text_with_line_numbers


def log_folder_lines(spark: SparkSession, path: str, default_date: str = "1970-01-01") -> DataFrame:
    """Lines of the text files under ``path`` with ``source_file``, ``line_no``, ``line`` and ``log_date``."""
    rows = read_text_with_line_numbers(spark, path)
    return with_line_fields(rows.select("source_file", "line_no", "value"), default_date)


def report_lines(spark: SparkSession, path: str, default_date: str = "1970-01-01") -> DataFrame:
    """Lines under ``path`` for the reports, which need lines told apart but not numbered in order, so nothing is sorted."""
    return read_log_files(spark, path, default_date).select(
        "source_file", "log_date", clean_line("value").alias("line"), F.monotonically_increasing_id().alias("line_no")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run log reports over a folder of log files.")
    parser.add_argument("--input", required=True, help="folder, glob or file of text logs")
    parser.add_argument("--output", required=True, help="folder that receives one folder per report")
    parser.add_argument("--reports", default=",".join(reports.REPORT_NAMES), help="comma-separated report names")
    parser.add_argument("--minutes", type=int, default=3, help="width of intervals and windows")
    parser.add_argument("--tags", default=",".join(DEFAULT_TAGS), help="comma-separated severity tags in the order they are tried")
    parser.add_argument("--pattern", default=DESIGNATED_PATTERN, help="pattern of the longest-match report")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--default-date", default="1970-01-01", help="date for files without one in their name")
    parser.add_argument("--num-files", type=int, default=2, help="part files per report")
    args = parser.parse_args(argv)
    names = [n for n in args.reports.split(",") if n]
    unknown = [n for n in names if n not in reports.ALL_REPORT_NAMES]
    if unknown:
        parser.error(f"unknown report names: {unknown}; expected some of {list(reports.ALL_REPORT_NAMES)}")
    spark = build_session("loglens-reports", master=args.master)
    lines = report_lines(spark, args.input, args.default_date)
    outcome = reports.run_reports(lines, args.output, names, args.num_files, args.minutes, args.tags.split(","), args.pattern)
    failed = False
    for name, result in outcome.items():
        if isinstance(result, Exception):
            failed = True
            print(f"{name}: failed: {result}", file=sys.stderr)
        else:
            print(f"{name}: {result}")
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
