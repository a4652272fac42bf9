"""The batch reports, written as headerless tab-separated text.

Four reports reproduce what the classic per-tag jobs compute:

- ``TypeCount``: file lines per tag;
- ``CharCount`` and ``TypeDistribution``: per tag, the summed length of each
  line's sixth whitespace token (the latter job's documented window grouping
  never takes effect, so its numbers equal ``CharCount``);
- ``ErrorIntervalSort``: ERROR lines per data-anchored interval of each
  file, keyed by the interval's label.

Four more produce what those jobs were documented to compute:
``ErrorIntervalSortDesc`` (intervals ranked by errors), ``TypeDistributionByWindow``
(messages per level and clock window), ``CharCountLongestMatch`` (longest
pattern instance per level) and ``CharCountByMessage`` (whole-message
characters per level).

Every writer refuses to overwrite its folder. Each report is computed once,
materialised in the shared checkpoint folder, written, and returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.clock import interval_label
from loglens.functions.lines import has_tag
from loglens.functions.patterns import DESIGNATED_PATTERN
from loglens.operators import logs, tags
from loglens.operators.intervals import counts_by_interval
from loglens.operators.ranking import number_rows
from loglens.session import cut_lineage, exists
from loglens.sources.text import read_report, write_report

REPORT_NAMES = ("TypeCount", "CharCount", "TypeDistribution", "ErrorIntervalSort")
DOCUMENTED_REPORT_NAMES = ("ErrorIntervalSortDesc", "TypeDistributionByWindow", "CharCountByMessage", "CharCountLongestMatch")
ALL_REPORT_NAMES = REPORT_NAMES + DOCUMENTED_REPORT_NAMES


def type_count(lines: DataFrame, wanted: tags.Tags = None) -> DataFrame:
    """``key`` (tag) and ``value`` (file lines)."""
    counts = tags.count_by_level(lines, wanted)
    return counts.select(F.col("level").alias("key"), F.col("n_messages").cast("long").alias("value"))


def char_count(lines: DataFrame, wanted: tags.Tags = None) -> DataFrame:
    """``key`` (tag) and ``value`` (summed sixth-token length)."""
    sums = tags.chars_by_level(lines, wanted)
    return sums.select(F.col("level").alias("key"), F.col("total_chars").cast("long").alias("value"))


def error_intervals_per_file(lines: DataFrame, minutes: int = 3, tag: str = "ERROR") -> DataFrame:
    """Per file, ``tag`` lines per anchored interval, with the interval's label.

    Each file is its own sequence (its lines share one date).
    """
    rows = logs.parsed_lines(lines, ["log_date", "ts", has_tag("line", tag).alias("_hit")])
    counted = counts_by_interval(rows, ["source_file", "log_date"], {"n_errors": F.col("_hit")}, minutes)
    return counted.where(F.col("n_errors") > 0).select(
        "source_file", "interval_start", interval_label("interval_start", minutes).alias("interval_label"), "n_errors"
    )


def type_count_report(lines: DataFrame, out_dir: str, num_files: int = 2) -> DataFrame:
    """Writes ``TypeCount`` and returns it read back."""
    path = write_report(type_count(lines), out_dir, "TypeCount", num_files)
    return read_report(lines.sparkSession, path)


def char_count_report(lines: DataFrame, out_dir: str, num_files: int = 2, name: str = "CharCount") -> DataFrame:
    """Writes ``CharCount`` (or the same rows under another name) and returns it read back."""
    path = write_report(char_count(lines), out_dir, name, num_files)
    return read_report(lines.sparkSession, path)


def type_distribution_report(lines: DataFrame, out_dir: str, num_files: int = 2) -> DataFrame:
    """Writes ``TypeDistribution``: the per-tag token sums that job really emits."""
    return char_count_report(lines, out_dir, num_files, name="TypeDistribution")


def error_interval_report(lines: DataFrame, out_dir: str, num_files: int = 2, minutes: int = 3) -> DataFrame:
    """Writes ``ErrorIntervalSort`` (label<TAB>errors) and returns the per-file intervals."""
    result = cut_lineage(error_intervals_per_file(lines, minutes))
    write_report(result, out_dir, "ErrorIntervalSort", num_files, key="interval_label", values=["n_errors"])
    return result


def sorted_error_interval_report(lines: DataFrame, out_dir: str, minutes: int = 3, intervals: DataFrame | None = None) -> DataFrame:
    """Writes ``ErrorIntervalSortDesc``: one file of intervals, most errors first.

    Ties go to the earlier start, then the smaller file name. The ranking is
    a distributed sort; only the final single file is written by one task.
    ``intervals`` are those of :func:`error_intervals_per_file`, if already computed.
    """
    intervals = error_intervals_per_file(lines, minutes) if intervals is None else intervals
    order = [F.desc("n_errors"), F.asc("interval_start"), F.asc("source_file")]
    ranked = cut_lineage(number_rows(intervals, order, "rank"))
    write_report(ranked.repartition(1).sortWithinPartitions("rank"), out_dir, "ErrorIntervalSortDesc", None, key="interval_label", values=["n_errors"])
    return ranked.select("rank", "source_file", "interval_start", "interval_label", "n_errors")


def level_distribution_report(lines: DataFrame, out_dir: str, minutes: int = 3, num_files: int = 2) -> DataFrame:
    """Writes ``TypeDistributionByWindow``: ``yyyy-MM-dd HH:mm:ss level<TAB>count`` per window and level."""
    result = cut_lineage(logs.level_distribution(lines, minutes))
    key = F.concat_ws(" ", F.substring(F.col("window_start").cast("string"), 1, 19), F.col("level"))
    write_report(result, out_dir, "TypeDistributionByWindow", num_files, key=key, values=["n_messages"])
    return result


def longest_match_report(lines: DataFrame, out_dir: str, num_files: int = 2, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """Writes ``CharCountLongestMatch``: ``level<TAB>match_chars<TAB>message_chars``."""
    result = cut_lineage(
        logs.longest_match_by_parsed_level(lines, pattern).select(
            "level", F.col("match_chars").cast("long"), F.col("message_chars").cast("long")
        )
    )
    write_report(result, out_dir, "CharCountLongestMatch", num_files, key="level", values=["match_chars", "message_chars"])
    return result


def message_chars_report(lines: DataFrame, out_dir: str, num_files: int = 2) -> DataFrame:
    """Writes ``CharCountByMessage``: whole-message characters per parsed level."""
    rows = logs.message_length(lines)
    result = cut_lineage(
        rows.groupBy("level").agg(
            F.count(F.lit(1)).alias("n_messages"), F.sum("message_chars").cast("long").alias("total_chars")
        )
    )
    write_report(result, out_dir, "CharCountByMessage", num_files, key="level", values=["total_chars"])
    return result


def run_reports(
    lines: DataFrame,
    out_dir: str,
    names: Sequence[str] | None = None,
    num_files: int = 2,
    minutes: int = 3,
    wanted: tags.Tags = None,
    pattern: str = DESIGNATED_PATTERN,
) -> dict[str, str | Exception]:
    """Runs the named reports (default the four classic ones), each into ``out_dir/<name>``.

    ``minutes`` is the width of intervals and windows, ``wanted`` the ordered tags of the per-tag
    reports and ``pattern`` what the longest-match report looks for.
    Unknown names fail before anything is written. A report whose folder
    exists fails alone and its folder is left as it is; the others still run.
    Returns, per report, its folder or the error it stopped with.
    """
    names = list(REPORT_NAMES if names is None else names)
    unknown = [n for n in names if n not in ALL_REPORT_NAMES]
    if unknown:
        raise ValueError(f"unknown report names: {unknown}; expected some of {list(ALL_REPORT_NAMES)}")
    spark = lines.sparkSession
    outcome: dict[str, str | Exception] = {}
    sums = intervals = None
    for name in names:
        target = f"{out_dir.rstrip('/')}/{name}"
        if exists(spark, target):
            outcome[name] = FileExistsError(f"{target} already exists")
            continue
        if name == "TypeCount":
            write_report(type_count(lines, wanted), out_dir, name, num_files)
        elif name in ("CharCount", "TypeDistribution"):
            # Both reports hold the same rows: compute them once.
            sums = sums if sums is not None else cut_lineage(char_count(lines, wanted))
            write_report(sums, out_dir, name, num_files)
        elif name in ("ErrorIntervalSort", "ErrorIntervalSortDesc"):
            # Both reports list the same intervals: compute them once.
            intervals = intervals if intervals is not None else cut_lineage(error_intervals_per_file(lines, minutes))
            if name == "ErrorIntervalSort":
                write_report(intervals, out_dir, name, num_files, key="interval_label", values=["n_errors"])
            else:
                sorted_error_interval_report(lines, out_dir, minutes, intervals)
        elif name == "TypeDistributionByWindow":
            level_distribution_report(lines, out_dir, minutes, num_files)
        elif name == "CharCountByMessage":
            message_chars_report(lines, out_dir, num_files)
        else:
            longest_match_report(lines, out_dir, num_files, pattern)
        outcome[name] = target
    return outcome


def read_reports(lines: DataFrame, outcome: dict[str, str | Exception]) -> DataFrame:
    """The written reports read back as ``report, key, value``."""
    spark = lines.sparkSession
    frames = [
        read_report(spark, path).select(F.lit(name).alias("report"), "key", "value")
        for name, path in outcome.items()
        if isinstance(path, str)
    ]
    if not frames:
        return spark.createDataFrame([], "report string, key string, value bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_report_lines(spark: SparkSession, outcome: dict[str, str | Exception]) -> DataFrame:
    """Every line of the written reports as ``report, key, value``, the value being all text after the first tab."""
    parts = F.split("value", "\t", 2)
    frames = [
        spark.read.text(path).select(F.lit(name).alias("report"), parts[0].alias("key"), parts[1].alias("value"))
        for name, path in outcome.items()
        if isinstance(path, str)
    ]
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], "report string, key string, value string"))
