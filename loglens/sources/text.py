"""Text inputs and outputs: log folders, key/value reports, daily archives.

Writers never overwrite: an existing target folder makes the write fail
before anything is written (Spark's ``errorifexists`` mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.lines import log_date_from_path
from loglens.operators.ranking import number_rows
from loglens.session import exists, list_files, staged, touch


def read_log_files(spark: SparkSession, paths: str | Sequence[str], default_date: str = "1970-01-01") -> DataFrame:
    """Text log files (folders, globs, compressed files) as ``value, source_file, log_date``.

    ``log_date`` is the folder column of that name if there is one (filters on it then skip whole
    folders), else the last ``yyyy-MM-dd`` in the file path, else ``default_date``. Files are split
    across tasks by the text source.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths)
    path = F.col("_metadata.file_path")
    dated = F.col("log_date").cast("date") if "log_date" in df.columns else log_date_from_path(path, default_date)
    return df.select("value", path.alias("source_file"), dated.alias("log_date"))


def read_text_with_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with ``source_file`` and 1-based ``line_no``.

    Rows of one split are read in file order; splits are ordered by their
    byte offset, and the numbering is distributed (no file goes through one
    task). Partition columns of the folder layout are kept.
    """
    df = spark.read.text(path)
    df = df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )
    return number_rows(df, ["_block", "_scan_pos"], "line_no", by=["source_file"]).drop("_block", "_scan_pos")


def _check_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def write_report(
    df: DataFrame,
    out_dir: str,
    name: str,
    num_files: int | None = 2,
    key: str | Column = "key",
    values: Sequence[str | Column] = ("value",),
) -> str:
    """Writes ``key<TAB>value...`` lines, no header or quoting, to ``out_dir/name``.

    With ``num_files`` the folder holds exactly that many part files: lines
    are hash-partitioned by key (all lines of a key in one file) and sorted
    by key inside each file; files for empty partitions are created empty.
    With ``num_files=None`` the input order is kept in a single file (for a
    report that is already ordered). Fails if the folder exists.
    """
    spark = df.sparkSession
    target = f"{out_dir.rstrip('/')}/{name}"
    _check_absent(spark, target)
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("\t", key_col.cast("string"), *[(F.col(v) if isinstance(v, str) else v).cast("string") for v in values])
    if num_files is None:
        out = df.select(text.alias("value")).coalesce(1)
    else:
        keyed = df.select(key_col.alias("_key"), text.alias("value"))
        out = keyed.repartition(num_files, "_key").sortWithinPartitions("_key").select("value")
    out.write.mode("errorifexists").text(target)
    if num_files is not None:
        parts = [f for f in list_files(spark, target) if f.startswith("part-")]
        for i in range(len(parts), num_files):
            touch(spark, f"{target}/part-{i:05d}-empty.txt")
    return target


def read_report(spark: SparkSession, path: str, value_names: Sequence[str] = ("value",), value_type: str = "bigint") -> DataFrame:
    """Reads a key/value report back: ``key`` and the named value columns."""
    parts = F.split(F.col("value"), "\t")
    cols = [parts[0].alias("key")] + [parts[i + 1].cast(value_type).alias(n) for i, n in enumerate(value_names)]
    return spark.read.text(path).select(*cols)


def write_daily_logs(
    lines: DataFrame, out_dir: str, order: Sequence[str] = ("ts", "event_id"), files_per_day: int = 1
) -> str:
    """Writes lines as a text archive: ``out_dir/log_date=yyyy-MM-dd/``, in ``order`` within a day.

    With ``files_per_day=1`` each day is routed whole to one task (range
    partitioning on the date) and becomes a single file. A larger value
    range-partitions on (date, order) instead, so a large day is written by
    several tasks as several files whose name order is time order. Fails if
    ``out_dir`` exists.
    """
    spark = lines.sparkSession
    _check_absent(spark, out_dir)
    rows = lines.select("log_date", *order, "value")
    if files_per_day <= 1:
        spread = rows.repartitionByRange("log_date")
    else:
        days = rows.select("log_date").distinct().count()
        spread = rows.repartitionByRange(max(1, days * files_per_day), "log_date", *order)
    (
        spread.sortWithinPartitions("log_date", *order)
        .select("log_date", "value")
        .write.mode("errorifexists")
        .partitionBy("log_date")
        .text(out_dir)
    )
    return out_dir


def read_daily_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """A daily archive read back: ``log_date`` from the folder, ``line_no`` in the file, ``value``."""
    rows = read_text_with_line_numbers(spark, out_dir)
    return rows.select(F.col("log_date").cast("date"), F.col("line_no").cast("int"), "value")


def write_split_daily_logs(
    lines: DataFrame, out_dir: str, order: Sequence[str] = ("ts", "event_id"), max_lines: int = 1_000_000
) -> str:
    """Writes the daily archive with a large day spread over several files, in ``order`` by file name.

    Lines are numbered within their day by a distributed sort. A day of 1,000 lines or more is cut into at
    least four files of equal length, and no file holds more than ``max_lines``; each file is written by
    its own task. A CR or LF inside a line becomes a space. Fails if ``out_dir`` exists.
    """
    spark = lines.sparkSession
    _check_absent(spark, out_dir)
    text = F.translate("value", "\r\n", "  ").alias("value")
    numbered = number_rows(lines.select("log_date", *order, text), list(order), "_no", by=["log_date"])
    numbered = staged(numbered.select("log_date", "_no", "value"), "numbered-lines")

    # one row per day
    least = F.when(F.col("_n") >= 1000, 4).otherwise(1)
    days = numbered.groupBy("log_date").agg(F.count(F.lit(1)).alias("_n"))
    days = days.withColumn("_files", F.greatest(least, F.ceil(F.col("_n") / max_lines)))
    before = Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, -1)
    days = staged(days.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0))), "daily-files")
    n_files = days.agg(F.sum("_files")).first()[0] or 1
    if n_files > 100_000:
        raise ValueError("file names keep their order up to 100,000 files; write fewer days at once or raise max_lines")
    own_file = F.col("_first") + F.floor((F.col("_no") - 1) * F.col("_files") / F.col("_n"))
    placed = numbered.join(days, "log_date").select("log_date", "_no", "value", own_file.cast("int").alias("_file"))
    (
        placed.repartitionById(int(n_files), "_file")
        .sortWithinPartitions("log_date", "_no")
        .select("log_date", "value")
        .write.mode("errorifexists")
        .partitionBy("log_date")
        .text(out_dir)
    )
    return out_dir


def read_split_daily_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """A split archive read back: ``log_date``, ``day_line_no`` and ``file_no`` within the day, ``value``."""
    rows = read_text_with_line_numbers(spark, out_dir).select(F.col("log_date").cast("date"), "source_file", "line_no", "value")
    files = rows.groupBy("log_date", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    by_name = Window.partitionBy("log_date").orderBy("source_file")
    earlier = F.coalesce(F.sum("_n").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("log_date", "source_file", F.row_number().over(by_name).alias("file_no"), earlier.alias("_before"))
    placed = rows.join(files, ["log_date", "source_file"])
    return placed.select("log_date", (F.col("_before") + F.col("line_no")).alias("day_line_no"), "file_no", "value")


def write_text_by_day(lines: DataFrame, out_dir: str) -> str:
    """Writes ``value`` lines into one folder per ``log_date`` (files split freely). Fails if it exists."""
    spark = lines.sparkSession
    _check_absent(spark, out_dir)
    lines.select("log_date", "value").write.mode("errorifexists").partitionBy("log_date").text(out_dir)
    return out_dir
