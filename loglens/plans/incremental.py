"""Batch-by-batch upkeep of the typed log table and of per-tag counts.

Each function merges one arrival batch of delivered rows into a table kept
under ``root`` as committed versions (:mod:`loglens.sources.versions`).
Merges are idempotent: a batch only adds file lines whose key is not yet
stored (an anti-join on ``source_file, line_no`` with ``log_date`` so
unrelated day partitions are pruned), so replaying a batch — after a crash,
or by a streaming sink that delivers a micro-batch twice — changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.lines import tag_level
from loglens.operators.logs import PARSE_LOG_COLUMNS
from loglens.operators.parse import parse_logs
from loglens.session import new_run_dir
from loglens.sources import versions
from loglens.sources.delivered import LINE_KEY, with_line_fields

LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("thread", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("first_ingested_at", T.TimestampNTZType()),
        T.StructField("log_date", T.DateType()),
    ]
)

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("log_date", T.DateType()),
    ]
)

ARRIVALS_SCHEMA = T.StructType([*SEEN_SCHEMA.fields, T.StructField("first_ingested_at", T.TimestampNTZType())])

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("host", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("n_messages", T.LongType()),
    ]
)

_KEY_DAY = [*LINE_KEY, "log_date"]


def _batch_days(df: DataFrame) -> list:
    # The days a batch touches: a short list, used to prune stored partitions.
    return [r[0] for r in df.select("log_date").distinct().collect()]


def _on_days(stored: DataFrame, days: list) -> DataFrame:
    return stored.where(F.col("log_date").isin(days)) if days else stored.limit(0)


def parsed_batch(batch: DataFrame) -> DataFrame:
    """One row per file line of a batch: every parse column plus ``first_ingested_at``."""
    parsed = parse_logs(with_line_fields(batch))
    cols = [c for c in PARSE_LOG_COLUMNS]
    return parsed.groupBy(*cols).agg(F.min("ingested_at").alias("first_ingested_at"))


def read_log_table(spark: SparkSession, root: str, part: str | None = None) -> DataFrame:
    """The stored lines (``logs``, ``quarantine`` or both), one row per file line, with their earliest arrival."""
    rows = _stored_lines(spark, root, [part] if part else ["logs", "quarantine"])
    earlier = versions.read_part(spark, root, "arrivals", ARRIVALS_SCHEMA)
    earlier = earlier.groupBy(*_KEY_DAY).agg(F.min("first_ingested_at").alias("_earlier"))
    return rows.join(earlier, _KEY_DAY, "left").select(*PARSE_LOG_COLUMNS, F.least("first_ingested_at", "_earlier").alias("first_ingested_at"))


def _stored_lines(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [versions.read_part(spark, root, p, LOG_TABLE_SCHEMA) for p in parts])


def merge_parsed_lines(batch: DataFrame, root: str) -> str | None:
    """Merges a batch of delivered rows into the typed log table under ``root``.

    Unseen file lines are added, valid ones to ``logs`` (partitioned by ``log_date``) and invalid ones to
    ``quarantine``. A stored line is never written again: if a copy arrived earlier, only its key and that
    arrival go to ``arrivals``. Returns the committed version, or None when nothing changed.
    """
    spark = batch.sparkSession
    cand = parsed_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
    days = _batch_days(cand)
    arrived = [*_KEY_DAY, "first_ingested_at"]
    stored = _stored_lines(spark, root, ["logs", "quarantine"]).select(*arrived)
    stored = stored.unionByName(versions.read_part(spark, root, "arrivals", ARRIVALS_SCHEMA))
    known = _on_days(stored, days).groupBy(*_KEY_DAY).agg(F.min("first_ingested_at").alias("_known_at"))
    joined = cand.join(known, _KEY_DAY, "left")
    changes = joined.where(F.col("_known_at").isNull() | (F.col("first_ingested_at") < F.col("_known_at")))
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if changes.isEmpty():
            return None
        version = versions.new_version(spark, root)
        fresh, earlier = changes.where("_known_at is null"), changes.where("_known_at is not null")
        for part, valid in (("logs", True), ("quarantine", False)):
            rows = fresh.where(F.col("is_valid") == valid).select(*[f.name for f in LOG_TABLE_SCHEMA.fields])
            rows.write.mode("errorifexists").partitionBy("log_date").parquet(f"{version}/{part}")
        if not earlier.isEmpty():
            earlier.select(*arrived).write.mode("errorifexists").partitionBy("log_date").parquet(f"{version}/arrivals")
        versions.commit(spark, version)
        return version
    finally:
        changes.unpersist()
        cand.unpersist()


def ingest_lines(batch: DataFrame, root: str) -> str | None:
    """Ingests delivered rows: typed, de-duplicated, partitioned by day, bad lines quarantined."""
    return merge_parsed_lines(batch, root)


def merge_level_counts(batch: DataFrame, root: str, tags=None) -> str | None:
    """Adds a batch's not-yet-counted tagged file lines to the per-(day, host, tag) counts.

    Each version holds the keys it counted (``seen``) and the full counts
    table after the batch (``counts``, small: days x hosts x tags). Returns
    the committed version, or None when the batch added nothing.
    """
    spark = batch.sparkSession
    tagged = with_line_fields(batch).select(*_KEY_DAY, "host", tag_level("line", tags).alias("level"))
    tagged = tagged.where(F.col("level").isNotNull()).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    seen = _on_days(versions.read_part(spark, root, "seen", SEEN_SCHEMA), _batch_days(tagged))
    fresh = tagged.join(seen, _KEY_DAY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if fresh.isEmpty():
            return None
        delta = fresh.groupBy("log_date", "host", "level").agg(F.count(F.lit(1)).alias("_d"))
        before = versions.read_part(spark, root, "counts", COUNTS_SCHEMA, latest_only=True)
        after = before.join(delta, ["log_date", "host", "level"], "full_outer").select(
            "log_date", "host", "level",
            (F.coalesce("n_messages", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("long").alias("n_messages"),
        )
        version = versions.new_version(spark, root)
        fresh.select(*_KEY_DAY).write.mode("errorifexists").partitionBy("log_date").parquet(f"{version}/seen")
        after.write.mode("errorifexists").parquet(f"{version}/counts")
        versions.commit(spark, version)
        return version
    finally:
        fresh.unpersist()
        tagged.unpersist()


def read_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed per-(day, host, tag) counts."""
    return versions.read_part(spark, root, "counts", COUNTS_SCHEMA, latest_only=True)


def backfill_by_day(delivered: DataFrame, root: str, merge, day_col: str = "ingested_at") -> list[str]:
    """Runs ``merge(batch, root)`` over the rows of each calendar day of ``day_col``, in order.

    For rebuilding a table from history through the same incremental path
    as live arrivals. The rows are first staged by day, so that each batch
    reads only its own. The day list is small and is the only thing the driver
    holds; each batch is its own distributed job.
    """
    spark = delivered.sparkSession
    folder = new_run_dir(spark, "arrival-days")
    by_day = delivered.withColumn("_arrival_day", F.to_date(day_col))
    by_day.write.partitionBy("_arrival_day").parquet(folder)
    by_day = spark.read.schema(by_day.schema).parquet(folder)
    days = sorted(r[0] for r in by_day.select("_arrival_day").distinct().collect())
    done = []
    for day in days:
        version = merge(by_day.where(F.col("_arrival_day") == F.lit(day)).select(delivered.columns), root)
        if version:
            done.append(version)
    return done
