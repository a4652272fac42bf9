"""Structured Streaming upkeep of the log table and reports.

Every job reads a stream of delivered rows (the ``log_lines`` schema, in
arrival order) and keeps a result table under ``root`` as committed
versions. Progress lives in the query's checkpoint folder, so a stopped job
restarts where it left off. ``foreachBatch`` sinks are at-least-once; every
batch function here is idempotent (keyed upserts of absolute values, or
anti-joins on keys already stored), so a replayed micro-batch changes
nothing and the result is exactly-once in effect.

Counting each file line once however late its copies come needs the keys
seen so far: the built-in ``dropDuplicates`` keeps them in the state store
(``loglens.session.build_session(rocksdb_state=True)`` keeps large key sets
in RocksDB rather than in executor memory).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.clock import clock_window_start, epoch_micros, seconds_of_day
from loglens.functions.lines import has_tag, tag_level
from loglens.operators.intervals import fold_intervals
from loglens.operators.parse import line_is_valid, parse_logs
from loglens.plans.incremental import merge_parsed_lines
from loglens.sources import versions
from loglens.sources.delivered import LINE_KEY, with_line_fields


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivered rows from Parquet files dropped into ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def upsert_snapshot(root: str, keys: Sequence[str], schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """A batch sink that replaces rows by key in a small snapshot table (absolute values)."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*[f.name for f in schema.fields])
        if rows.isEmpty():
            return
        before = versions.read_part(spark, root, "result", schema, latest_only=True)
        after = before.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
        version = versions.new_version(spark, root)
        after.write.mode("errorifexists").parquet(f"{version}/result")
        versions.commit(spark, version)

    return sink


def read_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest committed result table of a streaming job."""
    return versions.read_part(spark, root, "result", schema, latest_only=True)


def ingest_stream(lines: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parses arriving lines into the log table and quarantine; copies of seen lines add nothing."""
    return _start(lines, lambda batch, epoch: merge_parsed_lines(batch, root), checkpoint, "append", once)


LEVEL_COUNTS_SCHEMA = T.StructType([T.StructField("level", T.StringType()), T.StructField("n_messages", T.LongType())])


def level_counts_stream(lines: DataFrame, root: str, checkpoint: str, tags=None, once: bool = True) -> StreamingQuery:
    """Per-tag counts of distinct file lines, kept current as lines arrive."""
    tagged = with_line_fields(lines).select(*LINE_KEY, tag_level("line", tags).alias("level"))
    counts = (
        tagged.where(F.col("level").isNotNull())
        .dropDuplicates(list(LINE_KEY))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    return _start(counts, upsert_snapshot(root, ["level"], LEVEL_COUNTS_SCHEMA), checkpoint, "update", once)


DISTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("n_messages", T.LongType()),
    ]
)


def _valid(lines: DataFrame) -> DataFrame:
    return parse_logs(with_line_fields(lines).where(line_is_valid("line")), assume_valid=True)


def level_distribution_stream(lines: DataFrame, root: str, checkpoint: str, minutes: int = 3, once: bool = True) -> StreamingQuery:
    """Per clock window and parsed level counts; lines days late still update their window."""
    rows = _valid(lines).select(*LINE_KEY, "ts", "level").dropDuplicates(list(LINE_KEY))
    counts = rows.groupBy(clock_window_start("ts", minutes).alias("window_start"), "level").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    return _start(counts, upsert_snapshot(root, ["window_start", "level"], DISTRIBUTION_SCHEMA), checkpoint, "update", once)


def level_distribution_watermark_stream(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    lateness: str = "1 hour",
    minutes: int = 3,
    once: bool = True,
) -> StreamingQuery:
    """Per-window level counts that are final once the event-time watermark passes the window.

    Lines whose time is older than the watermark (``lateness`` behind the
    latest time seen) are dropped; state for closed windows and their
    de-duplication keys is released.
    """
    # Watermarks need TIMESTAMP; the wall clock is read as UTC both ways, so no zone applies.
    event_time = F.timestamp_micros(epoch_micros("ts"))
    rows = _valid(lines).select(*LINE_KEY, event_time.alias("event_time"), "level").withWatermark("event_time", lateness)
    rows = rows.dropDuplicates([*LINE_KEY, "event_time"])
    counts = rows.groupBy(F.window("event_time", f"{minutes} minutes").alias("w"), "level").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    start = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    out = counts.select(start.alias("window_start"), "level", "n_messages")
    return _start(out, upsert_snapshot(root, ["window_start", "level"], DISTRIBUTION_SCHEMA), checkpoint, "append", once)


BURST_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_errors", T.LongType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [T.StructField("host", T.StringType()), T.StructField("window_start", T.TimestampNTZType()), T.StructField("raised_epoch", T.LongType())]
)


def error_burst_alerts_stream(
    lines: DataFrame, root: str, checkpoint: str, threshold: int = 5, minutes: int = 3, once: bool = True
) -> StreamingQuery:
    """One alert per (host, clock window) once its distinct ERROR lines reach ``threshold``.

    Counts stay current in ``result``; ``alerts`` gets a row the first time a
    window reaches the threshold and never again for that window.
    """
    rows = _valid(lines).where(F.col("level") == "ERROR").select(*LINE_KEY, "host", "ts").dropDuplicates(list(LINE_KEY))
    counts = rows.groupBy("host", clock_window_start("ts", minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_errors")
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("host", "window_start", "n_errors")
        if rows.isEmpty():
            return
        before = versions.read_part(spark, root, "result", BURST_SCHEMA, latest_only=True)
        after = before.join(rows.select("host", "window_start"), ["host", "window_start"], "left_anti").unionByName(rows)
        raised = versions.read_part(spark, root, "alerts", ALERT_SCHEMA)
        new_alerts = (
            rows.where(F.col("n_errors") >= threshold)
            .select("host", "window_start", F.lit(epoch_id).cast("long").alias("raised_epoch"))
            .join(raised.select("host", "window_start"), ["host", "window_start"], "left_anti")
        )
        version = versions.new_version(spark, root)
        after.write.mode("errorifexists").parquet(f"{version}/result")
        new_alerts.write.mode("errorifexists").parquet(f"{version}/alerts")
        versions.commit(spark, version)

    return _start(counts, sink, checkpoint, "update", once)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raised alerts with each window's current error count."""
    alerts = versions.read_part(spark, root, "alerts", ALERT_SCHEMA).select("host", "window_start")
    counts = read_result(spark, root, BURST_SCHEMA)
    return alerts.join(counts, ["host", "window_start"])


SECONDS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("sec", T.IntegerType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("n_errors", T.LongType()),
        T.StructField("log_date", T.DateType()),
    ]
)
INTERVALS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("n_errors", T.LongType()),
        T.StructField("log_date", T.DateType()),
    ]
)
_SEEN_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("log_date", T.DateType())]
)


def merge_error_intervals(batch: DataFrame, root: str, minutes: int = 3) -> str | None:
    """Folds a batch of delivered rows into per-host anchored ERROR intervals.

    New distinct valid lines become per-second deltas (first time, ERROR
    lines); the (host, day) sequences they touch are re-anchored from all of
    their stored seconds, and only those sequences' rows are replaced in the
    result. A late line may so open, move or merge intervals.
    """
    spark = batch.sparkSession
    rows = parse_logs(with_line_fields(batch).where(line_is_valid("line")), assume_valid=True)
    rows = rows.select(*LINE_KEY, "log_date", "host", "ts", has_tag("line", "ERROR").alias("_err")).distinct()
    rows = rows.persist()
    days = [r[0] for r in rows.select("log_date").distinct().collect()]
    seen = versions.read_part(spark, root, "seen", _SEEN_SCHEMA).where(F.col("log_date").isin(days))
    fresh = rows.join(seen, [*LINE_KEY, "log_date"], "left_anti").persist()
    try:
        if fresh.isEmpty():
            return None
        delta = fresh.groupBy("host", "log_date", seconds_of_day("ts").alias("sec")).agg(
            F.min("ts").alias("first_ts"), F.count_if("_err").cast("long").alias("n_errors")
        )
        touched = delta.select("host", "log_date").distinct()
        stored = versions.read_part(spark, root, "seconds", SECONDS_SCHEMA).where(F.col("log_date").isin(days))
        stored = stored.unionByName(delta.select(*[f.name for f in SECONDS_SCHEMA.fields]))
        seconds = (
            stored.join(touched, ["host", "log_date"], "left_semi")
            .groupBy("host", "log_date", "sec")
            .agg(F.min("first_ts").alias("first_ts"), F.sum("n_errors").cast("long").alias("n_errors"))
        )
        intervals = fold_intervals(seconds, ["host", "log_date"], minutes, ["n_errors"]).where(F.col("n_errors") > 0)
        before = versions.read_part(spark, root, "result", INTERVALS_SCHEMA, latest_only=True)
        after = before.join(touched, ["host", "log_date"], "left_anti").unionByName(
            intervals.select("host", "interval_start", "n_errors", "log_date")
        )
        version = versions.new_version(spark, root)
        fresh.select(*LINE_KEY, "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(f"{version}/seen")
        delta.select(*[f.name for f in SECONDS_SCHEMA.fields]).write.mode("errorifexists").partitionBy("log_date").parquet(
            f"{version}/seconds"
        )
        after.write.mode("errorifexists").parquet(f"{version}/result")
        versions.commit(spark, version)
        return version
    finally:
        fresh.unpersist()
        rows.unpersist()


def error_intervals_stream(lines: DataFrame, root: str, checkpoint: str, minutes: int = 3, once: bool = True) -> StreamingQuery:
    """Per-host anchored ERROR intervals, re-anchored when late lines change them."""
    return _start(lines, lambda batch, epoch: merge_error_intervals(batch, root, minutes), checkpoint, "append", once)
