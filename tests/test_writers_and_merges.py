"""Writers refuse to overwrite and keep their layout; merges are idempotent.

The delivered rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.plans import incremental, reports
from loglens.sources import text, versions
from loglens.sources.delivered import with_line_fields

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)

DELIVERED = [
    # line_id, host, source_file, line_no, ingested_at, value
    (1, "h1", "logs/h1/simlog.2024-03-01.log", 1, T0, "09:00:00.500 [main] INFO  app.Boot$ - up"),
    (2, "h1", "logs/h1/simlog.2024-03-01.log", 2, T0, "09:00:01.000 [w-1] ERROR a.B - disk full\r"),
    (3, "h1", "logs/h1/simlog.2024-03-01.log", 3, T0, "\tat a.B.run(Unknown Source)"),
    (3, "h1", "logs/h1/simlog.2024-03-01.log", 3, T0, "\tat a.B.run(Unknown Source)"),
    (9, "h1", "logs/h1/simlog.2024-03-01.log", 2, T0 + dt.timedelta(days=1), "09:00:01.000 [w-1] ERROR a.B - disk full\r"),
    (4, "h2", "logs/h2/simlog.log", 1, T0 + dt.timedelta(days=1), "﻿10:00:00.000 [t] WARN  - slow ERROR path"),
]
SCHEMA = "line_id bigint, host string, source_file string, line_no int, ingested_at timestamp_ntz, value string"


@pytest.fixture()
def delivered(spark):
    return spark.createDataFrame(DELIVERED, SCHEMA)


def _out() -> str:
    return tempfile.mkdtemp(prefix="loglens-out-")


def test_write_report_layout(spark):
    rows = [(k, i) for i, k in enumerate(["INFO", "WARN", "DEBUG", "ERROR", "TRACE", "a\"b"])]
    df = spark.createDataFrame(rows, "key string, value bigint")
    out = _out()
    path = text.write_report(df, out, "Counts", num_files=3)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(parts) == 3
    seen = {}
    for p in parts:
        lines = open(os.path.join(path, p)).read().splitlines()
        keys = [l.split("\t")[0] for l in lines]
        assert keys == sorted(keys)
        for l in lines:
            k, v = l.split("\t")
            seen[k] = int(v)
    assert seen == dict(rows)
    with pytest.raises(Exception):
        text.write_report(df, out, "Counts", num_files=3)


def test_run_reports(spark, delivered):
    lines = with_line_fields(delivered)
    out = _out()
    with pytest.raises(ValueError):
        reports.run_reports(lines, out, ["TypeCount", "Nope"])
    assert os.listdir(out) == []
    os.makedirs(os.path.join(out, "CharCount"))
    outcome = reports.run_reports(lines, out)
    assert isinstance(outcome["CharCount"], FileExistsError)
    assert os.listdir(os.path.join(out, "CharCount")) == []
    got = {(r.report, r.key, r.value) for r in reports.read_reports(lines, outcome).collect()}
    assert ("TypeCount", "INFO", 1) in got and ("TypeCount", "ERROR", 1) in got and ("TypeCount", "WARN", 1) in got
    assert ("ErrorIntervalSort", "09:00:00.5003min block", 1) in got
    assert ("TypeDistribution", "INFO", 2) in got


def test_merges_are_idempotent(spark, delivered):
    root = _out() + "/table"
    day1 = delivered.where(F.to_date("ingested_at") == F.lit(dt.date(2024, 3, 1)))
    day2 = delivered.where(F.to_date("ingested_at") == F.lit(dt.date(2024, 3, 2)))
    assert incremental.merge_parsed_lines(day1, root)
    first = sorted(tuple(r) for r in incremental.read_log_table(spark, root).collect())
    assert incremental.merge_parsed_lines(day1, root) is None
    assert incremental.merge_parsed_lines(day2, root)
    assert incremental.merge_parsed_lines(day2, root) is None
    table = {(r.source_file, r.line_no): r for r in incremental.read_log_table(spark, root).collect()}
    assert len(table) == 4
    assert table[("logs/h1/simlog.2024-03-01.log", 2)].first_ingested_at == T0
    assert table[("logs/h2/simlog.log", 1)].line == "10:00:00.000 [t] WARN  - slow ERROR path"
    assert table[("logs/h1/simlog.2024-03-01.log", 3)].is_valid is False
    assert len(first) == 3

    counts_root = _out() + "/counts"
    incremental.backfill_by_day(delivered, counts_root, incremental.merge_level_counts)
    incremental.backfill_by_day(delivered, counts_root, incremental.merge_level_counts)
    got = {(r.host, r.level): r.n_messages for r in incremental.read_level_counts(spark, counts_root).collect()}
    assert got == {("h1", "INFO"): 1, ("h1", "ERROR"): 1, ("h2", "WARN"): 1}


def test_an_earlier_copy_adds_no_stored_line(spark, delivered):
    from loglens.sources import versions

    root = _out() + "/table"
    incremental.merge_parsed_lines(delivered, root)
    earlier = delivered.withColumn("ingested_at", F.lit(dt.datetime(2024, 2, 1)).cast("timestamp_ntz"))
    assert incremental.merge_parsed_lines(earlier, root)
    assert incremental.merge_parsed_lines(earlier, root) is None
    stored = sum(versions.read_part(spark, root, part, incremental.LOG_TABLE_SCHEMA).count() for part in ("logs", "quarantine"))
    assert stored == incremental.read_log_table(spark, root).count() == 4
    assert {r.first_ingested_at for r in incremental.read_log_table(spark, root).collect()} == {dt.datetime(2024, 2, 1)}


def test_uncommitted_version_is_invisible(spark, delivered):
    from loglens.sources import versions

    root = _out() + "/table"
    incremental.merge_parsed_lines(delivered, root)
    os.makedirs(os.path.join(root, "v=000002", "logs"))
    assert len(versions.committed(spark, root)) == 1
    assert incremental.read_log_table(spark, root).count() == 4


def test_compaction_keeps_rows(spark, delivered):
    from loglens.sources import versions

    root = _out() + "/table"
    incremental.backfill_by_day(delivered, root, incremental.merge_parsed_lines)
    before = sorted(tuple(r) for r in incremental.read_log_table(spark, root).collect())
    schema = incremental.LOG_TABLE_SCHEMA
    versions.compact(spark, root, {"logs": (schema, ["log_date"]), "quarantine": (schema, ["log_date"])})
    assert sorted(tuple(r) for r in incremental.read_log_table(spark, root).collect()) == before
    day2 = delivered.where(F.to_date("ingested_at") == F.lit(dt.date(2024, 3, 2)))
    assert incremental.merge_parsed_lines(day2, root) is None


def test_daily_archive_order(spark):
    rows = [(i, dt.date(2024, 3, 1 + i % 2), T0 + dt.timedelta(days=i % 2, seconds=(7919 * i) % 5000), f"line {i}") for i in range(400)]
    df = spark.createDataFrame(rows, "event_id long, log_date date, ts timestamp_ntz, value string").repartition(7)
    for per_day in (1, 3):
        out = _out() + "/archive"
        text.write_daily_logs(df, out, files_per_day=per_day)
        for day in ("2024-03-01", "2024-03-02"):
            folder = os.path.join(out, f"log_date={day}")
            files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
            if per_day == 1:
                assert len(files) == 1
            got = [l for f in files for l in open(os.path.join(folder, f)).read().splitlines()]
            want = [r[3] for r in sorted((r for r in rows if str(r[1]) == day), key=lambda r: (r[2], r[0]))]
            assert got == want
        with pytest.raises(Exception):
            text.write_daily_logs(df, out)


def test_compaction_keeps_snapshots_and_refuses_partial_lists(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("key", StringType()), StructField("n", LongType())])
    root = str(tmp_path / "table")
    for n in (1, 2):
        version = versions.new_version(spark, root)
        spark.createDataFrame([("a", n)], schema).write.parquet(f"{version}/counts")
        spark.createDataFrame([(f"row{n}", n)], schema).write.parquet(f"{version}/rows")
        versions.commit(spark, version)
    with pytest.raises(ValueError):
        versions.compact(spark, root, {"rows": (schema, [])})
    versions.compact(spark, root, {"rows": (schema, []), "counts": (schema, [])}, snapshots=["counts"])
    assert [tuple(r) for r in versions.read_part(spark, root, "counts", schema, latest_only=True).collect()] == [("a", 2)]
    assert sorted(r.n for r in versions.read_part(spark, root, "rows", schema).collect()) == [1, 2]


def test_times_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from loglens.functions import clock

    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp_ntz'2024-03-10 02:30:05.123456' ts, timestamp_ntz'2024-03-10 03:00:00' later")
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = times.select(
                clock.clock_text("ts"),
                clock.millis_between("later", "ts"),
                clock.clock_window_start("ts", 60).cast("string"),
                clock.truncate_millis("ts").cast("string"),
                clock.epoch_micros(F.lit("1970-01-02 00:00:00.5").cast("timestamp_ntz")),
            ).first()
            found.append(tuple(row))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == ("02:30:05.123", 1794876, "2024-03-10 02:00:00", "2024-03-10 02:30:05.123", 86_400_500_000)


def test_each_day_of_a_backfill_reads_only_its_own_rows(spark):
    days = [dt.datetime(2024, 5, d, 12) for d in (3, 1, 2, 1)]
    delivered = spark.createDataFrame(list(enumerate(days)), "line_id long, ingested_at timestamp_ntz")
    seen = []

    def merge(batch, root):
        plan = batch._jdf.queryExecution().executedPlan().toString()
        seen.append(([r.line_id for r in batch.orderBy("line_id").collect()], "PartitionFilters: [isnotnull(" in plan))

    incremental.backfill_by_day(delivered, "unused", merge)
    assert seen == [([1, 3], True), ([2], True), ([0], True)]


def test_both_interval_reports_share_one_computation(spark, tmp_path, monkeypatch):
    calls = []
    whole = reports.error_intervals_per_file
    monkeypatch.setattr(reports, "error_intervals_per_file", lambda *a: calls.append(a) or whole(*a))
    text = "10:00:00.000 [main] ERROR a.B - made up for the test"
    rows = [("a.2024-05-01.log", 1, "h", text)]
    lines = with_line_fields(spark.createDataFrame(rows, "source_file string, line_no int, host string, value string"))
    outcome = reports.run_reports(lines, str(tmp_path), ["ErrorIntervalSort", "ErrorIntervalSortDesc"])
    written = [r.value for r in reports.read_report_lines(spark, outcome).collect()]
    assert len(calls) == 1 and written == ["1", "1"]
