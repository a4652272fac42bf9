"""Parsing, tagging, tokens and interval boundaries on small hand-made lines.

The lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.lines import clean_line, log_date_from_path, second_of_day, tag_level, token_chars
from loglens.operators.intervals import anchored_intervals, counts_by_interval
from loglens.operators.parse import parse_logs

EDGE_LINES = [
    # (line, is_valid, level, message, tag, has ERROR, sixth-token length)
    ("09:00:00.500 [main] INFO  app.Boot$ - service is up", True, "INFO", "service is up", "INFO", False, 7),
    ("09:00:01.000 [w-1] ERROR - disk full", True, "ERROR", "disk full", "ERROR", True, 4),
    ("09:00:01.500 [w-1] WARN  - slow", True, "WARN", "slow", "WARN", False, None),
    ("09:00:02.000 [pool 1] WARN  a.B - x - y", True, "WARN", "x - y", "WARN", False, 1),
    ("09:00:04.000 [w] DEBUG a.B - ", True, "DEBUG", "", "DEBUG", False, 0),
    ("09:00:05.000 [w] ERROR a.B - lost INFO packet", True, "ERROR", "lost INFO packet", "INFO", True, 4),
    ("09:00:06.000 [w] INFO  a.B - ERROR cleared", True, "INFO", "ERROR cleared", "INFO", True, 5),
    ("09:00:07.000 [w] TRACE a.B - error", True, "TRACE", "error", None, False, 5),
    ("25:61:00.000 [w] INFO  a.B - x", False, None, None, "INFO", False, 1),
    ("\tat a.B.run(Unknown Source)", False, None, None, None, False, None),
    ("", False, None, None, None, False, None),
    ("09:00:08.000 [w] Warn  a.B - mixed case", False, None, None, None, False, 5),
]


def _lines(spark, rows):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "line_no int, line string")
    return df.withColumn("log_date", F.lit("2024-03-01").cast("date"))


def test_parse_and_tags(spark):
    df = parse_logs(_lines(spark, EDGE_LINES)).select(
        "line_no", "is_valid", "level", "message",
        tag_level("line").alias("tag"), F.col("line").contains("ERROR").alias("err"),
        token_chars("line").alias("tok"),
    )
    got = {r.line_no: tuple(r)[1:] for r in df.collect()}
    for i, row in enumerate(EDGE_LINES):
        assert got[i] == row[1:], (row[0], got[i])


def test_logger_and_thread(spark):
    df = parse_logs(_lines(spark, EDGE_LINES[:4])).orderBy("line_no")
    rows = df.select("thread", "logger").collect()
    assert [tuple(r) for r in rows] == [("main", "app.Boot$"), ("w-1", None), ("w-1", None), ("pool 1", "a.B")]


def test_clean_line_and_dates(spark):
    df = spark.createDataFrame(
        [("﻿ab\r", "logs/h/simlog.2024-03-05.0.log"), ("x\r\r", "logs/h/simlog.log"), ("\r", "a/2023-01-02/b.2024-02-03.log")],
        "value string, source_file string",
    )
    rows = df.select(clean_line("value").alias("l"), log_date_from_path("source_file").alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("ab", dt.date(2024, 3, 5)),
        ("x\r", dt.date(1970, 1, 1)),
        ("", dt.date(2024, 2, 3)),
    ]


def test_second_of_day_no_range_check(spark):
    df = spark.createDataFrame([("25:61:00.000 x",), ("ab:00:00",), ("00:00:01",)], "line string")
    assert [r[0] for r in df.select(second_of_day("line")).collect()] == [93660, None, 1]


# Interval boundaries on one day with a three-minute width.
BOUNDARY_ROWS = [
    ("00:00:00.200", "ERROR", "00:00:00.200"),
    ("00:00:01.000", "INFO", "00:00:00.200"),
    ("09:00:00.500", "INFO", "09:00:00.500"),
    ("09:01:30.000", "ERROR", "09:00:00.500"),
    ("09:03:00.999", "ERROR", "09:00:00.500"),
    ("09:03:01.000", "ERROR", "09:03:01.000"),
    ("09:06:02.000", "INFO", "09:06:02.000"),
    ("09:20:00.000", "WARN", "09:20:00.000"),
    ("09:20:10.000", "ERROR", "09:20:00.000"),
    ("09:21:10.000", "ERROR", "09:20:00.000"),
    ("09:22:10.000", "ERROR", "09:20:00.000"),
]


def _ts(clock: str) -> dt.datetime:
    return dt.datetime.strptime("2024-03-01 " + clock, "%Y-%m-%d %H:%M:%S.%f")


def _events(spark, rows):
    data = [(i, dt.date(2024, 3, 1), _ts(c), lvl) for i, (c, lvl, _) in enumerate(rows)]
    return spark.createDataFrame(data, "line_no int, log_date date, ts timestamp_ntz, level string")


def test_interval_boundaries(spark):
    ev = _events(spark, BOUNDARY_ROWS).repartition(5)
    got = {r.line_no: r.interval_start for r in anchored_intervals(ev, ["log_date"]).collect()}
    assert got == {i: _ts(exp) for i, (_, _, exp) in enumerate(BOUNDARY_ROWS)}


def test_error_counts_per_interval(spark):
    ev = _events(spark, BOUNDARY_ROWS)
    counted = counts_by_interval(ev, ["log_date"], {"n": F.col("level") == "ERROR"})
    got = sorted((r.interval_start, r.n) for r in counted.where("n > 0").collect())
    assert got == [
        (_ts("00:00:00.200"), 1),
        (_ts("09:00:00.500"), 2),
        (_ts("09:03:01.000"), 1),
        (_ts("09:20:00.000"), 3),
    ]


def test_full_day_of_seconds(spark):
    # Every second of a day: anchors every 181 seconds.
    secs = spark.range(86400).select(
        F.lit(dt.date(2024, 3, 1)).alias("log_date"),
        F.timestamp_add("SECOND", F.col("id").cast("int"), F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        F.col("id").alias("line_no"),
    )
    counted = counts_by_interval(secs, ["log_date"], {"n": F.lit(1)})
    rows = counted.orderBy("interval_start").collect()
    assert len(rows) == -(-86400 // 181)
    assert all(r.n == 181 for r in rows[:-1])
    assert sum(r.n for r in rows) == 86400
