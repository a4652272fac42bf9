"""Streaming jobs over small arrival files, with a restart between arrivals.

The delivered rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from loglens.streaming import jobs

SCHEMA = "line_id bigint, host string, source_file string, line_no int, ingested_at timestamp_ntz, value string"
FILE = "logs/h1/simlog.2024-03-01.log"
T = dt.datetime(2024, 3, 1, 12, 0, 0)


def _row(line_id, line_no, clock, level, when):
    return (line_id, "h1", FILE, line_no, T + dt.timedelta(minutes=when), f"{clock} [w] {level:<5} a.B - m{line_no}")


FIRST = [
    _row(1, 1, "09:00:00.000", "ERROR", 0),
    _row(2, 3, "09:03:30.000", "ERROR", 1),
]
# A late line at 08:58:00 becomes the day's first line and re-anchors the
# intervals, while a copy of line 1 arrives again and must not count twice.
LATER = [
    _row(3, 2, "08:58:00.000", "ERROR", 5),
    _row(4, 1, "09:00:00.000", "ERROR", 6),
]


def _run(spark, start, batches):
    base = tempfile.mkdtemp(prefix="loglens-stream-")
    folder, root, checkpoint = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i}")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
        query = start(stream, root, checkpoint)
        query.awaitTermination()
        query.stop()
    return root


def test_level_counts_once_per_file_line(spark):
    root = _run(spark, jobs.level_counts_stream, [FIRST, LATER])
    got = {r.level: r.n_messages for r in jobs.read_result(spark, root, jobs.LEVEL_COUNTS_SCHEMA).collect()}
    assert got == {"ERROR": 3}


def test_late_line_re_anchors_intervals(spark):
    root = _run(spark, jobs.error_intervals_stream, [FIRST])
    before = {(r.interval_start, r.n_errors) for r in jobs.read_result(spark, root, jobs.INTERVALS_SCHEMA).collect()}
    assert before == {(dt.datetime(2024, 3, 1, 9, 0), 1), (dt.datetime(2024, 3, 1, 9, 3, 30), 1)}

    root = _run(spark, jobs.error_intervals_stream, [FIRST, LATER])
    after = {(r.interval_start, r.n_errors) for r in jobs.read_result(spark, root, jobs.INTERVALS_SCHEMA).collect()}
    # 08:58:00 now opens the day; 09:00:00 joins it and 09:03:30 opens the next.
    assert after == {(dt.datetime(2024, 3, 1, 8, 58), 2), (dt.datetime(2024, 3, 1, 9, 3, 30), 1)}
