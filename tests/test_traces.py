"""Sessions and stack traces that cross the blocks in which lines are ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators import sessions
from loglens.operators.traces import stack_traces

# Made-up lines of an invented service.
LINES = [
    "\tat lost.Frame.run(Lost.java:1)",
    f"10:00:00.000 [m] INFO  - {sessions.BANNER}",
    "10:00:01.000 [m] ERROR - no stock",
    "shop.StockError: none left: 0",
    *[f"\tat shop.Stock.take(Stock.java:{k})" for k in range(7)],
    "\t... 7 more",
    "",
    "\tat shop.Alone.run(Alone.java:1)",
    f"10:00:05.000 [m] INFO  - {sessions.BANNER}",
    f"10:00:04.000 [m] INFO  - {sessions.FAREWELL}",
]


def _lines(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(LINES, start=1)] * 2, "line_no int, line string")
    return df.select("*", F.lit("shop.log").alias("source_file"), F.lit("h").alias("host"), F.lit("2024-05-06").cast("date").alias("log_date"))


def test_trace_is_whole_whatever_the_block(spark):
    for block in (2, 3, 5, 1000):
        (row,) = stack_traces(_lines(spark), block).collect()
        assert (row.line_no, row.exception, row.n_frames, row.top_frame) == (4, "shop.StockError", 8, "at shop.Stock.take(Stock.java:0)")
        assert (row.record_level, row.record_message) == ("ERROR", "no stock")


def test_sessions_whatever_the_block(spark, monkeypatch):
    for block in (2, 5, 1000):
        monkeypatch.setattr(sessions, "BLOCK_LINES", block)
        found = {r.session_no: r for r in sessions.session_report(_lines(spark)).collect()}
        assert {k: (r.n_lines, r.n_error, r.finished) for k, r in found.items()} == {0: (1, 0, False), 1: (13, 1, False), 2: (2, 0, True)}
        first = {r.session_no: (r.error_line_no, r.delay_ms) for r in sessions.first_error_after_start(_lines(spark)).collect()}
        assert first == {1: (3, 1000), 2: (None, None)}
