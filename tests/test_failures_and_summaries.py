"""Split daily archives and daily message summaries against counts over all lines."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from compare import duckdb_rows

from loglens.plans import line_jobs, line_sql, report_jobs, report_sql
from loglens.sources.text import read_split_daily_logs, write_split_daily_logs

DAY = dt.datetime(2024, 3, 1)


def test_split_archive_holds_every_line_in_order(spark, sf001):
    found = sorted((r.log_date, r.day_line_no, r.file_no, r.value) for r in report_jobs.write_daily_logs_split(spark, sf001).collect())
    expected = duckdb_rows(sf001, report_sql.WRITE_DAILY_LOGS_SQL)
    plain = sorted((day, no, value.replace("\r", " ").replace("\n", " ")) for day, no, value in expected)
    assert [(day, no, value) for day, no, _, value in found] == plain


@pytest.mark.parametrize("n, max_lines, files", [(5, 1_000_000, 1), (5, 2, 3), (1001, 1_000_000, 4), (1001, 100, 11)])
def test_file_lengths_of_a_split_day(spark, tmp_path, n, max_lines, files):
    rows = [(k, DAY + dt.timedelta(seconds=k // 2), DAY.date(), f"line\r{k}") for k in range(n)] + [(n, DAY, dt.date(2024, 2, 1), "other day")]
    lines = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, log_date date, value string").repartition(5)
    out = write_split_daily_logs(lines, str(tmp_path / "out"), max_lines=max_lines)
    found = [r for r in read_split_daily_logs(spark, out).collect() if r.log_date == DAY.date()]
    assert [r.value for r in sorted(found, key=lambda r: r.day_line_no)] == [f"line {k}" for k in range(n)]
    lengths = [sum(r.file_no == k for r in found) for k in range(1, files + 1)]
    assert sum(lengths) == n and 0 < max(lengths) <= max_lines and (n < 1000 or max(lengths) <= n / 2)
    assert len([f for f in os.listdir(f"{out}/log_date=2024-03-01") if f.endswith(".txt")]) == files
    with pytest.raises(FileExistsError):
        write_split_daily_logs(lines, out)


def test_ranges_of_days_are_close_to_exact(spark, sf001):
    sql = line_sql._ALL_LOGS + """
SELECT d.log_date, w.n, count(*), count(DISTINCT message), list(length(message) ORDER BY length(message))
FROM (SELECT DISTINCT log_date FROM valid_logs) d, (VALUES (1), (7), (30)) w(n), valid_logs v
WHERE v.log_date <= d.log_date AND v.log_date > d.log_date - w.n GROUP BY ALL"""
    exact = {(r[0], r[1]): r[2:] for r in duckdb_rows(sf001, "WITH " + sql.strip())}
    found = {(r.last_date, r.n_days): r for r in line_jobs.message_summary_by_day_range(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for key, (n, distinct, lengths) in exact.items():
        got = found[key]
        assert got.n_messages == n and abs(got.approx_distinct - distinct) <= 0.05 * distinct
        for share, value in ((0.5, got.p50), (0.99, got.p99)):
            ranks = [k + 1 for k, x in enumerate(lengths) if x == value]
            assert min(abs(rank - share * n) for rank in ranks) <= 2 + 0.02 * n


def test_estimates_by_level_are_within_their_bounds(spark, sf001):
    exact = duckdb_rows(sf001, line_sql._with(line_sql._LOGS, """SELECT level, count(*), count(DISTINCT message), list(length(message) ORDER BY length(message))
FROM valid_logs GROUP BY level"""))
    distinct = {r.level: r for r in line_jobs.approx_distinct_messages_by_level(spark, sf001).collect()}
    lengths = {r.level: r for r in line_jobs.approx_message_length_quantiles(spark, sf001).collect()}
    assert {r[0] for r in exact} == distinct.keys() == lengths.keys()
    for level, n, texts, sizes in exact:
        assert distinct[level].n_messages == lengths[level].n_messages == n
        assert abs(distinct[level].approx_distinct - texts) <= 0.05 * texts
        for share, found in zip((0.5, 0.9, 0.99), (lengths[level].p50, lengths[level].p90, lengths[level].p99), strict=True):
            wanted = math.ceil(share * n)
            assert min(abs(k + 1 - wanted) for k, size in enumerate(sizes) if size == found) <= 0.01 * n
