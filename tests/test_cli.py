"""The report runner over a folder of text log files."""

from __future__ import annotations

import os
import tempfile

from loglens.plans import cli, reports
from loglens.sources.text import read_report

# Invented lines of an invented shop service.
DAY1 = [
    "06:00:10.250 [boot] INFO  shop.Orders - taking orders from now on",
    "06:00:12.000 [w-1] ERROR shop.Stock - lost INFO packet",
    "06:01:40.500 [w-1] ERROR shop.Stock - disk full",
    "06:04:00.000 [w-2] WARN  shop.Stock - slow",
    "\tat shop.Stock.reserve(Stock.scala:12)",
    "06:20:00.000 [w-2] ERROR shop.Stock - again",
]


def _folder() -> str:
    root = tempfile.mkdtemp(prefix="loglens-logs-")
    with open(os.path.join(root, "shop.2024-05-06.log"), "w") as f:
        f.write("\n".join(DAY1) + "\n")
    return root


def test_folder_lines_are_numbered(spark):
    lines = cli.log_folder_lines(spark, _folder())
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == list(enumerate(DAY1, start=1))
    assert {str(r.log_date) for r in lines.collect()} == {"2024-05-06"}


def test_reports_over_a_folder(spark):
    logs_dir, out = _folder(), tempfile.mkdtemp(prefix="loglens-reports-")
    outcome = reports.run_reports(cli.log_folder_lines(spark, logs_dir), out)
    assert set(outcome) == set(reports.REPORT_NAMES)
    counts = {r.key: r.value for r in read_report(spark, outcome["TypeCount"]).collect()}
    assert counts == {"INFO": 2, "ERROR": 2, "WARN": 1}
    intervals = {r.key: r.value for r in read_report(spark, outcome["ErrorIntervalSort"]).collect()}
    assert intervals == {"06:00:10.2503min block": 2, "06:20:00.0003min block": 1}
    assert cli.main(["--input", logs_dir, "--output", out, "--reports", "TypeCount"]) == 1


def test_configured_reports_over_a_dated_folder(spark):
    root, out = tempfile.mkdtemp(prefix="loglens-logs-"), tempfile.mkdtemp(prefix="loglens-reports-")
    os.makedirs(os.path.join(root, "log_date=2024-05-07"))
    with open(os.path.join(root, "log_date=2024-05-07", "shop.log"), "w") as f:
        f.write("\n".join(DAY1) + "\n")
    lines = cli.report_lines(spark, root)
    assert {str(r.log_date) for r in lines.collect()} == {"2024-05-07"}
    names = ",".join(reports.ALL_REPORT_NAMES)
    assert cli.main(["--input", root, "--output", out, "--reports", names, "--minutes", "30", "--tags", "ERROR,INFO,WARN"]) == 0
    written = {(r.report, r.key): r.value for r in reports.read_report_lines(spark, {n: f"{out}/{n}" for n in reports.ALL_REPORT_NAMES}).collect()}
    assert written["TypeCount", "ERROR"] == "3" and written["TypeCount", "INFO"] == "1"
    assert written["ErrorIntervalSortDesc", "06:00:10.25030min block"] == "3"
    assert written["TypeDistributionByWindow", "2024-05-07 06:00:00 ERROR"] == "3"


def test_ranked_report_is_one_file_in_order(spark):
    out = tempfile.mkdtemp(prefix="loglens-reports-")
    reports.sorted_error_interval_report(cli.report_lines(spark, _folder()), out)
    (part,) = [f for f in os.listdir(f"{out}/ErrorIntervalSortDesc") if f.startswith("part-")]
    with open(f"{out}/ErrorIntervalSortDesc/{part}") as f:
        assert f.read().splitlines() == ["06:00:10.2503min block\t2", "06:20:00.0003min block\t1"]
