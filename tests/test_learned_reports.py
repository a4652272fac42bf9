"""Learned templates, error-rate changes, error precursors and message search against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re

import numpy as np
import pytest
from compare import assert_same, duckdb_rows

from loglens.operators import failures, message_index, templates
from loglens.plans import line_jobs, line_sql
from loglens.sources import delivered

TOKEN = r"[^ \t\n\x0b\f\r]+"
FILE = "logs/a/worker.2024-03-01.log"


def lines_of(spark, rows):
    """Delivered lines from (file, line number, host, value)."""
    found = [(k, host, file, no, dt.datetime(2024, 3, 2), value) for k, (file, no, host, value) in enumerate(rows)]
    return delivered.with_line_fields(spark.createDataFrame(found, "line_id long, host string, source_file string, line_no int, ingested_at timestamp_ntz, value string"))


def said(message, level="INFO", clock="10:00:00.000"):
    return f"{clock} [main] {level:<5} app - {message}"


def learned(messages, least=5):
    """Counts per learned template by comparing all templates of one shape."""
    masked = [(re.sub(TOKEN, lambda t: "<*>" if re.search("[0-9]", t[0]) else t[0], m), host) for m, host in messages]
    families = {}
    for template in {t for t, _ in masked}:
        for at, found in enumerate(re.finditer(TOKEN, template)):
            families.setdefault((at, template[: found.start()], template[found.end() :]), set()).add(template)
    groups = []
    for family in (f for f in families.values() if len(f) >= least):
        touched = [g for g in groups if g & family]
        groups = [g for g in groups if not g & family] + [family.union(*touched)]
    names = {}
    for group in groups:
        columns = zip(*[re.findall(TOKEN, t) for t in group], strict=True)
        tokens = iter([c[0] if len(set(c)) == 1 else "<*>" for c in columns])
        names |= dict.fromkeys(group, re.sub(TOKEN, lambda _, tokens=tokens: next(tokens), min(group)))
    found = {}
    for template, host in masked:
        found.setdefault(names.get(template, template), []).append((template, host))
    return [(name, len(x), len({t for t, _ in x}), len({h for _, h in x})) for name, x in found.items()]


def test_learned_templates_on_small_messages(spark):
    people = ["ann", "bob", "cyd", "dan", "eve"]
    texts = [f"user {p} logged in" for p in people] + [f"user eve logged {w}" for w in ("out", "off", "on", "back", "twice")]
    texts += [f"user  {p} logged in" for p in people[:4]] + ["disk 7 full", "disk 8 full", "alone"]
    messages = [(text, f"h{k % 3}") for k, text in enumerate(texts)]
    lines = lines_of(spark, [(FILE.replace("/a/", f"/{host}/"), k, host, said(text)) for k, (text, host) in enumerate(messages)] * 2)
    found = templates.learned_message_templates(lines).collect()
    assert_same(found, learned(messages))
    assert {r.template: r.n_templates for r in found}["user <*> logged <*>"] == 10


def test_learned_templates_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    messages = duckdb_rows(folder, line_sql._with(line_sql._ALL_LOGS, "SELECT message, host FROM valid_logs"))
    assert_same(line_jobs.learned_message_templates(spark, folder).collect(), learned(messages))


def cheapest_cut(n, k):
    """Segment starts by trying every cut."""
    def cost(a, b):
        lines, errors = sum(n[a:b]), sum(k[a:b])
        return 10 - sum(x * math.log(x / lines) for x in (errors, lines - errors) if x)

    cuts = []
    for size in range(len(n)):
        for inner in itertools.combinations(range(1, len(n)), size):
            starts = [0, *inner]
            cuts.append((round(sum(cost(a, b) for a, b in zip(starts, [*inner, len(n)], strict=True)), 7), len(starts), starts[::-1]))
    return min(cuts)[2][::-1]


@pytest.mark.parametrize("n, k", [
    ([50] * 8, [0, 0, 0, 25, 30, 25, 0, 0]), ([50] * 6, [0] * 6), ([9], [9]), ([40, 60, 10, 80], [40, 60, 0, 0]),
    ([100] * 9, [1, 2, 1, 40, 1, 0, 1, 50, 60]), ([30, 1, 30], [0, 1, 30]), ([100, 100, 100], [0, 50, 100]),
])
def test_cut_of_hours_is_the_cheapest(n, k):
    assert failures._segment_starts(np.array(n), np.array(k), 10.0) == cheapest_cut(n, k)


def test_error_rate_shifts_finds_the_bad_hours(spark):
    rows = [("a", hour, k, "ERROR" if hour in (4, 5) and k % 2 else "INFO") for hour in (1, 2, 4, 5, 9) for k in range(40)] + [("b", 3, 0, "ERROR")]
    lines = lines_of(spark, [(FILE.replace("/a/", f"/{h}/"), 100 * hour + k, h, said("x", level, f"{hour:02}:{k:02}:00.000")) for h, hour, k, level in rows])
    found = sorted((r.host, r.start_hour.hour, r.end_hour.hour, r.n_lines, r.n_errors, r.error_rate) for r in failures.error_rate_shifts(lines).collect())
    assert found == [("a", 1, 2, 80, 0, 0.0), ("a", 4, 5, 80, 40, 0.5), ("a", 9, 9, 40, 0, 0.0), ("b", 3, 3, 1, 1, 1.0)]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7])
def test_precursors_do_not_depend_on_blocks(spark, sf001, block_lines):
    lines = line_jobs._all_lines(spark, sf001).where("source_file like '%worker%'")
    assert_same(failures.error_precursors(lines, block_lines).collect(), [tuple(r) for r in failures.error_precursors(lines).collect()])


def test_index_takes_new_lines_once(spark, tmp_path):
    index = str(tmp_path / "index")
    first = lines_of(spark, [(FILE, 1, "a", said("Disk full, DISK!")), (FILE, 2, "a", said("diskfull")), (FILE, 3, "a", "not a line disk full")])
    later = lines_of(spark, [(FILE, 1, "a", said("Disk full, DISK!")), (FILE, 4, "a", said("full_disk État"))])
    for lines in (first, later, later):
        message_index.add_lines(index, lines)
    found = message_index.search(spark, index, ["full disk", "État", "état", "...", "full disk", "missing"]).collect()
    assert sorted((r.search, r.line_no, r.message) for r in found) == [
        ("full disk", 1, "Disk full, DISK!"), ("full disk", 4, "full_disk État"), ("État", 4, "full_disk État"),
    ]
    assert message_index.search(spark, index, ["?"]).collect() == []
