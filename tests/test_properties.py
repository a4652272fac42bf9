"""Properties: anchored intervals equal a sequential loop, whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators.intervals import anchored_intervals, counts_by_interval

DAY = dt.datetime(2024, 3, 1)


def sequential(times: list[dt.datetime], width: int) -> dict[dt.datetime, dt.datetime]:
    """The interval rule as a plain loop over sorted times of one day."""
    out, anchor = {}, None
    for t in sorted(times):
        sec = int((t - DAY).total_seconds())
        if anchor is None or sec > anchor[0] + width:
            anchor = (sec, t)
        out[t] = anchor[1]
    return out


times_strategy = st.lists(st.integers(min_value=0, max_value=86_399_999), min_size=1, max_size=300, unique=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(millis=times_strategy, minutes=st.sampled_from([1, 3, 7]), parts=st.integers(min_value=1, max_value=9))
def test_matches_sequential_loop(spark, millis, minutes, parts):
    times = [DAY + dt.timedelta(milliseconds=m) for m in millis]
    df = spark.createDataFrame([(i, dt.date(2024, 3, 1), t) for i, t in enumerate(times)], "line_no int, log_date date, ts timestamp_ntz")
    got = {r.ts: r.interval_start for r in anchored_intervals(df.repartition(parts), ["log_date"], minutes).collect()}
    assert got == sequential(times, 60 * minutes)


def test_many_intervals_are_joined_over_salted_keys(spark):
    times = [DAY + dt.timedelta(seconds=29 * i) for i in range(2000)]
    df = spark.createDataFrame([(i, dt.date(2024, 3, 1), t) for i, t in enumerate(times)], "line_no int, log_date date, ts timestamp_ntz")
    got = anchored_intervals(df, ["log_date"], broadcast_rows=0).collect()
    assert len(got) == len(times) and {r.ts: r.interval_start for r in got} == sequential(times, 180)


def test_counts_sum_to_matches(spark):
    rows = [(i, dt.date(2024, 3, 1), DAY + dt.timedelta(seconds=37 * i), i % 3 == 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "line_no int, log_date date, ts timestamp_ntz, hit boolean")
    counted = counts_by_interval(df, ["log_date"], {"n": F.col("hit")}).where("n > 0")
    assert counted.agg(F.sum("n")).first()[0] == sum(r[3] for r in rows)
