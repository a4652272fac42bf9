"""Reports over parsed log lines (the level as logged, not the tag).

Input is a table of delivered lines with ``line`` and ``log_date`` (see
:func:`loglens.sources.delivered.with_line_fields`). Each report parses, keeps
the columns it needs and collapses copies of a file line before its own
aggregation, so the de-duplication shuffle is narrow.

Order-dependent reports (gaps between messages, out-of-order lines) never
put a whole host or file into one window partition: they work per small
bucket (one second, or a block of line numbers) and stitch bucket borders
with a second window over a per-bucket table that is orders of magnitude
smaller than the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.clock import clock_window_start, millis_between, seconds_of_day
from loglens.functions.lines import has_tag, tag_level
from loglens.functions.patterns import (
    DESIGNATED_PATTERN,
    instance_count,
    instance_starts,
    instances,
    longest_instance_chars,
)
from loglens.operators.parse import line_is_valid, line_matches_layout, parse_logs
from loglens.sources.delivered import LINE_KEY, distinct_file_lines

PARSE_LOG_COLUMNS = (
    "source_file",
    "line_no",
    "host",
    "log_date",
    "line",
    "is_valid",
    "ts",
    "thread",
    "level",
    "logger",
    "message",
)


def parsed_lines(
    lines: DataFrame,
    columns: Sequence[str | Column] = PARSE_LOG_COLUMNS,
    valid_only: bool = True,
) -> DataFrame:
    """Distinct file lines with the requested parsed columns (valid lines only by default)."""
    if valid_only:
        # Validity is tested once; fields are then parsed without re-testing it.
        parsed = parse_logs(lines.where(line_is_valid("line")), assume_valid=True)
    else:
        parsed = parse_logs(lines)
    extra = [c for c in columns if not (isinstance(c, str) and c in LINE_KEY)]
    return distinct_file_lines(parsed.select(*LINE_KEY, *extra))


def parse_log_table(lines: DataFrame) -> DataFrame:
    """Every distinct file line with its parse, valid or not.

    The raw line is part of the result, so copies are collapsed on it and each line is parsed once.
    Reports that drop the line do the reverse: they shuffle only the few columns they derive from it.
    """
    raw = distinct_file_lines(lines.select(*LINE_KEY, "host", "log_date", "line"))
    return parse_logs(raw).select(*PARSE_LOG_COLUMNS)


def message_length(lines: DataFrame) -> DataFrame:
    """Per valid line: ``level`` and ``message_chars`` (code points, 0 when empty)."""
    return parsed_lines(lines, ["level", F.length("message").cast("int").alias("message_chars")])


def pattern_matches(lines: DataFrame, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """Per valid line: ``n_matches`` instances and the longest one's ``match_chars``."""
    found = instances("message", pattern)
    return parsed_lines(
        lines,
        [
            "level",
            instance_count(found).alias("n_matches"),
            longest_instance_chars(found).alias("match_chars"),
        ],
    )


def pattern_match_instances(lines: DataFrame, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """One row per instance: ``match_index`` (from 1), 1-based ``match_start``, text and length."""
    # Instances are found once per distinct line, after copies are dropped.
    with_found = parsed_lines(lines, ["message"]).select(
        *LINE_KEY, instances("message", pattern).alias("_found"), "message"
    )
    with_found = with_found.withColumn("_starts", instance_starts("message", F.col("_found")))
    return with_found.where(F.size("_found") > 0).select(
        *LINE_KEY,
        F.inline(
            F.arrays_zip(
                F.sequence(F.lit(1), F.size("_found")).alias("match_index"),
                F.col("_starts").alias("match_start"),
                F.col("_found").alias("instance"),
            )
        ),
    ).select(
        *LINE_KEY,
        F.col("match_index").cast("int"),
        F.col("match_start").cast("int"),
        "instance",
        F.length("instance").cast("int").alias("match_chars"),
    )


def tag_level_mismatches(lines: DataFrame, tags=None) -> DataFrame:
    """Valid lines whose tag (first tag word anywhere) differs from the parsed level."""
    mism = parsed_lines(lines, ["level", tag_level("line", tags).alias("tag_level")])
    return mism.where(~F.col("tag_level").eqNullSafe(F.col("level")))


def parsed_level_counts(lines: DataFrame) -> DataFrame:
    """Valid lines per parsed level."""
    return parsed_lines(lines, ["level"]).groupBy("level").agg(F.count(F.lit(1)).alias("n_messages"))


def message_length_stats_by_level(lines: DataFrame) -> DataFrame:
    """Per parsed level: count, shortest, longest and mean message length."""
    return (
        message_length(lines)
        .groupBy("level")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("message_chars").cast("int").alias("min_chars"),
            F.max("message_chars").cast("int").alias("max_chars"),
            F.avg("message_chars").cast("double").alias("avg_chars"),
        )
    )


def pattern_lines_by_level(lines: DataFrame, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """Per parsed level: lines, lines with an instance, and instances."""
    return (
        pattern_matches(lines, pattern)
        .groupBy("level")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("n_matches") > 0).alias("n_with_match"),
            F.sum("n_matches").cast("long").alias("n_matches"),
        )
    )


def longest_match_by_level(matches: DataFrame) -> DataFrame:
    """Per level, the longest instance and the longest message holding one that long.

    ``matches`` has ``level, match_chars, message_chars``. Both lengths are
    packed into one long so the maximum stays a hash aggregation.
    """
    packed = F.col("match_chars").cast("long") * F.lit(1 << 32) + F.col("message_chars").cast("long")
    best = (
        matches.where(F.col("match_chars").isNotNull())
        .groupBy("level")
        .agg(F.max(packed).alias("_best"))
    )
    return best.select(
        "level",
        F.floor(F.col("_best") / F.lit(1 << 32)).cast("int").alias("match_chars"),
        F.pmod(F.col("_best"), F.lit(1 << 32)).cast("int").alias("message_chars"),
    )


def longest_match_by_parsed_level(lines: DataFrame, pattern: str = DESIGNATED_PATTERN) -> DataFrame:
    """:func:`longest_match_by_level` over valid parsed lines."""
    found = instances("message", pattern)
    matches = parsed_lines(
        lines,
        [
            "level",
            longest_instance_chars(found).alias("match_chars"),
            F.length("message").cast("int").alias("message_chars"),
        ],
    )
    return longest_match_by_level(matches)


def level_distribution(lines: DataFrame, minutes: int = 3) -> DataFrame:
    """Valid lines per clock-aligned window (from midnight, half-open) and parsed level."""
    rows = parsed_lines(lines, ["level", "ts"])
    return (
        rows.groupBy(clock_window_start("ts", minutes).alias("window_start"), "level")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def level_share_by_day(lines: DataFrame) -> DataFrame:
    """Per day and parsed level: count and share of the day's valid lines."""
    counts = parsed_lines(lines, ["log_date", "level"]).groupBy("log_date", "level").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    # The window runs over the small per-(day, level) table, not over lines.
    day_total = F.sum("n_messages").over(Window.partitionBy("log_date"))
    return counts.withColumn("share", (F.col("n_messages") / day_total).cast("double"))


def error_rate_by_hour(lines: DataFrame) -> DataFrame:
    """Per hour: valid lines, those with parsed level ERROR, and their ratio."""
    rows = parsed_lines(lines, ["ts", "level"])
    return (
        rows.groupBy(clock_window_start("ts", 60).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("level") == "ERROR").alias("n_errors"),
        )
        .withColumn("error_rate", (F.col("n_errors") / F.col("n_lines")).cast("double"))
    )


def thread_activity(lines: DataFrame) -> DataFrame:
    """Per day and thread: messages and first and last time."""
    rows = parsed_lines(lines, ["log_date", "thread", "ts"])
    return rows.groupBy("log_date", "thread").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def logger_level_matrix(lines: DataFrame) -> DataFrame:
    """Valid lines per (logger, parsed level); a missing logger is its own group."""
    rows = parsed_lines(lines, ["logger", "level"])
    return rows.groupBy("logger", "level").agg(F.count(F.lit(1)).alias("n_messages"))


def duplicate_messages(lines: DataFrame) -> DataFrame:
    """Message texts held by two or more valid lines, with line and host counts.

    Aggregating (message, host) first keeps a hot message (a banner every host
    writes) to one partial row per host and partition before the shuffle.
    """
    rows = parsed_lines(lines, ["message", "host"])
    per_host = rows.groupBy("message", "host").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_host.groupBy("message")
        .agg(F.sum("n").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_hosts"))
        .where(F.col("n_lines") >= 2)
    )


def approx_message_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per parsed level: exact count and approximate median, p90 and p99 of message length."""
    q = F.percentile_approx("message_chars", [0.5, 0.9, 0.99], accuracy)
    return (
        message_length(lines)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q"))
        .select(
            "level",
            "n_messages",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_distinct_messages_by_level(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per parsed level: exact line count and a HyperLogLog++ estimate of distinct messages."""
    rows = parsed_lines(lines, ["level", "message"])
    return rows.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("message", rsd).cast("long").alias("approx_distinct"),
    )


def file_time_span(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid lines, first and last valid time, largest line number."""
    rows = parsed_lines(lines, ["host", "log_date", "is_valid", "ts"], valid_only=False)
    # host and log_date are functions of the file path, so they group for free.
    return rows.groupBy("source_file", "host", "log_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_valid").alias("n_valid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("line_no").cast("int").alias("max_line_no"),
    )


def invalid_reason(line: str | Column = "line") -> Column:
    """Why a line that does not parse was rejected (first rule that applies)."""
    line = F.col(line) if isinstance(line, str) else line
    h = F.substring(line, 1, 2).cast("int")
    m = F.substring(line, 4, 2).cast("int")
    s = F.substring(line, 7, 2).cast("int")
    return (
        F.when(line == "", F.lit("empty"))
        .when(line_matches_layout(line) & ((h > 23) | (m > 59) | (s > 59)), F.lit("bad_clock"))
        .when(line.startswith("\t") | line.startswith(" "), F.lit("continuation"))
        .otherwise(F.lit("unparsed"))
    )


def invalid_line_summary(lines: DataFrame) -> DataFrame:
    """Per file and reason: invalid lines and the first such line number."""
    bad = distinct_file_lines(
        lines.where(~line_is_valid("line")).select(*LINE_KEY, invalid_reason("line").alias("reason"))
    )
    return bad.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").cast("int").alias("first_line_no")
    )


def late_arrivals(lines: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Valid lines whose first copy arrived more than ``limit_ms`` after their time."""
    parsed = parse_logs(lines.where(line_is_valid("line")), assume_valid=True)
    first = parsed.groupBy(*LINE_KEY, "ts").agg(F.min("ingested_at").alias("first_ingested_at"))
    return (
        first.withColumn("delay_ms", millis_between("first_ingested_at", "ts"))
        .where(F.col("delay_ms") > F.lit(limit_ms))
        .select(*LINE_KEY, "ts", "first_ingested_at", "delay_ms")
    )


def out_of_order_lines(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Valid lines whose time is earlier than the latest time of valid lines above them.

    Files are cut into blocks of ``block_lines`` line numbers: a running max
    inside each block, a prefix max over the per-block maxima of earlier
    blocks, and the larger of the two is the latest earlier time.
    """
    rows = parsed_lines(lines, ["ts"]).withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    within = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_block", F.max("ts").over(within))
    blocks = rows.groupBy("source_file", "_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source_file", "_block", F.max("_block_max").over(earlier).alias("_prev_blocks"))
    joined = rows.join(blocks, ["source_file", "_block"])
    prev_max = F.greatest("_prev_in_block", "_prev_blocks")
    return (
        joined.withColumn("prev_max_ts", prev_max)
        .where(F.col("ts") < F.col("prev_max_ts"))
        .select(*LINE_KEY, "ts", "prev_max_ts")
    )


def consecutive_gaps(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = LINE_KEY) -> DataFrame:
    """Milliseconds between consecutive rows of each group, ordered by ``ts`` then ``order``.

    Rows are bucketed by their second of day: gaps inside a second come from
    a window over that second only; the gap into a second comes from the
    previous non-empty second's last time, found with a window over the
    per-second table (at most 86,400 rows per day). ``keys`` must pin a day.
    """
    rows = rows.withColumn("_sec", seconds_of_day("ts"))
    inner = Window.partitionBy(*keys, "_sec").orderBy("ts", *order)
    within = rows.select(*keys, millis_between(F.col("ts"), F.lag("ts").over(inner)).alias("gap_ms"))
    seconds = rows.groupBy(*keys, "_sec").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    prev = Window.partitionBy(*keys).orderBy("_sec")
    across = seconds.select(*keys, millis_between(F.col("_first"), F.lag("_last").over(prev)).alias("gap_ms"))
    return within.unionByName(across).where(F.col("gap_ms").isNotNull())


def message_gaps_by_host(lines: DataFrame, in_range: tuple[int, int] = (1000, 10000)) -> DataFrame:
    """Per host and day: gap count, min, max, mean and share within ``[lo, hi)`` ms."""
    lo, hi = in_range
    rows = parsed_lines(lines, ["host", "log_date", "ts"])
    gaps = consecutive_gaps(rows, ["host", "log_date"])
    return gaps.groupBy("host", "log_date").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.min("gap_ms").alias("min_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"),
        F.avg("gap_ms").cast("double").alias("avg_gap_ms"),
        (F.count_if((F.col("gap_ms") >= lo) & (F.col("gap_ms") < hi)) / F.count(F.lit(1))).cast("double").alias("in_range"),
    )


# A blank-separated token that holds a digit. The lookbehind tries each token once, from its first character.
VARIABLE_TOKEN = r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r0-9]*+[0-9][^ \t\n\x0B\f\r]*+"

# Shares of the levels among generated messages.
EXPECTED_SHARES = {"INFO": 0.70, "WARN": 0.19, "DEBUG": 0.10, "ERROR": 0.01}


def message_template_counts(lines: DataFrame) -> DataFrame:
    """Messages grouped by shape: tokens with a digit become ``<*>``, everything else stays.

    Per template: valid lines, different messages and different hosts. Lines collapse to one row per
    message and host first, so a frequent template is spread over its messages.
    """
    texts = parsed_lines(lines, ["host", "message"]).groupBy("message", "host").agg(F.count(F.lit(1)).alias("n"))
    return texts.groupBy(F.regexp_replace("message", VARIABLE_TOKEN, "<*>").alias("template")).agg(
        F.sum("n").alias("n_lines"),
        F.count_distinct("message").alias("n_messages"),
        F.count_distinct("host").alias("n_hosts"),
    )


def level_mix_deviation(lines: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """Per host and day, the chi-square distance of the level counts from the expected ``shares``.

    Only lines of the listed levels take part; a level without lines counts as 0.
    """
    shares = shares or EXPECTED_SHARES
    rows = parsed_lines(lines, ["host", "log_date", "level"]).where(F.col("level").isin(*shares))
    counts = {level: F.count_if(F.col("level") == level) for level in shares}
    n = F.count(F.lit(1))
    terms = [(counts[level] - n * F.lit(p)) ** 2 / (n * F.lit(p)) for level, p in shares.items()]
    return rows.groupBy("host", "log_date").agg(n.alias("n_lines"), sum(terms[1:], terms[0]).alias("chi_square"))


def error_context(lines: DataFrame, tag: str = "ERROR", reach: int = 5) -> DataFrame:
    """Every line holding ``tag`` with the lines up to ``reach`` before and after it in its file.

    Each hit asks for its neighbours by line number, so the join is on single file lines and a large
    file or a burst of errors does not gather in one task.
    """
    file_lines = distinct_file_lines(lines.select(*LINE_KEY, "line"))
    hits = distinct_file_lines(lines.where(has_tag("line", tag)).select(*LINE_KEY))
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    wanted = hits.select("source_file", F.col("line_no").alias("error_line_no"), offsets.alias("line_offset"))
    wanted = wanted.withColumn("line_no", F.col("error_line_no") + F.col("line_offset"))
    return wanted.join(file_lines, list(LINE_KEY)).select("source_file", "error_line_no", "line_offset", "line")


def daily_arrival_progress(lines: DataFrame) -> DataFrame:
    """Per log day, how many of its file lines had first arrived by the end of each arrival day."""
    arrivals = lines.groupBy(*LINE_KEY, "log_date").agg(F.min("ingested_at").alias("arrived"))
    per_day = arrivals.groupBy("log_date", F.to_date("arrived").alias("arrival_date")).agg(F.count(F.lit(1)).alias("n_new"))
    day = Window.partitionBy("log_date")
    so_far = F.sum("n_new").over(day.orderBy("arrival_date"))
    return per_day.select(
        "log_date", "arrival_date", "n_new", so_far.alias("n_so_far"), (so_far / F.sum("n_new").over(day)).alias("share_so_far")
    )
