"""Reference SQL (DuckDB dialect) for the jobs over ``log_lines``.

Each constant states, independently of the Spark code, what one job
returns; the test suite runs it on DuckDB over the same Parquet tables and
compares. The shared parts spell out the line rules once:

- a file line is a distinct ``(source_file, line_no)``; copies share ``value``;
- ``line`` is ``value`` without one leading U+FEFF and one trailing CR;
- ``log_date`` is the last ``yyyy-MM-dd`` in the path, else 1970-01-01;
- a line is valid when it matches the layout with a real clock.
"""

from __future__ import annotations

from loglens.operators.parse import VALID_LINE_PATTERN

__all__ = ["VALID_LINE_PATTERN", "DESIGNATED"]

DESIGNATED = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

_FILE_LINES = r"""
file_lines AS (
    SELECT source_file, line_no, host,
           substr(value,
                  1 + CAST(starts_with(value, chr(65279)) AS INTEGER),
                  length(value) - CAST(starts_with(value, chr(65279)) AS INTEGER)
                                - CAST(ends_with(value, chr(13)) AS INTEGER)) AS line,
           coalesce(try_cast(regexp_extract(source_file, '.*(\d{4}-\d{2}-\d{2})', 1) AS DATE),
                    DATE '1970-01-01') AS log_date
    FROM (SELECT DISTINCT source_file, line_no, host, value FROM log_lines)
),
tagged AS (
    SELECT *,
           CASE WHEN contains(line, 'INFO') THEN 'INFO'
                WHEN contains(line, 'WARN') THEN 'WARN'
                WHEN contains(line, 'DEBUG') THEN 'DEBUG'
                WHEN contains(line, 'ERROR') THEN 'ERROR' END AS tag_level
    FROM file_lines
)"""

_LOGS = (
    _FILE_LINES
    + r""",
checked AS (
    SELECT *, regexp_matches(line, '{p}') AS is_valid FROM file_lines
),
logs AS (
    SELECT source_file, line_no, host, log_date, line, is_valid,
           CASE WHEN is_valid THEN CAST(log_date AS TIMESTAMP) + to_milliseconds(
                (CAST(substr(line, 1, 2) AS BIGINT) * 3600 + CAST(substr(line, 4, 2) AS BIGINT) * 60
                 + CAST(substr(line, 7, 2) AS BIGINT)) * 1000 + CAST(substr(line, 10, 3) AS BIGINT)) END AS ts,
           CASE WHEN is_valid THEN regexp_extract(line, '{p}', 2) END AS thread,
           CASE WHEN is_valid THEN regexp_extract(line, '{p}', 3) END AS level,
           CASE WHEN is_valid THEN nullif(regexp_extract(line, '{p}', 4), '') END AS logger,
           CASE WHEN is_valid THEN regexp_extract(line, '{p}', 5) END AS message
    FROM checked
),
valid_logs AS (SELECT * FROM logs WHERE is_valid)""".replace("{p}", VALID_LINE_PATTERN)
)


def _with(ctes: str, body: str) -> str:
    return "WITH RECURSIVE " + ctes.strip() + "\n" + body.strip() + "\n"


READ_LOG_LINES_SQL = _with(_FILE_LINES, "SELECT source_file, line_no, log_date, line AS value FROM file_lines")

CLASSIFY_LEVEL_SQL = _with(_FILE_LINES, "SELECT source_file, line_no, tag_level FROM tagged")

FILTER_TAG_SQL = _with(_FILE_LINES, "SELECT source_file, line_no, line FROM file_lines WHERE contains(line, 'ERROR')")

TOKEN_LENGTH_SQL = _with(
    _FILE_LINES,
    r"""SELECT source_file, line_no,
       CAST(length(string_split_regex(line, '[ \t\n\x0B\f\r]+')[6]) AS INTEGER) AS token_chars
FROM file_lines""",
)

SECOND_OF_DAY_SQL = _with(
    _FILE_LINES,
    r"""SELECT source_file, line_no,
       CASE WHEN regexp_matches(substr(line, 1, 8), '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN CAST(substr(line, 1, 2) AS INTEGER) * 3600 + CAST(substr(line, 4, 2) AS INTEGER) * 60
                 + CAST(substr(line, 7, 2) AS INTEGER) END AS second_of_day
FROM file_lines""",
)

COUNT_BY_LEVEL_SQL = _with(
    _FILE_LINES,
    "SELECT tag_level AS level, count(*) AS n_messages FROM tagged WHERE tag_level IS NOT NULL GROUP BY 1",
)

COUNT_BY_LEVEL_PER_DAY_SQL = _with(
    _FILE_LINES,
    "SELECT log_date, tag_level AS level, count(*) AS n_messages FROM tagged WHERE tag_level IS NOT NULL GROUP BY 1, 2",
)

COUNT_BY_LEVEL_PER_HOST_SQL = _with(
    _FILE_LINES,
    "SELECT host, tag_level AS level, count(*) AS n_messages FROM tagged WHERE tag_level IS NOT NULL GROUP BY 1, 2",
)

CHARS_BY_LEVEL_SQL = _with(
    _FILE_LINES,
    r"""SELECT tag_level AS level,
       CAST(sum(coalesce(length(string_split_regex(line, '[ \t\n\x0B\f\r]+')[6]), 0)) AS BIGINT) AS total_chars
FROM tagged WHERE tag_level IS NOT NULL GROUP BY 1""",
)

PARSE_LOGS_SQL = _with(
    _LOGS,
    "SELECT source_file, line_no, host, log_date, line, is_valid, ts, thread, level, logger, message FROM logs",
)

MESSAGE_LENGTH_SQL = _with(
    _LOGS,
    "SELECT source_file, line_no, level, CAST(length(message) AS INTEGER) AS message_chars FROM valid_logs",
)

PARSED_LEVEL_COUNTS_SQL = _with(_LOGS, "SELECT level, count(*) AS n_messages FROM valid_logs GROUP BY 1")

MESSAGE_LENGTH_STATS_BY_LEVEL_SQL = _with(
    _LOGS,
    """SELECT level, count(*) AS n_messages,
       CAST(min(length(message)) AS INTEGER) AS min_chars,
       CAST(max(length(message)) AS INTEGER) AS max_chars,
       avg(length(message)) AS avg_chars
FROM valid_logs GROUP BY 1""",
)

PATTERN_MATCHES_SQL = _with(
    _LOGS,
    f"""SELECT source_file, line_no, level,
       CAST(len(regexp_extract_all(message, '{DESIGNATED}')) AS INTEGER) AS n_matches,
       CAST(list_max(list_transform(regexp_extract_all(message, '{DESIGNATED}'), lambda x: length(x))) AS INTEGER) AS match_chars
FROM valid_logs""",
)

PATTERN_LINES_BY_LEVEL_SQL = _with(
    _LOGS,
    f"""SELECT level, count(*) AS n_lines,
       count(*) FILTER (WHERE len(regexp_extract_all(message, '{DESIGNATED}')) > 0) AS n_with_match,
       CAST(sum(len(regexp_extract_all(message, '{DESIGNATED}'))) AS BIGINT) AS n_matches
FROM valid_logs GROUP BY 1""",
)

LONGEST_MATCH_BY_LEVEL_SQL = _with(
    _LOGS,
    f"""SELECT level, CAST(max_by(m, m * 4294967296 + n) AS INTEGER) AS match_chars,
       CAST(max_by(n, m * 4294967296 + n) AS INTEGER) AS message_chars
FROM (SELECT level,
             CAST(list_max(list_transform(regexp_extract_all(message, '{DESIGNATED}'), lambda x: length(x))) AS BIGINT) AS m,
             CAST(length(message) AS BIGINT) AS n
      FROM valid_logs)
WHERE m IS NOT NULL GROUP BY 1""",
)

LEVEL_DISTRIBUTION_SQL = _with(
    _LOGS,
    """SELECT date_trunc('day', ts) + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 3) * 3 AS BIGINT)) AS window_start,
       level, count(*) AS n_messages
FROM valid_logs GROUP BY 1, 2""",
)

ERROR_RATE_BY_HOUR_SQL = _with(
    _LOGS,
    """SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS error_rate
FROM valid_logs GROUP BY 1""",
)

THREAD_ACTIVITY_SQL = _with(
    _LOGS,
    """SELECT log_date, thread, count(*) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_logs GROUP BY 1, 2""",
)

LOGGER_LEVEL_MATRIX_SQL = _with(_LOGS, "SELECT logger, level, count(*) AS n_messages FROM valid_logs GROUP BY 1, 2")

LEVEL_SHARE_BY_DAY_SQL = _with(
    _LOGS,
    """SELECT log_date, level, n_messages, CAST(n_messages AS DOUBLE) / sum(n_messages) OVER (PARTITION BY log_date) AS share
FROM (SELECT log_date, level, count(*) AS n_messages FROM valid_logs GROUP BY 1, 2)""",
)

DUPLICATE_MESSAGES_SQL = _with(
    _LOGS,
    """SELECT message, count(*) AS n_lines, count(DISTINCT host) AS n_hosts
FROM valid_logs GROUP BY 1 HAVING count(*) >= 2""",
)

TAG_LEVEL_MISMATCHES_SQL = _with(
    _LOGS,
    """SELECT source_file, line_no, level,
       CASE WHEN contains(line, 'INFO') THEN 'INFO' WHEN contains(line, 'WARN') THEN 'WARN'
            WHEN contains(line, 'DEBUG') THEN 'DEBUG' WHEN contains(line, 'ERROR') THEN 'ERROR' END AS tag_level
FROM valid_logs
WHERE tag_level IS DISTINCT FROM level""",
)

FILE_TIME_SPAN_SQL = _with(
    _LOGS,
    """SELECT source_file, any_value(host) AS host, any_value(log_date) AS log_date, count(*) AS n_lines,
       count(*) FILTER (WHERE is_valid) AS n_valid, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(max(line_no) AS INTEGER) AS max_line_no
FROM logs GROUP BY 1""",
)

INVALID_LINE_SUMMARY_SQL = _with(
    _LOGS,
    r"""SELECT source_file, reason, count(*) AS n_lines, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM (
  SELECT source_file, line_no,
         CASE WHEN line = '' THEN 'empty'
              WHEN regexp_matches(line, '^(\d{2}:\d{2}:\d{2}\.\d{3}) \[(.*?)\] ([A-Z]+) +(?:([^\s-]\S*) )?-(?: (.*))?$')
                   AND (CAST(substr(line, 1, 2) AS INTEGER) > 23 OR CAST(substr(line, 4, 2) AS INTEGER) > 59
                        OR CAST(substr(line, 7, 2) AS INTEGER) > 59) THEN 'bad_clock'
              WHEN starts_with(line, chr(9)) OR starts_with(line, ' ') THEN 'continuation'
              ELSE 'unparsed' END AS reason
  FROM logs WHERE NOT is_valid)
GROUP BY 1, 2""",
)

LATE_ARRIVALS_SQL = _with(
    _LOGS,
    """SELECT v.source_file, v.line_no, v.ts, f.first_ingested_at,
       CAST(floor(date_diff('microsecond', v.ts, f.first_ingested_at) / 1000) AS BIGINT) AS delay_ms
FROM valid_logs v
JOIN (SELECT source_file, line_no, min(ingested_at) AS first_ingested_at FROM log_lines GROUP BY 1, 2) f
  USING (source_file, line_no)
WHERE floor(date_diff('microsecond', v.ts, f.first_ingested_at) / 1000) > 3600000""",
)

OUT_OF_ORDER_LINES_SQL = _with(
    _LOGS,
    """SELECT source_file, line_no, ts, prev_max_ts FROM (
  SELECT source_file, line_no, ts,
         max(ts) OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
  FROM valid_logs)
WHERE ts < prev_max_ts""",
)

MESSAGE_GAPS_BY_HOST_SQL = _with(
    _LOGS,
    """SELECT host, log_date, count(*) AS n_gaps, min(g) AS min_gap_ms, max(g) AS max_gap_ms, avg(g) AS avg_gap_ms,
       CAST(count(*) FILTER (WHERE g >= 1000 AND g < 10000) AS DOUBLE) / count(*) AS in_range
FROM (
  SELECT host, log_date,
         CAST(floor(date_diff('microsecond',
               lag(ts) OVER (PARTITION BY host, log_date ORDER BY ts, source_file, line_no), ts) / 1000) AS BIGINT) AS g
  FROM valid_logs)
WHERE g IS NOT NULL GROUP BY 1, 2""",
)

DEDUPE_LINES_SQL = """SELECT source_file, line_no,
       arg_min(line_id, (ingested_at, line_id)) AS line_id, any_value(host) AS host,
       min(ingested_at) AS ingested_at, any_value(value) AS value, count(*) AS n_copies
FROM log_lines GROUP BY 1, 2
"""

REDELIVERY_SUMMARY_SQL = """SELECT host, sum(rows) AS n_rows, count(*) AS n_file_lines,
       count(*) FILTER (WHERE ids >= 2) AS n_redelivered, CAST(sum(rows - ids) AS BIGINT) AS n_exact_copies
FROM (SELECT host, source_file, line_no, count(*) AS rows, count(DISTINCT line_id) AS ids
      FROM log_lines GROUP BY 1, 2, 3)
GROUP BY 1
"""

# Anchored intervals: each day's seconds, a hop to the first second more
# than 180 s after each second, and the anchors as the chain of hops from
# the day's first second.
_ANCHORS = r""",
secs AS (
    SELECT {keys} date_trunc('second', ts) AS s, min(ts) AS first_ts,
           count(*) FILTER (WHERE contains(line, 'ERROR')) AS e
    FROM valid_logs GROUP BY ALL
),
hop AS MATERIALIZED (
    SELECT {akeys} a.s, b.s AS nxt
    FROM secs a ASOF JOIN secs b ON {join} AND a.s + INTERVAL 180 SECOND < b.s
),
anchors AS (
    SELECT {keys} min(s) AS s FROM secs GROUP BY ALL
    UNION ALL
    SELECT {hkeys} hop.nxt FROM anchors JOIN hop USING ({using} s)
)"""


def _anchors(keys: list[str]) -> str:
    return _ANCHORS.format(
        keys="".join(f"{k}, " for k in keys),
        akeys="".join(f"a.{k}, " for k in keys),
        hkeys="".join(f"anchors.{k}, " for k in keys),
        join=" AND ".join(f"a.{k} = b.{k}" for k in keys),
        using="".join(f"{k}, " for k in keys),
    )


_DAY_ANCHORS = _LOGS + _anchors(["log_date"])
_HOST_DAY_ANCHORS = _LOGS + _anchors(["host", "log_date"])

ERRORS_BY_INTERVAL_SQL = _with(
    _DAY_ANCHORS,
    """SELECT min(x.first_ts) AS interval_start, CAST(sum(x.e) AS BIGINT) AS n_errors
FROM secs x ASOF JOIN anchors a ON x.log_date = a.log_date AND x.s >= a.s
GROUP BY a.log_date, a.s HAVING sum(x.e) > 0""",
)

ERRORS_BY_INTERVAL_PER_HOST_SQL = _with(
    _HOST_DAY_ANCHORS,
    """SELECT a.host, min(x.first_ts) AS interval_start, CAST(sum(x.e) AS BIGINT) AS n_errors
FROM secs x ASOF JOIN anchors a ON x.host = a.host AND x.log_date = a.log_date AND x.s >= a.s
GROUP BY a.host, a.log_date, a.s HAVING sum(x.e) > 0""",
)

INTERVAL_LABEL_SQL = _with(
    _DAY_ANCHORS,
    """SELECT a.log_date, min(x.first_ts) AS interval_start, strftime(min(x.first_ts), '%H:%M:%S.%g') || '3min block' AS interval_label
FROM secs x ASOF JOIN anchors a ON x.log_date = a.log_date AND x.s >= a.s
GROUP BY a.log_date, a.s""",
)

ANCHORED_INTERVALS_SQL = _with(
    _DAY_ANCHORS
    + """,
starts AS (
    SELECT a.log_date, a.s, min(x.first_ts) AS interval_start
    FROM secs x ASOF JOIN anchors a ON x.log_date = a.log_date AND x.s >= a.s
    GROUP BY a.log_date, a.s
)""",
    """SELECT v.source_file, v.line_no, v.log_date, v.ts, st.interval_start
FROM valid_logs v ASOF JOIN starts st ON v.log_date = st.log_date AND date_trunc('second', v.ts) >= st.s""",
)

ANCHORED_LEVEL_DISTRIBUTION_SQL = _with(
    _DAY_ANCHORS
    + """,
starts AS (
    SELECT a.log_date, a.s, min(x.first_ts) AS interval_start
    FROM secs x ASOF JOIN anchors a ON x.log_date = a.log_date AND x.s >= a.s
    GROUP BY a.log_date, a.s
)""",
    """SELECT st.interval_start, v.level, count(*) AS n_messages
FROM valid_logs v ASOF JOIN starts st ON v.log_date = st.log_date AND date_trunc('second', v.ts) >= st.s
GROUP BY 1, 2""",
)

_ERRORS = (
    _DAY_ANCHORS
    + """,
errs AS (
    SELECT a.log_date, min(x.first_ts) AS interval_start, CAST(sum(x.e) AS BIGINT) AS n_errors
    FROM secs x ASOF JOIN anchors a ON x.log_date = a.log_date AND x.s >= a.s
    GROUP BY a.log_date, a.s HAVING sum(x.e) > 0
)"""
)

DAILY_ERROR_PEAK_SQL = _with(
    _ERRORS,
    """SELECT log_date, interval_start, n_errors FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY n_errors DESC, interval_start) AS r FROM errs)
WHERE r = 1""",
)

TOP_ERROR_INTERVALS_SQL = _with(
    _ERRORS,
    """SELECT CAST(row_number() OVER (ORDER BY n_errors DESC, interval_start) AS BIGINT) AS rank, interval_start, n_errors
FROM errs ORDER BY n_errors DESC, interval_start LIMIT 10""",
)

TOP_ERROR_INTERVALS_PER_HOST_SQL = _with(
    _HOST_DAY_ANCHORS
    + """,
errs AS (
    SELECT a.host, min(x.first_ts) AS interval_start, CAST(sum(x.e) AS BIGINT) AS n_errors
    FROM secs x ASOF JOIN anchors a ON x.host = a.host AND x.log_date = a.log_date AND x.s >= a.s
    GROUP BY a.host, a.log_date, a.s HAVING sum(x.e) > 0
)""",
    """SELECT host, CAST(r AS INTEGER) AS rank, interval_start, n_errors FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY n_errors DESC, interval_start) AS r FROM errs)
WHERE r <= 3""",
)

# Instance positions: the k-th instance is the first occurrence of its text
# after the end of the (k-1)-th.
PATTERN_MATCH_INSTANCES_SQL = _with(
    _LOGS
    + f""",
found AS (
    SELECT source_file, line_no, message, regexp_extract_all(message, '{DESIGNATED}') AS arr FROM valid_logs
),
walk AS (
    SELECT source_file, line_no, message, arr, 1 AS k, CAST(instr(message, arr[1]) AS BIGINT) AS start
    FROM found WHERE len(arr) > 0
    UNION ALL
    SELECT source_file, line_no, message, arr, k + 1,
           start + length(arr[k]) - 1 + instr(substr(message, start + length(arr[k])), arr[k + 1])
    FROM walk WHERE k < len(arr)
)""",
    """SELECT source_file, line_no, CAST(k AS INTEGER) AS match_index, CAST(start AS INTEGER) AS match_start,
       arr[k] AS instance, CAST(length(arr[k]) AS INTEGER) AS match_chars
FROM walk""",
)

ERROR_BURST_SPANS_SQL = _with(
    _HOST_DAY_ANCHORS
    + """,
ivals AS (
    SELECT a.host, a.log_date, min(x.first_ts) AS interval_start, sum(x.e) AS n_errors
    FROM secs x ASOF JOIN anchors a ON x.host = a.host AND x.log_date = a.log_date AND x.s >= a.s
    GROUP BY a.host, a.log_date, a.s
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY host, log_date ORDER BY interval_start) AS pos FROM ivals
),
runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY host, log_date ORDER BY interval_start) AS run
    FROM marked WHERE n_errors >= 5
)""",
    """SELECT host, log_date, min(interval_start) AS span_start, max(interval_start) AS last_interval_start,
       count(*) AS n_intervals, CAST(sum(n_errors) AS BIGINT) AS n_errors
FROM runs GROUP BY host, log_date, run""",
)

_BOTH_TABLES = "FROM (SELECT * FROM log_lines UNION ALL SELECT * FROM worker_lines))"
_ALL_LOGS = _LOGS.replace("FROM log_lines)", _BOTH_TABLES)

_SESSIONS = (
    _ALL_LOGS
    + """,
numbered AS (
    SELECT *, coalesce(message = 'Log generator session started...', false) AS opens,
           CAST(sum(CASE WHEN message = 'Log generator session started...' THEN 1 ELSE 0 END)
                OVER (PARTITION BY source_file ORDER BY line_no) AS INTEGER) AS session_no
    FROM {rows}
)"""
)

SESSION_REPORT_SQL = _with(
    _SESSIONS.replace("{rows}", "(SELECT l.*, t.tag_level FROM logs l JOIN tagged t USING (source_file, line_no))"),
    """SELECT source_file, session_no, min(host) AS host, max(CASE WHEN opens THEN ts END) AS started_at,
       max(ts) AS last_ts, count(*) AS n_lines,
       count(*) FILTER (tag_level = 'INFO') AS n_info, count(*) FILTER (tag_level = 'WARN') AS n_warn,
       count(*) FILTER (tag_level = 'DEBUG') AS n_debug, count(*) FILTER (tag_level = 'ERROR') AS n_error,
       coalesce(bool_or(message = 'Shutting down emitter, bye'), false) AS finished
FROM numbered GROUP BY source_file, session_no""",
)

FIRST_ERROR_AFTER_START_SQL = _with(
    _SESSIONS.replace("{rows}", "valid_logs"),
    """SELECT source_file, session_no, min(host) AS host, max(CASE WHEN opens THEN ts END) AS started_at,
       min(line_no) FILTER (contains(line, 'ERROR')) AS error_line_no,
       arg_min(ts, line_no) FILTER (contains(line, 'ERROR')) AS error_at,
       date_diff('millisecond', max(CASE WHEN opens THEN ts END),
                 arg_min(ts, line_no) FILTER (contains(line, 'ERROR'))) AS delay_ms
FROM numbered WHERE session_no > 0 GROUP BY source_file, session_no""",
)

MESSAGE_TEMPLATE_COUNTS_SQL = _with(
    _ALL_LOGS,
    r"""SELECT regexp_replace(message, '[^ \t\n\x0B\f\r]*[0-9][^ \t\n\x0B\f\r]*', '<*>', 'g') AS template,
       count(*) AS n_lines, count(DISTINCT message) AS n_messages, count(DISTINCT host) AS n_hosts
FROM valid_logs GROUP BY template""",
)

LEVEL_MIX_DEVIATION_SQL = _with(
    _LOGS
    + """,
shares(level, p) AS (VALUES ('INFO', 0.7::DOUBLE), ('WARN', 0.19::DOUBLE), ('DEBUG', 0.1::DOUBLE), ('ERROR', 0.01::DOUBLE)),
totals AS (SELECT host, log_date, count(*) AS n FROM valid_logs JOIN shares USING (level) GROUP BY host, log_date),
counts AS (SELECT host, log_date, level, count(*) AS c FROM valid_logs GROUP BY host, log_date, level)""",
    """SELECT host, log_date, n AS n_lines, sum((coalesce(c, 0) - n * p) ^ 2 / (n * p)) AS chi_square
FROM totals CROSS JOIN shares LEFT JOIN counts USING (host, log_date, level) GROUP BY host, log_date, n""",
)

ERROR_CONTEXT_SQL = _with(
    _FILE_LINES,
    """SELECT e.source_file, e.line_no AS error_line_no, x.line_no - e.line_no AS line_offset, x.line
FROM file_lines e JOIN file_lines x ON x.source_file = e.source_file AND x.line_no BETWEEN e.line_no - 5 AND e.line_no + 5
WHERE contains(e.line, 'ERROR')""",
)

DAILY_ARRIVAL_PROGRESS_SQL = _with(
    _FILE_LINES
    + """,
arrived AS (
    SELECT f.log_date, CAST(a.first_at AS DATE) AS arrival_date, count(*) AS n
    FROM file_lines f
    JOIN (SELECT source_file, line_no, min(ingested_at) AS first_at FROM log_lines GROUP BY ALL) a USING (source_file, line_no)
    GROUP BY ALL
)""",
    """SELECT a.log_date, a.arrival_date, a.n AS n_new, CAST(sum(b.n) FILTER (b.arrival_date <= a.arrival_date) AS BIGINT) AS n_so_far,
       sum(b.n) FILTER (b.arrival_date <= a.arrival_date) / sum(b.n)::DOUBLE AS share_so_far
FROM arrived a JOIN arrived b USING (log_date) GROUP BY a.log_date, a.arrival_date, a.n""",
)

STACK_TRACES_SQL = _with(
    _LOGS
    + r""",
marked AS (
    SELECT *, NOT is_valid AND regexp_matches(line, '^\t(at |\.\.\.)') AS is_frame FROM logs
),
runs AS (
    SELECT source_file, min(line_no) AS start, count(*) AS n, arg_min(line, line_no) AS top
    FROM (SELECT *, line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run FROM marked WHERE is_frame)
    GROUP BY source_file, run
)""",
    """SELECT h.source_file, h.line_no, split_part(h.line, ':', 1) AS exception, CAST(r.n AS INTEGER) AS n_frames,
       substr(r.top, 2) AS top_frame, b.ts AS record_ts, b.level AS record_level, b.message AS record_message
FROM runs r JOIN marked h ON h.source_file = r.source_file AND h.line_no = r.start - 1
LEFT JOIN valid_logs b ON b.source_file = r.source_file AND b.line_no = r.start - 2
WHERE NOT h.is_valid AND h.line <> ''""",
)

_ERRORS = (
    _ALL_LOGS
    + """,
errors AS (
    SELECT *, source_file IN (SELECT source_file FROM worker_lines) AS of_worker FROM valid_logs WHERE level = 'ERROR'
)"""
)

UPSTREAM_ERRORS_SQL = _with(
    _ERRORS
    + """,
sources AS (
    SELECT source_file, line_no, host, ts FROM errors WHERE NOT of_worker
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY source_file, line_no) = 1
)""",
    """SELECT w.source_file, w.line_no, w.host, w.ts, u.source_file AS upstream_file, u.line_no AS upstream_line_no,
       u.host AS upstream_host, u.ts AS upstream_ts, date_diff('millisecond', u.ts, w.ts) AS gap_ms
FROM (SELECT * FROM errors WHERE of_worker) w ASOF LEFT JOIN sources u ON w.ts >= u.ts""",
)

JOINT_ERROR_BURSTS_SQL = _with(
    _ERRORS
    + """,
marked AS (
    SELECT host, ts, coalesce(ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 3 MINUTE, true) AS opens
    FROM errors
),
runs AS (SELECT host, ts, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY host ORDER BY ts) AS run FROM marked),
bursts AS (SELECT host, min(ts) AS a, max(ts) AS b FROM runs GROUP BY host, run HAVING count(*) >= 5)""",
    """SELECT x.host AS host_a, y.host AS host_b, count(*) AS n_overlaps,
       CAST(sum(date_diff('millisecond', greatest(x.a, y.a), least(x.b, y.b))) AS BIGINT) AS overlap_ms,
       min(greatest(x.a, y.a)) AS first_at
FROM bursts x JOIN bursts y ON x.host < y.host AND x.a <= y.b AND y.a <= x.b GROUP BY ALL""",
)

ERROR_PRECURSORS_SQL = _with(
    _SESSIONS.replace("{rows}", "valid_logs")
    + r""",
shaped AS (
    SELECT *, regexp_replace(message, '[^ \t\n\x0B\f\r]*[0-9][^ \t\n\x0B\f\r]*', '<*>', 'g') AS template FROM numbered
),
leads AS (
    SELECT level, lag(template, 2) OVER s AS first_template, lag(template, 1) OVER s AS second_template, row_number() OVER s AS place
    FROM shaped WINDOW s AS (PARTITION BY source_file, session_no ORDER BY line_no)
)""",
    """SELECT first_template, second_template, count(*) AS n_followed, count(*) FILTER (level = 'ERROR') AS n_errors,
       count(*) FILTER (level = 'ERROR') / count(*) AS error_share
FROM leads WHERE place > 2 GROUP BY ALL HAVING count(*) FILTER (level = 'ERROR') > 0""",
)

MESSAGE_SEARCH_SQL = _with(
    _ALL_LOGS
    + r""",
searches(search, words) AS (
    VALUES ('connection refused', ['connection', 'refused']), ('Segment MISMATCH', ['segment', 'mismatch']),
           ('lease orders', ['lease', 'orders']), ('eu-west', ['eu', 'west']), ('状態', ['状態'])
),
worded AS (
    SELECT *, regexp_split_to_array(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS held
    FROM valid_logs
)""",
    """SELECT search, source_file, line_no, host, ts, level, message
FROM worded JOIN searches ON list_has_all(held, words)""",
)
