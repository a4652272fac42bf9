"""Reference SQL (DuckDB dialect) for the report and event jobs.

Report jobs return what they wrote; these queries state those rows
directly. Event rules: one row per ``event_id`` (copies are equal); the
clean level is the sent one without surrounding spaces or tabs, upper-cased,
and kept only when it is a known severity.
"""

from __future__ import annotations

from loglens.plans import line_sql

_EVENTS = r"""
ev AS (
    SELECT DISTINCT event_id, host, ts, thread, level AS raw_level, logger, message,
           CASE WHEN upper(trim(level, ' ' || chr(9))) IN ('INFO', 'WARN', 'DEBUG', 'ERROR', 'TRACE', 'FATAL')
                THEN upper(trim(level, ' ' || chr(9))) END AS level
    FROM app_events
),
usable AS (SELECT * FROM ev WHERE ts IS NOT NULL AND level IS NOT NULL),
rendered AS (
    SELECT event_id, ts, thread, raw_level, logger, message, CAST(ts AS DATE) AS log_date,
           strftime(ts, '%H:%M:%S.%g') || ' [' || thread || '] '
             || CASE WHEN length(raw_level) >= 5 THEN raw_level ELSE rpad(raw_level, 5, ' ') END || ' '
             || coalesce(logger || ' ', '') || '- ' || message AS value,
           strftime(ts, '%H:%M:%S.%g') || ' [' || thread || '] '
             || CASE WHEN length(raw_level) >= 5 THEN raw_level ELSE rpad(raw_level, 5, ' ') END || ' - ' || message AS short_value
    FROM ev
    WHERE ts IS NOT NULL AND thread IS NOT NULL AND raw_level IS NOT NULL AND message IS NOT NULL
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH RECURSIVE " + ctes.strip() + "\n" + body.strip() + "\n"


NORMALIZE_EVENT_LEVELS_SQL = _with(_EVENTS, "SELECT event_id, host, ts, raw_level, level FROM ev")

EVENTS_COUNT_BY_LEVEL_SQL = _with(_EVENTS, "SELECT host, level, count(*) AS n_events FROM ev GROUP BY 1, 2")

EVENTS_LEVEL_DISTRIBUTION_SQL = _with(
    _EVENTS,
    """SELECT date_trunc('day', ts) + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 3) * 3 AS BIGINT)) AS window_start,
       level, count(*) AS n_events
FROM usable GROUP BY 1, 2""",
)

EVENTS_LONGEST_MATCH_SQL = _with(
    _EVENTS,
    f"""SELECT level, CAST(max_by(m, m * 4294967296 + n) AS INTEGER) AS match_chars,
       CAST(max_by(n, m * 4294967296 + n) AS INTEGER) AS message_chars
FROM (SELECT level,
             CAST(list_max(list_transform(regexp_extract_all(message, '{line_sql.DESIGNATED}'), lambda x: length(x))) AS BIGINT) AS m,
             CAST(length(message) AS BIGINT) AS n
      FROM usable WHERE message IS NOT NULL)
WHERE m IS NOT NULL GROUP BY 1""",
)

EVENTS_ERROR_INTERVALS_SQL = _with(
    _EVENTS
    + r""",
secs AS (
    SELECT host, CAST(ts AS DATE) AS d, date_trunc('second', ts) AS s, min(ts) AS first_ts,
           count(*) FILTER (WHERE level = 'ERROR') AS e
    FROM usable GROUP BY ALL
),
hop AS MATERIALIZED (
    SELECT a.host, a.d, a.s, b.s AS nxt
    FROM secs a ASOF JOIN secs b ON a.host = b.host AND a.d = b.d AND a.s + INTERVAL 180 SECOND < b.s
),
anchors AS (
    SELECT host, d, min(s) AS s FROM secs GROUP BY ALL
    UNION ALL
    SELECT anchors.host, anchors.d, hop.nxt FROM anchors JOIN hop USING (host, d, s)
)""",
    """SELECT a.host, min(x.first_ts) AS interval_start, CAST(sum(x.e) AS BIGINT) AS n_errors
FROM secs x ASOF JOIN anchors a ON x.host = a.host AND x.d = a.d AND x.s >= a.s
GROUP BY a.host, a.d, a.s HAVING sum(x.e) > 0""",
)

FORMAT_LOG_LINES_SQL = _with(_EVENTS, "SELECT event_id, log_date, value FROM rendered")

FORMAT_LOG_LINES_SHORT_SQL = _with(_EVENTS, "SELECT event_id, log_date, short_value AS value FROM rendered")

WRITE_DAILY_LOGS_SQL = _with(
    _EVENTS,
    """SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY ts, event_id) AS INTEGER) AS line_no, value
FROM rendered""",
)

PARSE_ROUNDTRIP_CHECK_SQL = _with(
    _EVENTS
    + """,
back AS (
    SELECT r.*, regexp_matches(r.value, '{p}') AS ok FROM rendered r
)""".replace("{p}", line_sql.VALID_LINE_PATTERN),
    """SELECT event_id, ok AS is_valid,
       coalesce(ok
         AND CAST(log_date AS TIMESTAMP) + to_milliseconds(
               (CAST(substr(value, 1, 2) AS BIGINT) * 3600 + CAST(substr(value, 4, 2) AS BIGINT) * 60
                + CAST(substr(value, 7, 2) AS BIGINT)) * 1000 + CAST(substr(value, 10, 3) AS BIGINT)) = date_trunc('millisecond', ts)
         AND regexp_extract(value, '{p}', 2) = thread
         AND regexp_extract(value, '{p}', 3) = raw_level
         AND nullif(regexp_extract(value, '{p}', 4), '') IS NOT DISTINCT FROM logger
         AND regexp_extract(value, '{p}', 5) = message, false) AS same
FROM back""".replace("{p}", line_sql.VALID_LINE_PATTERN),
)

TYPE_COUNT_REPORT_SQL = line_sql.COUNT_BY_LEVEL_SQL.replace(
    "SELECT tag_level AS level, count(*) AS n_messages", "SELECT tag_level AS key, count(*) AS value"
)
WRITE_REPORT_SQL = TYPE_COUNT_REPORT_SQL
CHAR_COUNT_REPORT_SQL = line_sql.CHARS_BY_LEVEL_SQL.replace("SELECT tag_level AS level,", "SELECT tag_level AS key,").replace(
    "AS total_chars", "AS value"
)
TYPE_DISTRIBUTION_REPORT_SQL = CHAR_COUNT_REPORT_SQL
LEVEL_DISTRIBUTION_REPORT_SQL = line_sql.LEVEL_DISTRIBUTION_SQL
LONGEST_MATCH_REPORT_SQL = line_sql.LONGEST_MATCH_BY_LEVEL_SQL.replace("AS INTEGER) AS match_chars", "AS BIGINT) AS match_chars").replace(
    "AS INTEGER) AS message_chars", "AS BIGINT) AS message_chars"
)
MESSAGE_CHARS_REPORT_SQL = line_sql._with(
    line_sql._LOGS,
    "SELECT level, count(*) AS n_messages, CAST(sum(length(message)) AS BIGINT) AS total_chars FROM valid_logs GROUP BY 1",
)

_FILE_ERRORS = line_sql._LOGS + line_sql._anchors(["source_file", "log_date"])

ERROR_INTERVAL_REPORT_SQL = line_sql._with(
    _FILE_ERRORS,
    """SELECT a.source_file, min(x.first_ts) AS interval_start,
       strftime(min(x.first_ts), '%H:%M:%S.%g') || '3min block' AS interval_label, CAST(sum(x.e) AS BIGINT) AS n_errors
FROM secs x ASOF JOIN anchors a ON x.source_file = a.source_file AND x.log_date = a.log_date AND x.s >= a.s
GROUP BY a.source_file, a.log_date, a.s HAVING sum(x.e) > 0""",
)

SORTED_ERROR_INTERVAL_REPORT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_errors DESC, interval_start, source_file) AS BIGINT) AS rank, "
    "source_file, interval_start, interval_label, n_errors FROM ("
    + ERROR_INTERVAL_REPORT_SQL
    + ")"
)

RUN_REPORTS_SQL = (
    "SELECT 'TypeCount' AS report, key, value FROM (" + TYPE_COUNT_REPORT_SQL + ") "
    "UNION ALL SELECT 'CharCount', key, value FROM (" + CHAR_COUNT_REPORT_SQL + ") "
    "UNION ALL SELECT 'TypeDistribution', key, value FROM (" + CHAR_COUNT_REPORT_SQL + ") "
    "UNION ALL SELECT 'ErrorIntervalSort', interval_label, n_errors FROM (" + ERROR_INTERVAL_REPORT_SQL + ")"
)
