"""Reference SQL (DuckDB dialect) for the ingestion and settings jobs."""

from __future__ import annotations

from loglens.plans import line_sql

# The log table and quarantine together equal the parse of every file line.
LOG_INGEST_SQL = line_sql.PARSE_LOGS_SQL

PARSED_LINES_MERGE_SQL = line_sql._with(
    line_sql._LOGS,
    """SELECT l.source_file, l.line_no, l.is_valid, l.ts, l.level, l.message, f.first_ingested_at
FROM logs l
JOIN (SELECT source_file, line_no, min(ingested_at) AS first_ingested_at FROM log_lines GROUP BY 1, 2) f
  USING (source_file, line_no)""",
)

LEVEL_COUNTS_UPSERT_SQL = line_sql._with(
    line_sql._FILE_LINES,
    """SELECT log_date, host, tag_level AS level, count(*) AS n_messages
FROM tagged WHERE tag_level IS NOT NULL GROUP BY 1, 2, 3""",
)

GENERATOR_SETTINGS_CHECK_SQL = r"""
WITH s AS (
    SELECT run_id, seed,
           CAST(coalesce(max_count, 0) AS BIGINT) AS max_count,
           CAST(coalesce(duration_minutes, 0) AS INTEGER) AS duration_minutes,
           gap_min_ms, gap_max_ms,
           CAST(CASE WHEN min_string IS NULL OR min_string < 10 THEN 10 ELSE min_string END AS INTEGER) AS min_string,
           CAST(coalesce(max_string, 50) AS INTEGER) AS max_string,
           coalesce(pattern, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS pattern,
           CASE WHEN frequency IS NULL OR isnan(frequency) THEN 0.05 ELSE frequency END AS frequency,
           coalesce(level_ranges, [{'level': 'ERROR', 'lo': 0.0, 'hi': 0.05}, {'level': 'WARN', 'lo': 0.05, 'hi': 0.15},
                                   {'level': 'DEBUG', 'lo': 0.15, 'hi': 0.3}, {'level': 'INFO', 'lo': 0.3, 'hi': 1.0}]) AS r
    FROM generator_runs
),
checked AS (
    SELECT *, CASE
        WHEN seed IS NULL THEN 'no_seed'
        WHEN gap_min_ms < 0 OR gap_max_ms < 0 THEN 'negative_gap'
        WHEN gap_min_ms > gap_max_ms THEN 'gap_order'
        WHEN min_string > max_string THEN 'size_order'
        WHEN EXISTS (SELECT 1 FROM unnest(r) a(x), unnest(r) b(y)
                     WHERE x.lo <= y.lo AND y.hi <= x.hi AND NOT (x.lo = y.lo AND x.hi = y.hi)) THEN 'nested_ranges'
        WHEN max_count <= 0 AND gap_min_ms = 0 THEN 'zero_gap_duration'
        END AS reason
    FROM s
)
SELECT run_id, reason IS NULL AS accepted, reason, seed, max_count, duration_minutes, gap_min_ms, gap_max_ms,
       min_string, max_string, pattern, frequency
FROM checked
"""
