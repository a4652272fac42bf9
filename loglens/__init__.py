"""loglens: log analytics as composable Spark DataFrame operators.

The package turns delivered application log lines into typed tables and
reports: per-severity counts and character sums, time-window and
data-anchored interval distributions, pattern searches, ingestion with
de-duplication and quarantine, streaming upkeep of the same reports, and
repeatable synthetic log generation.

Layout:

- ``loglens.functions``: column expressions (line cleaning, tags, tokens,
  clocks, pattern instances, random draws).
- ``loglens.sources``: readers and writers (delivered-line tables, text
  folders, key/value reports, daily text archives).
- ``loglens.operators``: DataFrame -> DataFrame building blocks (parsing,
  tag reports, anchored intervals, event normalisation, synthetic logs).
- ``loglens.plans``: whole jobs that read named tables from a folder.
- ``loglens.streaming``: Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
