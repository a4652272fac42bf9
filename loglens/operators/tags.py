"""Reports keyed by the severity *tag* found anywhere in a raw line.

The tag is the first of an ordered list of words (by default INFO, WARN,
DEBUG, ERROR) that occurs anywhere in the line, not only in its level field:
``... ERROR ... lost INFO packet`` is tagged INFO. Untagged lines drop out of
the per-tag reports, whether or not they parse.

Every function takes lines that carry a ``line`` column (see
:func:`loglens.sources.delivered.with_line_fields`). When ``key`` is given,
copies of a file line are collapsed on it *after* the narrow per-line columns
are derived, so the de-duplication shuffle moves a few bytes per row and
partial aggregation drops copies on the map side. Pass ``key=None`` for input
that has one row per line already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.lines import has_tag, second_of_day, tag_level, token_chars
from loglens.sources.delivered import LINE_KEY

Tags = Sequence[str | tuple[str, str]] | None


def _dedupe(df: DataFrame, key: Sequence[str] | None) -> DataFrame:
    # Copies share every derived column, so de-duplicating whole rows that
    # carry the key is de-duplicating by key, as a hash aggregation.
    return df.distinct() if key else df


def classify_level(lines: DataFrame, tags: Tags = None, key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """One row per line with ``tag_level``, null when no tag occurs."""
    keep = list(key) if key else []
    return _dedupe(lines.select(*keep, tag_level("line", tags).alias("tag_level")), key)


def filter_tag(lines: DataFrame, tag: str = "ERROR", key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """Lines holding ``tag`` anywhere (case-sensitive), whatever their other tags."""
    keep = list(key) if key else []
    return _dedupe(lines.where(has_tag("line", tag)).select(*keep, "line"), key)


def token_length(lines: DataFrame, index: int = 5, key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """``token_chars``: code points of the whitespace token at ``index``, null when missing."""
    keep = list(key) if key else []
    return _dedupe(lines.select(*keep, token_chars("line", index).alias("token_chars")), key)


def line_second_of_day(lines: DataFrame, key: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """``second_of_day`` from the clock that begins each line, milliseconds dropped."""
    keep = list(key) if key else []
    return _dedupe(lines.select(*keep, second_of_day("line").alias("second_of_day")), key)


def count_by_level(
    lines: DataFrame,
    tags: Tags = None,
    by: Sequence[str] = (),
    key: Sequence[str] | None = LINE_KEY,
) -> DataFrame:
    """Lines per tag (and per ``by`` columns): ``*by, level, n_messages``."""
    keep = list(key) if key else []
    tagged = lines.select(*keep, *by, tag_level("line", tags).alias("level")).where(F.col("level").isNotNull())
    return _dedupe(tagged, key).groupBy(*by, "level").agg(F.count(F.lit(1)).alias("n_messages"))


def chars_by_level(
    lines: DataFrame,
    tags: Tags = None,
    index: int = 5,
    key: Sequence[str] | None = LINE_KEY,
) -> DataFrame:
    """Per tag, the sum of the ``index``-th token's length (a missing token adds 0)."""
    keep = list(key) if key else []
    tagged = lines.select(
        *keep,
        tag_level("line", tags).alias("level"),
        F.coalesce(token_chars("line", index), F.lit(0)).alias("token_chars"),
    ).where(F.col("level").isNotNull())
    return _dedupe(tagged, key).groupBy("level").agg(F.sum("token_chars").cast("long").alias("total_chars"))
