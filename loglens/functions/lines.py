"""Column expressions over raw log lines.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
CARRIAGE_RETURN = "\r"

# Severity tags the per-tag reports look for, in the order they are tried.
DEFAULT_TAGS = ("INFO", "WARN", "DEBUG", "ERROR")

# ASCII whitespace that separates tokens: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# A `yyyy-MM-dd` anywhere in a path; the greedy prefix makes it the last one.
PATH_DATE = r".*(\d{4}-\d{2}-\d{2})"

_REGEX_META = re.compile(r"[\\^$.|?*+()\[\]{}]")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(value: str | Column = "value") -> Column:
    """The line without one leading byte-order mark and one trailing CR.

    One ``substr`` with cheap prefix/suffix tests, so the expression stays
    small when the optimizer inlines it into several predicates.
    """
    v = _col(value)
    has_bom = v.startswith(BYTE_ORDER_MARK).cast("int")
    has_cr = v.endswith(CARRIAGE_RETURN).cast("int")
    return v.substr(F.lit(1) + has_bom, F.length(v) - has_bom - has_cr)


def log_date_from_path(path: str | Column = "source_file", default_date: str = "1970-01-01") -> Column:
    """The last `yyyy-MM-dd` in a file path as a date, else `default_date`."""
    found = F.regexp_extract(_col(path), PATH_DATE, 1)
    return F.coalesce(F.try_to_date(found), F.lit(default_date).cast("date"))


def normalize_tags(tags: Sequence[str | tuple[str, str]] | None = None) -> list[tuple[str, str]]:
    """Ordered (label, pattern) pairs; a bare string is its own pattern."""
    out = []
    for t in tags or DEFAULT_TAGS:
        if isinstance(t, str):
            out.append((t, t))
        else:
            label, pattern = t
            out.append((label, pattern))
    if not out:
        raise ValueError("at least one tag is needed")
    return out


def _occurs(line: Column, pattern: str) -> Column:
    # A plain word is a substring test; anything with regex syntax is a regex.
    if _REGEX_META.search(pattern):
        return line.rlike(pattern)
    return line.contains(pattern)


def tag_level(line: str | Column = "line", tags: Sequence[str | tuple[str, str]] | None = None) -> Column:
    """First tag whose case-sensitive pattern occurs anywhere in the line, else null."""
    line = _col(line)
    pairs = normalize_tags(tags)
    expr = None
    for label, pattern in pairs:
        cond = _occurs(line, pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def has_tag(line: str | Column = "line", tag: str = "ERROR") -> Column:
    """True when the tag occurs anywhere in the line (case-sensitive)."""
    return _occurs(_col(line), tag)


def tokens(line: str | Column = "line") -> Column:
    """The line split on runs of ASCII whitespace; a leading run gives an empty first token."""
    return F.split(_col(line), ASCII_WHITESPACE_RUN)


def token_chars(line: str | Column = "line", index: int = 5) -> Column:
    """Code-point length of the token at `index` (0-based), null when missing."""
    return F.length(F.get(tokens(line), index))


def second_of_day(line: str | Column = "line") -> Column:
    """`HH*3600 + mm*60 + ss` from a leading `dd:dd:dd`, without range checks; else null."""
    line = _col(line)
    clock = F.substring(line, 1, 8)
    h = F.substring(clock, 1, 2).cast("int")
    m = F.substring(clock, 4, 2).cast("int")
    s = F.substring(clock, 7, 2).cast("int")
    return F.when(clock.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), h * 3600 + m * 60 + s).cast("int")
