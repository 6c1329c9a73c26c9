"""Scalar Column expressions used by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
SECONDS_PER_DAY = 86_400

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """An id given as empty text means "unknown", the same as NULL."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def epoch_to_ts(c: Column | str) -> Column:
    """Epoch seconds to an event-time timestamp."""
    return F.timestamp_seconds(_col(c))


def epoch_date(c: Column | str) -> Column:
    """The UTC calendar day of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def epoch_month(c: Column | str) -> Column:
    """The UTC calendar month of epoch seconds, as its first day."""
    return F.trunc(epoch_date(c), "month")


def epoch_year(c: Column | str) -> Column:
    """The UTC calendar year of epoch seconds."""
    return F.year(epoch_date(c))


def year_start_epoch(year: int) -> int:
    """Epoch seconds of 00:00:00 UTC on 1 January of ``year``."""
    import calendar

    return calendar.timegm((year, 1, 1, 0, 0, 0))


def utc_text(c: Column | str) -> Column:
    """Epoch seconds as ``YYYY-MM-DD HH:MM:SS`` in UTC (session pinned to UTC)."""
    return F.date_format(epoch_to_ts(c), "yyyy-MM-dd HH:mm:ss")


def ms_to_hours(c: Column | str) -> Column:
    """Milliseconds to hours by true division; apply after summing integers."""
    return _col(c) / F.lit(float(MS_PER_HOUR))


def format_mmss(ms: Column | str, legacy: bool = False) -> Column:
    """A track length in milliseconds as ``m:ss`` on whole seconds, e.g. 245000 -> 4:05.

    ``legacy=True`` reproduces the old dashboard formula, which printed any
    two-digit seconds value as ``00`` (3:30 showed as 3:00).
    """
    ms = _col(ms)
    secs = F.floor(ms / F.lit(1000))
    minutes = F.floor(secs / F.lit(60)).cast("string")
    rest = F.pmod(secs, F.lit(60))
    if legacy:
        seconds = F.when(rest >= 10, F.lit("00")).otherwise(F.concat(F.lit("0"), rest.cast("string")))
    else:
        seconds = F.lpad(rest.cast("string"), 2, "0")
    return F.when(ms.isNull(), F.lit(None).cast("string")).otherwise(F.concat(minutes, F.lit(":"), seconds))


def lower_ascii(c: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character stays exactly as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def contains_keyword(c: Column | str, keyword: str) -> Column:
    """True when the text holds ``keyword`` with ASCII letters compared without case."""
    kw = keyword.translate(str.maketrans(_UPPER, _LOWER))
    return F.instr(lower_ascii(c), kw) > 0


def name_matches(c: Column | str, value: str) -> Column:
    """Case-insensitive whole-text equality (Unicode lower case on both sides)."""
    return F.lower(_col(c)) == F.lower(F.lit(value))


def wildcard_pattern(value: str) -> str:
    """A LIKE pattern where ``*`` is any run of characters and all else is literal."""
    out = []
    for ch in value:
        if ch == "*":
            out.append("%")
        elif ch in ("\\", "%", "_"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def search_match(c: Column | str, value: str) -> Column:
    """Field search: ``*`` alone means present and non-empty, else a case-free wildcard match."""
    c = _col(c)
    if value == "*":
        return c.isNotNull() & (c != "")
    return F.coalesce(F.lower(c).like(wildcard_pattern(value.lower())), F.lit(False))


def kv_escape(c: Column | str) -> Column:
    """Escape a value for a quoted ``key="value"`` field: backslash, quote and newline."""
    c = _col(c)
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit('"'), F.lit('\\"'))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))


def kv_unescape(c: Column | str) -> Column:
    """Undo :func:`kv_escape`, read from left to right; a backslash before any other character stays."""
    between = F.transform(
        F.split(_col(c), r"\\\\"), lambda part: F.replace(F.replace(part, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n"))
    )
    return F.array_join(between, "\\")


def text_or_empty(c: Column | str) -> Column:
    """NULL prints as nothing in a log line."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def quoted(c: Column | str) -> Column:
    """``"value"`` with the value escaped; NULL gives ``""``."""
    return F.concat(F.lit('"'), text_or_empty(kv_escape(c)), F.lit('"'))


def whole_number(c: Column | str, kind: str = "bigint") -> Column:
    """Text of an optional minus and digits only, as a number; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast(kind))
