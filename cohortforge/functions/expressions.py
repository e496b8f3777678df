"""Scalar column expressions.

Everything here is a native Spark expression, so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that pandas' default CSV reader takes for a missing value; the study reads raw text the same way.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole numbers, also written with a zero fraction such as 12.0.
INTEGRAL_TEXT = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def normalize_code(code: Column) -> Column:
    """Diagnosis code with everything but ASCII letters and digits removed, upper-cased; null gives ''."""
    return F.upper(F.regexp_replace(F.coalesce(code, F.lit("")), "[^A-Za-z0-9]", ""))


def is_missing(c: Column, is_double: bool = True) -> Column:
    """True for null and, in floating columns, NaN."""
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def is_present(c: Column) -> Column:
    """A usable number: neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def null_if_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def null_tokens_to_null(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Raw CSV text with the missing-value tokens turned into null."""
    return F.when(text.isin(*tokens), F.lit(None).cast("string")).otherwise(text)


ISO_TIME_TEXT = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*$"


def lenient_double(text: Column) -> Column:
    """Number from plain decimal text; anything else ('1d', '___', 'NaN') becomes null."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def lenient_long(text: Column) -> Column:
    """Integer from text such as '12' or '12.0'; anything else becomes null."""
    return F.regexp_extract(text, INTEGRAL_TEXT, 1).try_cast("long")


def lenient_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Timestamp without time zone from ISO text, or from text in ``time_format`` (Spark's pattern letters).

    Anything else becomes null, also a time with an offset, which could not be kept.
    """
    if time_format:
        # Read as if in UTC and counted from its epoch, so that no daylight-saving gap of the session's zone moves a time.
        instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(time_format + " Z"))
        seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)")
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(text.rlike(ISO_TIME_TEXT), F.trim(text).try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from start to end, fraction included, for timestamps without time zone.

    The difference of two such timestamps is a day-time interval, which involves no time zone, so
    no daylight-saving shift can enter whatever the session's time zone is.
    """
    iv = end - start

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), iv).cast("double")

    return part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from start to end (negative when end precedes start), free of time zones."""
    return seconds_between(start, end) / F.lit(86_400.0)


def hours_after(ts: Column, hours: float) -> Column:
    """Timestamp plus an exact number of hours, with no calendar or time-zone adjustment."""
    whole = int(hours)
    rest = round((hours - whole) * 3600, 6)
    return ts + F.make_dt_interval(hours=F.lit(whole), secs=F.lit(rest).cast("decimal(18,6)"))


def nulls_last_key(c: Column) -> list[Column]:
    """Sort key pair that orders non-null values first; doubles already sort NaN after numbers."""
    return [c.isNull(), c]
