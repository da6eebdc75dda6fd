"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only ``normalize_ticker`` runs Python, in Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def year_text(d: str | Column) -> Column:
    """Four-digit year of a date as text."""
    return F.lpad(F.year(col_(d)).cast("string"), 4, "0")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (ASCII and Unicode spaces)."""
    return F.regexp_replace(col_(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def collapse_space(c: str | Column) -> Column:
    """Strip a text and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_space(c), r"[\s\p{Z}]+", " ")


def strict_date(c: str | Column) -> Column:
    """Parse a trimmed ``YYYY-MM-DD`` text into a date; NULL for anything else.

    Partial dates, other layouts and impossible days (such as the 30th of
    February) are all NULL.
    """
    s = strip_space(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def log_ratio(num: str | Column, den: str | Column) -> Column:
    """Natural log of ``num / den``; NULL unless both are positive."""
    num, den = col_(num), col_(den)
    return F.when((num > 0) & (den > 0), F.log(num / den))


def percent_text(c: str | Column) -> Column:
    """Value times 100 with exactly two decimals and a percent sign; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.concat(F.call_function("format_number", c * 100.0, F.lit("0.00")), F.lit("%")))


def fixed_text(c: str | Column, decimals: int = 4) -> Column:
    """Value with exactly ``decimals`` decimals; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.call_function("format_number", c, F.lit("0." + "0" * decimals)))


def _normalize_one(s: object) -> object:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().upper()


@F.pandas_udf(T.StringType())
def normalize_ticker(s: pd.Series) -> pd.Series:
    """Ticker as the form means it: Unicode NFKC, surrounding white space removed, upper case."""
    return s.map(_normalize_one)
