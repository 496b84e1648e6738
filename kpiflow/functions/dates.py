"""Date helpers that do not depend on the session time zone or ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the policy file's effective date; two-digit years mean 2000-2099.
POLICY_DATE_PATTERN = "M/d/yy"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, pattern: str = POLICY_DATE_PATTERN) -> Column:
    """Text in ``pattern`` as a date; impossible dates and other formats give NULL."""
    return F.try_to_date(_col(text), pattern)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return _col(year) * F.lit(12) + _col(month)
