"""Number parsing, exact money sums, half-up rounding and guarded ratios.

All expressions are safe under ANSI mode: unparsable text, zero divisors and overflow give NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the text exports: optional sign, digits with an optional
# fraction (or a bare fraction), surrounded by optional spaces. No exponent, no NaN/Infinity.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# An integer as written in the text exports.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"

# Money is summed as a fixed-point decimal: exact, so totals do not depend on how rows are
# partitioned or ordered, and reruns give bit-identical doubles.
MONEY = "decimal(28,9)"
# Values are rounded half up through this decimal, which drops binary noise below 1e-9 first,
# so that e.g. 1.005 rounds to 1.01 as written.
ROUNDING = "decimal(28,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, to: str = "double") -> Column:
    """Text that reads as a decimal number, cast to ``to``; anything else is NULL."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(to))


def parse_integer(text: Column | str, to: str = "bigint") -> Column:
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast(to))


def is_decimal(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(INTEGER_PATTERN), F.lit(False))


def money(value: Column | str) -> Column:
    """A money amount as an exact decimal."""
    return _col(value).try_cast(MONEY)


def money_sum(value: Column | str) -> Column:
    """Exact sum of a money column, returned as double; NULL when every value is NULL."""
    return F.sum(money(value)).cast("double")


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half up (away from zero on ties) to ``places``, as a double."""
    return F.round(_col(value).try_cast(ROUNDING), places).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
