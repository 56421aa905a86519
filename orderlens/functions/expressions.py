"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are never evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date shapes accepted in raw order text, each with the pattern that reads it.
# The shape picks the format, so 05-03-2024 is 5 March 2024.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_SHAPE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DATE_FORMATS = (
    (ISO_DATE_SHAPE, "yyyy-MM-dd", 1),
    (DAY_FIRST_DATE_SHAPE, "dd-MM-yyyy", 7),
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is null, empty or only ASCII spaces.

    ``rtrim`` strips the space character only, so tabs, non-breaking spaces
    and other white space keep a value non-blank.
    """
    c = col_(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~is_blank(c), c)


def flag(cond: Column) -> Column:
    """1 when the condition is true, else 0; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def parse_mixed_date(c: str | Column, formats=DATE_FORMATS) -> Column:
    """Parse text of exactly one of the accepted shapes into a date.

    Each format applies only to text of its shape, anchored at both ends so a
    trailing newline or a time of day does not match. Impossible dates give
    null through ``try_to_date``; year 0000 is rejected explicitly.
    """
    c = col_(c)
    expr = None
    for shape, fmt, year_pos in formats:
        cond = c.rlike(shape) & (F.substring(c, year_pos, 4) != F.lit("0000"))
        parsed = F.try_to_date(c, fmt)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def category_key(c: str | Column) -> Column:
    """Matching key of a category: every ASCII space removed, upper case."""
    return F.upper(F.replace(col_(c), F.lit(" "), F.lit("")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def month_string(d: str | Column) -> Column:
    """yyyy-MM text of a date; null for a null date."""
    return F.date_format(col_(d), "yyyy-MM")


def month_index(d: str | Column) -> Column:
    """Calendar month number, year * 12 + month, for month arithmetic."""
    d = col_(d)
    return F.year(d) * 12 + F.month(d)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is null or zero."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """num * 100 / den as an unrounded double, null when den is zero."""
    return F.try_divide(col_(num).cast("double") * F.lit(100.0), col_(den).cast("double"))


def round_half_up(num: str | Column, den: str | Column, digits: int, scale: float = 1.0) -> Column:
    """Round num * scale / den to ``digits`` decimals, halves away from zero.

    The numerator is scaled before the division and the quotient is rounded
    to a whole number, so the digit that decides the rounding is not a
    binary-fraction artefact of the double.
    """
    factor = 10.0**digits
    multiplier = int(round(scale * factor))
    # An exact (decimal or integer) numerator is scaled before it becomes a
    # double, so a true half such as 12.25 stays exactly representable.
    q = F.try_divide((col_(num) * F.lit(multiplier)).cast("double"), col_(den).cast("double"))
    return F.round(q, 0) / F.lit(factor)


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even."""
    factor = 10.0**digits
    return F.bround(col_(x) * F.lit(factor), 0) / F.lit(factor)


def quantile_bucket(rank: str | Column, n: str | Column, q: int = 5) -> Column:
    """Quantile bin of a 1-based rank among n values, as in quantile cuts.

    Bin edges sit at linearly interpolated positions (n - 1) * k / q and are
    closed on the right, the first bin including the minimum. A value is
    above edge k exactly when its rank is, which gives
    max(1, ceil(q * (rank - 1) / (n - 1))) with no floating-point edge.
    A single value is bin 1.
    """
    rank = col_(rank).cast("long")
    n = col_(n).cast("long")
    # The quotient of two integers below 2**53 is correctly rounded, so ceil
    # of the double is exact: an integral quotient is represented exactly and
    # a fractional one stays at least 1 / (n - 1) away from the next integer.
    bucket = F.when(
        n > 1,
        F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(q) * (rank - 1) / (n - 1))),
    ).otherwise(F.lit(1))
    return F.when(rank.isNotNull(), bucket.cast("int"))
