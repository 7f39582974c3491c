"""Parsers from raw text leaves to typed values.

ANSI mode is on in Spark 4, so every conversion from untrusted text goes
through a ``try_`` form or a pattern check and yields NULL instead of failing
the job.  Callers decide whether a NULL rejects the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  No exponent, no thousands separators.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_NAME_DATE = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$"


def is_digits(col: Column) -> Column:
    return col.rlike(DIGITS)


def parse_digits(col: Column) -> Column:
    """Digit string to bigint; NULL for anything else or for an overflow."""
    return F.when(col.rlike(DIGITS), col.try_cast("bigint"))


def is_decimal_text(col: Column) -> Column:
    return col.rlike(DECIMAL_TEXT)


def parse_unit_cost(col: Column) -> Column:
    """Decimal text kept to six decimals, rounded half-up; NULL when unreadable or too wide."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("decimal(18,6)"))


def parse_qty(col: Column) -> Column:
    """Number text to int, a fraction truncated toward zero; NULL when unreadable."""
    whole = F.regexp_replace(col, "[.].*$", "")
    return F.when(col.rlike(DECIMAL_TEXT), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("int")))


def parse_us_date(col: Column) -> Column:
    """``M/d/yyyy`` with a four-digit year and a real calendar day; NULL otherwise.

    The parts are checked arithmetically (month 1-12, day within the month's
    length) and assembled with ``make_date``, which is much cheaper per row
    than a pattern-driven parser.
    """
    parts = F.split(col, "/")
    month = parts.getItem(0).try_cast("int")
    day = parts.getItem(1).try_cast("int")
    year = parts.getItem(2).try_cast("int")
    ok = col.rlike(US_DATE) & month.between(1, 12) & (day >= 1)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(ok, F.when(day <= days_in_month, F.make_date(year, month, day)))


def parse_month_name_date(col: Column) -> Column:
    """``Mon d yyyy`` or ``Mon dd yyyy`` with an English three-letter month; NULL otherwise."""
    return F.when(col.rlike(MONTH_NAME_DATE), F.try_to_date(col, "MMM d yyyy"))


def strip_first_r(col: Column) -> Column:
    """Remove the first ``r`` of a prefixed id such as ``r100``."""
    return F.regexp_replace(col, r"^([^r]*)r", "$1")


def parse_commission(col: Column) -> Column:
    """Percentage text to a fraction: the first ``%`` removed, read as a number, divided by 100."""
    stripped = F.regexp_replace(col, r"^([^%]*)%", "$1")
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double") / F.lit(100.0))
