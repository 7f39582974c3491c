"""Money rounding.  Casting a decimal to a smaller scale rounds half-up (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column


def round_cents(col: Column, precision: int = 18) -> Column:
    return col.cast(f"decimal({precision},2)")


def round_micros(col: Column, precision: int = 18) -> Column:
    return col.cast(f"decimal({precision},6)")


def mean_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded half-up to cents from the exact quotient.

    The total is taken to six decimals and the count to at most eleven digits,
    so Spark's decimal division keeps eighteen decimals.  A quotient of two such
    numbers that lies on either side of a half cent differs from it by at least
    one unit in the eighteenth place, so rounding the eighteen-decimal quotient
    to cents equals rounding the exact one.
    """
    return (total.cast("decimal(26,6)") / count.cast("decimal(11,0)")).cast("decimal(18,2)")
