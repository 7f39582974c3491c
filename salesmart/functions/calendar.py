"""Calendar helpers for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column) -> Column:
    """``YYYYMMDD`` as an int: year*10000 + month*100 + day."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def quarter_of(col: Column) -> Column:
    """Calendar quarter 1-4 of a date."""
    return F.quarter(col).cast("int")
