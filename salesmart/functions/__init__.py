"""Column expressions: text cleaning, parsing of raw leaves, money and calendar helpers.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from salesmart.functions.calendar import date_key, quarter_of
from salesmart.functions.money import mean_cents, round_cents, round_micros
from salesmart.functions.parse import (
    is_decimal_text,
    is_digits,
    parse_commission,
    parse_digits,
    parse_month_name_date,
    parse_qty,
    parse_unit_cost,
    parse_us_date,
    strip_first_r,
)
from salesmart.functions.text import clean_text, first_text, full_name, non_empty

__all__ = [
    "clean_text",
    "date_key",
    "first_text",
    "full_name",
    "is_decimal_text",
    "is_digits",
    "non_empty",
    "parse_commission",
    "parse_digits",
    "parse_month_name_date",
    "parse_qty",
    "parse_unit_cost",
    "parse_us_date",
    "quarter_of",
    "mean_cents",
    "round_cents",
    "round_micros",
    "strip_first_r",
]
