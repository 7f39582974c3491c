"""Text helpers for raw XML leaves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from both ends of every text value: the
# ASCII controls tab, line feed, vertical tab, form feed, carriage return, the
# file/group/record/unit separators, space, next line, no-break space, the
# Unicode space separators U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and the ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(col: Column | str) -> Column:
    """Trim leading and trailing white space; case and inner text are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def first_text(arr: Column | str) -> Column:
    """First element of a list of texts, trimmed; null for a null or empty list."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return clean_text(F.get(c, 0))


def non_empty(col: Column) -> Column:
    """True when the value is present and not the empty string."""
    return col.isNotNull() & (F.length(col) > 0)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, surname; null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    s = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), s)
