"""Running sums over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of a ``group`` that come before each row.

    Rows are ordered by ``part`` and then by ``order``.  Only one part at a time
    is sorted in a task; the parts' totals, one row each, give every part its
    start.  ``df`` is read twice, and its group and part must not be null.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, part)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_start", F.coalesce(F.sum("_total").over(before.partitionBy(group).orderBy(part)), F.lit(0)))
        .drop("_total")
    )
    inside = F.coalesce(F.sum(value).over(before.partitionBy(group, part).orderBy(*order)), F.lit(0))
    return df.withColumn(name, inside).join(starts, [group, part]).withColumn(name, F.col(name) + F.col("_start")).drop("_start")
