"""Data-quality checks re-aimed from declared constraints; each returns a DataFrame of violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its number of nulls and of all rows, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns], F.count(F.lit(1)).alias("n_rows"))
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_missing)", "n_rows")


def check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, table_name: str
) -> DataFrame:
    """Non-null child values absent from the parent, with the number of child rows carrying each."""
    keys = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = keys.join(
        parent.select(F.col(parent_col).alias(child_col)).distinct(), child_col, "left_anti"
    )
    return orphans.select(
        F.lit(table_name).alias("table_name"),
        F.lit(child_col).alias("column_name"),
        F.col(child_col).cast("string").alias("value"),
        "n_rows",
    )


def check_max_length(df: DataFrame, table_name: str, key: str, column: str, limit: int) -> DataFrame:
    """Values longer than ``limit`` characters (code points)."""
    return df.where(F.length(column) > limit).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col(column).cast("string").alias("value"),
    )


def check_abs_bound(df: DataFrame, table_name: str, key: str, column: str, bound: str) -> DataFrame:
    """Values outside plus or minus ``bound``."""
    return df.where(F.abs(F.col(column)) > F.lit(bound).cast("decimal(38,2)")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col(column).cast("string").alias("value"),
    )
