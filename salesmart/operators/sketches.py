"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

HLL sketches and Greenwald-Khanna summaries are aggregated map-side and merged
after the shuffle, so memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def approx_distinct(df: DataFrame, group_by: list[str], column: str, lg_config_k: int = 14) -> DataFrame:
    """HLL estimate of distinct ``column`` values per group (about 0.8% standard error at lgK=14)."""
    return df.groupBy(*group_by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double").alias("estimate")
    )


def approx_quantiles(
    df: DataFrame, group_by: list[str], column: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most n/accuracy, plus the exact count."""
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, quantiles, accuracy).alias("q"),
    )


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float) -> DataFrame:
    """Keys whose summed weight is at least ``min_share`` of the total weight.

    Weights are summed per key with partial aggregation; the total is one
    scalar taken from those sums, so the records are read once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sums = df.groupBy(key).agg(F.sum(weight).cast("bigint").alias("weight")).checkpoint(eager=True)
    total = sums.agg(F.sum("weight")).first()[0] or 0
    return sums.where(F.col("weight") >= F.lit(min_share * total))
