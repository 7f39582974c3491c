"""Dimension upserts: add members whose name is new, never change existing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import dense_number, first_seen

ARRIVAL = ["file_name", "ordinal"]


def new_members(existing: DataFrame, batch: DataFrame, key: str, id_col: str, attrs: Sequence[str]) -> DataFrame:
    """Batch members whose ``key`` the dimension lacks.

    They take ``attrs`` from their earliest batch record in arrival order and
    ids ``max(existing id) + 1, + 2, ...`` in the order of those records.  The
    existing maximum is one scalar aggregate; the numbering is the distributed
    ``dense_number``.
    """
    firsts = first_seen(batch, [key], ARRIVAL, list(attrs))
    new = firsts.join(existing.select(key), key, "left_anti")
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    numbered = dense_number(new, ["first_file_name", "first_ordinal"], "_n")
    return numbered.select((F.col("_n") + F.lit(base)).cast("bigint").alias(id_col), key, *attrs)


def insert_if_absent(existing: DataFrame, batch: DataFrame, key: str, id_col: str, attrs: Sequence[str]) -> DataFrame:
    """Existing members unchanged, plus the new members of a batch (see ``new_members``)."""
    return existing.select(id_col, key, *attrs).unionByName(new_members(existing, batch, key, id_col, attrs))
