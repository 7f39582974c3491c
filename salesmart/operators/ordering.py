"""Arrival order and dense surrogate keys without single-task windows.

``row_number()`` over an unpartitioned window sends every row to one task.
``dense_number`` instead range-partitions on the order key, sorts inside each
partition, tags rows with ``monotonically_increasing_id`` (partition index in
the upper 31 bits, position in the lower 33) and materializes that once with a
reliable checkpoint.  A table with one row per partition (its size is the
partition count, a proven bound) gives each partition's start offset and is
broadcast back.  Numbering within groups adds the (group, partition) table,
whose size is at most partitions + groups; adaptive execution chooses its join.  Range partitioning splits a hot group
over many partitions, so skew never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def dense_number(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n in ``order_by`` order, restarting in each ``group_by`` group.

    The order key must be unique within a group, so the numbering is repeatable
    whatever the input partitioning.  The rows come out in this order over
    ``num_partitions`` partitions, or with 0 over as many as their size calls for.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) if num_partitions is None else num_partitions
    keys = [*group_by, *order_by]
    # Range partitioning samples its input and the checkpoint then reads it:
    # keep the input cached so it is computed once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.repartitionByRange(*([n] if n else []), *_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    tagged = (
        tagged.withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Start of each partition in the global order: one row per partition.
    starts = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_start",
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_pid", F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    positioned = tagged.join(F.broadcast(starts), "_pid").withColumn("_pos", F.col("_start") + F.col("_local"))
    if not group_by:
        out = positioned.withColumn(id_col, (F.col("_pos") + 1).cast("bigint"))
    else:
        firsts = (
            positioned.groupBy(*group_by, "_pid")
            .agg(F.min("_pos").alias("_p"))
            .groupBy(*group_by)
            .agg(F.min("_p").alias("_first"))
        )
        out = positioned.join(firsts, list(group_by), "left").withColumn(
            id_col, (F.col("_pos") - F.col("_first") + 1).cast("bigint")
        )
    return out.drop("_mid", "_pid", "_local", "_start", "_pos", "_first")


def number_in_place(rows: DataFrame, id_col: str, group_by: str) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n in each ``group_by`` group as they lie, without moving them.

    ``rows`` is read twice and must be held (persisted), in order over all partitions and with each group in
    one run of them.  A small table, a row for each group and partition, says what comes before.
    """
    tagged = rows.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.shiftright("_mid", 33))
    before = Window.partitionBy(group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy(group_by, "_pid").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n")).select(
        group_by, "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(starts), [group_by, "_pid"])
    return numbered.withColumn(id_col, F.col("_mid") - F.col("_first") + F.col("_before") + 1).select(*rows.columns, id_col)


def number_records(records: DataFrame, id_col: str, group_by: str, rows_at_once: int = 50_000) -> DataFrame:
    """Add ``id_col`` numbering records 1..n in each ``group_by`` group by (file_name by bytes, ordinal).

    Ordinals number the records of a file, so a task sorts at most
    ``rows_at_once`` of them.  What comes before them is a running total over a table of
    counts, a row for each such stretch.  ``records`` is read twice and must hold a record once.
    """
    stretch = [group_by, "file_name", "_stretch"]
    tagged = records.withColumn("_stretch", F.floor(F.col("ordinal") / rows_at_once))
    before = Window.partitionBy(group_by).orderBy(*stretch[1:]).rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy(*stretch).agg(F.count("*").alias("_n")).select(
        *stretch, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(*stretch).orderBy("ordinal"))
    numbered = tagged.withColumn("_within", within).join(starts, stretch)
    return numbered.withColumn(id_col, F.col("_within") + F.col("_before")).select(*records.columns, id_col)


def first_seen(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    first_prefix: str = "first_",
) -> DataFrame:
    """One row per ``key`` with ``values`` of its earliest row by ``order_by``.

    ``min_by`` is a declarative aggregate, so a hot key is combined map-side
    before the shuffle.  The earliest order key is returned as
    ``first_<column>`` for numbering members by first appearance.
    """
    order = F.struct(*_cols(order_by))
    picked = F.min_by(F.struct(*_cols(values)), order).alias("_v")
    agg = df.groupBy(*key).agg(picked, F.min(order).alias("_o"))
    return agg.select(
        *key,
        *[F.col(f"_v.{v}").alias(v) for v in values],
        *[F.col(f"_o.{o}").alias(f"{first_prefix}{o}") for o in order_by],
    )
