"""Dense keys follow the order key and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.ordering import dense_number, number_records


def test_dense_number_global_and_grouped(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), F.concat(F.lit("f"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 6, "0")).alias("k")
    )
    a = dense_number(df, ["k"], "n").collect()
    b = dense_number(df.repartition(13).orderBy(F.rand(3)), ["k"], "n", num_partitions=5).collect()
    ka = {r["k"]: r["n"] for r in a}
    kb = {r["k"]: r["n"] for r in b}
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, 5001))
    assert [k for k, _ in sorted(ka.items(), key=lambda kv: kv[1])] == sorted(ka)
    g = dense_number(df, ["k"], "n", group_by=["g"], num_partitions=4).collect()
    by_group: dict[int, list] = {}
    for r in g:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_hot_group_spans_partitions(spark):
    # One group holds most rows; numbering within it is still dense and ordered.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") < 15000, F.lit(0)).otherwise(F.col("id") % 5 + 1).alias("g"), F.col("id").alias("k")
    )
    rows = dense_number(df, ["k"], "n", group_by=["g"], num_partitions=8).where("g = 0").orderBy("k").collect()
    assert [r["n"] for r in rows] == list(range(1, 15001))


def test_records_are_numbered_over_files_and_stretches(spark):
    rows = [(f"f{i % 3}", i * 7 % 1000, 2020 + i % 2) for i in range(900)]
    df = spark.createDataFrame(rows, "file_name string, ordinal bigint, year int").dropDuplicates(["file_name", "ordinal"])
    found = number_records(df, "n", "year", rows_at_once=100).collect()
    for year in (2020, 2021):
        in_order = sorted((r["file_name"], r["ordinal"], r["n"]) for r in found if r["year"] == year)
        assert [n for *_, n in in_order] == list(range(1, len(in_order) + 1))
    assert len(found) == df.count() and number_records(df.limit(0), "n", "year").count() == 0
