"""Files of the store: bounded, in product ranges, and as many as the data need."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.plans.layout import layout_sales_store
from salesmart.sources.store import TableStore

SALES = "sale_id bigint, product_name string, sale_date date, qty int, year int"


def sales(spark, n):
    """Made-up sales of two quarters, two thirds of them of one product."""
    product = lambda i: "Hot" if i % 3 else f"P{i % 11}"
    rows = [(i + 1, product(i), dt.date(2023, 1 + 3 * (i % 5 == 0), 2), i, 2023) for i in range(n)]
    return spark.createDataFrame(rows, SALES)


@pytest.mark.parametrize("rows_per_file", [1, 2, 7, 50, 1000])
def test_files_are_bounded_and_in_product_order(spark, tmp_path, rows_per_file):
    n = 60 if rows_per_file < 7 else 400
    source, store = sales(spark, n), TableStore(spark, str(tmp_path / "s"))
    files = sorted(layout_sales_store(source, store, rows_per_file).collect())
    assert len(files) == len(list(Path(tmp_path).rglob("sales/**/*.parquet")))
    assert max(f["n_rows"] for f in files) <= rows_per_file
    for quarter in (1, 2):
        own = [f for f in files if f["quarter"] == quarter]
        assert [f["file_no"] for f in own] == list(range(1, len(own) + 1))
        assert len(own) <= 1 + 2 * sum(f["n_rows"] for f in own) / rows_per_file
        assert all(a["last_product"] <= b["first_product"] for a, b in zip(own, own[1:]))
    back = store.read("sales").select(*source.columns)
    assert sorted(back.collect()) == sorted(source.collect())


def test_files_by_year_follow_the_data_not_the_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    rows = spark.range(400).repartition(8).select("id", (F.col("id") % 4 + 2020).cast("int").alias("year"))
    store.publish("run", [store.stage("t", rows, "run", "year")])
    assert len(list(Path(tmp_path).rglob("t/**/*.parquet"))) == 4
    assert store.read("t").count() == 400
