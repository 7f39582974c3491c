"""Snapshot publication: per-year replacement, failed years kept, interrupted refreshes resumed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.plans.jobs import WAREHOUSE_TABLES, build_warehouse, publish_facts_by_year, refresh_job
from salesmart.sources.store import TableStore, new_run_id
from tests.fixtures import SMALL_REPS, SMALL_TXNS, rep_df, txn_df

SCHEMA = "sale_fact_id bigint, date_id int, product_id bigint, country string, total_amount decimal(18,2), total_units bigint, year int"


def _facts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_failed_year_keeps_old_contents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "pub"))
    old = _facts(spark, [(1, 20210101, 1, "Peru", Decimal("1.00"), 1, 2021), (2, 20220101, 1, "Peru", Decimal("2.00"), 2, 2022),
                         (3, 20200101, 1, "Peru", Decimal("3.00"), 3, 2020)])
    status = publish_facts_by_year(old, store)
    assert all(r["published"] for r in status.collect())
    new = _facts(
        spark,
        [
            (1, 20210101, 1, "Peru", Decimal("10.00"), 10, 2021),
            (2, 20220101, 1, "Peru", Decimal("20.00"), 20, 2022),
            (3, 20220101, 1, "Peru", Decimal("21.00"), 21, 2022),
            (4, 20230101, 2, "Chile", Decimal("100000000.00"), 1, 2023),
        ],
    )
    status = {r["year"]: r for r in publish_facts_by_year(new, store).collect()}
    assert status[2021]["published"] and status[2021]["reason"] is None
    assert not status[2022]["published"] and status[2022]["reason"]
    assert not status[2023]["published"] and status[2023]["n_rows"] == 1
    now = {r["year"]: r["total_amount"] for r in store.read("sales_facts").collect()}
    assert now == {2020: Decimal("3.00"), 2021: Decimal("10.00"), 2022: Decimal("2.00")}


def test_interrupted_refresh_resumes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    txns, reps = txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS)
    clean = build_warehouse(txns, reps, store, verbose=False)
    expected = {t: sorted(map(tuple, clean.table(t).collect())) for t in ["sales_facts", "reps_facts", "products"]}
    run_id = new_run_id()
    job = refresh_job(txns, reps)
    store.begin(run_id, WAREHOUSE_TABLES, job)
    store.stage("products", clean.table("products"), run_id)
    # Not yet published: readers still see the clean refresh.
    assert store.unfinished_run(job)[0] == run_id
    resumed = build_warehouse(txns, reps, store, verbose=False)
    assert resumed.resumed and resumed.run_id == run_id
    assert store.unfinished_run(job) is None
    for t, rows in expected.items():
        assert sorted(map(tuple, store.read(t).collect())) == rows
    assert store.read("sales").where(F.col("year") == 2022).count() == 4
