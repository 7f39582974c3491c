"""The star schema over a small made-up warehouse, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import reports, warehouse
from salesmart.plans.jobs import build_warehouse
from salesmart.sources.store import TableStore
from tests.fixtures import SMALL_REPS, SMALL_TXNS, rep_df, txn_df


@pytest.fixture(scope="module")
def star(spark):
    accepted, rejects, reps = warehouse.validate_inputs(txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS))
    return warehouse.derive_star(accepted, rejects, reps)


def test_products_keep_first_price(star):
    rows = [tuple(r) for r in star.products.orderBy("product_id").collect()]
    assert rows == [(1, "Alpha", Decimal("2.000000"), "USD"), (2, "Beta", Decimal("1.005000"), "USD")]
    dim = {r["product_name"]: r["unit_cost"] for r in star.product_dim.collect()}
    assert dim == {"Alpha": Decimal("2.00"), "Beta": Decimal("1.01")}


def test_customers_keep_first_country(star):
    rows = [tuple(r) for r in star.customers.orderBy("customer_id").collect()]
    assert rows == [(1, "Acme", "Brazil"), (2, "O'Neil & Co", "Chile"), (3, "Zed", "Brazil")]


def test_sale_ids_restart_each_year(star):
    got = sorted((r["year"], r["sale_id"]) for r in star.sales.collect())
    assert got == [(2022, 1), (2022, 2), (2022, 3), (2022, 4), (2023, 1), (2023, 2)]


def test_sales_facts_round_after_summing(star):
    rows = star.sales_facts.orderBy("sale_fact_id").collect()
    assert [r["total_amount"] for r in rows] == [Decimal(x) for x in ["30.00", "40.20", "20.00", "1.01", "2.00"]]
    assert [r["sale_fact_id"] for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r["total_units"] for r in rows) == 67


def test_reps_facts_keep_unknown_reps(star):
    rows = {(r["rep_id"], r["date_id"]): r for r in star.reps_facts.collect()}
    assert len(rows) == 5
    first = rows[(1, 20220115)]
    assert (first["rep_name"], first["total_sales_amount"], first["average_sales_amount"], first["txn_count"]) == (
        "Ana Ruiz",
        Decimal("30.00"),
        Decimal("15.00"),
        2,
    )
    assert rows[(9, 20231231)]["rep_name"] is None


def test_reports(star):
    s = reports.sales_star(
        warehouse.sales_fact_rows(star.accepted, star.products), star.time_dim, star.product_dim
    )
    q1 = [tuple(r) for r in reports.product_quarterly_revenue(s, "Alpha", 2022).collect()]
    assert q1 == [(1, Decimal("30.00")), (2, Decimal("20.00"))]
    r = reports.reps_star(star.reps_facts, star.time_dim)
    assert [tuple(x) for x in reports.top_rep_of_year(r, 2022).collect()] == [("Ana Ruiz", Decimal("50.00"))]
    assert reports.units_by_product_country_year(s, "Alpha", "Brazil", 2022).first()[0] == 15
    assert reports.units_by_product_country_year(s, "Beta", "Brazil", 2022).first()[0] is None
    assert reports.product_quarterly_revenue(s, "Gamma", 2022).count() == 0


def test_reps_typed(star):
    rows = {r["rep_id"]: r for r in star.reps.collect()}
    assert rows[1]["commission"] == pytest.approx(0.10) and rows[1]["certified"] is True
    assert rows[2]["commission"] == pytest.approx(1.125) and rows[2]["certified"] is False
    assert rows[3]["certified"] is True
    assert rows[1]["hire_date"] == dt.date(2019, 1, 5)


def test_full_refresh_replaces_every_year(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    build_warehouse(txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS), store, verbose=False)
    assert sorted(r[0] for r in store.read("sales").select("year").distinct().collect()) == [2022, 2023]
    without_2022 = [t for t in SMALL_TXNS if not t[7][0].endswith("2022")]
    build_warehouse(txn_df(spark, without_2022), rep_df(spark, SMALL_REPS), store, verbose=False)
    assert [r[0] for r in store.read("sales").select("year").distinct().collect()] == [2023]
    assert store.read("sales_facts").where(F.col("year") == 2022).count() == 0


def test_dormant_reps(star):
    from salesmart.plans.analytics import dormant_reps

    got = {r["rep_id"]: r["last_sale_date"] for r in dormant_reps(star.reps, star.accepted, 2023).collect()}
    assert got == {1: dt.date(2022, 1, 15), 3: dt.date(2022, 4, 1)}
    before_hire = {r["rep_id"] for r in dormant_reps(star.reps, star.accepted, 2018).collect()}
    assert before_hire == set()
