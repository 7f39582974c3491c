"""A further batch and corrected prices change only what they concern."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import entrypoints as ep
from salesmart.plans import records_sql as rs
from salesmart.plans.increments import append_batch, reprice_facts
from salesmart.plans.jobs import build_warehouse
from salesmart.plans.warehouse import PRODUCTS_SCHEMA
from salesmart.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import sf_dir
from tests.fixtures import A, SMALL_REPS, SMALL_TXNS, rep, rep_df, txn, txn_df

TABLES = ["sales", "products", "customers", "reps"]


@pytest.fixture
def small_store(spark, tmp_path):
    """A warehouse of the first file's records and all reps."""
    store = TableStore(spark, str(tmp_path / "store"))
    build_warehouse(txn_df(spark, [t for t in SMALL_TXNS if t[0] == A]), rep_df(spark, SMALL_REPS), store, verbose=False)
    return store


def rows(store, name):
    return sorted(map(tuple, store.read(name).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appended_sales_equal_a_full_build(spark, duck, folder):
    path = sf_dir(folder)
    sales = ep.append_batch(spark, path)
    counts = sales.groupBy("year").agg(F.count("*").alias("n"), F.countDistinct("sale_id").alias("ids"), F.max("sale_id").alias("last"))
    assert counts.where("n <> ids or n <> last").isEmpty()
    expected = duck(path).execute(f"SELECT * EXCLUDE (sale_id) FROM ({rs.SALES_SQL})").to_arrow_table().to_pandas()
    assert_same_rows(sales.drop("sale_id"), expected)


def test_a_batch_adds_rows_once_and_changes_none(spark, small_store):
    before = {name: rows(small_store, name) for name in TABLES}
    later = txn_df(spark, [t for t in SMALL_TXNS if t[0] != A])
    reps = rep_df(spark, [rep(4, "r1", "Other", "Name", "1%", None), rep(5, "r9", "New", "Rep", "1%", None)])
    append_batch(later, reps, small_store)
    after = {name: rows(small_store, name) for name in TABLES}
    assert all(set(before[name]) <= set(after[name]) for name in TABLES)
    assert {name: len(after[name]) - len(before[name]) for name in TABLES} == {"sales": 3, "products": 0, "customers": 1, "reps": 1}
    assert sorted(r[0] for r in after["sales"] if r[-1] == 2022) == [1, 2, 3, 4]
    assert [r["ordinal"] for r in small_store.read("rejects").where("kind = 'rep'").collect()] == [4]
    append_batch(later, reps, small_store)
    assert {name: rows(small_store, name) for name in TABLES} == after


def test_corrected_prices_restate_both_fact_tables_once(spark, small_store):
    prices = [(7, "Alpha", Decimal(3), "USD"), (5, "Alpha", Decimal(4), None), (1, "Alpha", None, None), (8, "Beta", Decimal("1.005"), "USD")]
    prices = spark.createDataFrame(prices, PRODUCTS_SCHEMA)
    (change,) = reprice_facts(prices, small_store).collect()
    assert (change["product_name"], change["total_units"], change["old_amount"], change["new_amount"]) == ("Alpha", 15, 30, 60)
    amounts = {r["rep_id"]: r["total_sales_amount"] for r in small_store.read("reps_facts").collect()}
    assert amounts == {1: 60, 2: Decimal("40.20")}
    facts = rows(small_store, "sales_facts")
    assert reprice_facts(prices, small_store).isEmpty()
    assert rows(small_store, "sales_facts") == facts


def test_a_batch_adds_only_records_that_were_not_loaded(spark, small_store):
    first = [t for t in SMALL_TXNS if t[0] == A]
    bad = txn(A, 9, "x", "1", "Acme", "Peru", "1/15/2022", "Alpha", "1.00", "1")
    before = {name: rows(small_store, name) for name in TABLES}
    append_batch(txn_df(spark, [*first, first[0]]), rep_df(spark, SMALL_REPS), small_store)
    assert {name: rows(small_store, name) for name in TABLES} == before and small_store.read("rejects").isEmpty()
    # The next batch repeats all of that, and brings one new record of the same file and one bad one.
    new = txn(A, 4, "8", "1", "Acme", "Brazil", "1/16/2022", "Alpha", "2.00", "6")
    for _ in range(2):
        append_batch(txn_df(spark, [*first, new, new, bad]), rep_df(spark, SMALL_REPS), small_store)
        assert sorted(r["sale_id"] for r in small_store.read("sales").where("year = 2022").collect()) == [1, 2, 3, 4]
        assert [(r["kind"], r["ordinal"]) for r in small_store.read("rejects").collect()] == [("txn", 9)]
