"""Withdrawn files leave the warehouse as if they had never been loaded, and what remains keeps its ids."""

from __future__ import annotations

import pytest

from salesmart.plans.increments import withdraw_files
from salesmart.plans.jobs import WAREHOUSE_TABLES, build_warehouse
from salesmart.sources.store import TableStore
from tests.fixtures import A, B, LOADED_B, SMALL_REPS, SMALL_TXNS, rep_df, txn, txn_df

C = "inbox/t/SalesTxn-c.xml"
# Made-up records: one sale listed in two files, one bad record, and a price that only the first file gives first.
TXNS = [
    *SMALL_TXNS,
    txn(A, 4, "7", "1", "Acme", "Brazil", "6/1/2022", "Gamma", "3.00", "2"),
    txn(C, 1, "7", "1", "Acme", "Brazil", "6/1/2022", "Gamma", "4.00", "2", loaded=LOADED_B),
    txn(C, 2, "8", "1", "Acme", "Peru", "7/1/2024", "Alpha", "5.00", "3", loaded=LOADED_B),
    txn(A, 5, "x", "1", "Acme", "Peru", "7/1/2024", "Alpha", "5.00", "3"),
]
IDS = {"sales": ["sale_id"], "sales_facts": ["sale_fact_id"], "reps_facts": ["fact_id"], "products": ["product_id"], "product_dim": ["product_id"], "customers": ["customer_id"]}


def built(spark, path, txns):
    store = TableStore(spark, str(path))
    build_warehouse(txn_df(spark, txns), rep_df(spark, SMALL_REPS), store, verbose=False)
    return store


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return built(spark, tmp_path_factory.mktemp("loaded"), TXNS)


def copy_of(loaded, path):
    store = TableStore(loaded.spark, str(path))
    store.adopt(loaded, WAREHOUSE_TABLES)
    return store


def contents(store, with_ids=True):
    found = {}
    for name in WAREHOUSE_TABLES:
        table = store.read(name)
        if name == "sales_facts" and not with_ids:
            table = table.join(store.read("products").select("product_id", "product_name"), "product_id").drop("product_id")
        found[name] = sorted(map(tuple, (table if with_ids else table.drop(*IDS.get(name, []))).collect()), key=repr)
    return found


def files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


@pytest.mark.parametrize("names", [(A, C), (B,), (A, B, C)])
def test_tables_equal_a_load_without_the_files(spark, loaded, tmp_path, names):
    store = copy_of(loaded, tmp_path / "all")
    before = contents(store)
    withdraw_files(files(spark, *names), store)
    rest = [t for t in TXNS if t[0] not in names]
    assert contents(store, with_ids=False) == contents(built(spark, tmp_path / "rest", rest), with_ids=False)
    for name in ("products", "customers"):
        ids = lambda rows: {r[:2] for r in rows[name]}
        assert ids(contents(store)) <= ids(before)
    assert set(contents(store)["sales"]) <= set(before["sales"])


def test_one_by_one_equals_together_and_repeats_change_nothing(spark, loaded, tmp_path):
    together, single = copy_of(loaded, tmp_path / "a"), copy_of(loaded, tmp_path / "b")
    withdraw_files(files(spark, A, C), together)
    for name in (C, A, A, "inbox/t/unknown.xml"):
        withdraw_files(files(spark, name), single)
    assert contents(single) == contents(together)
