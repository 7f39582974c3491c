"""Validation of odd raw values: dates, numbers, names, ids and repeated records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.validate import typed_txn_records, validate_reps, validate_txns
from salesmart.plans import warehouse
from tests.fixtures import A, B, rep, rep_df, txn, txn_df


def _accepted(spark, rows):
    acc, rej = validate_txns(txn_df(spark, rows))
    return {r["ordinal"]: r for r in acc.collect()}, {r["ordinal"]: r["reason"] for r in rej.collect()}


def test_dates(spark):
    rows = [
        txn(A, 1, "1", "1", "Acme", "Peru", "2/30/2023", "Alpha", "1", "1"),
        txn(A, 2, "2", "1", "Acme", "Peru", "9/3/23", "Alpha", "1", "1"),
        txn(A, 3, "3", "1", "Acme", "Peru", "2023-08-28", "Alpha", "1", "1"),
        txn(A, 4, "4", "1", "Acme", "Peru", "9/3/2023 10:00", "Alpha", "1", "1"),
        txn(A, 5, "5", "1", "Acme", "Peru", " 02/29/2024 ", "Alpha", "1", "1"),
        txn(A, 6, "6", "1", "Acme", "Peru", "13/1/2023", "Alpha", "1", "1"),
        txn(A, 7, "7", "1", "Acme", "Peru", "soon", "Alpha", "1", "1"),
        txn(A, 8, "8", "1", "Acme", "Peru", None, "Alpha", "1", "1"),
    ]
    acc, rej = _accepted(spark, rows)
    assert set(acc) == {5} and acc[5]["sale_date"] == dt.date(2024, 2, 29)
    assert set(rej) == {1, 2, 3, 4, 6, 7, 8}
    assert all("sale.date" in r for r in rej.values())


def test_numbers_and_names(spark):
    rows = [
        txn(A, 1, "1", "1", "  Acme ", "Peru", "1/1/2023", "Alpha", "1.0000005", "12.7"),
        txn(A, 2, "2", "1", "Acme", "Peru", "1/1/2023", "alpha", "abc", "1"),
        txn(A, 3, "3", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "-3.7"),
        txn(A, 4, "4", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "abc"),
        txn(A, 5, "T-5", "r1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "1"),
        txn(A, 6, "6", "1", ["Zed", "Acme"], ["", "Peru"], "1/1/2023", "Alpha", "2", " 007 "),
        txn(A, 7, "7", "1", ["Zed"], ["Chile", "Peru"], "1/1/2023", "  Alpha  ", "2", "0", currency=None),
        txn(A, 8, "8", "1", [], ["Chile"], "1/1/2023", "Alpha", "2", "1"),
    ]
    acc, rej = _accepted(spark, rows)
    assert acc[1]["customer_name"] == "Acme" and acc[1]["qty"] == 12 and acc[1]["unit_cost"] == Decimal("1.000001")
    assert acc[3]["qty"] == -3
    assert acc[7]["country"] == "Chile" and acc[7]["product_name"] == "Alpha" and acc[7]["currency"] is None
    assert acc[7]["qty"] == 0
    assert set(rej) == {2, 4, 5, 6, 8}
    assert "txn_id" in rej[5] and "rep_id" in rej[5]
    assert "country" in rej[6] and "customer" in rej[8]


def test_repeated_rows_count_once(spark):
    row = txn(A, 1, "1", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "1")
    bad = txn(A, 2, "x", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "1")
    acc, rej = validate_txns(txn_df(spark, [row, row, row, bad, bad]))
    assert acc.count() == 1 and rej.count() == 1


def test_case_and_padding_make_two_products(spark):
    rows = [
        txn(A, 1, "1", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "1"),
        txn(A, 2, "2", "1", "Acme", "Peru", "1/1/2023", "alpha", "3", "1"),
        txn(A, 3, "3", "1", "Acme", "Peru", "1/1/2023", "  Alpha ", "4", "1"),
    ]
    acc, _ = validate_txns(txn_df(spark, rows))
    products = {r["product_name"]: r["unit_cost"] for r in warehouse.build_products(acc).collect()}
    assert products == {"Alpha": Decimal("2.000000"), "alpha": Decimal("3.000000")}


def test_rep_rules(spark):
    rows = [
        rep(1, "r7", "Ruiz", "Ana", "12", ""),
        rep(2, "rx", "Lind", "Bo", "10%", None),
        rep(3, "r7", "Other", "Name", "50%", None),
        rep(4, "r8", "Lind", "Bo", "ten", None, hiredate="soon"),
        rep(5, "r9", None, "Bo", "10%", None),
        rep(6, " r10 ", "Øre", "Åsa", "112.5%", "no", hiredate="March 11 2024"),
    ]
    reps, rejects = validate_reps(rep_df(spark, rows))
    got = {r["rep_id"]: r for r in reps.collect()}
    assert set(got) == {7, 8, 10}
    assert got[7]["surname"] == "Ruiz" and got[7]["commission"] == 0.12
    assert got[8]["hire_date"] is None and got[8]["commission"] is None
    assert got[10]["commission"] == 1.125 and got[10]["hire_date"] is None and got[10]["certified"] is True
    assert sorted(r["ordinal"] for r in rejects.collect()) == [2, 3, 5]


def test_reject_law(spark):
    rows = [txn(B, i, str(i) if i % 3 else "bad", "1", "Acme", "Peru", "1/1/2023", "Alpha", "2", "1") for i in range(1, 31)]
    raw = txn_df(spark, rows + rows[:5])
    typed = typed_txn_records(raw)
    acc = typed.where(F.col("reason") == "").count()
    rej = typed.where(F.col("reason") != "").count()
    assert acc + rej == 30 and rej == 10
