"""Spellings of one name share its facts; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.plans.conformed import build_conformed_facts
from salesmart.sources.store import TableStore

RECORDS = "file_name string, ordinal bigint, product_name string, country string, unit_cost decimal(18,6), qty int, sale_date date"


def test_spellings_share_price_and_facts(spark, tmp_path):
    day = dt.date(2023, 5, 4)
    rows = [
        ("b", 1, "Aspirin", "Peru", Decimal(9), 1, day),
        ("b", 2, "Aspirin", "PERU", Decimal(9), 2, day),
        ("a", 7, "ASPIRIN.", "Peru", Decimal("1.005"), 3, day),
        ("b", 3, "Ｂeta  one", "Chile", Decimal(2), 4, day),  # full-width B: the same letter after NFKC
        ("b", 4, "beta one", "Chile", Decimal(3), 5, day),
        ("b", 5, "?!", "Chile", Decimal(1), 6, day),
        ("b", 6, "..", "Chile", Decimal(1), 7, day),
    ]
    store = TableStore(spark, str(tmp_path / "s"))
    facts = build_conformed_facts(spark.createDataFrame(rows, RECORDS), store)
    assert sorted(tuple(r)[1:5] for r in facts.collect()) == [
        ("..", "Chile", Decimal(7), 7),
        ("?!", "Chile", Decimal(6), 6),
        ("Aspirin", "Peru", Decimal("6.03"), 6),
        ("beta one", "Chile", Decimal(18), 9),
    ]
    names = {(r["kind"], r["spelling"]): r["name"] for r in store.read("spellings").collect()}
    assert names["product", "ASPIRIN."] == "Aspirin" and names["country", "PERU"] == "Peru" and len(names) == 9
