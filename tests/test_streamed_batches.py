"""Streams read many small files in one batch, and parse each record once."""

from __future__ import annotations

import os

import pytest

from salesmart.operators.validate import accepted_txn_columns, accepted_txns, typed_txn_columns
from salesmart.plans.jobs import quarantine_rows
from salesmart.sources.store import TableStore
from tests.fixtures import files_df, txn, txn_df, txn_element, txn_xml

# Records made up for these tests, each in a file of its own.
NAMES = [f"inbox/t/SalesTxn-{i}.xml" for i in range(12)]
FIELDS = ("1/15/2022", "Alpha", "2.00", "1")


def batches(checkpoint: str) -> list[str]:
    return sorted(c for c in os.listdir(f"{checkpoint}/commits") if c.isdigit())


def land(records, folder: str) -> str:
    records.repartition(4).write.option("maxRecordsPerFile", 1).parquet(folder)
    return folder


def land_txns(spark, folder: str) -> str:
    return land(txn_df(spark, [txn(name, 1, "1", "1", "Acme", "Peru", *FIELDS) for name in NAMES]), folder)


def land_xml(spark, folder: str) -> str:
    return land(files_df(spark, {name: txn_xml(txn_element("1", "1", ["Acme"], "Peru", *FIELDS)) for name in NAMES}), folder)


def test_accepted_records_are_checked_once(spark):
    accepted = accepted_txn_columns(txn_df(spark, [txn(NAMES[0], 1, "1", "1", "Acme", "Peru", *FIELDS)]))
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("isnull(txn_id") == 1
    assert accepted.count() == 1


def test_filters_do_not_parse_streamed_records_again(spark):
    accepted = accepted_txns(typed_txn_columns(txn_df(spark, [txn(NAMES[0], 1, "1", "1", "Acme", "Peru", *FIELDS)])))
    # One parser of prices names the column three times.
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count(".unitcost") <= 3
    assert accepted.count() == 1
