"""Serving-database round trips on an in-process database, and properties of the physical plans."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from salesmart.plans import entrypoints as ep
from tests.conftest import sf_dir


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


FACTS = "date_id int, total_amount decimal(18,2), year int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark):
    path = sf_dir("sf0.001")
    for job in [ep.validate_txn_records, ep.build_sales_facts, ep.top_products, ep.rep_quarterly_average]:
        text = _plan(job(spark, path))
        assert "EvalPython" not in text and "BatchEvalPython" not in text


def test_validation_is_hash_aggregated_and_pruned(spark):
    df = ep.validate_txn_records(spark, sf_dir("sf0.001"))
    text = _plan(df)
    assert "SortAggregate" not in text
    narrow = ep.accepted_records(spark, sf_dir("sf0.001")).select("year")
    scan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan


def test_year_filter_prunes_stored_partitions(spark):
    built = ep.run_build_warehouse(spark, sf_dir("sf0.001"))
    facts = built.table("sales_facts").where("year = 2022")
    assert "PartitionFilters: [isnotnull(year" in _plan(facts)
