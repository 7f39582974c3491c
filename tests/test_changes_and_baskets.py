"""What a refresh changes, and which products are bought together, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesmart.plans.analytics import products_bought_together
from salesmart.plans.jobs import refresh_changes

FACTS = "date_id int, product_name string, country string, total_amount decimal(18,2), total_units bigint"


def test_changes_list_only_facts_that_differ(spark):
    fact = lambda product, amount, units: (20230101, product, "Peru", Decimal(amount), units)
    old = spark.createDataFrame([fact("same", 1, 1), fact("gone", 2, 2), fact("more", 3, 3)], FACTS)
    new = spark.createDataFrame([fact("same", 1, 1), fact("more", 4, 3), fact("new", 5, 5)], FACTS)
    found = {r["product_name"]: (r["change"], r["old_units"], r["new_units"]) for r in refresh_changes(old, new).collect()}
    assert found == {"gone": ("removed", 2, None), "more": ("changed", 3, 3), "new": ("added", None, 5)}


def test_pairs_count_baskets_not_records(spark):
    rows = [("ann", 1, "tea"), ("ann", 1, "tea"), ("ann", 1, "jam"), ("ann", 2, "tea"), ("bob", 1, "jam"), ("bob", 1, "tea"), ("cy", 1, "oil")]
    table = spark.createDataFrame(rows, "customer_name string, sale_date int, product_name string")
    (pair,) = products_bought_together(table).collect()
    assert tuple(pair)[:3] == ("jam", "tea", 2)
    assert tuple(pair)[3:] == pytest.approx((1.0, 2 / 3, 2 * 4 / (2 * 3)))
