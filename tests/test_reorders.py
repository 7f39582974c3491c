"""Reorder odds use only what was known at the cutoff, and rank buyers above others."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans import entrypoints as ep
from salesmart.plans.reorders import customer_reorder_odds
from tests.conftest import sf_dir

CUTOFF = dt.date(2024, 1, 1)
RECORDS = "customer_name string, sale_date date, loaded_at timestamp"


def odds(spark, rows):
    return {r["customer_name"]: (r["probability"], r["bought"]) for r in customer_reorder_odds(spark.createDataFrame(rows, RECORDS), CUTOFF).collect()}


def test_later_records_change_outcomes_only(spark):
    moment = lambda day: dt.datetime(day.year, day.month, day.day, 12)
    # Made-up customers: the even ones buy every month, the others once.
    days = lambda i: range(20, 700, 30) if i % 2 == 0 else [300 + i]
    rows = [(f"c{i}", day := CUTOFF - dt.timedelta(back), moment(day)) for i in range(40) for back in days(i)]
    before = odds(spark, rows)
    assert min(before[f"c{i}"][0] for i in range(0, 40, 2)) > max(before[f"c{i}"][0] for i in range(1, 40, 2))
    late = [("c0", CUTOFF, moment(CUTOFF)), ("c1", CUTOFF + dt.timedelta(90), moment(CUTOFF)), ("c3", CUTOFF - dt.timedelta(5), moment(CUTOFF)), ("new", CUTOFF, moment(CUTOFF))]
    after = odds(spark, rows + late)
    assert {c: p for c, (p, _) in after.items()} == pytest.approx({c: p for c, (p, _) in before.items()}, abs=1e-9)
    assert [c for c, (_, bought) in after.items() if bought] == ["c0"]


def test_without_earlier_history_odds_are_even(spark):
    assert odds(spark, [("a", dt.date(2023, 12, 1), dt.datetime(2023, 12, 2))]) == {"a": (0.5, False)}


def test_buyers_rank_as_high_as_by_number_of_purchases(spark):
    accepted = ep.accepted_records(spark, sf_dir("sf0.1")).select("customer_name", "sale_date", "loaded_at").checkpoint()
    found = customer_reorder_odds(accepted, ep.REORDER_CUTOFF).toPandas()
    known = accepted.where("loaded_at < '2024-07-01' and sale_date < '2024-07-01'").groupBy("customer_name").count().toPandas()
    assert sorted(found["customer_name"]) == sorted(known["customer_name"])
    found = found.merge(known, on="customer_name")
    bought = found["bought"].to_numpy()
    assert found["probability"].between(0, 1).all() and bought.sum() >= 100 and (~bought).sum() >= 1000

    def auc(column):
        ranks, n = found[column].rank().to_numpy(), bought.sum()
        return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (~bought).sum())

    assert auc("probability") >= auc("count") - 0.02
