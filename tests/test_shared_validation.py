"""Jobs that write several tables validate their records once, and quality counts shuffle no text."""

from __future__ import annotations

import pytest

from salesmart.operators.validate import accepted_txns, typed_txn_records, typed_txns_by_year
from salesmart.plans import analytics, increments, jobs, segments, warehouse
from salesmart.plans import entrypoints as ep
from salesmart.sources.records import CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from tests.fixtures import SMALL_REPS, SMALL_TXNS, rep_df, txn_df


@pytest.fixture
def source_dir(spark, tmp_path):
    # Records and known members made up for these tests.
    tables = {
        "txn_records": txn_df(spark, SMALL_TXNS),
        "rep_records": rep_df(spark, SMALL_REPS),
        "known_products": spark.createDataFrame([], PRODUCT_SCHEMA),
        "known_customers": spark.createDataFrame([], CUSTOMER_SCHEMA),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def is_held(records) -> bool:
    return "InMemoryRelation" in records._jdf.queryExecution().withCachedData().toString()


def test_build_sales_validates_once(spark, source_dir, monkeypatch):
    held, write = [], ep.written
    monkeypatch.setattr(ep, "written", lambda *a, **tables: held.append(is_held(tables["sales"])) or write(*a, **tables))
    assert ep.build_sales(spark, source_dir).count() == len(SMALL_TXNS)
    assert held == [True]


def test_append_batch_validates_the_stored_records_once(spark, source_dir, monkeypatch):
    held, write = [], ep.written
    monkeypatch.setattr(ep, "written", lambda *a, **tables: held.append(is_held(tables["staging"])) or write(*a, **tables))
    assert ep.append_batch(spark, source_dir).count() == len(SMALL_TXNS)
    assert held == [True]


def test_refresh_years_validates_once_and_returns_the_stored_facts(spark, source_dir, monkeypatch):
    held, refresh = [], jobs.refresh_years
    monkeypatch.setattr(jobs, "refresh_years", lambda accepted, *a: held.append(is_held(accepted)) or refresh(accepted, *a))
    facts = ep.refresh_years(spark, source_dir)
    assert held == [True]
    assert "Aggregate" not in facts._jdf.queryExecution().optimizedPlan().toString()


def test_null_profile_shuffles_no_text(spark):
    plan = analytics.null_profile_txn(txn_df(spark, SMALL_TXNS + SMALL_TXNS[:1]))
    assert {r["n_records"] for r in plan.collect()} == {len(SMALL_TXNS)}
    exchanges = [x for x in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("customer#" in x for x in exchanges)


def added_exchanges(df) -> list[str]:
    """Exchanges that Spark adds for an operator's sake."""
    return [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ENSURE_REQUIREMENTS" in x]


def test_records_in_order_of_year_are_stored_and_numbered_where_they_lie(spark):
    # Copies and a rejected record, made up for this test.
    raw = txn_df(spark, SMALL_TXNS + SMALL_TXNS[:2] + [(*SMALL_TXNS[0][:1], 9, *SMALL_TXNS[0][2:3], "x", *SMALL_TXNS[0][4:])])
    held = typed_txns_by_year(raw.repartition(3)).persist()
    plain = typed_txn_records(raw)
    assert sorted(map(str, held.collect())) == sorted(map(str, plain.select(*held.columns).collect()))
    sales = warehouse.sales_in_place(accepted_txns(held))
    assert sorted(map(str, sales.collect())) == sorted(map(str, warehouse.build_sales(accepted_txns(plain)).collect()))
    assert added_exchanges(sales) and not any("file_name#" in x or "txn_id#" in x for x in added_exchanges(sales))
    held.unpersist()


def test_refresh_writes_its_large_tables_as_they_lie(spark, tmp_path, monkeypatch):
    as_they_lie, stage = set(), jobs.TableStore.stage

    def noted(self, name, df, run_id, partition_by=None, arranged=False):
        as_they_lie.update([name] if arranged else [])
        return stage(self, name, df, run_id, partition_by, arranged)

    monkeypatch.setattr(jobs.TableStore, "stage", noted)
    store = jobs.TableStore(spark, f"{tmp_path}/store")
    jobs.build_warehouse(txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS), store, verbose=False)
    assert as_they_lie == {"staging", "sales", "sales_facts", "reps_facts"}


def test_withdrawal_moves_sales_once(spark):
    accepted = accepted_txns(typed_txn_records(txn_df(spark, SMALL_TXNS))).localCheckpoint()
    sales = warehouse.build_sales(accepted).localCheckpoint()
    gone = accepted.where("ordinal = 1")
    left = increments._without(sales, gone)
    assert left.count() == sales.count() - gone.count()
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_segments_make_the_profiles_once(spark, monkeypatch):
    read, profiles = spark.sparkContext.accumulator(0), segments.customer_profiles
    accepted = accepted_txns(typed_txn_records(txn_df(spark, SMALL_TXNS))).localCheckpoint()

    def counted(*tables):
        def note(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        made = profiles(*tables)
        return made.mapInPandas(note, made.schema)

    monkeypatch.setattr(segments, "customer_profiles", counted)
    assert segments.customer_segments(accepted, warehouse.build_products(accepted), k=2).count() == 3
    assert read.value == 3
