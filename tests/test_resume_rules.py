"""Which stopped refresh another may resume, and other rules that only show in a second run or session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.functions import parse_qty
from salesmart.plans import jobs
from salesmart.plans.analytics import utc_date
from salesmart.sources.store import TableStore, new_run_id
from tests.test_small_warehouse import SMALL_REPS, SMALL_TXNS, rep_df, txn_df


def contents(result) -> dict[str, list]:
    return {name: sorted(map(repr, result.table(name).collect())) for name in jobs.WAREHOUSE_TABLES}


@pytest.mark.parametrize("left_behind", ["another job", "other input", "failed checks"])
def test_a_refresh_resumes_only_its_own_sound_run(spark, tmp_path, left_behind):
    txns, reps = txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS)
    clean = contents(jobs.build_warehouse(txns, reps, TableStore(spark, str(tmp_path / "clean")), verbose=False))
    store, run_id = TableStore(spark, str(tmp_path / "store")), new_run_id()
    job = {
        "another job": None,
        "other input": jobs.refresh_job(txns.limit(1), reps),
        "failed checks": jobs.refresh_job(txns, reps),
    }[left_behind]
    store.begin(run_id, jobs.WAREHOUSE_TABLES, job)
    wrong = TableStore(spark, str(tmp_path / "clean")).read("products").limit(0)
    store.stage("products", wrong, run_id)
    if left_behind == "failed checks":
        store.abandon(run_id)
    built = jobs.build_warehouse(txns, reps, store, verbose=False)
    assert not built.resumed and contents(built) == clean


def test_reconciliation_notices_a_missing_year(spark, tmp_path):
    txns, reps = txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS)
    built = jobs.build_warehouse(txns, reps, TableStore(spark, str(tmp_path)), verbose=False)
    tables = {n: built.table(n) for n in jobs.WAREHOUSE_TABLES}
    ok = lambda: {r["check_name"]: r["ok"] for r in jobs.load_reconciliation(txns, tables).collect()}
    assert all(ok().values())
    tables["sales"] = tables["sales"].where("year != 2022")
    assert not ok()["years"]


def test_required_values_count_a_planted_null(spark, tmp_path):
    built = jobs.build_warehouse(txn_df(spark, SMALL_TXNS), rep_df(spark, SMALL_REPS), TableStore(spark, str(tmp_path)), verbose=False)
    tables = {n: built.table(n) for n in jobs.REQUIRED_COLUMNS}
    missing = lambda: {(r["table_name"], r["column_name"]): r["n_missing"] for r in jobs.required_value_gaps(tables).collect()}
    assert len(missing()) == 8 and missing()["customers", "customer_name"] == 0
    tables["customers"] = tables["customers"].withColumn("customer_name", F.lit(None).cast("string"))
    assert missing()["customers", "customer_name"] == tables["customers"].count() > 0


def test_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moment = jobs.utc("2024-07-01 00:30:00")
        row = spark.range(1).select(utc_date(moment).cast("string"), F.unix_seconds(moment)).first()
        assert tuple(row) == ("2024-07-01", 1719793800)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quantities_lose_their_fraction_however_long(spark):
    texts = ["12.99999999999", "-0.99999999999", ".5", "007", "-3.0", "x", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(parse_qty(F.col("q"))).collect()
    assert [r[0] for r in rows] == [12, 0, 0, 7, -3, None, None]
