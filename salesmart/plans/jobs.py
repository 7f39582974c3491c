"""Warehouse jobs that write: full refresh, incremental year refresh, per-year publication, XML ingest.

Every job writes through a ``TableStore``: tables go to fresh snapshot folders
and become current only when the job publishes them, all together, after the
checks pass.  A job interrupted part-way leaves staged snapshots that the next
run of the same job resumes from; readers never see them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators import quality
from salesmart.operators.dimensions import insert_if_absent
from salesmart.operators.validate import (
    accepted_txns,
    rep_rejects,
    txn_rejects,
    typed_rep_records,
    typed_txn_records,
    typed_txns_by_year,
)
from salesmart.plans import warehouse as wh
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources import xml_files as xf
from salesmart.sources.store import Snapshot, TableStore, new_run_id

WAREHOUSE_TABLES = [
    "staging",
    "rejects",
    "reps",
    "products",
    "customers",
    "sales",
    "time_dim",
    "product_dim",
    "country_dim",
    "sales_facts",
    "reps_facts",
]
PARTITIONED = {"staging": "year", "sales": "year", "sales_facts": "year", "reps_facts": "year"}
MONEY_BOUND = "99999999.99"
REQUIRED_COLUMNS = {
    "products": ["product_name"],
    "customers": ["customer_name"],
    "product_dim": ["product_name"],
    "reps_facts": ["rep_name", "rep_id", "date_id", "total_sales_amount", "average_sales_amount"],
}


class ReferenceCheckFailed(RuntimeError):
    """Raised when a refresh's keys or references are broken; nothing is published."""


@dataclass
class RefreshResult:
    run_id: str
    store: TableStore
    resumed: bool

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)


def _stager(store: TableStore, run_id: str, staged: dict[str, Snapshot], snaps: dict[str, Snapshot]):
    spark = store.spark

    def put(name: str, build, arranged: bool = False) -> DataFrame:
        if name not in staged:
            staged[name] = store.stage(name, build(), run_id, PARTITIONED.get(name), arranged)
        snap = staged[name]
        snaps[name] = snap
        return spark.read.schema(StructType.fromJson(json.loads(snap.schema_json))).parquet(snap.path)

    return put


def reference_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that their dimension or the rep table lacks (null keys pass)."""
    sf, rf = star["sales_facts"], star["reps_facts"]
    checks = [
        quality.check_foreign_key(sf, "date_id", star["time_dim"], "date_id", "sales_facts"),
        quality.check_foreign_key(sf, "product_id", star["product_dim"], "product_id", "sales_facts"),
        quality.check_foreign_key(sf, "country", star["country_dim"], "country_name", "sales_facts"),
        quality.check_foreign_key(rf, "date_id", star["time_dim"], "date_id", "reps_facts"),
        quality.check_foreign_key(rf, "rep_id", star["reps"], "rep_id", "reps_facts"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def serving_bound_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Values too wide for the serving schema: 255-character names, 3-character currency, DECIMAL(10,2) money."""
    pd_, sf, rf = star["product_dim"], star["sales_facts"], star["reps_facts"]
    checks = [
        quality.check_max_length(pd_, "product_dim", "product_id", "product_name", 255),
        quality.check_max_length(pd_, "product_dim", "product_id", "currency", 3),
        quality.check_max_length(sf, "sales_facts", "sale_fact_id", "country", 255),
        quality.check_max_length(rf, "reps_facts", "fact_id", "rep_name", 255),
        quality.check_abs_bound(sf, "sales_facts", "sale_fact_id", "total_amount", MONEY_BOUND),
        quality.check_abs_bound(rf, "reps_facts", "fact_id", "total_sales_amount", MONEY_BOUND),
        quality.check_abs_bound(rf, "reps_facts", "fact_id", "average_sales_amount", MONEY_BOUND),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _check_before_publish(tables: dict[str, DataFrame]) -> None:
    """Keys unique and fact references resolvable, in one job; unknown reps are allowed (kept with a null name)."""
    labelled = []
    for name, key in [
        ("products", ["product_name"]),
        ("customers", ["customer_name"]),
        ("time_dim", ["date_id"]),
        ("product_dim", ["product_id"]),
        ("sales_facts", ["date_id", "product_id", "country"]),
        ("reps_facts", ["rep_id", "date_id"]),
    ]:
        labelled.append(quality.check_unique(tables[name], key).select(F.lit(f"{name} has repeated {key}").alias("problem")))
    refs = reference_violations(tables).where(
        ~((F.col("table_name") == "reps_facts") & (F.col("column_name") == "rep_id"))
    )
    labelled.append(refs.select(F.concat(F.col("table_name"), F.lit("."), F.col("column_name"), F.lit(" has orphans")).alias("problem")))
    found = labelled[0]
    for more in labelled[1:]:
        found = found.unionByName(more)
    problems = [r["problem"] for r in found.distinct().collect()]
    if problems:
        raise ReferenceCheckFailed("; ".join(sorted(problems)))


def input_name(kind: str, *inputs: DataFrame) -> str:
    """Name of a job of one kind over exactly these rows, in whatever order: their number and a sum of their hashes."""
    sums = []
    for rows in inputs:
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        sums.append("-".join(map(str, rows.agg(F.count(F.lit(1)), total).first())))
    return f"{kind}:" + ":".join(sums)


def refresh_job(*inputs: DataFrame) -> str:
    """Name of a full refresh of exactly these rows."""
    return input_name("refresh", *inputs)


def build_warehouse(
    txn_raw: DataFrame,
    rep_raw: DataFrame,
    store: TableStore,
    verbose: bool = True,
    file_rejects: DataFrame | None = None,
) -> RefreshResult:
    """Full refresh from raw records to every table of the star schema, published at once.

    If the store's latest run was a refresh of the same rows and stopped part-way,
    its completed snapshots are reused and only the missing tables are built, so
    the published result equals one uninterrupted run.  A run of another kind or
    input, or one that failed its checks, is never resumed.  ``file_rejects``
    joins the rejects table.
    """
    job = refresh_job(txn_raw, rep_raw)
    unfinished = store.unfinished_run(job)
    if unfinished:
        run_id, _, staged = unfinished
    else:
        run_id, staged = new_run_id(), {}
        store.begin(run_id, WAREHOUSE_TABLES, job)
    snaps: dict[str, Snapshot] = {}
    put = _stager(store, run_id, staged, snaps)

    typed = None
    if not {"staging", "rejects", "sales"} <= set(staged):
        typed = typed_txns_by_year(txn_raw).persist(StorageLevel.MEMORY_AND_DISK)
    t: dict[str, DataFrame] = {}
    t["staging"] = put("staging", lambda: accepted_txns(typed), arranged=True)
    t["sales"] = put("sales", lambda: wh.sales_in_place(accepted_txns(typed)), arranged=True)
    typed_reps = typed_rep_records(rep_raw)
    rejects = lambda: txn_rejects(typed).unionByName(rep_rejects(typed_reps))
    t["rejects"] = put("rejects", lambda: rejects() if file_rejects is None else rejects().unionByName(file_rejects))
    if typed is not None:
        typed.unpersist()
    accepted = t["staging"]
    t["reps"] = put("reps", lambda: wh.accepted_reps_of(typed_reps))
    t["products"] = put("products", lambda: wh.build_products(accepted))
    t["customers"] = put("customers", lambda: wh.build_customers(accepted))
    t["time_dim"] = put("time_dim", lambda: wh.build_time_dim(accepted))
    t["product_dim"] = put("product_dim", lambda: wh.build_product_dim(t["products"]))
    t["country_dim"] = put("country_dim", lambda: wh.build_country_dim(accepted))
    t["sales_facts"] = put("sales_facts", lambda: wh.build_sales_facts(accepted, t["products"]), arranged=True)
    t["reps_facts"] = put("reps_facts", lambda: wh.build_reps_facts(accepted, t["products"], t["reps"]), arranged=True)

    try:
        _check_before_publish(t)
    except ReferenceCheckFailed:
        store.abandon(run_id)
        raise
    if verbose:
        for row in t["staging"].groupBy("year").count().orderBy("year").collect():
            print(f"sales rows in year {row['year']}: {row['count']}")
    store.publish(run_id, [snaps[n] for n in WAREHOUSE_TABLES])
    return RefreshResult(run_id, store, resumed=bool(unfinished))


def _shredded(files: DataFrame, drop_root: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Transaction files, reps files and whole-file rejects; each file is parsed once for all three."""
    ensure_checkpoint_dir(files.sparkSession)
    txn_files, rep_files = (xf.shred_files(files, kind, drop_root).checkpoint() for kind in ("txns", "reps"))
    return txn_files, rep_files, xf.bad_files_of(txn_files, "txns").unionByName(xf.bad_files_of(rep_files, "reps"))


def load_xml_folder(files: DataFrame, store: TableStore, drop_root: str | None = xf.DROP_ROOT) -> RefreshResult:
    """Ingest XML files: typed reps, accepted transactions staged by year, and every reject, published together.

    Reads the files that lie directly in the drop folders ``<drop_root>/<name>``, or
    with ``drop_root=None`` files in folders of any name and depth.
    """
    run_id = new_run_id()
    store.begin(run_id, ["reps", "staging", "rejects"])
    txn_files, rep_files, bad = _shredded(files, drop_root)
    typed = typed_txn_records(xf.txn_rows(txn_files)).persist(StorageLevel.MEMORY_AND_DISK)
    typed_reps = typed_rep_records(xf.rep_rows(rep_files))
    snaps = [
        store.stage("reps", wh.accepted_reps_of(typed_reps), run_id),
        store.stage("staging", accepted_txns(typed), run_id, "year"),
        store.stage("rejects", bad.unionByName(record_rejects(typed, typed_reps)), run_id),
    ]
    typed.unpersist()
    store.publish(run_id, snaps)
    return RefreshResult(run_id, store, resumed=False)


def record_rejects(typed_txns: DataFrame, typed_reps: DataFrame) -> DataFrame:
    """Rejected transaction records ('txn') and rep records ('rep')."""
    return txn_rejects(typed_txns).select("file_name", "kind", "ordinal", "reason").unionByName(
        rep_rejects(typed_reps).select("file_name", "kind", "ordinal", "reason")
    )


def quarantine_rows(files: DataFrame, drop_root: str | None = xf.DROP_ROOT) -> DataFrame:
    """Rejected files (kind 'file'), transaction records ('txn') and rep records ('rep'); each file is read once."""
    txn_files, rep_files, bad = _shredded(files, drop_root)
    return bad.unionByName(record_rejects(typed_txn_records(xf.txn_rows(txn_files)), typed_rep_records(xf.rep_rows(rep_files))))


def load_region_folders(files: DataFrame, store: TableStore) -> RefreshResult:
    """From XML files in folders of any name and depth to every table of the star schema."""
    txn_files, rep_files, bad = _shredded(files, drop_root=None)
    return build_warehouse(xf.txn_rows(txn_files), xf.rep_rows(rep_files), store, verbose=False, file_rejects=bad)


def required_value_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values and rows for each column that the warehouse declares as required."""
    found = None
    for name, columns in REQUIRED_COLUMNS.items():
        counts = quality.count_nulls(tables[name], columns).select(F.lit(name).alias("table_name"), "*")
        found = counts if found is None else found.unionByName(counts)
    return found


def refresh_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sales facts that one state has and the other lacks, or that differ, matched by date, product name and country.

    Both states have date_id, product_name, country, total_amount and total_units.
    """
    key = ["date_id", "product_name", "country"]
    state = lambda df, when: df.select(
        *key, F.col("total_amount").alias(f"{when}_amount"), F.col("total_units").alias(f"{when}_units")
    )
    both = state(old, "old").join(state(new, "new"), key, "full")
    change = (
        F.when(F.col("old_units").isNull(), "added")
        .when(F.col("new_units").isNull(), "removed")
        .when((F.col("old_units") != F.col("new_units")) | (F.col("old_amount") != F.col("new_amount")), "changed")
    )
    return both.withColumn("change", change).where("change is not null").select(
        *key, "change", "old_amount", "new_amount", "old_units", "new_units"
    )


def extend_dimensions(known_products: DataFrame, known_customers: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    products = insert_if_absent(known_products, batch, "product_name", "product_id", ["unit_cost", "currency"])
    customers = insert_if_absent(known_customers, batch, "customer_name", "customer_id", ["country"])
    return products, customers


def refresh_years(
    accepted: DataFrame,
    batch_rejects: DataFrame,
    batch_start: str,
    batch_end: str,
    store: TableStore,
) -> DataFrame:
    """Incremental load of one arrival window; only the fact years the batch touches are replaced.

    The batch is the accepted records with ``loaded_at`` in
    ``[batch_start, batch_end)``, both in UTC.  It extends the dimensions that the
    store holds, whose ids never change, so facts of other years keep their meaning.
    Each year with a batch record is rebuilt from every record of that year that
    arrived before ``batch_end``, priced by the extended product dimension.
    Records of a product that the dimension lacks have no price; they go to the rejects.
    """
    arrived = accepted.where(F.col("loaded_at") < utc(batch_end))
    batch = arrived.where(F.col("loaded_at") >= utc(batch_start))
    products, customers = extend_dimensions(store.read("products"), store.read("customers"), batch)
    years = [r["year"] for r in batch.select("year").distinct().collect()]
    touched = arrived.where(F.col("year").isin(years))
    unpriced = touched.join(products.select("product_name"), "product_name", "left_anti").select(
        "file_name", "ordinal", F.lit("txn").alias("kind"), F.lit("product is not in the dimension").alias("reason")
    )
    facts = wh.sales_fact_rows(touched, products).select(
        F.lit(None).cast("bigint").alias("sale_fact_id"),
        "date_id",
        "product_id",
        "country",
        "total_amount",
        "total_units",
        "year",
    )
    run_id = new_run_id()
    store.begin(run_id, ["products", "customers", "sales_facts", "rejects"])
    snaps = [
        store.stage("products", products, run_id),
        store.stage("customers", customers, run_id),
        store.stage("sales_facts", facts, run_id, "year"),
        store.stage("rejects", batch_rejects.unionByName(unpriced), run_id),
    ]
    store.publish(run_id, snaps, years={"sales_facts": sorted(years)})
    return store.read("sales_facts").where(F.col("year").isin(years))


def year_validation(facts: DataFrame, bound: str = MONEY_BOUND) -> DataFrame:
    """Per year: row count and the reason it fails (null when it passes)."""
    key = F.struct("date_id", "product_id", "country")
    g = facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.countDistinct(key)).alias("_dups"),
        F.count_if(F.col("date_id").isNull() | F.col("product_id").isNull() | F.col("country").isNull()).alias("_nulls"),
        F.count_if(F.abs(F.col("total_amount")) > F.lit(bound).cast("decimal(38,2)")).alias("_wide"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("_dups") > 0, F.lit("repeated (date_id, product_id, country)")),
        F.when(F.col("_nulls") > 0, F.lit("null key")),
        F.when(F.col("_wide") > 0, F.lit(f"amount beyond +/-{bound}")),
    )
    return g.select("year", "n_rows", F.when(reason != "", reason).alias("reason"))


def publish_facts_by_year(new_facts: DataFrame, store: TableStore, table_name: str = "sales_facts") -> DataFrame:
    """Validate each year of ``new_facts``; replace exactly the passing years of the stored table.

    Years that fail keep their stored contents; years absent from the new
    facts are untouched; empty years are skipped.
    """
    status = year_validation(new_facts).where(F.col("n_rows") > 0)
    rows = status.collect()
    passing = sorted(r["year"] for r in rows if r["reason"] is None)
    if passing:
        run_id = new_run_id()
        store.begin(run_id, [table_name])
        snap = store.stage(table_name, new_facts.where(F.col("year").isin(passing)), run_id, "year")
        store.publish(run_id, [snap], years={table_name: passing})
    return status.select(
        "year", "n_rows", F.col("reason").isNull().alias("published"), "reason"
    )


def utc(moment: str) -> Column:
    """A moment given in UTC, whatever the session's time zone."""
    return F.lit(f"{moment}+00:00").cast("timestamp")


def load_reconciliation(txn_raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Counts and totals compared between raw records, staging and both fact tables."""
    spark = txn_raw.sparkSession
    n_records = txn_raw.select("file_name", "ordinal").distinct().count()
    accepted = tables["staging"]
    acc = accepted.agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q")).first()
    n_rejected = tables["rejects"].where(F.col("kind") == "txn").count()
    year_sum = tables["sales"].groupBy("year").count().agg(F.sum("count")).first()[0] or 0
    sf = tables["sales_facts"].agg(F.sum("total_units").alias("u"), F.sum("total_amount").alias("a"), F.count(F.lit(1)).alias("n")).first()
    rf = tables["reps_facts"].agg(F.sum("total_sales_amount").alias("a"), F.count(F.lit(1)).alias("n")).first()
    tol = 0.005 * ((sf["n"] or 0) + (rf["n"] or 0))
    sa, ra = sf["a"] or Decimal(0), rf["a"] or Decimal(0)
    rows = [
        ("records", Decimal(n_records), Decimal(acc["n"] + n_rejected), n_records == acc["n"] + n_rejected),
        ("years", Decimal(acc["n"]), Decimal(year_sum), acc["n"] == year_sum),
        ("units", Decimal(acc["q"] or 0), Decimal(sf["u"] or 0), (acc["q"] or 0) == (sf["u"] or 0)),
        ("amount", sa, ra, abs(sa - ra) <= Decimal(str(tol))),
    ]
    return spark.createDataFrame(
        rows, "check_name string, left_value decimal(38,2), right_value decimal(38,2), ok boolean"
    )
