"""Jobs over a folder of raw tables, one function per report or table, each ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw inputs as Parquet tables: ``txn_records``,
``rep_records``, ``xml_files``, ``known_products`` and ``known_customers``.
Parameters of parameterized reports default to the busiest product, its
biggest market and a recent full year; the plan functions in
``salesmart.plans.reports`` take any values.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import clustering, sketches
from salesmart.operators.dimensions import insert_if_absent
from salesmart.operators.validate import (
    accepted_txns,
    txn_rejects,
    typed_rep_records,
    typed_txn_records,
    validate_reps,
)
from salesmart.plans import analytics, conformed, increments, jobs, layout, reorders, reports, segments, warehouse
from salesmart.plans.jobs import RefreshResult
from salesmart.session import ensure_checkpoint_dir, scratch_root
from salesmart.sources import jdbc
from salesmart.sources import xml_files as xf
from salesmart.sources.records import (
    read_file_table,
    read_known_customers,
    read_known_products,
    read_rep_records,
    read_txn_records,
)
from salesmart.sources.store import TableStore, new_run_id

DEFAULT_PRODUCT = "Ulolistat"
DEFAULT_COUNTRY = "USA"
DEFAULT_YEAR = 2023
# Reps who have not sold yet in the year after the sales on record.
DORMANT_YEAR = 2025
CHANGES_SINCE = "2024-07-01 00:00:00"
WAREHOUSE_SETTING = "spark.salesmart.warehouse"


# ---------------------------------------------------------------- inputs


def accepted_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return accepted_txns(typed_txn_records(read_txn_records(spark, source_dir)))


@contextmanager
def kept(records: DataFrame) -> Iterator[DataFrame]:
    """Validated records held on the executors while a job writes several tables from them, so they are validated once."""
    held = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def staged_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted records materialized once in the shared checkpoint folder, for jobs that read them several times."""
    ensure_checkpoint_dir(spark)
    return accepted_records(spark, source_dir).checkpoint(eager=True)


def typed_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    reps, _ = validate_reps(read_rep_records(spark, source_dir))
    return reps


def input_fingerprint(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """Digest of the input files' paths, sizes and modification times (listed by Spark, content not read).

    The listing is reduced to one row on the executors (file count, total
    bytes, and two order-free sums of per-file 64-bit hashes), so a table of
    many files never passes through the driver.
    """
    paths = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    fields = [F.col("path"), F.col("length"), F.col("modificationTime").cast("string")]
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.sum(F.xxhash64(*fields).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(*reversed(fields)).cast("decimal(38,0)")).alias("h2"),
    ).first()
    text = f"{row['n']}|{row['bytes']}|{row['h1']}|{row['h2']}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:20]


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The store holding the warehouse refreshed from exactly these inputs.

    It lies under the folder that the setting ``spark.salesmart.warehouse`` names,
    where later sessions find it again, or else under this session's checkpoint folder.
    """
    digest = input_fingerprint(spark, source_dir, ["txn_records", "rep_records"])
    root = spark.conf.get(WAREHOUSE_SETTING, None) or scratch_root(spark)
    return TableStore(spark, f"{root.rstrip('/')}/warehouse-{digest}")


def published_warehouse(spark: SparkSession, source_dir: str) -> RefreshResult:
    """The star schema published for exactly these inputs, refreshing it first if there is none.

    Reports read the published, year-partitioned tables, as they would in
    production, instead of rebuilding the star per report.  The store is keyed
    by a digest of the input files, so changed inputs get a new refresh, and a
    refresh that stopped part-way is resumed.
    """
    store = warehouse_store(spark, source_dir)
    if set(jobs.WAREHOUSE_TABLES) <= set(store.tables()):
        return RefreshResult(run_id="published", store=store, resumed=False)
    return jobs.build_warehouse(
        read_txn_records(spark, source_dir), read_rep_records(spark, source_dir), store, verbose=False
    )


def _sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return reports.sales_star(built.table("sales_facts"), built.table("time_dim"), built.table("product_dim"))


def _reps_star(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    built = published_warehouse(spark, source_dir)
    return reports.reps_star(built.table("reps_facts"), built.table("time_dim")), built.table("reps")


# ---------------------------------------------------------------- validation


def validate_txn_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted transaction records, typed, once per (file_name, ordinal)."""
    return accepted_records(spark, source_dir)


def written(spark: SparkSession, job: str, **tables: DataFrame) -> TableStore:
    """Write the tables a job makes to a new store, by year where they have one, and publish them together."""
    store, run_id = fresh_store(spark, job), new_run_id()
    store.begin(run_id, list(tables))
    store.publish(run_id, [store.stage(name, df, run_id, jobs.PARTITIONED.get(name)) for name, df in tables.items()])
    return store


def txn_rejects_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected transaction records, with the failing rules as reason, and return them."""
    rejects = txn_rejects(typed_txn_records(read_txn_records(spark, source_dir)))
    return written(spark, "txn-rejects", rejects=rejects).read("rejects")


# ---------------------------------------------------------------- dimensions and facts


def build_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write typed reps and the rejected rep records; return the reps."""
    reps, rejects = validate_reps(read_rep_records(spark, source_dir))
    return written(spark, "reps", reps=reps, rejects=rejects).read("reps")


def build_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_products(accepted_records(spark, source_dir))


def build_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_customers(accepted_records(spark, source_dir))


def build_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales by year and return them."""
    with kept(accepted_records(spark, source_dir)) as accepted:
        return written(spark, "sales", sales=warehouse.build_sales(accepted)).read("sales")


def build_time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_time_dim(accepted_records(spark, source_dir))


def build_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_product_dim(build_products(spark, source_dir))


def build_country_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_country_dim(accepted_records(spark, source_dir))


def build_sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily sales facts by year and return them."""
    accepted = staged_accepted(spark, source_dir)
    facts = warehouse.build_sales_facts(accepted, warehouse.build_products(accepted))
    return written(spark, "sales-facts", sales_facts=facts).read("sales_facts")


def build_reps_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily rep facts by year and return them."""
    accepted = staged_accepted(spark, source_dir)
    facts = warehouse.build_reps_facts(accepted, warehouse.build_products(accepted), typed_reps(spark, source_dir))
    return written(spark, "reps-facts", reps_facts=facts).read("reps_facts")


# ---------------------------------------------------------------- star reports


def product_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_quarterly_revenue(_sales_star(spark, source_dir), DEFAULT_PRODUCT, DEFAULT_YEAR)


def top_rep_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    rstar, _ = _reps_star(spark, source_dir)
    return reports.top_rep_of_year(rstar, DEFAULT_YEAR)


def units_by_product_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.units_by_product_country_year(
        _sales_star(spark, source_dir), DEFAULT_PRODUCT, DEFAULT_COUNTRY, DEFAULT_YEAR
    )


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products(_sales_star(spark, source_dir), k=5)


def product_quarter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_quarter_summary(_sales_star(spark, source_dir))


def product_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_country_revenue(_sales_star(spark, source_dir))


def country_quarter_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_quarter_revenue(_sales_star(spark, source_dir))


def rep_quarterly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    rstar, _ = _reps_star(spark, source_dir)
    return reports.rep_quarterly_average(rstar)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup(_sales_star(spark, source_dir))


def territory_year_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    rstar, reps = _reps_star(spark, source_dir)
    return reports.territory_year_revenue(rstar, reps)


def rep_commission_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    rstar, reps = _reps_star(spark, source_dir)
    return reports.rep_commission_cost(rstar, reps)


def product_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_year_growth(_sales_star(spark, source_dir))


def rep_rank_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    rstar, _ = _reps_star(spark, source_dir)
    return reports.rep_rank_by_quarter(rstar)


def running_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_product_revenue(_sales_star(spark, source_dir))


def product_share_of_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_share_of_country(_sales_star(spark, source_dir))


def forecast_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.forecast_product_revenue(_sales_star(spark, source_dir))


# ---------------------------------------------------------------- record analytics and quality
#
# These read the published staging (accepted records, partitioned by year),
# products and reps of the warehouse refreshed from the same inputs, so each
# analysis scans only the columns and years it needs.


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_warehouse(spark, source_dir).table("staging")


def partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stored year partition of the sales table."""
    return published_warehouse(spark, source_dir).table("sales").groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def currency_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.currency_mix_by_year(_staging(spark, source_dir))


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_country_conflicts(_staging(spark, source_dir))


def product_price_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_price_conflicts(_staging(spark, source_dir))


def late_arrivals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arrivals_by_year(_staging(spark, source_dir), lateness_days=30)


def duplicate_txn_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_txn_ids(_staging(spark, source_dir))


def duplicate_rep_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_rep_ids(read_rep_records(spark, source_dir))


def null_profile_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.null_profile_txn(read_txn_records(spark, source_dir))


def orphan_rep_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.orphan_rep_sales(built.table("staging"), built.table("reps"))


def sales_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.sales_line_amounts(built.table("staging"), built.table("products"))


def sales_with_rep_names(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.sales_with_rep_names(built.table("staging"), built.table("reps"))


def customer_first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.customer_first_purchase_cohorts(built.table("staging"), built.table("products"))


def rep_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rep_customer_reach(_staging(spark, source_dir))


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.top_customers_by_country(built.table("staging"), built.table("products"), k=10)


def dormant_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.dormant_reps(built.table("reps"), built.table("staging"), DORMANT_YEAR)


def price_change_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_change_timeline(_staging(spark, source_dir))


# ---------------------------------------------------------------- writing jobs


def fresh_store(spark: SparkSession, job: str) -> TableStore:
    """A new, empty store for one run of a job, under the session's shared checkpoint folder."""
    return TableStore(spark, f"{scratch_root(spark)}/{job}-{new_run_id()}")


def run_build_warehouse(spark: SparkSession, source_dir: str) -> RefreshResult:
    """A full refresh, published as the warehouse of these inputs (replacing any earlier refresh of them)."""
    store = warehouse_store(spark, source_dir)
    return jobs.build_warehouse(read_txn_records(spark, source_dir), read_rep_records(spark, source_dir), store)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole refresh; returns the published sales facts."""
    return run_build_warehouse(spark, source_dir).table("sales_facts")


def fact_reference_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    tables = {n: built.table(n) for n in ["sales_facts", "reps_facts", "time_dim", "product_dim", "country_dim", "reps"]}
    return jobs.reference_violations(tables)


def serving_bound_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return jobs.serving_bound_violations({n: built.table(n) for n in ["product_dim", "sales_facts", "reps_facts"]})


def required_value_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the required columns of the published warehouse."""
    built = published_warehouse(spark, source_dir)
    return jobs.required_value_gaps({n: built.table(n) for n in jobs.REQUIRED_COLUMNS})


def refresh_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the arrivals since ``CHANGES_SINCE`` change in the sales facts."""
    accepted = staged_accepted(spark, source_dir)

    def facts(records: DataFrame) -> DataFrame:
        products = warehouse.build_products(records)
        return warehouse.sales_fact_rows(records, products).join(products.select("product_id", "product_name"), "product_id")

    return jobs.refresh_changes(facts(accepted.where(F.col("loaded_at") < jobs.utc(CHANGES_SINCE))), facts(accepted))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.products_bought_together(_staging(spark, source_dir))


DOLLARS_PER_UNIT = {"USD": "1", "EUR": "1.10", "GBP": "1.25"}


def billed_vs_booked_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.billed_vs_booked_revenue(built.table("staging"), built.table("products"), DOLLARS_PER_UNIT)


def revenue_bridge_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return analytics.revenue_bridge_by_country(built.table("staging"), built.table("products"))


REORDER_CUTOFF = dt.date(2024, 7, 1)


def customer_reorder_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each customer buys within 90 days of ``REORDER_CUTOFF``."""
    return reorders.customer_reorder_odds(_staging(spark, source_dir), REORDER_CUTOFF)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    tables = {n: built.table(n) for n in ["staging", "rejects", "sales", "sales_facts", "reps_facts"]}
    return jobs.load_reconciliation(read_txn_records(spark, source_dir), tables)


def extend_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known products plus new ones from the records; the extended dimension replaces the stored one."""
    store = fresh_store(spark, "products")
    extended = insert_if_absent(
        read_known_products(spark, source_dir), accepted_records(spark, source_dir), "product_name", "product_id", ["unit_cost", "currency"]
    )
    run_id = new_run_id()
    store.begin(run_id, ["products"])
    store.publish(run_id, [store.stage("products", extended, run_id)])
    return store.read("products")


def extend_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    store = fresh_store(spark, "customers")
    extended = insert_if_absent(
        read_known_customers(spark, source_dir), accepted_records(spark, source_dir), "customer_name", "customer_id", ["country"]
    )
    run_id = new_run_id()
    store.begin(run_id, ["customers"])
    store.publish(run_id, [store.stage("customers", extended, run_id)])
    return store.read("customers")


REFRESH_BATCH_START = "2024-07-01 00:00:00"
REFRESH_BATCH_END = "2025-01-01 00:00:00"


def refresh_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the arrivals of the second half of 2024 onto a warehouse holding everything that arrived before.

    The store first receives the known dimensions and the facts of all earlier
    arrivals; the batch then extends the dimensions and replaces only the fact
    years it touches.
    """
    products = read_known_products(spark, source_dir)
    in_batch = (F.col("loaded_at") >= jobs.utc(REFRESH_BATCH_START)) & (F.col("loaded_at") < jobs.utc(REFRESH_BATCH_END))
    with kept(typed_txn_records(read_txn_records(spark, source_dir))) as typed:
        accepted = accepted_txns(typed)
        earlier = accepted.where(F.col("loaded_at") < jobs.utc(REFRESH_BATCH_START))
        store = written(
            spark,
            "refresh",
            products=products,
            customers=read_known_customers(spark, source_dir),
            sales_facts=warehouse.build_sales_facts(earlier, products),
        )
        return jobs.refresh_years(accepted, txn_rejects(typed.where(in_batch)), REFRESH_BATCH_START, REFRESH_BATCH_END, store)


APPEND_FROM = "2023-01-01 00:00:00"


def append_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the tables of all arrivals before ``APPEND_FROM``, then append the later ones; returns all sales."""
    txns, reps = read_txn_records(spark, source_dir), read_rep_records(spark, source_dir)
    late = F.col("loaded_at") >= jobs.utc(APPEND_FROM)
    stored_reps, rep_rejects = validate_reps(reps.where(~late))
    with kept(typed_txn_records(txns.where(~late))) as typed:
        accepted = accepted_txns(typed)
        store = written(
            spark,
            "append",
            staging=accepted,
            sales=warehouse.build_sales(accepted),
            products=warehouse.build_products(accepted),
            customers=warehouse.build_customers(accepted),
            reps=stored_reps,
            rejects=txn_rejects(typed).unionByName(rep_rejects),
        )
    return increments.append_batch(txns.where(late), reps.where(late), store)


def reprice_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate a copy of the published facts by the prices of the known products; returns the sales facts concerned."""
    built = published_warehouse(spark, source_dir)
    store = fresh_store(spark, "reprice")
    store.adopt(built.store, ["staging", "products", "reps", "sales_facts", "reps_facts"])
    return increments.reprice_facts(read_known_products(spark, source_dir), store)


WITHDRAW_BEFORE = "2020-01-01 00:00:00"


def withdraw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdraw the transaction files loaded before ``WITHDRAW_BEFORE`` from the published warehouse's tables, in a store of their own."""
    store = fresh_store(spark, "withdraw")
    store.adopt(published_warehouse(spark, source_dir).store, jobs.WAREHOUSE_TABLES)
    early = read_txn_records(spark, source_dir).where(F.col("loaded_at") < jobs.utc(WITHDRAW_BEFORE))
    return increments.withdraw_files(early, store).drop("sale_fact_id")


def layout_sales_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales by quarter and product range; returns one row per file."""
    return layout.layout_sales_store(published_warehouse(spark, source_dir).table("sales"), fresh_store(spark, "layout"))


def build_conformed_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily facts with the spellings of each product and country brought together."""
    return conformed.build_conformed_facts(_staging(spark, source_dir), fresh_store(spark, "conformed"))


def publish_facts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish freshly built sales facts year by year into a new target."""
    store = fresh_store(spark, "publish")
    new_facts = build_sales_facts(spark, source_dir)
    return jobs.publish_facts_by_year(new_facts, store)


# ---------------------------------------------------------------- XML drop folders


def xml_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return xf.xml_file_manifest(read_file_table(spark, source_dir))


def route_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return xf.route_files(xf.xml_file_manifest(read_file_table(spark, source_dir)))


def scan_txns_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    return xf.scan_txns_xml(read_file_table(spark, source_dir)).drop("loaded_at")


def scan_reps_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    return xf.scan_reps_xml(read_file_table(spark, source_dir)).drop("loaded_at")


def quarantine_bad_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejects of a drop folder, whole files and single records, and return them."""
    return written(spark, "rejects", rejects=jobs.quarantine_rows(read_file_table(spark, source_dir))).read("rejects")


def load_xml_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole XML ingest into a new store; returns the staged accepted transactions."""
    store = fresh_store(spark, "xml-ingest")
    return jobs.load_xml_folder(read_file_table(spark, source_dir), store).table("staging")


def region_folders_to_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse from the folders of regional exporters; returns its sales facts."""
    files = read_file_table(spark, source_dir, "region_files")
    return jobs.load_region_folders(files, fresh_store(spark, "regions")).table("sales_facts")


# ---------------------------------------------------------------- serving database


def embedded_database_url(name: str) -> str:
    """An in-memory Derby database private to this Spark process (no server, no port)."""
    return f"jdbc:derby:memory:{name};create=true"


def export_star_jdbc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy dimensions and facts of a fresh refresh to a SQL database and confirm each copy."""
    built = published_warehouse(spark, source_dir)
    names = ["time_dim", "product_dim", "country_dim", "sales_facts", "reps_facts"]
    url = embedded_database_url(f"star_{new_run_id().replace('-', '_')}")
    keys = {"time_dim": "date_id", "product_dim": "product_id", "sales_facts": "date_id", "reps_facts": "date_id"}
    return jdbc.export_tables({n: built.table(n) for n in names}, url, keys, per_year={"sales_facts", "reps_facts"})


def import_jdbc_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the known customers to a SQL database, then read them back in four key ranges."""
    url = embedded_database_url(f"dims_{new_run_id().replace('-', '_')}")
    jdbc.write_table(read_known_customers(spark, source_dir), url, "known_customers")
    back = jdbc.read_table_by_ranges(spark, url, "known_customers", "customer_id", num_partitions=4)
    return back.select(
        F.col("customer_id").cast("bigint"), F.col("customer_name").cast("string"), F.col("country").cast("string")
    )


# ---------------------------------------------------------------- estimates and clusters


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    est = sketches.approx_distinct(_staging(spark, source_dir), ["country", "year"], "customer_name")
    return est.select("country", "year", F.col("estimate").alias("n_customers_est"))


def approx_qty_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    q = sketches.approx_quantiles(_staging(spark, source_dir), ["product_name"], "qty", [0.5, 0.9])
    return q.select(
        "product_name",
        F.col("n").alias("n_records"),
        F.col("q")[0].cast("int").alias("qty_p50"),
        F.col("q")[1].cast("int").alias("qty_p90"),
    )


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    positive = _staging(spark, source_dir).where(F.col("qty") > 0)
    top = sketches.heavy_hitters(positive, "product_name", "qty", min_share=0.01)
    return top.select("product_name", F.col("weight").alias("units_est"))


def customer_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    names = _staging(spark, source_dir).select(F.col("customer_name").alias("name"))
    return clustering.name_clusters(names, min_len=8)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    built = published_warehouse(spark, source_dir)
    return segments.customer_segments(built.table("staging"), built.table("products"))
