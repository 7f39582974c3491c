"""Star-schema builders: dimensions and daily facts from accepted records.

Each builder is a function from DataFrames to a DataFrame.  Products and
customers keep the attributes of their first-seen record in arrival order
(file name by bytes, then ordinal).  Sales facts pre-aggregate quantities to their
grain before meeting the product table: the first-seen price is constant per
product, so the exact amount of a grain is its unit sum times that price, and
the join sees one row per grain instead of one per record.  Rep facts have no
product in their grain, so records are priced first and then summed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import date_key, full_name, mean_cents, quarter_of, round_cents
from salesmart.operators.ordering import dense_number, first_seen, number_in_place, number_records
from salesmart.operators.validate import validate_reps, validate_txns

ARRIVAL = ["file_name", "ordinal"]

PRODUCTS_SCHEMA = "product_id bigint, product_name string, unit_cost decimal(18,6), currency string"
CUSTOMERS_SCHEMA = "customer_id bigint, customer_name string, country string"
SALES_SCHEMA = (
    "sale_id bigint, txn_id bigint, rep_id bigint, customer_name string, product_name string, "
    "country string, sale_date date, qty int, year int"
)
SALES_COLUMNS = ["sale_id", "txn_id", "rep_id", "customer_name", "product_name", "country", "sale_date", "qty", "year"]
TIME_DIM_SCHEMA = "date_id int, date date, month int, quarter int, year int"
PRODUCT_DIM_SCHEMA = "product_id bigint, product_name string, unit_cost decimal(18,2), currency string"
COUNTRY_DIM_SCHEMA = "country_name string"
SALES_FACTS_SCHEMA = (
    "sale_fact_id bigint, date_id int, product_id bigint, country string, "
    "total_amount decimal(18,2), total_units bigint, year int"
)
REPS_FACTS_SCHEMA = (
    "fact_id bigint, rep_name string, rep_id bigint, date_id int, total_sales_amount decimal(18,2), "
    "average_sales_amount decimal(18,2), txn_count bigint, year int"
)


def build_products(accepted: DataFrame) -> DataFrame:
    """One row per product name with the price and currency of its first-seen record, keyed 1..n by first appearance."""
    firsts = first_seen(accepted, ["product_name"], ARRIVAL, ["unit_cost", "currency"])
    numbered = dense_number(firsts, ["first_file_name", "first_ordinal"], "product_id")
    return numbered.select("product_id", "product_name", "unit_cost", "currency")


def build_customers(accepted: DataFrame) -> DataFrame:
    """One row per customer name with the country of its first-seen record, keyed 1..n by first appearance."""
    firsts = first_seen(accepted, ["customer_name"], ARRIVAL, ["country"])
    numbered = dense_number(firsts, ["first_file_name", "first_ordinal"], "customer_id")
    return numbered.select("customer_id", "customer_name", "country")


def build_sales(accepted: DataFrame) -> DataFrame:
    """One row per accepted record, ``sale_id`` 1..n within each year in arrival order."""
    return number_records(accepted, "sale_id", group_by="year").select(*SALES_COLUMNS)


def sales_in_place(accepted: DataFrame) -> DataFrame:
    """The same sales from held records that already lie in order of year and arrival (``typed_txns_by_year``)."""
    return number_in_place(accepted, "sale_id", group_by="year").select(*SALES_COLUMNS)


def build_time_dim(accepted: DataFrame) -> DataFrame:
    """One row per date that has a sale (not a gap-free calendar)."""
    dates = accepted.select(F.col("sale_date").alias("date")).distinct()
    return dates.select(
        date_key(F.col("date")).alias("date_id"),
        "date",
        F.month("date").cast("int").alias("month"),
        quarter_of(F.col("date")).alias("quarter"),
        F.year("date").cast("int").alias("year"),
    )


def build_product_dim(products: DataFrame) -> DataFrame:
    """Published products: the first-seen price rounded half-up to cents."""
    return products.select("product_id", "product_name", round_cents(F.col("unit_cost")).alias("unit_cost"), "currency")


def build_country_dim(accepted: DataFrame) -> DataFrame:
    """One row per distinct country of the accepted records."""
    return accepted.select(F.col("country").alias("country_name")).distinct()


def sales_fact_rows(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Daily facts by (date, product, country) without the surrogate key.

    Quantities are summed at the grain first (partial aggregation runs
    map-side, so a hot product is combined before the shuffle), then priced at
    the product's first-seen cost and rounded to cents once.
    """
    grain = accepted.groupBy("sale_date", "product_name", "country").agg(
        F.sum("qty").cast("bigint").alias("total_units")
    )
    priced = grain.join(products.select("product_name", "product_id", "unit_cost"), "product_name")
    return priced.select(
        date_key(F.col("sale_date")).alias("date_id"),
        "product_id",
        "country",
        round_cents(F.col("total_units") * F.col("unit_cost")).alias("total_amount"),
        "total_units",
        F.year("sale_date").cast("int").alias("year"),
    )


def build_sales_facts(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales facts numbered 1..n by (date_id, product_id, country), and lying in that order."""
    rows = sales_fact_rows(accepted, products)
    numbered = dense_number(rows, ["date_id", "product_id", "country"], "sale_fact_id", num_partitions=0)
    return numbered.select("sale_fact_id", "date_id", "product_id", "country", "total_amount", "total_units", "year")


def reps_fact_rows(accepted: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Daily rep facts without the surrogate key: exact total and mean per (rep, day), rounded to cents."""
    priced = accepted.select("rep_id", "sale_date", "product_name", "qty").join(
        products.select("product_name", F.col("unit_cost").alias("_cost")), "product_name"
    )
    daily = priced.groupBy("rep_id", "sale_date").agg(
        F.sum(F.col("qty") * F.col("_cost")).alias("_total"), F.count(F.lit(1)).alias("txn_count")
    )
    named = daily.join(
        reps.select("rep_id", full_name("first_name", "surname").alias("rep_name")), "rep_id", "left"
    )
    return named.select(
        "rep_name",
        "rep_id",
        date_key(F.col("sale_date")).alias("date_id"),
        round_cents(F.col("_total")).alias("total_sales_amount"),
        mean_cents(F.col("_total"), F.col("txn_count")).alias("average_sales_amount"),
        "txn_count",
        F.year("sale_date").cast("int").alias("year"),
    )


def build_reps_facts(accepted: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Daily rep facts numbered 1..n by (date_id, rep_id), and lying in that order; unknown reps stay with a null name."""
    rows = reps_fact_rows(accepted, products, reps)
    numbered = dense_number(rows, ["date_id", "rep_id"], "fact_id", num_partitions=0)
    return numbered.select(
        "fact_id", "rep_name", "rep_id", "date_id", "total_sales_amount", "average_sales_amount", "txn_count", "year"
    )


@dataclass
class Star:
    """The tables of one warehouse refresh."""

    accepted: DataFrame
    rejects: DataFrame
    reps: DataFrame
    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    time_dim: DataFrame
    product_dim: DataFrame
    country_dim: DataFrame
    sales_facts: DataFrame
    reps_facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "staging": self.accepted,
            "rejects": self.rejects,
            "reps": self.reps,
            "products": self.products,
            "customers": self.customers,
            "sales": self.sales,
            "time_dim": self.time_dim,
            "product_dim": self.product_dim,
            "country_dim": self.country_dim,
            "sales_facts": self.sales_facts,
            "reps_facts": self.reps_facts,
        }


def derive_star(accepted: DataFrame, rejects: DataFrame, reps: DataFrame) -> Star:
    """All star tables from accepted records, rejects and typed reps."""
    products = build_products(accepted)
    return Star(
        accepted=accepted,
        rejects=rejects,
        reps=reps,
        products=products,
        customers=build_customers(accepted),
        sales=build_sales(accepted),
        time_dim=build_time_dim(accepted),
        product_dim=build_product_dim(products),
        country_dim=build_country_dim(accepted),
        sales_facts=build_sales_facts(accepted, products),
        reps_facts=build_reps_facts(accepted, products, reps),
    )


def validate_inputs(txn_raw: DataFrame, rep_raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted transactions, rejects of both kinds, typed reps) from raw records."""
    accepted, txn_rej = validate_txns(txn_raw)
    reps, rep_rej = validate_reps(rep_raw)
    return accepted, txn_rej.unionByName(rep_rej), reps


def accepted_reps_of(typed_reps: DataFrame) -> DataFrame:
    """Typed reps keyed by rep_id from validated rep records."""
    from salesmart.operators.validate import accepted_reps

    return accepted_reps(typed_reps)
