"""Daily sales facts with the spellings of a product or country brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import date_key, round_cents
from salesmart.operators.clustering import normal_form
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources.store import TableStore, new_run_id


def common_spellings(accepted: DataFrame, column: str) -> DataFrame:
    """Each ``spelling`` of a column with the ``name`` it goes by, its number of records and the name's ``unit_cost``.

    Spellings with equal normal forms are one name: the one with the most
    records, on ties the smallest.  The price is that of the earliest record under
    any of them.  A spelling that has nothing but punctuation stands for itself.
    """
    ensure_checkpoint_dir(accepted.sparkSession)
    order = F.struct("file_name", "ordinal")
    seen = accepted.groupBy(F.col(column).alias("spelling")).agg(
        F.count(F.lit(1)).alias("n_records"), F.min(order).alias("_first"), F.min_by("unit_cost", order).alias("_cost")
    )
    form = F.coalesce(F.nullif(normal_form(F.col("spelling")), F.lit("")), F.col("spelling"))
    formed = seen.withColumn("_form", form).checkpoint()
    names = formed.groupBy("_form").agg(
        F.min_by("spelling", F.struct(-F.col("n_records"), "spelling")).alias("name"), F.min_by("_cost", "_first").alias("unit_cost")
    )
    return formed.join(names, "_form").select("spelling", "name", "n_records", "unit_cost")


def conformed_facts(accepted: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily facts by date, product name and country, where both go by their common spelling."""
    units = accepted.groupBy("sale_date", "product_name", "country").agg(F.sum("qty").alias("_units"))
    product = products.select(F.col("spelling").alias("product_name"), F.col("name").alias("_product"), "unit_cost")
    country = countries.select(F.col("spelling").alias("country"), F.col("name").alias("_country"))
    named = units.join(product, "product_name").join(country, "country")
    facts = named.groupBy("sale_date", "_product", "_country", "unit_cost").agg(F.sum("_units").cast("bigint").alias("total_units"))
    return facts.select(
        date_key(F.col("sale_date")).alias("date_id"),
        F.col("_product").alias("product_name"),
        F.col("_country").alias("country"),
        round_cents(F.col("total_units") * F.col("unit_cost")).alias("total_amount"),
        "total_units",
        F.year("sale_date").cast("int").alias("year"),
    )


def build_conformed_facts(accepted: DataFrame, store: TableStore) -> DataFrame:
    """Write the conformed facts by year, and every spelling with the name it goes by; return the facts."""
    products, countries = common_spellings(accepted, "product_name"), common_spellings(accepted, "country")
    listed = lambda names, kind: names.select(F.lit(kind).alias("kind"), "spelling", "name", "n_records")
    run_id = new_run_id()
    store.begin(run_id, ["conformed_facts", "spellings"])
    snapshots = [
        store.stage("conformed_facts", conformed_facts(accepted, products, countries), run_id, "year"),
        store.stage("spellings", listed(products, "product").unionByName(listed(countries, "country")), run_id),
    ]
    store.publish(run_id, snapshots)
    return store.read("conformed_facts")
