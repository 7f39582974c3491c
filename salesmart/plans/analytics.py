"""Record-level analytics and feed-quality reports over accepted transaction records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import clean_text, full_name, non_empty, parse_digits, strip_first_r
from salesmart.operators.ordering import dense_number
from salesmart.operators.validate import RECORD_KEY, distinct_records

ARRIVAL = ["file_name", "ordinal"]


def _arrival():
    return F.struct("file_name", "ordinal")


def partition_row_counts(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def currency_mix_by_year(accepted: DataFrame) -> DataFrame:
    """Records, units and own-price amount per year and quoted currency (null is its own group)."""
    return accepted.groupBy("year", "currency").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("unit_cost")).cast("decimal(38,6)").alias("own_amount"),
    )


def customer_country_conflicts(accepted: DataFrame) -> DataFrame:
    """Customers seen in two or more countries, with the first one (the one kept)."""
    g = accepted.groupBy("customer_name").agg(
        F.countDistinct("country").alias("n_countries"),
        F.min_by("country", _arrival()).alias("first_country"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    )
    return g.where(F.col("n_countries") >= 2)


def product_price_conflicts(accepted: DataFrame) -> DataFrame:
    """Products quoted with more than one (price, currency); the first is the one used for revenue."""
    pair = F.struct("unit_cost", "currency")
    g = accepted.groupBy("product_name").agg(
        F.countDistinct(pair).alias("n_prices"),
        F.min_by(pair, _arrival()).alias("_first"),
        F.max_by(pair, _arrival()).alias("_last"),
    )
    return g.where(F.col("n_prices") > 1).select(
        "product_name",
        "n_prices",
        F.col("_first.unit_cost").alias("first_unit_cost"),
        F.col("_first.currency").alias("first_currency"),
        F.col("_last.unit_cost").alias("last_unit_cost"),
        F.col("_last.currency").alias("last_currency"),
    )


def utc_date(moment: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def arrival_lag_days(loaded_at, sale_date):
    """UTC calendar date of arrival minus sale date, in days."""
    return F.datediff(utc_date(loaded_at), sale_date)


def late_arrivals_by_year(accepted: DataFrame, lateness_days: int = 30) -> DataFrame:
    lag = arrival_lag_days(F.col("loaded_at"), F.col("sale_date"))
    return (
        accepted.withColumn("_lag", lag)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("_lag") > lateness_days).alias("n_late"),
            F.count_if(F.col("_lag") < 0).alias("n_future"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def duplicate_txn_ids(accepted: DataFrame) -> DataFrame:
    g = accepted.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n_records"), F.min(_arrival()).alias("_first"))
    return g.where(F.col("n_records") >= 2).select(
        "txn_id",
        "n_records",
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.ordinal").alias("first_ordinal"),
    )


def duplicate_rep_ids(rep_raw: DataFrame) -> DataFrame:
    """Rep ids on two or more rep records, and the record that is kept (the earliest)."""
    ids = distinct_records(rep_raw).select(
        "file_name", "ordinal", parse_digits(strip_first_r(clean_text(F.col("rid")))).alias("rep_id")
    ).where(F.col("rep_id").isNotNull())
    g = ids.groupBy("rep_id").agg(F.count(F.lit(1)).alias("n_records"), F.min(_arrival()).alias("_first"))
    return g.where(F.col("n_records") >= 2).select(
        "rep_id",
        "n_records",
        F.col("_first.file_name").alias("kept_file_name"),
        F.col("_first.ordinal").alias("kept_ordinal"),
    )


def null_profile_txn(txn_raw: DataFrame) -> DataFrame:
    """Missing values per raw field in one pass; empty text after trimming counts as missing.

    Copies of a record are found by its key and a hash of its row, so no text is shuffled.
    """

    def blank(c):
        t = clean_text(c)
        return t.isNull() | (F.length(t) == 0)

    def blank_list(c):
        return F.col(c).isNull() | (F.size(c) == 0) | blank(F.get(F.col(c), 0))

    sale_null = F.col("sale").isNull()
    checks = {
        "txn_id": blank(F.col("txn_id")),
        "rep_id": blank(F.col("rep_id")),
        "customer": blank_list("customer"),
        "country": blank_list("country"),
        "sale": sale_null,
        "sale.date": sale_null | blank(F.col("sale.date")),
        "sale.product": sale_null | blank(F.col("sale.product")),
        "sale.unitcost": sale_null | blank(F.col("sale.unitcost")),
        "sale.currency": sale_null | blank(F.col("sale.currency")),
        "sale.qty": sale_null | blank(F.col("sale.qty")),
    }
    marked = txn_raw.select(
        *RECORD_KEY,
        F.xxhash64(*txn_raw.columns).alias("_row"),
        *[cond.alias(f"m{i}") for i, cond in enumerate(checks.values())],
    )
    counts = marked.distinct().agg(
        F.count(F.lit(1)).alias("n_records"), *[F.count_if(f"m{i}").alias(f"m{i}") for i in range(len(checks))]
    )
    stack_args = ", ".join(f"'{name}', m{i}" for i, name in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack_args}) as (field, n_missing)", "n_records").select(
        "field", F.col("n_missing").cast("bigint").alias("n_missing"), "n_records"
    )


def orphan_rep_sales(accepted: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales whose rep id has no rep record; a busy rep is one row before the join."""
    sellers = accepted.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return sellers.join(reps.select("rep_id"), "rep_id", "left_anti")


def sales_line_amounts(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Each accepted record with its product's first-seen price and exact line amount."""
    joined = accepted.select("file_name", "ordinal", "product_name", "qty").join(
        products.select("product_name", "product_id", "unit_cost"), "product_name", "left"
    )
    return joined.select(
        "file_name",
        "ordinal",
        "product_name",
        "product_id",
        "unit_cost",
        "qty",
        (F.col("qty") * F.col("unit_cost")).cast("decimal(29,6)").alias("line_amount"),
    )


def sales_with_rep_names(accepted: DataFrame, reps: DataFrame) -> DataFrame:
    joined = accepted.select("file_name", "ordinal", "rep_id").join(
        reps.select("rep_id", "first_name", "surname", "territory"), "rep_id", "left"
    )
    return joined.select(
        "file_name", "ordinal", "rep_id", full_name("first_name", "surname").alias("rep_name"), "territory"
    )


def customer_first_purchase_cohorts(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Cohorts by quarter of first purchase, with active customers and revenue in every later quarter."""
    with_q = accepted.select(
        "customer_name", "product_name", "qty", F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"), "sale_date"
    )
    cohorts = with_q.groupBy("customer_name").agg(F.min("sale_date").alias("_first")).select(
        "customer_name",
        F.year("_first").cast("int").alias("cohort_year"),
        F.quarter("_first").cast("int").alias("cohort_quarter"),
    )
    # Units per customer, quarter and product, priced once per group at the first-seen price.
    units = with_q.groupBy("customer_name", "year", "quarter", "product_name").agg(F.sum("qty").alias("_units"))
    priced = units.join(products.select("product_name", "unit_cost"), "product_name").withColumn(
        "_amount", F.col("_units") * F.col("unit_cost")
    )
    per_customer = priced.groupBy("customer_name", "year", "quarter").agg(F.sum("_amount").alias("_amount"))
    return (
        per_customer.join(cohorts, "customer_name")
        .groupBy("cohort_year", "cohort_quarter", "year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("_amount").cast("decimal(28,2)").alias("revenue"),
        )
        .select(
            "cohort_year",
            "cohort_quarter",
            F.col("year").cast("int").alias("year"),
            F.col("quarter").cast("int").alias("quarter"),
            "n_customers",
            "revenue",
        )
    )


def rep_customer_reach(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("rep_id", "year").agg(
        F.countDistinct("customer_name").alias("n_customers"),
        F.countDistinct("country").alias("n_countries"),
        F.countDistinct("product_name").alias("n_products"),
        F.count(F.lit(1)).alias("n_txns"),
    )


def top_customers_by_country(accepted: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue in each country.

    The rank filter over a ``row_number`` window is planned with a partial
    per-partition group limit before the shuffle, so a country with many
    customers ships only k candidates per partition.
    """
    units = accepted.groupBy("country", "customer_name", "product_name").agg(F.sum("qty").alias("_units"))
    priced = units.join(products.select("product_name", "unit_cost"), "product_name")
    revenue = priced.groupBy("country", "customer_name").agg(
        F.sum(F.col("_units") * F.col("unit_cost")).cast("decimal(28,2)").alias("revenue")
    )
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customer_name").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("country", "rank", "customer_name", "revenue")


def dormant_reps(reps: DataFrame, accepted: DataFrame, year: int) -> DataFrame:
    """Reps on the books in ``year`` (hired by its end or hire date unknown) with no sale dated in it."""
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    on_books = reps.where(F.col("hire_date").isNull() | (F.col("hire_date") <= year_end))
    sold = accepted.where(F.col("year") == year).select("rep_id").distinct()
    last_before = (
        accepted.where(F.col("year") < year).groupBy("rep_id").agg(F.max("sale_date").alias("last_sale_date"))
    )
    return (
        on_books.join(sold, "rep_id", "left_anti")
        .join(last_before, "rep_id", "left")
        .select("rep_id", full_name("first_name", "surname").alias("rep_name"), "hire_date", "last_sale_date")
    )


def price_change_timeline(accepted: DataFrame) -> DataFrame:
    """Records whose own (price, currency) differs from the product's previous record in arrival order.

    The previous record is found without a per-product window (a hot product
    would sort in one task): records get their global position in
    (product, file, ordinal) order, and each meets the record one position
    earlier through an equi-join on that position.
    """
    quotes = accepted.select("product_name", "file_name", "ordinal", "unit_cost", "currency")
    numbered = dense_number(quotes, ["product_name", "file_name", "ordinal"], "seq")
    prev = numbered.select(
        (F.col("seq") + 1).alias("seq"),
        F.col("product_name").alias("_prev_product"),
        F.col("unit_cost").alias("old_unit_cost"),
        F.col("currency").alias("old_currency"),
    )
    joined = numbered.join(prev, "seq").where(F.col("_prev_product") == F.col("product_name"))
    changed = (F.col("old_unit_cost") != F.col("unit_cost")) | ~F.col("old_currency").eqNullSafe(F.col("currency"))
    return joined.where(changed).select(
        "product_name",
        "file_name",
        "ordinal",
        "old_unit_cost",
        "old_currency",
        F.col("unit_cost").alias("new_unit_cost"),
        F.col("currency").alias("new_currency"),
    )


def products_bought_together(accepted: DataFrame) -> DataFrame:
    """Pairs of products in the baskets of one customer and day, with how much oftener than by chance they meet.

    Records first shrink to one row per basket and product, so repeated and split
    purchases count once.  Pairs are made inside a basket, whose size is bounded by
    the number of products.
    """
    basket = ["customer_name", "sale_date"]
    items = accepted.select(*basket, "product_name").distinct()
    held = items.groupBy("product_name").agg(F.count(F.lit(1)).alias("held"))
    baskets = items.select(*basket).distinct().agg(F.count(F.lit(1)).alias("n_all"))
    pairs = (
        items.withColumnRenamed("product_name", "product_a")
        .join(items.withColumnRenamed("product_name", "product_b"), basket)
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    return (
        pairs.join(held.toDF("product_a", "held_a"), "product_a")
        .join(held.toDF("product_b", "held_b"), "product_b")
        .join(F.broadcast(baskets))
        .select(
            "product_a",
            "product_b",
            "n_baskets",
            (F.col("n_baskets") / F.col("held_a")).alias("confidence_ab"),
            (F.col("n_baskets") / F.col("held_b")).alias("confidence_ba"),
            (F.col("n_baskets").cast("double") * F.col("n_all") / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"),
        )
    )


def billed_vs_booked_revenue(accepted: DataFrame, products: DataFrame, rates: Mapping[str, str]) -> DataFrame:
    """Revenue at first-seen prices without conversion, against what was billed in dollars, per product and year.

    ``rates`` gives dollars per unit of a currency, whose case does not matter.  Records in any other
    currency, or in none, are only counted.
    """
    rate = F.lit(None).cast("decimal(10,6)")
    for currency, dollars in rates.items():
        rate = F.when(F.upper("currency") == currency.upper(), F.lit(str(dollars)).cast("decimal(10,6)")).otherwise(rate)
    per_currency = accepted.groupBy("product_name", "year", "currency").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("qty").alias("_units"),
        F.sum(F.col("qty") * F.col("unit_cost")).cast("decimal(27,6)").alias("_own"),
    )
    priced = per_currency.withColumn("_rate", rate).join(
        products.select("product_name", F.col("unit_cost").alias("_first_cost")), "product_name"
    )
    converted = F.col("_rate").isNotNull()
    total = lambda amount: F.coalesce(F.sum(F.when(converted, amount)), F.lit(0)).cast("decimal(28,2)")
    return priced.groupBy("product_name", "year").agg(
        F.sum("_n").alias("n_records"),
        F.coalesce(F.sum(F.when(~converted, F.col("_n"))), F.lit(0)).alias("n_unconverted"),
        total(F.col("_units") * F.col("_first_cost")).alias("booked_revenue"),
        total(F.col("_own") * F.col("_rate")).alias("billed_revenue"),
    )


def revenue_bridge_by_country(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Each country's revenue of a year and the year before, and the change by customers gained, lost, growing and shrinking.

    Every yearly revenue of a customer counts towards its own year and, as the
    previous one, towards the next, so the two meet in one aggregate.
    """
    sold = accepted.groupBy("country", "customer_name", "year", "product_name").agg(F.sum("qty").alias("_units"))
    amount = F.sum(F.col("_units") * F.col("unit_cost")).cast("decimal(38,6)")
    yearly = sold.join(products.select("product_name", "unit_cost"), "product_name").groupBy("country", "customer_name", "year").agg(
        amount.alias("_amount")
    )
    none = F.lit(None).cast("decimal(38,6)")
    sides = F.array(
        F.struct("year", F.col("_amount").alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("_amount").alias("before")),
    )
    customers = yearly.select("country", "customer_name", F.inline(sides)).groupBy("country", "customer_name", "year").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    first, last = accepted.agg(F.min("year"), F.max("year")).first()
    in_range = (F.col("year") > F.lit(first).cast("int")) & (F.col("year") <= F.lit(last).cast("int"))
    change = F.col("now") - F.col("before")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,6)")
    return customers.where(in_range).groupBy("country", "year").agg(
        total(F.col("before")).alias("previous_revenue"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("gained"),
        total(F.when(F.col("now").isNull(), F.col("before"))).alias("lost"),
        total(F.when(change > 0, change)).alias("growth"),
        total(F.when(change < 0, -change)).alias("decline"),
        total(F.col("now")).alias("revenue"),
    )
