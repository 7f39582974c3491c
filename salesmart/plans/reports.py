"""Reports over the star schema.

Every report joins facts to ``time_dim`` on ``(date_id, year)`` so that a year
filter also prunes the facts' year partitions, and to ``product_dim`` on
``product_id``; both dimensions are one row per date or product, and Spark's
adaptive planner broadcasts them when their measured size is small.  Amounts
sum the stored, already rounded fact amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import mean_cents


def _money(col):
    return col.cast("decimal(28,2)")


def sales_star(sales_facts: DataFrame, time_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Facts with quarter and product name attached (inner star join)."""
    return sales_facts.join(time_dim.select("date_id", "year", "quarter"), ["date_id", "year"]).join(
        product_dim.select("product_id", "product_name"), "product_id"
    )


def reps_star(reps_facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    return reps_facts.join(time_dim.select("date_id", "year", "quarter"), ["date_id", "year"])


def product_quarterly_revenue(star: DataFrame, product_name: str, year: int) -> DataFrame:
    """Revenue per quarter of one product in one year; quarters without sales are absent."""
    return (
        star.where((F.col("product_name") == F.lit(product_name)) & (F.col("year") == F.lit(year)))
        .groupBy("quarter")
        .agg(_money(F.sum("total_amount")).alias("total_amount_sold"))
        .orderBy("quarter")
    )


def top_rep_of_year(rstar: DataFrame, year: int) -> DataFrame:
    """The rep name with the highest sales in a year; namesakes merge, nulls form one group."""
    return (
        rstar.where(F.col("year") == F.lit(year))
        .groupBy("rep_name")
        .agg(_money(F.sum("total_sales_amount")).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("rep_name").asc_nulls_last())
        .limit(1)
    )


def units_by_product_country_year(star: DataFrame, product_name: str, country: str, year: int) -> DataFrame:
    """Exactly one row: units of the product in the country and year, null when nothing matches."""
    return star.where(
        (F.col("product_name") == F.lit(product_name))
        & (F.col("country") == F.lit(country))
        & (F.col("year") == F.lit(year))
    ).agg(F.sum("total_units").cast("bigint").alias("total_units_sold"))


def top_products(star: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue over all years, ties by name."""
    revenue = star.groupBy("product_name").agg(_money(F.sum("total_amount")).alias("revenue"))
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    # The limit is planned as a top-k (TakeOrderedAndProject) before the numbering.
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "revenue")


def product_quarter_summary(star: DataFrame) -> DataFrame:
    return star.groupBy("product_name", "year", "quarter").agg(
        _money(F.sum("total_amount")).alias("revenue"), F.sum("total_units").cast("bigint").alias("units")
    )


def product_country_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("product_name", "country").agg(_money(F.sum("total_amount")).alias("revenue"))


def country_quarter_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "year", "quarter").agg(
        _money(F.sum("total_amount")).alias("revenue"), F.sum("total_units").cast("bigint").alias("units")
    )


def rep_quarterly_average(rstar: DataFrame) -> DataFrame:
    """Three readings of 'average sales per rep and quarter', each exact then rounded half-up."""
    g = rstar.groupBy("rep_id", "rep_name", "year", "quarter").agg(
        F.sum("total_sales_amount").alias("_total"),
        F.sum("txn_count").alias("_txns"),
        F.count(F.lit(1)).alias("_days"),
        F.sum("average_sales_amount").alias("_avg_sum"),
    )
    return g.select(
        "rep_id",
        "rep_name",
        "year",
        "quarter",
        mean_cents(F.col("_total"), F.col("_txns")).alias("avg_per_txn"),
        mean_cents(F.col("_total"), F.col("_days")).alias("avg_per_day"),
        mean_cents(F.col("_avg_sum"), F.col("_days")).alias("avg_of_daily_avg"),
    )


def revenue_rollup(star: DataFrame) -> DataFrame:
    """Revenue and units at (year, quarter, country), (year, quarter), (year) and grand-total levels."""
    r = star.rollup("year", "quarter", "country").agg(
        _money(F.sum("total_amount")).alias("revenue"),
        F.sum("total_units").cast("bigint").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "country")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return r.select(level.alias("level"), "year", "quarter", "country", "revenue", "units")


def territory_year_revenue(rstar: DataFrame, reps: DataFrame) -> DataFrame:
    """Revenue per rep territory and year; facts of unknown reps fall in territory null."""
    with_territory = rstar.join(reps.select("rep_id", "territory"), "rep_id", "left")
    return with_territory.groupBy("territory", "year").agg(
        _money(F.sum("total_sales_amount")).alias("revenue"),
        F.countDistinct("rep_id").alias("n_reps"),
        F.sum("txn_count").cast("bigint").alias("n_txns"),
    )


def rep_commission_cost(rstar: DataFrame, reps: DataFrame) -> DataFrame:
    """Commission owed per rep and quarter: quarterly sales times the rep's commission rate.

    Facts are summed to (rep, quarter) before the join, so the join meets one
    row per rep and quarter whatever share of the sales a rep holds.  The rate
    is taken to six decimals and the exact product is rounded half-up to cents
    once.  Facts of reps without a rep row, or with no valid rate, owe null.
    """
    quarterly = rstar.groupBy("rep_id", "rep_name", "year", "quarter").agg(
        F.sum("total_sales_amount").cast("decimal(20,2)").alias("sales_amount")
    )
    rates = reps.select("rep_id", F.col("commission").alias("commission_rate"))
    owed = F.col("sales_amount") * F.col("commission_rate").cast("decimal(10,6)")
    return quarterly.join(rates, "rep_id", "left").select(
        "rep_id",
        "rep_name",
        "year",
        "quarter",
        "sales_amount",
        "commission_rate",
        owed.cast("decimal(20,2)").alias("commission"),
    )


def product_year_growth(star: DataFrame) -> DataFrame:
    """Revenue per product and year against the previous calendar year."""
    yearly = star.groupBy("product_name", "year").agg(_money(F.sum("total_amount")).alias("revenue"))
    prev = yearly.select(
        "product_name", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(prev, ["product_name", "year"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
    )
    return joined.select("product_name", "year", "revenue", "prev_revenue", growth.alias("growth"))


def rep_rank_by_quarter(rstar: DataFrame) -> DataFrame:
    """Competition rank of reps by quarterly sales (ties share a rank, the next is skipped)."""
    totals = rstar.groupBy("year", "quarter", "rep_id", "rep_name").agg(
        _money(F.sum("total_sales_amount")).alias("total")
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("total").desc())
    return totals.select("year", "quarter", "rep_id", "rep_name", "total", F.rank().over(w).cast("int").alias("sales_rank"))


def running_product_revenue(star: DataFrame) -> DataFrame:
    """Day revenue per product and its running total over the product's dates."""
    daily = star.groupBy("product_id", "date_id").agg(_money(F.sum("total_amount")).alias("day_revenue"))
    w = Window.partitionBy("product_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "product_id", "date_id", "day_revenue", F.sum("day_revenue").over(w).cast("decimal(38,2)").alias("cumulative_revenue")
    )


def product_share_of_country(star: DataFrame) -> DataFrame:
    """Each product's share of its country's revenue."""
    revenue = star.groupBy("country", "product_name").agg(_money(F.sum("total_amount")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return revenue.select("country", "product_name", "revenue", share.alias("share"))


def forecast_product_revenue(star: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Next-quarter revenue from an ordinary least-squares line through each product's quarterly revenue."""
    quarterly = star.groupBy("product_name", "year", "quarter").agg(
        F.sum("total_amount").cast("double").alias("y")
    ).withColumn("t", (F.col("year") * 4 + F.col("quarter") - 1).cast("double"))
    fit = quarterly.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("t", "y").alias("cov"),
        F.var_pop("t").alias("var"),
        F.avg("t").alias("t_mean"),
        F.avg("y").alias("y_mean"),
        F.max("t").cast("int").alias("t_last"),
    ).where(F.col("n") >= min_quarters)
    slope = F.col("cov") / F.col("var")
    t_next = F.col("t_last") + 1
    return fit.select(
        "product_name",
        F.floor(t_next / 4).cast("int").alias("next_year"),
        (t_next % 4 + 1).cast("int").alias("next_quarter"),
        slope.alias("slope"),
        (F.col("y_mean") + slope * (t_next - F.col("t_mean"))).alias("forecast"),
    )
