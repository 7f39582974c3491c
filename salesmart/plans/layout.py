"""A storage layout of the sales for reports on one product and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import quarter_of
from salesmart.sources.store import TableStore, new_run_id

LAYOUT = ["year", "quarter", "file_no"]


def numbered_files(sales: DataFrame, rows_per_file: int) -> DataFrame:
    """Add to each sale its ``quarter`` and the ``file_no`` it belongs in, from 1 in the order of product names.

    A product's sales are taken in stretches of sale ids, each of at most half a
    file.  The running total of a small table of their sizes says in which file a
    stretch begins, and there it stays.  So a file never exceeds
    ``rows_per_file``, and a product of any size spreads over as many files as it needs.
    ``sale_id`` must be unique within a year.
    """
    half = (rows_per_file + 1) // 2
    stretch = ["year", "quarter", "product_name", "_stretch"]
    tagged = sales.withColumn("quarter", quarter_of(F.col("sale_date"))).withColumn("_stretch", F.floor(F.col("sale_id") / half))
    before = Window.partitionBy("year", "quarter").orderBy("product_name", "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = tagged.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_n")).select(
        *stretch, (F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / half) + 1).cast("int").alias("file_no")
    )
    return tagged.join(begins, stretch).select(*sales.columns, "quarter", "file_no")


def layout_sales_store(sales: DataFrame, store: TableStore, rows_per_file: int = 50_000) -> DataFrame:
    """Store the sales in files of one quarter and a range of products each; return one row per file.

    Files lie in folders by year, quarter and number, so a report reads only its quarter, and of
    that only the files whose product range holds its product.
    """
    placed = numbered_files(sales, rows_per_file).repartition(*LAYOUT).sortWithinPartitions(*LAYOUT, "product_name")
    run_id = new_run_id()
    store.begin(run_id, ["sales"])
    store.publish(run_id, [store.stage("sales", placed, run_id, ",".join(LAYOUT), arranged=True)])
    return store.read("sales").groupBy(*LAYOUT).agg(
        F.min("product_name").alias("first_product"),
        F.max("product_name").alias("last_product"),
        F.count(F.lit(1)).alias("n_rows"),
    )
