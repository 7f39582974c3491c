"""Customer segments from purchasing profiles, clustered with MLlib k-means.

Profile per customer: revenue at first-seen prices, units, transactions,
distinct products (product mix) and days since the last purchase relative to
the latest sale date (recency).  Heavy-tailed measures are log-scaled, all are
standardized, and k-means (k-means|| initialisation, fixed seed) runs
distributed on the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def customer_profiles(accepted: DataFrame, products: DataFrame) -> DataFrame:
    per_product = accepted.groupBy("customer_name", "product_name").agg(
        F.sum("qty").alias("_units"), F.count(F.lit(1)).alias("_n"), F.max("sale_date").alias("_last")
    )
    priced = per_product.join(products.select("product_name", "unit_cost"), "product_name")
    prof = priced.groupBy("customer_name").agg(
        F.sum(F.col("_units") * F.col("unit_cost")).cast("double").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_n").cast("bigint").alias("n_txns"),
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.max("_last").alias("last_sale_date"),
    )
    latest = accepted.agg(F.max("sale_date")).first()[0]
    return prof.withColumn("recency_days", F.datediff(F.lit(latest), F.col("last_sale_date")).cast("int"))


def customer_segments(accepted: DataFrame, products: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    # Scaling and clustering read the profiles many times.  In order of name, they
    # give the same segments however the records are stored.
    ensure_checkpoint_dir(accepted.sparkSession)
    prof = customer_profiles(accepted, products).sortWithinPartitions("customer_name").checkpoint()
    feats = prof.select(
        "*",
        F.signum("revenue") * F.log1p(F.abs("revenue")).alias("_r"),
        F.log1p(F.greatest(F.col("units"), F.lit(0)).cast("double")).alias("_u"),
        F.log1p(F.col("n_txns").cast("double")).alias("_t"),
        F.log1p(F.col("n_products").cast("double")).alias("_p"),
        F.col("recency_days").cast("double").alias("_d"),
    )
    feats = feats.withColumnRenamed(feats.columns[7], "_r")
    vec = VectorAssembler(inputCols=["_r", "_u", "_t", "_p", "_d"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "customer_name",
        F.col("segment").cast("int").alias("segment"),
        "revenue",
        "units",
        "n_txns",
        "n_products",
        "recency_days",
    )
