"""How likely each customer is to buy again soon, by logistic regression on their purchase history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.jobs import utc
from salesmart.session import ensure_checkpoint_dir

FEATURES = ["purchases", "last_year", "since_first"]


def purchase_histories(accepted: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """One row per customer and ``day`` with what was known of them when that day began in UTC, and whether they ``bought`` after it.

    A record is known if it was loaded, and its sale made, before the day.  A customer
    bought if a sale falls in the ``horizon`` days from it; for all days but the last,
    only records known on the last one tell.
    """
    moments = F.array(*[F.struct(F.lit(d).alias("day"), utc(f"{d} 00:00:00").alias("start")) for d in days])
    seen = accepted.select("customer_name", "sale_date", "loaded_at", F.inline(moments))
    age = F.datediff("day", "sale_date")
    known = (F.col("loaded_at") < F.col("start")) & (age > 0)
    told = (F.col("day") == F.lit(days[-1])) | (F.col("loaded_at") < utc(f"{days[-1]} 00:00:00"))
    histories = seen.groupBy("customer_name", "day").agg(
        F.log1p(F.count_if(known)).alias("purchases"),
        F.log1p(F.count_if(known & (age <= 365))).alias("last_year"),
        F.log1p(F.max(F.when(known, age))).alias("since_first"),
        (F.count_if(told & (age <= 0) & (age > -horizon)) > 0).alias("bought"),
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories.where("purchases > 0"))


def customer_reorder_odds(accepted: DataFrame, cutoff: dt.date, horizon: int = 90, periods: int = 8) -> DataFrame:
    """``probability`` that each customer known at ``cutoff`` buys within ``horizon`` days, and whether they ``bought``.

    The model learns from what was known at the cutoff: histories as they stood at the start of each of
    the ``periods`` before it, and who bought in that period.  Several periods even out
    busy and quiet ones.  Without any such history every probability is one half.
    """
    ensure_checkpoint_dir(accepted.sparkSession)
    days = [cutoff - dt.timedelta(horizon * n) for n in range(periods, -1, -1)]
    histories = purchase_histories(accepted, days, horizon).checkpoint()
    examples = histories.where(F.col("day") < F.lit(cutoff)).select("features", F.col("bought").cast("double").alias("label"))
    now = histories.where(F.col("day") == F.lit(cutoff))
    if examples.isEmpty():
        return now.select("customer_name", F.lit(0.5).alias("probability"), "bought")
    scored = LogisticRegression(regParam=0.001, probabilityCol="chances").fit(examples).transform(now)
    return scored.select("customer_name", vector_to_array("chances")[1].alias("probability"), "bought")
