"""From raw documents to training batches, one stage after another.

Each stage reads what the stage before it kept, from Parquet.  All but the last
return the columns of ``documents``, whatever further ones these have.

Null and empty texts are neither toxic nor secret.  They are near-duplicates of one
another, so one of them stays, and the mixture leaves it out as it has no words.  Of rows that repeat an
id one stays.  Rows without an id cannot be told apart, and stay if they have words.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.credentials import redact_secrets
from salesmart.llm.mixing import mix_sources
from salesmart.llm.packing import pack
from salesmart.llm.queries import tokenizer_file
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.llm.staging import staged
from salesmart.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the labelled ones, finds toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out passwords and keys; every document stays."""
    return redact_secrets(docs, owner=F.col("source"), repository=F.concat_ws("/", "source", "lang"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mix_sources(docs)


def batch(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences and group those of like length."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("mixture", mix),
    ("packing", batch),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
