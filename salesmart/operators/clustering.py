"""Clusters of near-equal names as connected components, without comparing all pairs.

Two names link when their normal forms are equal, or both normal forms have at
least ``min_len`` characters and Levenshtein distance 1.  Candidates come from
deletion keys: deleting the character at position i from two strings of equal
length gives the same (i, rest) exactly when they differ only at i, and a
string equals a deletion of a longer one exactly when one insertion turns it
into the other.  Every member of a key group is therefore linked to every
other (a clique), so linking each member to the group's smallest name keeps
connectivity with edges linear in the total name length.  Components then
come from min-label propagation with pointer jumping, checkpointed each round.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import ensure_checkpoint_dir


def normal_form_text(s: str | None) -> str | None:
    """NFKC, case-folded, punctuation removed, white-space runs collapsed, trimmed."""
    if s is None:
        return None
    t = unicodedata.normalize("NFKC", s).casefold()
    t = "".join(ch for ch in t if not unicodedata.category(ch).startswith("P"))
    return " ".join(t.split())


def normal_form(col):
    """Vectorized normal form of a name column (an Arrow-batched pandas UDF).

    The function is built here so it ships to the Python workers by value and
    needs nothing but the standard library there.
    """

    def forms(names: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            t = unicodedata.normalize("NFKC", s).casefold()
            t = "".join(ch for ch in t if not unicodedata.category(ch).startswith("P"))
            return " ".join(t.split())

        return names.map(one)

    return F.pandas_udf(forms, T.StringType())(col)


def _star_edges(keyed: DataFrame, key: list[str]) -> DataFrame:
    """Edges from every member of a key group to the group's smallest name."""
    mins = keyed.groupBy(*key).agg(F.min("name").alias("root"))
    return keyed.join(mins, key).where(F.col("name") != F.col("root")).select(
        F.col("name").alias("src"), F.col("root").alias("dst")
    )


def _deletions(nodes: DataFrame, min_len: int) -> DataFrame:
    """(name, length, position, rest) for each single-character deletion of a long enough normal form."""
    long_enough = nodes.where(F.char_length("nf") >= min_len)
    dels = long_enough.select(
        "name",
        F.char_length("nf").alias("len"),
        F.inline(
            F.transform(
                F.sequence(F.lit(1), F.char_length("nf")),
                lambda i: F.struct(
                    i.alias("pos"),
                    F.concat(
                        F.substring("nf", F.lit(1), i - 1), F.substring("nf", i + 1, F.char_length("nf"))
                    ).alias("rest"),
                ),
            )
        ),
    )
    return dels


def link_edges(names: DataFrame, min_len: int = 8) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) for distinct names in column ``name``."""
    ensure_checkpoint_dir(names.sparkSession)
    nodes = names.select("name").distinct().withColumn("nf", normal_form(F.col("name"))).checkpoint(eager=True)
    equal = _star_edges(nodes, ["nf"])
    dels = _deletions(nodes, min_len).checkpoint(eager=True)
    substitution = _star_edges(dels.select("name", "pos", "rest"), ["pos", "rest"])
    selfs = nodes.where(F.char_length("nf") >= min_len).groupBy("nf").agg(F.min("name").alias("root"))
    insertion = (
        dels.where(F.col("len") >= min_len + 1)
        .join(selfs, dels["rest"] == selfs["nf"])
        .where(F.col("name") != F.col("root"))
        .select(F.col("name").alias("src"), F.col("root").alias("dst"))
    )
    edges = equal.unionByName(substitution).unionByName(insertion).distinct()
    return nodes.select("name"), edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, label) where label is the smallest name of the component."""
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint(eager=True)
    labels = nodes.select("name", F.col("name").alias("label")).checkpoint()
    while True:
        neighbour = both.join(labels.withColumnRenamed("name", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nl")
        )
        step = (
            labels.join(neighbour.withColumnRenamed("src", "name"), "name", "left")
            .select("name", F.least("label", F.coalesce("nl", "label")).alias("label"))
        )
        # Pointer jumping: adopt the label of the current label.
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a.label") == F.col("b.name"), "left")
            .select(F.col("a.name").alias("name"), F.least("a.label", F.coalesce("b.label", "a.label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "name").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            break
    return labels


def name_clusters(names: DataFrame, min_len: int = 8) -> DataFrame:
    """One row per distinct name with its cluster id (smallest name by bytes) and cluster size."""
    nodes, edges = link_edges(names, min_len)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("name").alias("customer_name"), F.col("label").alias("cluster_id"), "cluster_size"
    )
