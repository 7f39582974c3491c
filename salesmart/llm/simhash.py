"""Near-duplicate groups from SimHash fingerprints and pivot distance tables.

Texts whose 64-bit fingerprints differ in at most two bits are linked, and
linked texts form groups.  Equal fingerprints are one entry from the start, so
thousands of copies cost no more than one text.

Each fingerprint carries its distances to a set of reference fingerprints (the
pivots).  Flipping a bit changes every such distance by one, so entries whose
distances to any pivot differ by more than two cannot be linked.  Entries meet
in buckets: of four 16-bit parts, two differing bits leave at least two parts
untouched, so the six choices of two parts find every link.  In a bucket the
pivot distances discard pairs and the fingerprints themselves verify the rest.

A bucket with very many distinct entries would compare too many pairs.  Its
entries meet by an equivalent rule instead: two fingerprints differ in at most
two bits exactly if some third value is at most one bit away from both.  Each
entry is listed under its 65 such values, and those listed together are tied to
the smallest, which takes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.staging import staged

MAX_BITS = 2
PIVOTS = [int(x) for x in np.random.default_rng(11).integers(-(2**63), 2**63 - 1, 8)]
LARGE_BUCKET = 1000


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(words_per_shingle)))
    shingles = [b" ".join(run) for run in runs] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[at : at + 255 * 256].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in range(0, len(bits), 255):
            ones += bits[part : part + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) computed from every whole ``text``; null and empty texts get 0."""

    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint("text"))


def _bucket_keys(fingerprint: Column) -> Column:
    """One key for each choice of two 16-bit parts."""
    part = [F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    return F.array(
        *[
            F.lit(n).cast("bigint") * (1 << 32) + part[i] * (1 << 16) + part[j]
            for n, (i, j) in enumerate(combinations(range(4), 2))
        ]
    )


def _within_one_bit(fingerprint: Column) -> Column:
    """The fingerprint and the 64 values one bit away from it."""
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    return F.transform(F.array(*[F.lit(x).cast("bigint") for x in flips]), lambda flip: fingerprint.bitwiseXOR(flip))


def fingerprint_links(entries: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all ``node`` values whose fingerprints differ in at most two bits.

    ``entries`` has distinct ``fingerprint`` values with a ``node`` each.  Within
    large buckets the links form stars rather than pairs; what is connected is
    the same.
    """
    distances = {f"to_{i}": F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))) for i, p in enumerate(PIVOTS)}
    table = entries.withColumns(distances).withColumn("bucket", F.explode(_bucket_keys(F.col("fingerprint"))))
    sizes = table.groupBy("bucket").count()
    large = staged(sizes.where(F.col("count") > large_bucket).select("bucket"), "large-buckets")
    usual = table.join(large, "bucket", "left_anti")
    a, b = usual.alias("a"), usual.alias("b")
    apart = F.greatest(*[F.abs(F.col(f"a.{d}") - F.col(f"b.{d}")) for d in distances])
    pairs = a.join(
        b,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (apart <= MAX_BITS)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    crowded = table.join(large, "bucket", "left_semi").select("node", "fingerprint").distinct()
    listed = crowded.select("node", F.explode(_within_one_bit(F.col("fingerprint"))).alias("centre"))
    stars = listed.join(listed.groupBy("centre").agg(F.min("node").alias("b")), "centre").select(
        F.col("node").alias("a"), "b"
    )
    return pairs.unionByName(stars.where("a != b"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    without words have fingerprint 0 and link like any other.  Rows that repeat a
    ``doc_id`` each get a row.  A null ``doc_id`` joins its group but never
    names it; a group of null ids alone has a null ``component_id``.
    """
    prints = staged(with_fingerprint(docs.select("doc_id", "text"), words_per_shingle).drop("text"), "fingerprints")
    entries = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-entries")
    groups = connected_components(fingerprint_links(entries))
    named = staged(
        entries.join(groups, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest ``doc_id``.

    Of rows that repeat that id one stays.  Rows without an id cannot be told
    apart, so they all stay.
    """
    groups = near_duplicate_groups(docs, words_per_shingle)
    named = docs.where(F.col("doc_id").isNotNull())
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (
        named.join(kept, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .unionByName(docs.where(F.col("doc_id").isNull()))
        .select(*docs.columns)
    )
