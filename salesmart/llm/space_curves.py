"""Approximate nearest neighbours from several shifted Hilbert curves.

A Hilbert curve visits near places soon after one another, but a border of its
grid can part two neighbours.  So the vectors are projected, turned and shifted
differently for each of several curves, and neighbours that one curve parts are
close on another.  Each curve gives an order of all vectors.  A query looks
through the window around its own place in every order; the windows' best
vectors are merged and ranked by their true distance.

How wide a window must be depends on the data: few dimensions or clear clusters
need little, evenly spread vectors in many dimensions need nearly all.  A bounded
sample with known neighbours sets the share of the table that a window covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.llm.vectors import usable
from salesmart.operators.ordering import dense_number

AXES, BITS = 6, 10
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of grid cells, given as rows of coordinates below ``2**bits``.

    From the coarsest bit down, each level's corner says how the finer levels are
    mirrored or swapped; the corner numbers then follow a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


@dataclass(frozen=True)
class Curves:
    """Projections and shifts of all curves for vectors of one length, and the share of rows a window spans."""

    directions: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    shifts: np.ndarray
    share: float

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        # The grid is 8 spreads wide, and a shift moves it by up to one.
        at = (vectors @ self.directions[curve] - self.middle[curve]) / self.spread[curve] + self.shifts[curve]
        return hilbert_keys(np.clip((at + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1), BITS)


def fit_curves(sample: np.ndarray, k: int, curves: int, recall: float, seed: int = 5) -> Curves:
    """Choose projections, and the narrowest windows that find ``recall`` of the sample's true neighbours."""
    random, dims = np.random.default_rng(seed), sample.shape[1]
    axes = min(AXES, dims)
    directions = np.stack([np.linalg.qr(random.normal(size=(dims, axes)))[0] for _ in range(curves)])
    at = np.einsum("nd,cda->cna", sample, directions)
    fitted = Curves(directions, at.mean(axis=1), at.std(axis=1) + 1e-12, random.uniform(-1, 1, (curves, axes)), 1.0)
    asked = np.arange(0, len(sample), max(1, len(sample) // 200))
    squares = (sample**2).sum(axis=1)
    far = squares[asked, None] + squares[None] - 2 * sample[asked] @ sample.T
    far[np.arange(len(asked)), asked] = np.inf
    nearest = np.argsort(far, axis=1)[:, : min(k, len(sample) - 1)]
    gaps = np.full(nearest.shape, len(sample))
    for curve in range(curves):
        place = np.argsort(np.argsort(fitted.keys(sample, curve), kind="stable"))
        gaps = np.minimum(gaps, np.abs(place[nearest] - place[asked, None]))
    reach = np.quantile(gaps, recall) if gaps.size else len(sample)
    return Curves(directions, fitted.middle, fitted.spread, fitted.shifts, min(1.0, float(reach + 1) / len(sample)))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    curves: int = 3,
    recall: float = 0.97,
    sample_rows: int = 4000,
) -> DataFrame:
    """About the ``k`` nearest rows by Euclidean distance for each query, its own row left out.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (the exact distance of those found), ties to the smaller id.
    At most ``sample_rows`` vectors set the curves; all are searched.  Rows
    without an id, and vectors that are null, zero, empty, or hold null or
    non-finite components, take no part, nor do those of another length than most.

    Equal vectors share a place, and only the ``k + 1`` smallest ids of them can be
    answers, so a vector that fills a third of the table costs no more than others.
    """
    spark = vectors.sparkSession
    fit = (
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .where(F.exists("embedding", lambda x: x != 0))
        .select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
        .withColumn("asks", F.coalesce(is_query, F.lit(False)))
    )
    common = fit.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if common is None:
        return empty
    fit = fit.where(F.size("vector") == common["length"])
    copies = Window.partitionBy("vector").orderBy("vec_id")
    answers = fit.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector", F.lit(False).alias("asks"))
    entries = staged(answers.unionByName(fit.where("asks")), "vectors")
    sample = entries.where("not asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    model = fit_curves(np.stack(sample["vector"]), k, curves, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = np.stack(batch["vector"]) if len(batch) else np.empty((0, common["length"]))
            for curve in range(curves if len(batch) else 0):
                yield batch[["vec_id", "asks"]].assign(curve=curve, key=model.keys(held, curve))

    keys = entries.select("vec_id", "asks", "vector").mapInPandas(place, "vec_id bigint, asks boolean, curve int, key bigint")
    orders = staged(dense_number(keys, ["key", "vec_id", "asks"], "place", group_by=["curve"]), "curve-orders")
    total, asked = entries.agg(F.count("*"), F.count_if("asks")).first()
    reach = int(np.ceil(model.share * total))
    # As many queries look into a block as stand within reach of it; more than fit in a task are dealt over several.
    deals = max(1, -(-asked * min(total, 2 * reach + BLOCK_ROWS) // total // BLOCK_QUERIES))
    block = lambda at: F.floor(at / BLOCK_ROWS)
    joined = orders.join(entries, ["vec_id", "asks"])
    deal = F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))
    held = joined.where("not asks").select("vec_id", "vector", "curve", block(F.col("place")).alias("block"), deal.alias("deal"))
    first, last = F.greatest(F.col("place") - reach, F.lit(1)), F.least(F.col("place") + reach, F.lit(total))
    asking = joined.where("asks").select(
        "vec_id", "vector", "curve", F.explode(F.sequence(block(first), block(last))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(deals)).cast("int").alias("deal")
    )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            ids, points = rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"])
            squares = (points**2).sum(axis=1)
            for query_id, query in zip(queries["vec_id"], queries["vector"]):
                rough = squares - 2 * (points @ query)
                rough[ids == query_id] = np.inf
                bound = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                # Rounding may differ from the true distance by a little; keep all that could be among the best.
                near = np.flatnonzero((rough <= bound + 1e-9 * (squares.max() + query @ query)) & (ids != query_id))
                exact = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found)

    cell = ["curve", "block", "deal"]
    merged = (
        held.groupBy(*cell)
        .cogroup(asking.toDF(*asking.columns).groupBy(*cell))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
