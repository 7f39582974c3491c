"""Exact top-k inner products from a bit-sliced index.

The components of the vectors are whole numbers.  Slice i of a component is a
bitmap with bit i of that component for every row.  The scores of all rows for
one query are a weighted sum of components, so they are found by adding bitmaps:
the sum comes out as slices too.  The top rows are read off the sum from its most
significant slice down, and only rows that tie at the boundary are told apart by id.

Spark lays blocks of rows against blocks of queries.  A task holds one of each,
and passes on no more than k rows for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import QUERIES_PER_BLOCK, ROWS_PER_BLOCK, in_cells, usable

Slices = list[np.ndarray]


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> Slices:
    """Slices of the row-wise sum of bitmaps, where those under key w count 2**w each.

    Each step turns three bitmaps of a weight into one of that weight and one of
    the next, many at a time.
    """
    columns = {w: np.concatenate(parts) for w, parts in columns.items() if parts}
    total, weight = [], 0
    while columns:
        maps = columns.pop(weight, None)
        carries = [columns.pop(weight + 1)] if weight + 1 in columns else []
        while maps is not None and len(maps) > 1:
            thirds = len(maps) // 3
            if thirds:
                a, b, c, rest = maps[:thirds], maps[thirds : 2 * thirds], maps[2 * thirds : 3 * thirds], maps[3 * thirds :]
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                maps = np.concatenate([odd ^ c, rest]) if len(rest) else odd ^ c
            else:
                carries.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
        total.append(maps[0] if maps is not None else None)
        weight += 1
        if carries:
            columns[weight] = np.concatenate(carries)
    width = next((len(t) for t in total if t is not None), 0)
    return [np.zeros(width, np.uint64) if t is None else t for t in total]


def top_rows(total: Slices, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the k rows (all, if fewer) with the greatest sums: those above the boundary, and those tied at it."""
    sure, open_ = np.zeros_like(rows), rows
    for bits in reversed(total):
        with_bit = sure | (open_ & bits)
        count = int(np.bitwise_count(with_bit).sum())
        if count > k:
            open_ = open_ & bits
        else:
            sure, open_ = with_bit, open_ & ~bits
            if count == k:
                return sure, np.zeros_like(rows)
    return sure, open_


def _positions(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return words[at] * 64 + bit


class BitSlicedIndex:
    """Slices of a block of integer vectors, with rows in order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low = int(vectors.min())
        self.bits = max(1, int(vectors.max() - self.low).bit_length())
        padded = np.zeros((-(-len(ids) // 64) * 64, vectors.shape[1]), np.int64)
        padded[: len(ids)] = vectors - self.low
        padded = np.ascontiguousarray(padded.T)
        one = lambda bit: np.packbits(padded >> bit & 1 != 0, axis=1, bitorder="little").view(np.uint64)
        self.slices = np.stack([one(bit) for bit in range(self.bits)])
        self.rows = np.packbits(np.arange(padded.shape[1]) < len(ids), bitorder="little").view(np.uint64)

    def search(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows, ties to smaller ids, leaving out one id."""
        # A negative weight counts what is missing from the greatest value: the slices' complements.
        size, negative = np.abs(query), query < 0
        flip = np.where(negative, np.uint64(2**64 - 1), np.uint64(0))[:, None]
        columns: dict[int, list[np.ndarray]] = {}
        for weight in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> weight & 1)
            for bit in range(self.bits if len(used) else 0):
                columns.setdefault(weight + bit, []).append(self.slices[bit, used] ^ flip[used])
        total = add_bitmaps(columns)
        rows = self.rows.copy()
        for own in range(*np.searchsorted(self.ids, [without, without + 1])):
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        sure, tied = top_rows(total, rows, k)
        chosen = _positions(sure)
        # Rows are in order of id, so the first of the tied ones win.
        chosen = np.concatenate([chosen, _positions(tied)[: k - len(chosen)]]).astype(np.int64)
        scores = np.zeros(len(chosen), np.int64)
        for weight, bits in enumerate(total):
            scores += (bits[chosen // 64] >> (chosen % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        least = int(query.sum()) * self.low + int(query[negative].sum()) * (2**self.bits - 1)
        return self.ids[chosen], scores + least


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each query, its own row left out.

    ``vectors`` has ``vec_id`` and ``embedding``; components x count as floor(scale * x).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer candidates give fewer rows.  Rows without an id, and
    vectors that are null, empty, or hold null or non-finite components, take no
    part; a query meets only vectors of its own length.  A repeated id is one
    query for each row, and never its own answer.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .withColumn("asks", F.coalesce(is_query, F.lit(False)))
        .select("vec_id", "asks", whole.alias("parts"))
    )
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, -(-count // ROWS_PER_BLOCK)), max(1, -(-asked // QUERIES_PER_BLOCK))
    cells = ["rows", "queries"]
    candidates = in_cells(rows.drop("asks"), "vec_id", "rows", row_blocks, "queries", query_blocks)
    queries = in_cells(rows.where("asks").drop("asks"), "vec_id", "queries", query_blocks, "rows", row_blocks)

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 3), np.int64)]
        lengths = held["parts"].map(len)
        for length, group in asking.groupby(asking["parts"].map(len)):
            same = held[lengths == length]
            if same.empty:
                continue
            index = BitSlicedIndex(same["vec_id"].to_numpy(np.int64), np.stack(same["parts"]).astype(np.int64))
            for query_id, parts in zip(group["vec_id"], group["parts"]):
                ids, scores = index.search(parts.astype(np.int64), k, query_id)
                found.append(np.stack([np.full(len(ids), query_id), ids, scores], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    best = candidates.groupBy(*cells).cogroup(queries.groupBy(*cells)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
