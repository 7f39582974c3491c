"""Batches of like length for training, with the least padding.

A batch is padded to its bucket's upper length.  The lengths of all sequences
form one histogram, and dynamic programming over it finds the bucket boundaries
with the least padding overall.  Each bucket then fills batches up to a budget
of padded tokens.

A text longer than the longest allowed sequence is continued in further
sequences, so no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from salesmart.llm.running import running_sum
from salesmart.llm.staging import staged
from salesmart.llm.tokens import MergeEncoder, shared_encoder

PART_ROWS = 4000
TEXTS_AT_ONCE = 100


def token_sequences(docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int) -> DataFrame:
    """The token ids of every text and its end sign, cut into sequences of at most ``max_length``.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``.  Null and empty texts are the end sign alone.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(MergeEncoder, tokenizer_path)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                whole = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
                cuts = [(row, first) for row, ids in enumerate(whole) for first in range(0, len(ids) // width, max_length)]
                pieces = [whole[row][first * width : (first + max_length) * width] for row, first in cuts]
                rows = pa.array([row for row, _ in cuts], pa.int32())
                columns = {
                    "doc_id": part.column("doc_id").take(rows),
                    "text_key": part.column("text_key").take(rows),
                    "first_token": pa.array([first for _, first in cuts], pa.int64()),
                    "n_tokens": pa.array([len(ids) // width for ids in pieces], pa.int64()),
                    "ids": pa.array(pieces, pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    keys = docs.select("doc_id", "text_key").schema
    schema = StructType([*keys, *(StructField(c, LongType()) for c in ("first_token", "n_tokens")), StructField("ids", BinaryType())])
    return docs.select("doc_id", "text_key", "text").mapInArrow(sequences, schema)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padding of all sequences.

    ``lengths`` are the distinct lengths, ascending, and ``counts`` how many
    sequences have each.
    """
    n = len(lengths)
    if n == 0:
        return []
    rows, tokens = np.cumsum([0, *counts]), np.cumsum([0, *(counts * lengths)])
    # padding[i, j]: of one bucket that holds lengths i to j
    padding = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding = np.where(np.arange(n)[:, None] <= np.arange(n)[None, :], padding, np.inf)
    least, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        # the last bucket starts after the first i + 1 lengths
        options = least[:-1, None] + padding[1:, :]
        cut = options.argmin(axis=0)
        better = options[cut, np.arange(n)] < least
        cuts.append(np.where(better, cut, -1))
        least = np.where(better, options[cut, np.arange(n)], least)
    found, at = [n - 1], n - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            at = int(cut[at])
            found.append(at)
    return [int(lengths[i]) for i in reversed(found)]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    batch_tokens: int = 65_536,
    buckets: int = 12,
    end_id: int = 2,
) -> DataFrame:
    """Sequences of all ``docs(doc_id, text)`` with their bucket and batch.

    Returns one row per sequence: ``doc_id``, ``sequence`` (its number within
    the document, from 0), ``first_token``, ``n_tokens``, ``padded_length``,
    ``bucket``, ``batch`` (unique over all buckets) and ``ids``: the tokens
    themselves, without padding, as little-endian unsigned numbers of 2 bytes if all
    ids of the tokenizer fit, else 4.  A text's last sequence ends with ``end_id``.

    A batch holds at most ``batch_tokens`` padded tokens.  Null and empty texts are
    one sequence of the end sign alone.  Repeated rows are packed each on its own,
    and spread over the batches like any others.

    The histogram has at most ``max_length`` entries whatever the corpus holds.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError("a batch must hold at least one sequence of the longest length")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sequences = staged(
        token_sequences(keyed, tokenizer_path, max_length, end_id).withColumn("row", F.monotonically_increasing_id()),
        "sequences",
    )
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = best_boundaries(lengths, counts, buckets)
    rows, below = [], 0
    for number, bound in enumerate(bounds):
        held = int(counts[(lengths <= bound) & (lengths > (bounds[number - 1] if number else 0))].sum())
        rows.append((number, bound, batch_tokens // bound, -(-held // PART_ROWS), below))
        below += -(-held // (batch_tokens // bound))
    table = docs.sparkSession.createDataFrame(
        rows, "bucket int, padded_length int, capacity int, parts int, batches_below bigint"
    )
    bucket = F.array_position(
        F.transform(F.array(*[F.lit(b) for b in bounds or [0]]), lambda b: F.col("n_tokens") <= b), F.lit(True)
    )
    same = ["doc_id", "text_key", "first_token"]
    placed = (
        # The ids stay behind until every sequence has its batch.
        sequences.drop("ids")
        .withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy("row")))
        .withColumn("bucket", (bucket - 1).cast("int"))
        # One row per bucket, so no task gathers a whole bucket for this.
        .join(F.broadcast(table), "bucket")
        .withColumn("order", F.xxhash64(*same, "copy", F.lit("batches")))
        .withColumn("part", F.pmod("order", "parts"))
        .withColumn("one", F.lit(1))
    )
    ranked = running_sum(placed, "bucket", "part", ["order", *same, "copy"], "one", "rank")
    return ranked.join(sequences.select("row", "ids"), "row").select(
        "doc_id",
        F.floor(F.col("first_token") / max_length).cast("int").alias("sequence"),
        "first_token",
        "n_tokens",
        "padded_length",
        "bucket",
        (F.col("batches_below") + F.floor(F.col("rank") / F.col("capacity"))).alias("batch"),
        "ids",
    )
