"""Lines that many documents share, such as menus, licences and boilerplate.

Every line becomes a 128-bit hash with its document and position.  Spark
range-partitions these by hash, then document, so a line found everywhere is
spread over several tasks, and each task streams its rows in order.  Only the
lines at the edges of a partition may go on in another one; their counts, two for
each partition, are added up afterwards.

The result is a small bitmap for each document that loses lines.  Texts are not moved until
the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from salesmart.llm.staging import staged

WHITE_SPACE = b" \t\n\x0b\x0c\r"
HASH, DOCUMENT = ["hash", "check"], ["doc_id", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.xxhash64("text"))


def line_hashes(docs: DataFrame) -> DataFrame:
    """``hash``, ``check``, ``doc_id``, ``text_key`` and ``line`` (from 0) of every line that is not blank.

    Lines are equal if they differ only in white space at their ends and in the
    case of the letters A to Z.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            digests, rows, lines = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for line, content in enumerate(text.lower().split(b"\n") if text else ()):
                    key = content.strip(WHITE_SPACE)
                    if key:
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        lines.append(line)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            of = pa.array(rows, pa.int32())
            columns = [halves[:, 0], halves[:, 1], *(batch.column(c).take(of) for c in DOCUMENT), pa.array(lines, pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*HASH, *DOCUMENT, "line"])

    keyed = _keyed(docs).select(*DOCUMENT, "text")
    longs = [StructField(name, LongType()) for name in HASH]
    schema = StructType([*longs, *keyed.select(*DOCUMENT).schema, StructField("line", IntegerType())])
    return keyed.mapInArrow(hashed, schema)


def _starts(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    for name in columns:
        column = rows[name].combine_chunks()
        here, before = column[1:], column[:-1]
        differs = pc.fill_null(pc.not_equal(here, before), False)
        new[1:] |= pc.or_(differs, pc.xor(here.is_null(), before.is_null())).to_numpy(zero_copy_only=False)
    return new


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """The same rows, cut only between different hashes, and whether they are the last."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_tables([*(t[-1:] for t in held[-1:]), pa.Table.from_batches([batch])])
        begun = len(rows) - batch.num_rows
        starts = np.flatnonzero(_starts(rows, HASH)[begun:])
        if held and len(starts) == 0:
            held.append(rows[begun:])
            continue
        cut = int(starts[-1])
        if held or cut:
            yield pa.concat_tables([*held, rows[begun : begun + cut]]), False
        held = [rows[begun + cut :]]
    if held:
        yield pa.concat_tables(held), True


def shared_lines(docs: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line`` of the lines to drop (see ``line_bitmaps``)."""
    hashes = staged(line_hashes(docs), "line-hashes")
    schema = StructType([*hashes.schema, StructField("documents", LongType()), StructField("open", BooleanType())])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for rows, last in _whole_runs(batches):
            starts, document = _starts(rows, HASH), _starts(rows, [*HASH, *DOCUMENT])
            run, order = np.cumsum(starts) - 1, np.cumsum(document)
            documents = np.bincount(run, document).astype(np.int64)
            of_first = order == order[starts][run]
            # The first and the last line of a partition may go on in others.
            open_ = (run == 0) & first | (run == run[-1]) & last
            drop = (documents[run] >= min_documents) & ~(of_first & keep_first)
            first = False
            rows = rows.append_column("documents", pa.array(np.where(starts, documents[run], 0)))
            yield from rows.append_column("open", pa.array(open_)).filter(pa.array(open_ | drop)).to_batches()

    ordered = hashes.repartitionByRange(*HASH, *DOCUMENT).sortWithinPartitions(*HASH, *DOCUMENT, "line")
    found = staged(ordered.mapInArrow(stream, schema), "shared-lines")
    document = F.struct(*DOCUMENT)
    # At most two lines for each partition.
    totals = found.where("open").groupBy(*HASH).agg(F.sum("documents").alias("total"), F.min(document).alias("first"))
    at_edges = found.where("open").join(F.broadcast(totals.where(F.col("total") >= min_documents)), HASH)
    if keep_first:
        at_edges = at_edges.where(~document.eqNullSafe(F.col("first")))
    places = [*DOCUMENT, "line"]
    return found.where("not open").select(*places).unionByName(at_edges.select(*places))


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bitmap with a 0 for each dropped line and a 1 for the others, up to the byte of the last dropped one."""
    keep = np.ones((int(dropped.max()) // 8 + 1) * 8, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes(), wbits=-15)


def kept_lines(text: str, bitmap: bytes) -> str:
    """``text`` without the lines that a bitmap marks with 0; lines beyond its end stay."""
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap, wbits=-15), np.uint8), bitorder="little")
    lines = text.split("\n")
    return "\n".join([line for line, bit in zip(lines, keep) if bit] + lines[len(keep) :])


def line_bitmaps(docs: DataFrame, min_documents: int = 2, keep_first: bool = True) -> DataFrame:
    """Which lines stay in each document that loses some.

    A line found in at least ``min_documents`` documents is dropped everywhere, or
    with ``keep_first`` everywhere but in the document of the smallest id.  Blank
    lines always stay, and so does a line repeated within one document only.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``text_key`` (a hash of
    the text), ``n_dropped`` and ``keep``, a bitmap that ``kept_lines`` applies.
    Documents not in the result keep all their lines, as null and empty texts do.
    Rows equal in id and text are one document, and rows with the same id but
    other text, or without an id, are documents of their own.
    """
    packed = F.pandas_udf(lambda lines: lines.map(pack_bitmap), "binary")
    dropped = shared_lines(docs, min_documents, keep_first).groupBy(*DOCUMENT).agg(F.collect_list("line").alias("lines"))
    return dropped.select(*DOCUMENT, F.size("lines").cast("bigint").alias("n_dropped"), packed("lines").alias("keep"))


def without_lines(docs: DataFrame, bitmaps: DataFrame, *more: Column) -> DataFrame:
    """The rows and columns of ``docs`` with the texts that ``bitmaps`` leaves, and ``more`` columns.

    ``more`` may refer to ``n_dropped``, which is 0 for texts that lose nothing.
    Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or bits is None else kept_lines(t, bits) for t, bits in zip(text, keep)], dtype=object)

    # Extra columns of the documents stay apart from those that the join adds.
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    marks = bitmaps.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_dropped", "keep")
    joined = whole.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    kept = joined.withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0)))
    columns = [cut("row.text", "keep").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return kept.select(*columns, *more)
