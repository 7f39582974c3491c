"""Token ids of a corpus as raw binary shards, with constant-time access by document.

A store is a folder:

* ``shard-N.ids``: the ids of a range of documents, in order of document id, as
  little-endian unsigned numbers with nothing between them, of 16 bits if all
  ids of the tokenizer fit, else of 32;
* ``shard-N.npz``: a minimal perfect hash over the shard's document ids.  It maps
  each to its own entry: a fingerprint, which tells unknown ids from known
  ones, and the record that holds the place of the ids;
* ``manifest``: a Parquet table with the key range and totals of each shard.

The hash takes about three bits per document beside the entries.  Each level is
a bit array; keys that are alone at their place stay there, the others go on to
the next level.  The number of a key's entry is the number of set bits before its own.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import new_folder, open_folder, write_file
from salesmart.llm.tokens import TokenEncoder, shared_encoder

NO_KEY = -(2**63)
TEXTS_AT_ONCE = 100
BYTES_AT_ONCE = 1 << 22
SHARD_BYTES = 1 << 28
MANIFEST = "shard int, first_key bigint, last_key bigint, documents bigint, tokens bigint"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for each key; different keys never agree in all of them."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A one-to-one map from n distinct 64-bit keys to the numbers below n."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.cumsum([0, *np.bitwise_count(words).astype(np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 2.0) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-int(len(keys) * room) // 64) * 64
            place = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.empty(0, np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not there when it was built."""
        found, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes.tolist()):
            open_ = np.flatnonzero(found < 0)
            place = start + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[place // 64], (place % 64).astype(np.uint64)
            number = self.before[place // 64] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_] = np.where((word >> bit) & np.uint64(1), number, -1)
            start += size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def write_store(docs: DataFrame, tokenizer_path: str, end_id: int, shards: int | None = None) -> str:
    """Encode every whole text of ``docs(doc_id, text)``, write a new store and return its folder.

    ``end_id`` follows the ids of each document; a null or empty text has it
    alone.  Repeated ids have a record each, one after another.  Rows without an
    id come first and share the key ``NO_KEY``.  There are as many shards as the session has
    shuffle partitions, or more if a shard's texts would exceed ``SHARD_BYTES``.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-store")

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        shard, encoder, keys, lengths = TaskContext.get().partitionId(), shared_encoder(TokenEncoder, tokenizer_path), [], []
        end = np.array([end_id], encoder.dtype).tobytes()

        def payload(stream) -> None:
            batch = first
            while batch is not None:
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    for ids in encoder.encode(batch["text"].iloc[at : at + TEXTS_AT_ONCE].tolist()):
                        stream.write(ids + end)
                        lengths.append(len(ids) // len(end) + 1)
                keys.append(batch["key"].to_numpy(np.int64))
                batch = next(batches, None)

        write_file(folder, f"shard-{shard:05d}.ids", payload)
        rows = np.concatenate(keys)
        distinct, record, repeats = np.unique(rows, return_index=True, return_counts=True)
        index = PerfectHash.build(distinct)
        order = np.argsort(index.find(distinct))
        arrays = io.BytesIO()
        np.savez(
            arrays,
            sizes=index.sizes,
            words=index.words,
            fingerprints=_fingerprints(distinct[order]),
            records=record[order].astype(np.uint32),
            repeats=repeats[order].astype(np.uint32),
            starts=np.cumsum([0, *lengths]).astype(np.uint64),
            id_bytes=len(end),
        )
        write_file(folder, f"shard-{shard:05d}.npz", lambda stream: stream.write(arrays.getvalue()))
        yield pd.DataFrame(
            {"shard": [shard], "first_key": rows[:1], "last_key": rows[-1:], "documents": [len(rows)], "tokens": [sum(lengths)]}
        )

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_KEY)).alias("key"), "text")
    if not shards:
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // SHARD_BYTES))
    ordered = keyed.repartitionByRange(shards, "key").sortWithinPartitions("key", "text")
    ordered.mapInPandas(write_shard, MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up the distinct ids of ``keys(doc_id)`` in a store and read their token ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit numbers), with a row for each record
    of a repeated id and none for an id that the store does not hold.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: small enough for every machine.
    shards = (
        manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).orderBy("shard").toPandas()
    )
    last_keys = shards["last_key"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def shard_row(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(last_keys, key.to_numpy(np.int64)).astype(np.int32))

    def read_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        open_shard, shard = -1, None
        for batch in batches:
            for number, asked in batch.groupby("shard_row"):
                if number >= len(shards):
                    continue  # beyond the last key
                if number != open_shard:
                    open_shard, shard = number, _Shard(files, f"{path}/shard-{shards['shard'].iloc[number]:05d}")
                for found in shard.read(np.sort(asked["key"].to_numpy(np.int64))):
                    yield found.assign(start=found["start"] + int(shards["start"].iloc[number]))

    asked = keys.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_KEY)).alias("key")).distinct()
    return (
        asked.withColumn("shard_row", shard_row("key"))
        # Keys are small but the ids they stand for are not, so shards are never read together for their keys' size.
        .repartition(max(1, len(shards)), "shard_row")
        .sortWithinPartitions("shard_row", "key")
        .mapInPandas(read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )


class _Shard:
    """One shard, open for reading: its index in memory, its ids where they lie."""

    def __init__(self, files, path: str):
        with files.open_input_stream(f"{path}.npz") as stream:
            index = np.load(io.BytesIO(stream.read()))
        self.hash = PerfectHash(index["sizes"], index["words"])
        self.fingerprints, self.records, self.repeats = index["fingerprints"], index["records"], index["repeats"]
        self.starts, self.width = index["starts"].astype(np.int64), int(index["id_bytes"])
        self.ids = files.open_input_file(f"{path}.ids")

    def read(self, wanted: np.ndarray) -> Iterator[pd.DataFrame]:
        """Records of the wanted keys, in frames of about ``BYTES_AT_ONCE``; nothing else is read."""
        entry = self.hash.find(wanted)
        known = entry >= 0
        known[known] = self.fingerprints[entry[known]] == _fingerprints(wanted[known])
        wanted, entry = wanted[known], entry[known]
        repeats = self.repeats[entry].astype(np.int64)
        record = np.repeat(self.records[entry].astype(np.int64), repeats)
        record += np.arange(len(record)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        key = np.repeat(wanted, repeats)
        begin, end = self.starts[record] * self.width, self.starts[record + 1] * self.width
        for rows in self._cuts(np.cumsum(end - begin) // BYTES_AT_ONCE, np.arange(len(record)), same=0):
            ids = []
            for run in self._cuts(record[rows], rows, same=1):  # neighbouring records come in one read
                first = int(begin[run[0]])
                block = self.ids.read_at(int(end[run[-1]]) - first, first)
                pieces = (block[a:b] for a, b in zip(begin[run] - first, end[run] - first))
                ids += [np.frombuffer(piece, f"<u{self.width}").astype("<u4").tobytes() for piece in pieces]
            start, lengths = self.starts[record[rows]], (end[rows] - begin[rows]) // self.width
            doc_id = pd.Series(key[rows], dtype="Int64").mask(key[rows] == NO_KEY)
            yield pd.DataFrame({"doc_id": doc_id, "start": start, "n_tokens": lengths, "ids": ids})

    @staticmethod
    def _cuts(values: np.ndarray, rows: np.ndarray, same: int) -> list[np.ndarray]:
        """``rows`` cut wherever the step from one value to the next is not ``same``."""
        return np.split(rows, np.flatnonzero(np.diff(values) != same) + 1) if len(rows) else []


def crc32_of(ids: str):
    """Unsigned CRC-32 of a binary column."""

    @F.pandas_udf("bigint")
    def crc(payloads: pd.Series) -> pd.Series:
        return payloads.map(zlib.crc32).astype("int64")

    return crc(ids)
