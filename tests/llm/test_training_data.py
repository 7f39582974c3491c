"""Mixing, packing, token storage, web archives and vector search against plain versions of each."""

from __future__ import annotations

import gzip
import io
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.bit_sliced import top_inner_products
from salesmart.llm.mixing import Recipe, mix_sources, mixture, mixture_shares
from salesmart.llm.packing import best_boundaries, pack
from salesmart.llm.space_curves import hilbert_keys, nearest_neighbours
from salesmart.llm.token_store import read_documents, write_store
from salesmart.llm.warc import format_record, read_archives, read_records, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "a  b", "tab\there and   spaces\n\n here", "<|endoftext|> spelled out", "é ü 漢字 😀", "word " * 9000]


# ------------------------------------------------------------------ mixing


def test_mixture_meets_its_targets(spark):
    random_ = random.Random(5)
    size = {"a": 400, "b": 30, "c": 30, None: 20}
    rows = [(i, " ".join(["w"] * random_.choice([0, 1, 9, 40, 300])), s) for i, s in enumerate(s for s, n in size.items() for _ in range(n))]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, source string")
    recipe = Recipe(block_words=16)
    shares = mixture_shares(table, recipe).toPandas()
    assert len(shares) == len(rows) + 1 and (shares["taken"] <= 2 * shares["size"]).all()
    by_source = shares.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert ((by_source["taken"] - by_source["target"]).abs() < 1).all() and (by_source["target"] <= 2 * by_source["size"]).all()
    assert abs(by_source["target"].sum() - 1.5 * shares["size"].sum()) < 1
    # Every slot takes words of the documents that name it, and the sources take turns.
    held = {slot for found in shares["slots"] for slot in found}
    assert held == {r["slot"] for r in mixture(table, recipe).select("slot").distinct().collect()}
    assert all(bool(len(s)) == (n > 0) and list(s) == sorted(s) for s, n in zip(shares["slots"], shares["taken"]))
    # Any stretch of the schedule holds the sources in nearly their shares.
    slots = mixture(table, recipe).groupBy("slot").agg(F.first("source").alias("source")).orderBy("slot").toPandas()
    part = slots.iloc[len(slots) // 3 : 2 * len(slots) // 3]["source"].eq("a").mean()
    assert abs(part - slots["source"].eq("a").mean()) < 0.05
    clashing = table.select("*", F.lit(1).alias("times"), F.lit(2).alias("taken_id"), F.lit(3).alias("row"))
    assert mix_sources(clashing, recipe).columns == clashing.columns and mix_sources(clashing, recipe).count() > 0
    assert mixture_shares(table.limit(0)).count() == 0 and mixture_shares(table.withColumn("text", F.lit(None).cast("string"))).agg(F.sum("taken")).first()[0] == 0


# ------------------------------------------------------------------ packing


def test_boundaries_have_the_least_padding():
    random_ = np.random.default_rng(8)
    for _ in range(30):
        lengths = np.sort(random_.choice(np.arange(1, 60), 9, replace=False))
        counts = random_.integers(1, 50, 9)
        cost = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        best = min(cost([*cut, lengths[-1]]) for cut in combinations(lengths[:-1], 3))
        assert cost(best_boundaries(lengths, counts, 4)) == best
    assert best_boundaries(np.array([], int), np.array([], int), 3) == []


def test_batches_hold_every_token_within_the_budget(spark):
    table = spark.createDataFrame(list(enumerate([*ODD_TEXTS, "short one"] * 5)), "doc_id bigint, text string")
    packed = pack(table, TOKENIZER, max_length=512, batch_tokens=2048, buckets=4).toPandas()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    lengths = {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate([*ODD_TEXTS, "short one"] * 5)}
    assert packed.groupby("doc_id")["n_tokens"].sum().to_dict() == lengths
    assert (packed["n_tokens"] <= packed["padded_length"]).all()
    batches = packed.groupby("batch").agg({"padded_length": ["sum", "nunique"]})["padded_length"]
    assert (batches["sum"] <= 2048).all() and (batches["nunique"] == 1).all()
    assert pack(table.limit(0), TOKENIZER).count() == 0


def test_batches_hold_the_tokens_themselves(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    packed = pack(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string"), TOKENIZER, max_length=512).toPandas()
    for doc_id, rows in packed.sort_values("first_token").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u2").tolist()
        assert ids == [*whole.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids, 2]
        assert [len(x) // 2 for x in rows["ids"]] == rows["n_tokens"].tolist()


def test_copies_of_a_document_spread_over_the_batches(spark):
    table = spark.createDataFrame([(i, f"text number {i}") for i in range(300)] * 2, "doc_id bigint, text string")
    packed = pack(table, TOKENIZER, max_length=64, batch_tokens=128, buckets=1).toPandas()
    assert len(packed) == 600 and packed.groupby("doc_id")["batch"].nunique().eq(2).mean() > 0.9


# ------------------------------------------------------------------ token store


def test_ids_come_back_by_key(spark):
    from tokenizers import Tokenizer

    whole, rows = Tokenizer.from_file(TOKENIZER), [(5 * i - 9, t) for i, t in enumerate(ODD_TEXTS)] + [(1, "again"), (None, "no id")]
    store = write_store(spark.createDataFrame(rows, "doc_id bigint, text string"), TOKENIZER, end_id=2, shards=3)
    asked = spark.createDataFrame([(i,) for i, _ in rows] + [(777,), (-777,)], "doc_id bigint")
    found = sorted(read_documents(spark, store, asked).collect(), key=lambda r: r["start"])
    expected = [
        (i, np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
        for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    ]
    assert [(r["doc_id"], bytes(r["ids"])) for r in found] == expected
    assert [r["start"] for r in found] == np.cumsum([0, *[len(ids) // 4 for _, ids in expected[:-1]]]).tolist()


# ------------------------------------------------------------------ web archives


def test_archives_round_trip_with_revisits(spark):
    rows = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b/ c", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "n", "<p>x</p>")]
    files = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    found = {r["record_id"]: r for r in read_archives(files).collect()}
    kinds = {k.strip("<>").rpartition(":")[2]: (r["record_type"], r["refers_to"]) for k, r in found.items()}
    assert kinds == {
        "1": ("response", None), "2": ("revisit", "<urn:page:1>"), "3": ("response", None),
        "4": ("revisit", "<urn:page:3>"), "5": ("response", None), "": ("revisit", "<urn:page:1>"),
    }
    assert bytes(found["<urn:page:5>"]["payload"]).decode() == rows[4][2] and found["<urn:page:2>"]["payload_bytes"] == 8


def test_reader_survives_impossible_lengths_and_long_headers():
    record = lambda i: format_record(f"<urn:page:{i}>", "u", b"x", None)
    long = record(1).replace(b"WARC-Date", b"Comment: " + b"c" * (3 << 20) + b"\r\nWARC-Date")
    # Deliberate damage: lengths beyond the file and beyond any number.
    wrong = [re.sub(rb"(\r\nContent-Length: )\d+", rb"\g<1>" + n, record(2)) for n in (b"9" * 14, b"9" * 5000)]
    data = b"".join([record(0), wrong[0], long, wrong[1], record(3)])
    found = [r if isinstance(r, str) else r.headers["warc-record-id"] for *_, r in read_records(io.BytesIO(data), len(data))]
    assert found == ["<urn:page:0>", "content goes beyond the file", "<urn:page:1>", "content goes beyond the file", "<urn:page:3>"]


def test_archives_are_read_about_once():
    class Counted(io.BytesIO):
        total = 0

        def read(self, size):
            Counted.total += len(piece := super().read(size))
            return piece

    data = b"".join(gzip.compress(format_record(f"<urn:page:{i}>", "u", os.urandom(900), None)) for i in range(5000))
    assert sum(1 for _ in read_records(Counted(data), len(data))) == 5000
    assert Counted.total < 1.1 * len(data)


@pytest.mark.parametrize("packed", [True, False])
def test_reader_recovers_records_after_damage(packed):
    members = [format_record(f"<urn:page:{i}>", "u", os.urandom(3000).hex().encode(), None) for i in range(6)]
    members = [gzip.compress(m) for m in members] if packed else members
    # Deliberate damage: a changed byte, a cut record, and rubbish between two records.
    members[1] = members[1][:900] + b"\x00" + members[1][901:]
    members[3] = members[3][: len(members[3]) // 2]
    members.insert(5, b"\x1f\x8b\x08 rubbish \nWARC/1.1\r\n")
    data = b"".join(members)
    found = list(read_records(io.BytesIO(data), len(data)))
    assert [r.headers["warc-record-id"] for *_, r in found if not isinstance(r, str)] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    assert sum(length for _, length, _ in found) == len(data) and sum(isinstance(r, str) for *_, r in found) == 3


# ------------------------------------------------------------------ vector search


def vectors(spark, count=700, dims=12):
    values = np.random.default_rng(6).normal(size=(count, dims)).round(3)
    values[50:400] = values[50]  # half the table is one vector
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [None] * dims, [float("inf")] * dims]
    rows = [(i, v) for i, v in enumerate([*values.tolist(), *odd])] + [(None, values[0].tolist())]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), values


def test_top_inner_products_are_exact(spark):
    table, values = vectors(spark)
    whole = np.vstack([np.floor(256 * values), np.zeros((3, values.shape[1]))]).astype(int)[: len(values)]
    whole = np.vstack([whole, np.zeros((2, values.shape[1]), int)])
    ids = np.array([*range(len(values)), -1, len(values) + 2])
    found = top_inner_products(table, F.col("vec_id") % 50 == 0, k=5).collect()
    expected = set()
    for query in range(0, len(values), 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] not in (-1, query)][:5]
        expected |= {(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    same = {tuple(r) for r in found if r["query_id"] < len(values)}
    assert {r[:2] + r[3:] for r in same} == {r[:2] + r[3:] for r in expected}
    assert top_inner_products(table.limit(0), F.lit(True), k=5).count() == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_are_nearly_all_found(spark):
    table, values = vectors(spark)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        far = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(values)), far)) if i != query][:10]
        hits += len(set(order) & set(group["vec_id"]))
        assert np.allclose(group["score"], far[group["vec_id"]]) and group["rank"].tolist() == list(range(1, 11))
    assert found["query_id"].nunique() == 35 and hits >= 0.95 * 350
    assert nearest_neighbours(table.limit(0), F.lit(True), k=3).count() == 0
