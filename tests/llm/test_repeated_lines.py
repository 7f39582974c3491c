"""Dropping shared lines, against a plain version that holds everything in memory."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.repeated_lines import kept_lines, line_bitmaps, pack_bitmap, without_lines

SCHEMA = "doc_id bigint, text string"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], least: int, keep_first: bool) -> list[tuple]:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LETTERS)
    of = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            of[key(line)].add(row)
    first = {k: min(found, key=lambda r: (r[0] is not None, r[0])) for k, found in of.items()}
    stays = lambda row, line: not key(line) or len(of[key(line)]) < least or (keep_first and first[key(line)] == row)
    return [(i, None if t is None else "\n".join(line for line in t.split("\n") if stays((i, t), line))) for i, t in rows]


def made_up_rows() -> list[tuple]:
    random_ = random.Random(3)
    rare = lambda: f"line {random_.randrange(3000)}"
    often = lambda: random_.choice(["All Rights Reserved", " all rights reserved\t", "Menü", "menÜ", "", " ", "\x0bhome\r"])
    rows = [(i, "\n".join(random_.choice([rare, often])() for _ in range(random_.randrange(12)))) for i in range(600)]
    # One line that is in every third document of the table, and odd rows.
    rows += [(i, "everywhere\n" * random_.randrange(1, 4) + rare()) for i in range(1000, 1300)]
    return [*rows, (2000, None), (2001, "x\n" * 5000), (None, "home\nno id"), (2**60 + 1, "home\nlarge id"), (2**60, "home\nlarge id")]


@pytest.mark.parametrize(("least", "keep_first"), [(10, False), (2, True), (10, True)])
def test_lines_of_many_documents_go(spark, least, keep_first):
    rows = made_up_rows()
    docs = spark.createDataFrame([*rows, rows[0], rows[-1]], SCHEMA).repartition(5)
    found = without_lines(docs, line_bitmaps(docs, least, keep_first)).collect()
    in_order = lambda table: sorted(map(tuple, table), key=repr)
    expected = plain(rows, least, keep_first)
    assert in_order(found) == in_order([*expected, expected[0], expected[-1]])


def test_other_columns_and_empty_tables(spark):
    rows = [(1, "a\nb", 7, "x", "y"), (2, "A\nc", 8, None, None)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, n_dropped int, keep string, hash string")
    left = without_lines(docs, line_bitmaps(docs), F.col("n_dropped").alias("dropped"))
    assert sorted(map(tuple, left.collect())) == [(1, "a\nb", 7, "x", "y", 0), (2, "c", 8, None, None, 1)]
    assert left.columns == [*docs.columns, "dropped"]
    empty = docs.limit(0)
    assert line_bitmaps(empty).count() == 0 and without_lines(empty, line_bitmaps(empty)).count() == 0


def test_bitmaps_give_the_lines_back():
    text = "\n".join(map(str, range(100)))
    bitmap = pack_bitmap(np.array([0, 3, 40]))
    assert kept_lines(text, bitmap).split("\n") == [str(i) for i in range(100) if i not in (0, 3, 40)]
    assert len(pack_bitmap(np.arange(100_000))) < 200
