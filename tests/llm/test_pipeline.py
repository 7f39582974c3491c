"""The whole way from documents to batches, on made-up documents with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.queries import tokenizer_file

# The further columns have names that stages might use themselves.
SCHEMA = "doc_id bigint, text string, source string, lang string, toxicity string, secrets int, times int, row int, n_dropped int"
INSULT = "you are a filthy moron"


def table(spark, rows):
    return spark.createDataFrame([(*row, "t", 1, 2, 3, 4) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random_ = random.Random(9)
    words = [f"{a}{b}" for a in "wind stone river paper lamp cloud garden".split() for b in "er ing ly ed s".split()]
    prose = lambda n: " ".join(random_.choices(words, k=n))
    rows = [(i, prose(40) + (f" {INSULT} {prose(5)}" if i % 5 == 0 else ""), "abc"[i % 3], "en") for i in range(300)]
    rows += [(300, rows[1][1], "b", "en"), (301, None, "a", None), (302, "", None, "en"), (None, prose(30), None, None), rows[2]]
    rows += [(303, f"{prose(30)} password = hunter2secret {prose(9)}", "a", "en")]
    path = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_do_their_work_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        kept[name] = docs.collect()
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        assert {row[4:] for row in kept[name]} == {("t", 1, 2, 3, 4)}
    ids = {name: [r["doc_id"] for r in rows] for name, rows in kept.items()}
    clean = {i for i in range(300) if i % 5}
    assert clean <= set(ids["toxicity"]) and len(set(ids["toxicity"]) & {i for i in range(300) if not i % 5}) <= 6
    assert len(ids["near duplicates"]) == len(set(ids["near duplicates"])) and 300 not in ids["near duplicates"]
    assert len({301, 302} & set(ids["near duplicates"])) == 1 and None in ids["near duplicates"]
    texts = " ".join(r["text"] or "" for r in kept["secrets"])
    assert "hunter2secret" not in texts and "[secret]" in texts
    assert sorted(ids["secrets"], key=str) == sorted(ids["near duplicates"], key=str)
    assert not {301, 302} & set(ids["mixture"]) and len(ids["mixture"]) > len(ids["secrets"])


def test_batches_hold_the_tokens_of_documents(spark, folder):
    from tokenizers import Tokenizer

    batches = corpus_pipeline.run(spark, folder).where(F.col("doc_id") == 7).collect()
    (text,) = [r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 7").collect()]
    expected = [*Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids, 2]
    assert batches and all(np.frombuffer(r["ids"], "<u2").tolist() == expected for r in batches)


def test_an_empty_table_gives_no_batches(spark, folder, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
