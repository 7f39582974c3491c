"""Personal data, secrets, toxicity and near-duplicates.  All names, numbers and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.credentials import redact_secrets, scan_secrets
from salesmart.llm.personal_data import find_personal_data, fit_judge, fixed_spans, judged_spans, passes_luhn
from salesmart.llm.queries import document_personal_data, document_secrets
from salesmart.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups, text_fingerprint
from salesmart.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity, train

DOCS = "doc_id bigint, text string, source string, lang string"


def docs(spark, *texts, source="a"):
    return spark.createDataFrame([(i, t, source, "en") for i, t in enumerate(texts)], DOCS)


# ------------------------------------------------------------------ personal data


@pytest.fixture(scope="module")
def judge():
    return fit_judge()


def spans(row, column="personal", fixed=None):
    return [(s["kind"], s["start"], s["end"]) for s in row[column] if fixed is None or s["fixed"] == fixed]


def test_standard_forms_match_the_plain_patterns(spark, judge):
    chars, random_ = ["a", "@", ".", "-", "+", " ", "(", ")", "7", "12", "4111111111111111", "b.c", "255", "300", "é"], random.Random(4)
    texts = [None, "", "x" * 50_000 + "@", "1" * 20_000, *("".join(random_.choices(chars, k=18)) for _ in range(600))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    for row in find_personal_data(docs(spark, *texts), judge).collect():
        short = row["text"] if row["text"] and len(row["text"]) < 10_000 else ""
        expected = {(kind, *m.span()) for kind, (rule, ok) in rules.items() for m in re.finditer(rule, short) if ok(m)}
        assert set(spans(row, fixed=True)) == expected, row["text"][:80]


def test_addresses_with_very_long_parts():
    assert fixed_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)] and fixed_spans("1.2.3." + "9" * 5000) == []


def test_unusual_forms_are_found_and_look_alikes_left(spark, judge):
    personal = ["please call 415 555 0134 now", "write to anna (at) mail (dot) org", "IBAN DE12 3456 7890 1234 5678 90 thanks"]
    harmless = ["order 2023-10-04 arrived", "version 10.2.4 is out", "pages 12 34 56", "see us at noon then"]
    found = find_personal_data(docs(spark, *personal, *harmless), judge).orderBy("doc_id").collect()
    assert [bool(row["personal"]) for row in found] == [True] * 3 + [False] * 4


def test_long_lists_give_each_place_once(judge):
    line = "pay visa 1234 5678 9012 3456 call 415 555 0134\n"
    (short,), (long,) = judged_spans([line], judge), judged_spans([line * 120], judge)
    places = lambda found: [(s["kind"], s["start"], s["end"]) for s in found]
    assert places(long) == [(kind, a + n * len(line), b + n * len(line)) for n in range(120) for kind, a, b in places(short)]


def test_counts_and_digest_leave_out_judged_places(spark, tmp_path):
    text = "mail anna@firm.org, please call 415 555 0134 now"
    docs(spark, text).write.parquet(f"{tmp_path}/documents.parquet")
    row = document_personal_data(spark, str(tmp_path)).first()
    assert (row["n_email"], row["n_phone"], row["spans"]) == (1, 0, "email:5:18,phone:32:44")
    assert row["base_sha256"] == hashlib.sha256(b"email:5:18").hexdigest()


# ------------------------------------------------------------------ secrets


def test_secrets_are_told_from_examples_by_their_spread(spark):
    own, shared = "token = 'Zk81mQx0Lw'", "password: hunter2xyz"
    rows = [(1, own, "a", "en"), (2, None, "a", None), (3, "", None, "en"), (None, shared, "b", "en")]
    rows += [(10 + i, shared, f"s{i}", "en") for i in range(4)] + [(1, own, "a", "en")]
    table = spark.createDataFrame(rows, DOCS)
    found = scan_secrets(table, F.col("source"), F.col("lang")).collect()
    assert len(found) == len(rows)
    judged = {(r["doc_id"], s["kind"], s["start"], s["end"], s["owners"], s["example"]) for r in found for s in r["secrets"]}
    assert (1, "assign", 0, 19, 1, False) in judged and (None, "assign", 0, 20, 5, True) in judged and len(judged) == 6
    clean = [r["text"] for r in redact_secrets(table, F.col("source"), F.col("lang")).orderBy("doc_id").collect()]
    assert clean == ["[example secret]", "[secret]'", "[secret]'", None, "", *["[example secret]"] * 4]


def test_report_tells_live_secrets_from_examples(spark, tmp_path):
    own, shared = "token = 'Zk81mQx0Lw'", "password: hunter2xyz"
    rows = [(0, f"{own} {shared}", "s0", "en"), *[(i, shared, f"s{i}", "en") for i in range(1, 4)], (4, "none", "s0", "en")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    judged = lambda r: (r["live"], r["owners"], r["repositories"], r["example"])
    assert judged(found[0]) == (1, [1, 4], [1, 4], [False, True]) and found[0]["n_assign"] == 2
    assert judged(found[1]) == (0, [4], [4], [True]) and judged(found[4]) == (0, [], [], [])


# ------------------------------------------------------------------ toxicity


def test_misspelled_insults_score_like_those_seen(spark):
    random_ = random.Random(2)
    words = ["garden", "window", "travel", "simple", "letter", "yellow", "market", "number", "summer", "butter"]
    text = lambda *extra: " ".join(random_.sample([*random_.choices(words, k=25), *extra], 25 + len(extra)))
    rows = [(i, text("blockhead", "nitwit") if i % 3 == 0 else text(), int(i % 3 == 0)) for i in range(240)]
    seen = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(seen.drop("toxic"), seen.drop("text"))
    new = docs(spark, text("bl0ckhead", "nitwitt"), text(), None, "").withColumn("toxicity", F.lit("clash"))
    scores = [r["toxicity"] for r in score_toxicity(new, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > 0.5 > max(scores[1:]) and all(0 <= s <= 1 for s in scores)
    unlabelled = fit_toxicity(seen.drop("toxic"), seen.drop("text").limit(0))
    assert score_toxicity(docs(spark).limit(0), unlabelled).count() == 0


def test_cut_finds_a_few_insults_in_texts_of_any_length():
    random_ = random.Random(9)
    word = lambda: "".join(random_.choices("abcdefghilmnoprstu", k=random_.randint(3, 9)))
    words, insults = [word() for _ in range(3000)], ["blockhead", "nitwit", "dunderpate", "lummox", "clodpole", "numbskull"]

    def text(toxic):
        chosen = random_.choices(words, k=random_.choice([8, 60, 300, 900])) + (random_.sample(insults, 3) if toxic else [])
        return " ".join(random_.sample(chosen, len(chosen)))

    labels = np.array([int(i % 8 == 0) for i in range(800)])
    texts = [text(toxic) for toxic in labels]
    found = train(texts[:400], labels[:400]).scores(np.array(texts[400:], dtype=object)) >= TOXIC_FROM
    assert found[labels[400:] == 1].mean() >= 0.9 and found[labels[400:] == 0].mean() <= 0.01


# ------------------------------------------------------------------ near-duplicates


def components_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    random_ = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    links += [(random_.randrange(200, 300), random_.randrange(200, 300)) for _ in range(70)]
    found = connected_components(spark.createDataFrame(random_.sample(links, len(links)), "a bigint, b bigint")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found} == components_of(links, nodes) and len(found) == len(nodes)


@pytest.mark.parametrize("large_bucket", [1000, 2])
def test_links_equal_those_of_all_pairs(spark, large_bucket):
    random_ = np.random.default_rng(3)
    prints = {int(x) for x in random_.integers(-(2**63), 2**63 - 1, 20)} | {0, -1}
    for value in list(prints):
        for _ in range(4):
            flips = sum(1 << int(b) for b in random_.choice(64, random_.integers(1, 5), replace=False))
            prints.add(int(np.array([(value % 2**64) ^ flips], np.uint64).view(np.int64)[0]))
    prints = sorted(prints)
    table = spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint")
    found = [tuple(r) for r in fingerprint_links(table, large_bucket).collect()]
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if near(a, b)]
    assert components_of(found, range(len(prints))) == components_of(pairs, range(len(prints)))


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i % 97}x{i}" for i in range(3000))
    texts = ["one two three four", "ONE two\tthree  four", None, "", long, long + " end", "something else entirely here"]
    table = docs(spark, *texts).unionByName(docs(spark, texts[0]))
    groups = near_duplicate_groups(table).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in groups) == [(0, 0), (0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 4), (6, 6)]
    kept = drop_near_duplicates(table)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 6] and kept.columns == table.columns
    assert text_fingerprint(" \n", 3) == 0 and near_duplicate_groups(table.limit(0)).count() == 0
