"""Spelling variants, against a search that tries every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm.spelling import WordIndex, count_words, spelling_forms


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def plain_forms(counts: dict[str, int], ratio: int) -> set[tuple]:
    letters, form, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = sorted((-counts[w], w) for w in edits(word, letters) if w in counts)
        form[word] = near[word][0][1] if near[word] and -near[word][0][0] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def made_up_counts(letters: str, shortest: int) -> dict[str, int]:
    random_ = random.Random(7)
    words = {"".join(random_.choices(letters, k=random_.randint(shortest, 8))) for _ in range(700)}
    chain = {"abcdefgh"[:i] + "x" * 3: 5**i for i in range(8)}
    return {word: random_.choice([5, 9, 60, 400, 10**6]) for word in sorted(words)} | chain


@pytest.mark.parametrize(("letters", "shortest", "shard_words"), [("aab", 1, 100), ("abcdé÷", 3, 60), ("abc", 4, 10_000)])
def test_forms_equal_those_of_all_edits(spark, letters, shortest, shard_words):
    counts = made_up_counts(letters, shortest)
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = [tuple(row) for row in spelling_forms(table, shard_words=shard_words).collect()]
    assert len(found) == len(counts) and set(found) == plain_forms(counts, 5)


def test_the_exact_half_stays_as_it_is():
    index = WordIndex(["abxd", "xbcd", "abcd", "abc", "bcd", "abcde", ""])
    asked, found = index.near(["abcd"], np.array([2]))
    assert sorted(found) == [0, 3, 5] and set(asked) == {0}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE straße, Élan-vital élanvital", None, "", "lo" * 40_000, "Wörter÷wörter wörterA wÖrtera"]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    expected = Counter(lower(word) for t in texts * 2 for word in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(word) >= 6)
    assert {r["word"]: r["n"] for r in count_words(docs, min_count=1).collect()} == expected
    assert count_words(docs.limit(0)).count() == 0 and spelling_forms(count_words(docs.limit(0))).count() == 0
