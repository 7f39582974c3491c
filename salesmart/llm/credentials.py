"""Secrets in text, and who in the corpus shares them.

Patterns find candidates in every text.  A candidate's value alone does not tell a
live key from the one in everybody's tutorial, but its spread does: the value is
hashed, and the corpus-wide number of distinct repositories and owners that hold
it separates widely copied examples from credentials that belong to one owner.

Only hashes are shuffled, never the values, and each machine first reduces its
copies of a hash to one row per owner.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
# Words that mark a value as a placeholder.
_PLACEHOLDER = re.compile(r"example|sample|dummy|changeme|placeholder|your|xxxx|0000|1234", re.I)
CANDIDATES = "array<struct<kind:string,start:int,end:int,value:bigint,placeholder:boolean>>"


def _looks_random(value: str) -> bool:
    """Whether a long run of characters is as mixed as a generated key: upper, lower and digits, few repeats."""
    kinds = (re.search("[A-Z]", value), re.search("[a-z]", value), re.search("[0-9]", value))
    shares = [n / len(value) for n in Counter(value).values()]
    return all(kinds) and -sum(p * math.log2(p) for p in shares) >= 3.8


def find_candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret value)`` by start and kind; the end is exclusive, null text has none.

    ``assign`` is a value given to a name such as ``password``, ``access`` an
    access key id, ``hex`` a long hexadecimal run.  ``token`` is any other long
    run that looks generated and that no other kind covers.
    """
    text = text or ""
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    others, covered_to, at = [], 0, 0
    for m in _LONG.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            covered_to, at = max(covered_to, found[at][2]), at + 1
        if covered_to <= m.start() and _looks_random(m[0]):
            others.append(("token", *m.span(), m[0]))
    return sorted(found + others, key=lambda x: (x[1], KINDS.index(x[0]))) if others else found


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``candidates``: the kind, place and hashed value of each candidate in every whole ``text``."""

    @F.pandas_udf(CANDIDATES)
    def candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import xxhash

        for texts in batches:
            yield pd.Series(
                [
                    [
                        {
                            "kind": kind,
                            "start": start,
                            "end": end,
                            "value": xxhash.xxh64_intdigest(value.encode()) - (1 << 63),
                            "placeholder": _PLACEHOLDER.search(value) is not None,
                        }
                        for kind, start, end, value in find_candidates(text)
                    ]
                    for text in texts
                ]
            )

    return docs.withColumn("candidates", candidates("text"))


def value_spread(found: DataFrame) -> DataFrame:
    """``(value, repositories, owners)``: how widely each hashed value is shared.

    ``found`` has ``owner``, ``repository`` and ``candidates``.  A repository is
    counted under its owner; a null owner or repository counts as one.
    """
    held = found.select("owner", "repository", F.explode("candidates.value").alias("value"))
    by_owner = held.groupBy("value", "owner", "repository").count().groupBy("value", "owner").count()
    return by_owner.groupBy("value").agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 3) -> DataFrame:
    """Judged secrets of every row of ``docs(doc_id, text)``, one row each, with or without secrets.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``secrets``: an array
    by place with kind, start, end, repositories, owners and ``example``.  An
    example is a placeholder, or shared by at least ``example_owners`` owners.
    Candidates of kind ``token`` count only if they are no examples.
    """
    found = staged(
        with_candidates(
            docs.select("doc_id", "text", owner.alias("owner"), repository.alias("repository"))
        ).select("doc_id", F.xxhash64("text").alias("text_key"), "owner", "repository", "candidates"),
        "secret-candidates",
    )
    # Copies of a text in one place share their secrets, so each is judged once.
    places = found.where(F.size("candidates") > 0).groupBy("doc_id", "text_key").agg(F.first("candidates").alias("candidates"))
    spread = staged(value_spread(found), "secret-spread")
    example = F.col("placeholder") | (F.col("owners") >= example_owners)
    judged = (
        places.select("doc_id", "text_key", F.inline("candidates"))
        .join(spread, "value")
        .withColumn("example", example)
        .where("kind != 'token' or not example")
        .withColumn("rank", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
        .groupBy("doc_id", "text_key")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "rank", "end", "kind", "repositories", "owners", "example"))
            ).alias("secrets")
        )
        .withColumnsRenamed({"doc_id": "in_doc", "text_key": "in_text"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.join(judged, same, "left").select("doc_id", "text_key", F.coalesce("secrets", none).alias("secrets"))


def redact_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``docs`` with every secret's place in ``text`` taken by ``[secret]``, or ``[example secret]``.

    Overlapping secrets share one mark.  ``n_chars`` follows the new text if the
    column exists.  All rows and columns stay.
    """
    secrets = (
        scan_secrets(docs, owner, repository)
        .where(F.size("secrets") > 0)
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "secrets")
    )

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(text, spans):
            if spans is None or text is None or not len(spans):
                return text
            out, at, merged = [], 0, []
            for span in spans:
                if merged and span["start"] < merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["end"])
                    merged[-1][2] &= span["example"]
                else:
                    merged.append([span["start"], span["end"], span["example"]])
            for start, end, example in merged:
                out += [text[at:start], "[example secret]" if example else "[secret]"]
                at = end
            return "".join([*out, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, found)], dtype=object)

    # Extra columns of the documents stay apart from those that the join adds.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    clean = rows.join(secrets, same, "left").withColumn("clean_text", redacted("row.text", "secrets"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        length = F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("secrets").isNull(), columns["n_chars"]).otherwise(length)
    return clean.select(*[column.alias(name) for name, column in columns.items()])
