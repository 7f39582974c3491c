"""Jobs over the corpus tables of one folder: each reads whole tables and returns a row per document, page or match."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bit_sliced import top_inner_products
from salesmart.llm.credentials import scan_secrets
from salesmart.llm.mixing import mixture_shares
from salesmart.llm.packing import pack
from salesmart.llm.personal_data import find_personal_data, fit_judge
from salesmart.llm.repeated_lines import line_bitmaps, without_lines
from salesmart.llm.simhash import near_duplicate_groups
from salesmart.llm.space_curves import nearest_neighbours
from salesmart.llm.token_store import crc32_of, read_documents, write_store
from salesmart.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity
from salesmart.llm.warc import read_archives, write_archives
from salesmart.llm.whitening import whiten


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _span_report(
    found: DataFrame,
    spans: str,
    kinds: list[str],
    by_rule: Callable[[Column], Column] | None = None,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Counts and digest of the spans whose places are fixed by rule, the list of all spans, and ``more``.

    ``by_rule`` tells those spans from others of the same kinds, if there are any.
    """
    chosen = F.filter(spans, by_rule) if by_rule else F.col(spans)
    of = lambda *wanted: F.filter(chosen, lambda s: s["kind"].isin(*wanted))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"),
        _listed(F.col(spans)).alias("spans"),
        *more,
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that a third of the labelled documents had no part in.

    ``held_out`` marks that third, so the accuracy can be measured on it.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    groups = near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document; a source is an owner, and its documents of one language a repository.

    ``live`` counts those that are no widely copied examples.  ``owners``,
    ``repositories`` and ``example`` have an entry for each of ``spans``, in the same order.
    """
    found = scan_secrets(
        _table(spark, sf_dir, "documents"), owner=F.col("source"), repository=F.concat_ws("/", "source", "lang")
    )
    live = F.size(F.filter("secrets", lambda s: ~s["example"])).cast("bigint")
    judgement = [live.alias("live"), *[F.col(f"secrets.{name}").alias(name) for name in ("owners", "repositories", "example")]]
    return _span_report(found, "secrets", ["assign", "access", "hex"], more=judgement)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mixture takes of every document, and where it puts them."""
    shares = mixture_shares(_table(spark, sf_dir, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", "taken", "slots")


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training batches of like length that hold every token of every document."""
    return pack(_table(spark, sf_dir, "documents"), tokenizer_file())


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mail and network addresses, cards, phone and account numbers in every document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_judge())
    return _span_report(found, "personal", ["email", "ip", "card", "phone"], by_rule=lambda s: s["fixed"])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store, and read every document back by its key."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    store = write_store(docs, tokenizer_file(), end_id=2)
    found = read_documents(spark, store, docs.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", crc32_of("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, and read the records back."""
    records = read_archives(write_archives(_table(spark, sf_dir, "pages")), with_payload=False)
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return records.where("gap is null").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def most_similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    return top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, searched along space-filling curves."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", text.alias("text"), F.size(F.split(text, "\n", -1)).cast("bigint").alias("n_lines")
    )
    left = without_lines(docs, line_bitmaps(docs, min_documents=10, keep_first=False), F.col("n_dropped"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every vector."""
    return whiten(_table(spark, sf_dir, "embeddings"))
