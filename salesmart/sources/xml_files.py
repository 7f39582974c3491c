"""XML drop folders: listing, routing by file name, and reading records as they are parsed.

Input is a *file table*: path, size, modified_at, and either the files' ``content`` or
the ``uri`` to read them from.  A real folder and a table of files thus go
through the same plan.

A file is read by a streaming parser in one task.  A first pass
checks that the whole file is well-formed, and a second hands on the records one by
one.  With ``uri``, a task holds one piece of a file at a time, however large the file is.
Spark's ``from_xml`` would overlook records below the first level, text after the root
element and the case of tags.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree.ElementTree import Element

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.xml_records import is_well_formed, pieces_of, pieces_of_file, records_in

REPS_PATTERN = "Reps"
TXN_PATTERN = "SalesTxn"
DROP_ROOT = "inbox"

ROWS_AT_ONCE = 5000

# What is read of each kind of record, all as text.
TXN_FIELDS = (
    "txn_id string, rep_id string, customer array<string>, country array<string>,"
    " sale struct<date: string, product: string, unitcost: string, currency: string, qty: string>"
)
REP_FIELDS = (
    "rid string, surname string, first_name string, phone string, hiredate string,"
    " commission string, territory string, certified string"
)


def _folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` as the ``binaryFile`` source gives them, with their paths from its parent as ``name``."""
    base = folder.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else ""
    prefix = parent.split(":", 1)[-1] if parent else ""
    name = F.regexp_replace(F.col("path"), r"^.*?\Q" + prefix + r"\E/", "")
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base).withColumn("name", name)


def file_table_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as a file table (paths relative to ``folder``'s parent).

    Uses the ``binaryFile`` source, which lists files in parallel.  A file that is
    not UTF-8 gets a null content, and is set aside like any other unreadable
    file.  Like every Spark file source it skips names starting with
    ``_`` or ``.``, which a load treats as files still being written.
    """
    return _folder_files(spark, folder).select(
        F.col("name").alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def file_list_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same files without their contents, to be read from ``uri`` in pieces as they are parsed.

    For files too large for a row, and files in other encodings than UTF-8, which
    are read as their XML declaration says.
    """
    return _folder_files(spark, folder).select(
        F.col("name").alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        F.col("path").alias("uri"),
    )


def _listed(files: DataFrame, drop_root: str | None) -> DataFrame:
    """Files with their folder and name; only those a load reads (row-wise, so it also streams).

    These lie directly in a drop folder ``<root>/<name>``, or anywhere if no root is named.
    """
    if drop_root is None:
        split = files.withColumn("folder", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
        return split.withColumn("name", F.substring_index("path", "/", -1)).where(F.col("name").endswith(".xml"))
    pattern = "^(" + drop_root + "/[^/]+)/([^/]+)$"
    with_parts = files.withColumn("folder", F.regexp_extract("path", pattern, 1)).withColumn(
        "name", F.regexp_extract("path", pattern, 2)
    )
    return with_parts.where((F.col("folder") != "") & F.col("name").endswith(".xml"))


def xml_file_manifest(files: DataFrame, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """Files lying directly in a drop folder ``<root>/<name>`` whose name ends in ``.xml`` (case-sensitive)."""
    return _listed(files, drop_root).select("path", "folder", "name", "size", "modified_at")


def route_kind(name, reps_pattern: str = REPS_PATTERN, txn_pattern: str = TXN_PATTERN):
    """'reps' if the name contains the reps pattern (even when it also names transactions), else 'txns' or 'skip'."""
    return (
        F.when(F.instr(name, reps_pattern) > 0, F.lit("reps"))
        .when(F.instr(name, txn_pattern) > 0, F.lit("txns"))
        .otherwise(F.lit("skip"))
    )


def route_files(manifest: DataFrame, reps_pattern: str = REPS_PATTERN, txn_pattern: str = TXN_PATTERN) -> DataFrame:
    return manifest.select("path", route_kind(F.col("name"), reps_pattern, txn_pattern).alias("kind"))


def routed_files(files: DataFrame, kind: str, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """Listed files of one kind, with their content (a filter, no join)."""
    listed = _listed(files, drop_root)
    return listed.where(route_kind(F.col("name")) == kind).select(*files.columns)


def _text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()


def _attribute(element: Element | None, name: str) -> str | None:
    value = None if element is None else element.get(name)
    return None if value is None else value.strip()


def _find(element: Element | None, name: str) -> Element | None:
    return None if element is None else element.find(name)


def _txn_fields(txn: Element) -> tuple:
    sale = txn.find("sale")
    cost = _find(sale, "unitcost")
    parts = None if sale is None else {
        "date": _text(_find(sale, "date")),
        "product": _text(_find(sale, "product")),
        "unitcost": _text(cost),
        "currency": _attribute(cost, "currency"),
        "qty": _text(_find(sale, "qty")),
    }
    texts = [[_text(child) for child in txn.findall(name)] or None for name in ("customer", "country")]
    return _attribute(txn, "txnID"), _attribute(txn, "repID"), *texts, parts


def _rep_fields(rep: Element) -> tuple:
    person = [_text(_find(rep.find("demo"), name)) for name in ("sur", "first", "phone", "hiredate")]
    return _attribute(rep, "rID"), *person, *[_text(rep.find(name)) for name in ("commission", "territory", "certified")]


def shred_files(files: DataFrame, kind: str, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """A row for each record of the routed files of one kind, and one for each bad file.

    ``bad`` marks a file that is empty or not well-formed; such a row has no
    ``ordinal`` and no fields.  Records and rejected files come from the same
    reading, so a load that needs both persists this frame.  It works file by
    file, so it also streams.
    """
    tag, read, fields = ("txn", _txn_fields, TXN_FIELDS) if kind == "txns" else ("rep", _rep_fields, REP_FIELDS)
    schema = StructType.fromDDL(f"file_name string, loaded_at timestamp, bad boolean, ordinal bigint, {fields}")
    names = schema.names
    source, pieces = ("content", pieces_of) if "content" in files.columns else ("uri", pieces_of_file)

    def shred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, arrived, where in batch.itertuples(index=False):
                if not is_well_formed(pieces(where)):
                    rows.append((path, arrived, True, *[None] * (len(names) - 3)))
                    continue
                for ordinal, record in records_in(pieces(where), tag):
                    rows.append((path, arrived, False, ordinal, *read(record)))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names).astype({"ordinal": "Int64"})
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"ordinal": "Int64"})

    routed = routed_files(files, kind, drop_root).select("path", "modified_at", source)
    return routed.mapInPandas(shred, schema)


def bad_file_reason(kind: str) -> str:
    return f"{kind} file is empty or not well-formed XML"


def bad_files_of(shredded: DataFrame, kind: str) -> DataFrame:
    """Whole-file rejects (kind 'file') of shredded files."""
    return shredded.where("bad").select(
        "file_name",
        F.lit("file").alias("kind"),
        F.lit(None).cast("bigint").alias("ordinal"),
        F.lit(bad_file_reason(kind)).alias("reason"),
    )


def bad_files(files: DataFrame, kind: str, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """Routed files that are empty or not well-formed, as rejects of kind 'file'."""
    return bad_files_of(shred_files(files, kind, drop_root), kind)


def scan_txns_xml(files: DataFrame, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """One raw row per ``<txn>`` of each well-formed transactions file, in document order.

    The result has the shape of the shredded ``txn_records`` table, with the
    file's modification time as ``loaded_at``.
    """
    return txn_rows(shred_files(files, "txns", drop_root))


def txn_rows(shredded: DataFrame) -> DataFrame:
    """Raw transaction records of shredded transaction files (see ``scan_txns_xml``)."""
    return _records(shredded)


def scan_reps_xml(files: DataFrame, drop_root: str | None = DROP_ROOT) -> DataFrame:
    """One raw row per ``<rep>`` of each well-formed reps file, leaves kept as text."""
    return rep_rows(shred_files(files, "reps", drop_root))


def rep_rows(shredded: DataFrame) -> DataFrame:
    """Raw rep records of shredded reps files (see ``scan_reps_xml``)."""
    return _records(shredded)


def _records(shredded: DataFrame) -> DataFrame:
    fields = [c for c in shredded.columns if c not in ("file_name", "loaded_at", "bad", "ordinal")]
    return shredded.where("not bad").select("file_name", "ordinal", "loaded_at", *fields)
