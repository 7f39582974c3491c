"""Listing, routing and parsing of made-up XML drop folders, including broken files."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.validate import accepted_txns, typed_rep_records, typed_txn_records
from salesmart.plans.jobs import load_xml_folder, quarantine_rows
from salesmart.sources import xml_files as xf
from salesmart.sources.records import read_file_table
from salesmart.sources.store import TableStore
from tests.conftest import sf_dir
from tests.fixtures import files_df, rep_element, reps_xml, txn_element, txn_xml

GOOD = txn_xml(
    txn_element(1, 7, ["Acme &amp; Sons"], "C&apos;te", "1/5/2022", "Alpha", "2.50", 10),
    txn_element(2, 7, ["First", "Second"], "Peru", "1/6/2022", "Alpha", "2.50", None),
    txn_element(3, 8, ["Zed"], "Peru", "1/7/2022", "Beta", "39", "12.7"),
)
BROKEN = txn_xml(txn_element(4, 7, ["Acme"], "Peru", "1/5/2022", "Alpha", "1", 1)).replace("</sale>", "</sal>", 1)
FILES = {
    "inbox/d1/hubSalesTxn-1.xml": GOOD,
    "inbox/d1/hubSalesTxn-2.xml": BROKEN,
    "inbox/d1/hubSalesTxn-empty.xml": "",
    "inbox/d1/hubSalesTxn-3.XML": GOOD,
    "inbox/d1/old/hubSalesTxn-4.xml": GOOD,
    "inbox/d1/_hubSalesTxn-5.xml": GOOD,
    "inbox/d1/notes.txt": "not xml",
    "inbox/d2/hubReps-1.xml": reps_xml(
        rep_element("r7", "Ruiz", "Ana", "10%", ""), rep_element("rx", "Lind", "Bo", "5%"), rep_element("r7", "Dup", "Ana", "9%")
    ),
    "inbox/d2/hubSalesTxnReps-mixed.xml": reps_xml(rep_element("r8", "Öberg", "Åsa", "112.5%", "no")),
}


def test_manifest_and_routes(spark):
    files = files_df(spark, FILES)
    listed = {r["path"]: r for r in xf.xml_file_manifest(files).collect()}
    assert set(listed) == {
        "inbox/d1/hubSalesTxn-1.xml",
        "inbox/d1/hubSalesTxn-2.xml",
        "inbox/d1/hubSalesTxn-empty.xml",
        "inbox/d1/_hubSalesTxn-5.xml",
        "inbox/d2/hubReps-1.xml",
        "inbox/d2/hubSalesTxnReps-mixed.xml",
    }
    assert listed["inbox/d2/hubReps-1.xml"]["folder"] == "inbox/d2"
    routes = {r["path"]: r["kind"] for r in xf.route_files(xf.xml_file_manifest(files)).collect()}
    assert routes["inbox/d2/hubSalesTxnReps-mixed.xml"] == "reps"
    assert routes["inbox/d1/hubSalesTxn-1.xml"] == "txns"


def test_scan_and_quarantine(spark):
    files = files_df(spark, FILES)
    rows = {(r["file_name"], r["ordinal"]): r for r in xf.scan_txns_xml(files).collect()}
    assert {k[0] for k in rows} == {"inbox/d1/hubSalesTxn-1.xml", "inbox/d1/_hubSalesTxn-5.xml"}
    first = rows[("inbox/d1/hubSalesTxn-1.xml", 1)]
    assert first["customer"] == ["Acme & Sons"] and first["country"] == ["C'te"]
    assert first["sale"]["unitcost"] == "2.50" and first["sale"]["currency"] == "USD"
    second = rows[("inbox/d1/hubSalesTxn-1.xml", 2)]
    assert second["customer"] == ["First", "Second"] and second["sale"]["qty"] is None
    typed = typed_txn_records(xf.scan_txns_xml(files))
    reps = typed_rep_records(xf.scan_reps_xml(files))
    rejects = quarantine_rows(files).collect()
    files_bad = sorted(r["file_name"] for r in rejects if r["kind"] == "file")
    assert files_bad == ["inbox/d1/hubSalesTxn-2.xml", "inbox/d1/hubSalesTxn-empty.xml"]
    assert sorted(r["ordinal"] for r in rejects if r["kind"] == "txn") == [2, 2]
    assert sorted(r["ordinal"] for r in rejects if r["kind"] == "rep") == [2, 3]
    # Per kind, scanned rows equal accepted plus rejected rows.
    assert typed.count() == typed.where(F.col("reason") == "").count() + 2


def test_load_xml_folder_writes_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ingest"))
    result = load_xml_folder(files_df(spark, FILES), store)
    staging = result.table("staging").collect()
    assert sorted((r["file_name"], r["ordinal"]) for r in staging) == [
        ("inbox/d1/_hubSalesTxn-5.xml", 1),
        ("inbox/d1/_hubSalesTxn-5.xml", 3),
        ("inbox/d1/hubSalesTxn-1.xml", 1),
        ("inbox/d1/hubSalesTxn-1.xml", 3),
    ]
    assert {r["qty"] for r in staging} == {10, 12}
    reps = {r["rep_id"]: r for r in result.table("reps").collect()}
    assert set(reps) == {7, 8} and reps[7]["surname"] == "Ruiz" and reps[8]["commission"] == 1.125
    assert result.table("rejects").count() == 6


def test_empty_folder(spark, tmp_path):
    files = files_df(spark, {})
    assert xf.xml_file_manifest(files).count() == 0
    store = TableStore(spark, str(tmp_path / "empty"))
    result = load_xml_folder(files, store)
    assert result.table("staging").count() == 0
    assert "year" in result.table("staging").columns


def test_real_folder_reads_like_a_file_table(spark, tmp_path):
    root = tmp_path / "inbox"
    (root / "d1" / "old").mkdir(parents=True)
    (root / "d1" / "hubSalesTxn-1.xml").write_text(GOOD, encoding="utf-8")
    (root / "d1" / "old" / "hubSalesTxn-2.xml").write_text(GOOD, encoding="utf-8")
    (root / "d1" / "hubReps-1.xml").write_text(FILES["inbox/d2/hubReps-1.xml"], encoding="utf-8")
    files = xf.file_table_from_folder(spark, str(root))
    assert sorted(r["path"] for r in files.collect()) == [
        "inbox/d1/hubReps-1.xml",
        "inbox/d1/hubSalesTxn-1.xml",
        "inbox/d1/old/hubSalesTxn-2.xml",
    ]
    assert {r["path"] for r in xf.xml_file_manifest(files).collect()} == {"inbox/d1/hubReps-1.xml", "inbox/d1/hubSalesTxn-1.xml"}
    assert xf.scan_txns_xml(files).count() == 3


def _same_rows(left, right):
    cols = sorted(left.columns)
    assert cols == sorted(right.columns)
    left, right = left.select(*cols), right.select(*cols)
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_folder_load_parses_once_with_the_same_result(spark, tmp_path):
    """The load's one-parse plan equals scanning records and checking whole files separately."""
    files = read_file_table(spark, sf_dir("odd"))
    result = load_xml_folder(files, TableStore(spark, str(tmp_path / "odd")))
    typed = typed_txn_records(xf.scan_txns_xml(files))
    reps = typed_rep_records(xf.scan_reps_xml(files))
    rejects = quarantine_rows(files)
    assert rejects.where(F.col("kind") == "file").count() > 0
    _same_rows(result.table("rejects"), rejects)
    _same_rows(result.table("staging").drop("year"), accepted_txns(typed).drop("year"))
