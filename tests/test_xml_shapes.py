"""XML as exporters really write it: nested, broken, mixed in case and encoding.  All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import tracemalloc

import pytest
from pyspark.sql import functions as F

from salesmart.plans.jobs import load_region_folders, load_xml_folder, quarantine_rows
from salesmart.sources import xml_files as xf
from salesmart.sources.records import FILE_TABLE_SCHEMA
from salesmart.sources.store import TableStore
from salesmart.sources.xml_records import records_in

MOMENT = dt.datetime(2023, 5, 1, 12)


def txn(number: int, customer: str = "<customer>Ada</customer>") -> str:
    return (
        f'<txn txnID="{number}" repID="1">{customer}<country>Peru</country><sale><date>5/1/2023</date>'
        f'<product>Tea</product><unitcost currency="USD">2.50</unitcost><qty>4</qty></sale></txn>'
    )


def files(spark, contents: dict[str, str]):
    rows = [(path, len(text.encode()), MOMENT, text) for path, text in contents.items()]
    return spark.createDataFrame(rows, FILE_TABLE_SCHEMA)


def scanned(spark, text: str) -> list:
    found = xf.scan_txns_xml(files(spark, {"inbox/a/SalesTxn1.xml": text}))
    return found.orderBy("ordinal").collect()


def test_records_at_any_depth_are_numbered_in_document_order(spark):
    rows = scanned(spark, f"<txns>{txn(1)}<batch><part>{txn(2)}</part>{txn(3)}</batch>{txn(4)}</txns>")
    assert [(r["ordinal"], r["txn_id"]) for r in rows] == [(1, "1"), (2, "2"), (3, "3"), (4, "4")]


@pytest.mark.parametrize(
    "text",
    ["", f"<txns>{txn(1)}", f"<txns>{txn(1)}</txns><txns/>", f"<txns>{txn(1)}</txns><more>", f"<txns>{txn(1)}</b></txns>"],
)
def test_a_file_that_is_not_well_formed_is_rejected_whole(spark, text):
    table = files(spark, {"inbox/a/SalesTxn1.xml": text, "inbox/a/SalesTxn2.xml": f"<txns>{txn(7)}</txns>"})
    assert [r["txn_id"] for r in xf.scan_txns_xml(table).collect()] == ["7"]
    rejects = quarantine_rows(table).collect()
    assert [(r["file_name"], r["kind"], r["ordinal"]) for r in rejects] == [("inbox/a/SalesTxn1.xml", "file", None)]


def test_comments_cdata_and_the_case_of_tags(spark):
    odd = "<Customer>Upper</Customer><customer><![CDATA[ B & C ]]></customer><customer>D</customer>"
    rows = scanned(spark, f"<txns><!-- {txn(1)} -->{txn(2, odd)}</txns><!-- end -->")
    assert [(r["ordinal"], r["txn_id"], r["customer"]) for r in rows] == [(1, "2", ["B & C", "D"])]


def test_a_file_in_another_encoding_stops_no_other(spark, tmp_path):
    folder = tmp_path / "inbox" / "a"
    folder.mkdir(parents=True)
    (folder / "SalesTxn1.xml").write_text(f"<txns>{txn(1)}</txns>", "utf-8")
    (folder / "SalesTxn2.xml").write_bytes(f"<txns>{txn(2).replace('Ada', 'Zoé')}</txns>".encode("latin-1"))
    table = xf.file_table_from_folder(spark, str(tmp_path / "inbox"))
    assert [r["txn_id"] for r in xf.scan_txns_xml(table).collect()] == ["1"]
    assert quarantine_rows(table).count() == 1


def test_a_flat_folder_loads_into_the_star_schema(spark, tmp_path):
    table = files(spark, {"SalesTxn1.xml": f"<txns>{txn(1)}{txn(2)}</txns>", "deep/er/SalesTxn2.xml": "<txns>"})
    built = load_region_folders(table, TableStore(spark, str(tmp_path / "store")))
    assert [(r["total_units"], str(r["total_amount"])) for r in built.table("sales_facts").collect()] == [(8, "20.00")]
    assert [r["kind"] for r in built.table("rejects").where(F.col("kind") == "file").collect()] == ["file"]


@pytest.mark.parametrize(
    "text",
    [
        f'<txns xmlns="urn:sales">{txn(1)}</txns>',
        f"<txns><x:note/>{txn(1)}<x:note x:at='1'>no prefix is declared</x:note></txns>",
        f'<s:txns xmlns:s="urn:sales">{txn(1)}</s:txns>',
    ],
)
def test_namespaces_do_not_hide_records_or_stop_other_files(spark, text, tmp_path):
    table = files(spark, {"inbox/a/SalesTxn1.xml": text, "inbox/a/SalesTxn2.xml": f"<txns>{txn(7)}</txns>"})
    found = load_xml_folder(table, TableStore(spark, str(tmp_path)))
    assert sorted(r["txn_id"] for r in found.table("staging").collect()) == [1, 7]
    assert found.table("rejects").isEmpty()


def test_a_flat_folder_loads(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "SalesTxn1.xml").write_text(f"<txns>{txn(1)}</txns>")
    for table in (xf.file_table_from_folder(spark, str(folder)), xf.file_list_from_folder(spark, str(folder))):
        found = load_xml_folder(table, TableStore(spark, str(tmp_path / "store" / table.columns[-1])), drop_root=None)
        assert [r["file_name"] for r in found.table("staging").collect()] == ["exports/SalesTxn1.xml"]


def test_files_read_in_pieces_follow_their_own_encoding(spark, tmp_path):
    folder = tmp_path / "inbox" / "a"
    folder.mkdir(parents=True)
    latin = f'<?xml version="1.0" encoding="ISO-8859-1"?><txns>{txn(1, "<customer>Zoë</customer>")}</txns>'
    (folder / "SalesTxn1.xml").write_bytes(latin.encode("latin-1"))
    (folder / "SalesTxn2.xml").write_bytes(latin.replace("ISO-8859-1", "no-such-encoding").encode("latin-1"))
    (folder / "SalesTxn3.xml").write_bytes(latin.replace("ISO-8859-1", "UTF-16").encode("utf-16"))
    table = xf.file_list_from_folder(spark, str(tmp_path / "inbox"))
    assert [r["customer"] for r in xf.scan_txns_xml(table).collect()] == [["Zoë"], ["Zoë"]]
    assert [r["file_name"] for r in quarantine_rows(table).collect()] == ["inbox/a/SalesTxn2.xml"]


def test_memory_does_not_grow_with_the_file():
    def peak(records: int) -> int:
        pieces = itertools.chain(["<txns>"], (txn(i) * 100 for i in range(records // 100)), ["</txns>"])
        tracemalloc.start()
        assert sum(1 for _ in records_in(pieces, "txn")) == records
        largest = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return largest

    assert peak(20_000) < 1.2 * peak(2_000)
