"""Small made-up inputs for edge tests: shredded records, rep records and XML drop-folder files.

All names, prices and dates are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from salesmart.sources.records import FILE_TABLE_SCHEMA, REP_RECORD_SCHEMA, TXN_RECORD_SCHEMA

A = "inbox/t/SalesTxn-a.xml"
B = "inbox/t/SalesTxn-b.xml"
LOADED_A = dt.datetime(2022, 5, 1, 8, 0, 0)
LOADED_B = dt.datetime(2024, 1, 5, 8, 0, 0)


def txn(file_name, ordinal, txn_id, rep_id, customer, country, date, product, cost, qty, currency="USD", loaded=None):
    loaded = loaded or (LOADED_A if file_name == A else LOADED_B)
    sale = (date, product, cost, currency, qty)
    cust = customer if isinstance(customer, list) or customer is None else [customer]
    ctry = country if isinstance(country, list) or country is None else [country]
    return (file_name, ordinal, loaded, txn_id, rep_id, cust, ctry, sale)


SMALL_TXNS = [
    txn(A, 1, "1", "1", "Acme", "Brazil", "1/15/2022", "Alpha", "2.00", "10"),
    txn(A, 2, "2", "1", "Acme", "Brazil", "1/15/2022", "Alpha", "9.99", "5"),
    txn(A, 3, "3", "2", "O'Neil & Co", "Chile", "3/31/2022", "Beta", "1.005", "40"),
    txn(B, 1, "3", "3", "Acme", "Peru", "4/1/2022", "Alpha", "2.00", "10"),
    txn(B, 2, "5", "9", "Zed", "Brazil", "12/31/2023", "Alpha", "2.00", "1"),
    txn(B, 3, "6", "2", "Zed", "Brazil", "1/1/2023", "Beta", "1.005", "1"),
]

REPS_FILE = "inbox/t/Reps-1.xml"
LOADED_R = dt.datetime(2021, 1, 1)


def rep(ordinal, rid, sur, first, commission, certified, hiredate="Jan 05 2019", phone="+1 555 0100", territory="North"):
    return (REPS_FILE, ordinal, LOADED_R, rid, sur, first, phone, hiredate, commission, territory, certified)


SMALL_REPS = [
    rep(1, "r1", "Ruiz", "Ana", "10%", ""),
    rep(2, "r2", "Lind", "Bo", "112.5%", None),
    rep(3, "r3", "Ruiz", "Ana", "8%", "no"),
]


def txn_df(spark, rows):
    return spark.createDataFrame(rows, TXN_RECORD_SCHEMA)


def rep_df(spark, rows):
    return spark.createDataFrame(rows, REP_RECORD_SCHEMA)


def files_df(spark, files: dict[str, str], modified=dt.datetime(2024, 1, 1)):
    rows = [(p, len(c.encode("utf-8")), modified, c) for p, c in files.items()]
    return spark.createDataFrame(rows, FILE_TABLE_SCHEMA)


def txn_xml(*records: str, close_root: bool = True) -> str:
    body = "\n".join(records)
    return '<?xml version="1.0" encoding="UTF-8"?>\n<txns>\n' + body + ("\n</txns>\n" if close_root else "\n")


def txn_element(txn_id, rep_id, customers, country, date, product, cost, qty, currency="USD"):
    cust = "".join(f"<customer>{c}</customer>" for c in customers)
    qty_el = f"<qty>{qty}</qty>" if qty is not None else ""
    return (
        f'<txn txnID="{txn_id}" repID="{rep_id}">{cust}<country>{country}</country>'
        f"<sale><date>{date}</date><product>{product}</product>"
        f'<unitcost currency="{currency}">{cost}</unitcost>{qty_el}</sale></txn>'
    )


def reps_xml(*records: str) -> str:
    return '<?xml version="1.0" encoding="UTF-8"?>\n<salesreps>\n' + "\n".join(records) + "\n</salesreps>\n"


def rep_element(rid, sur, first, commission, certified=None, hiredate="Jan 05 2019"):
    cert = "" if certified is None else ("<certified />" if certified == "" else f"<certified>{certified}</certified>")
    return (
        f'<rep rID="{rid}"><demo><sur>{sur}</sur><first>{first}</first><phone>+1 555 0100</phone>'
        f"<hiredate>{hiredate}</hiredate></demo><commission>{commission}</commission>"
        f"<territory>North</territory>{cert}</rep>"
    )
