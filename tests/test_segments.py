"""Customer segments separate clearly different purchasing profiles and cover every customer."""

from __future__ import annotations

from salesmart.operators.validate import validate_txns
from salesmart.plans import warehouse
from salesmart.plans.segments import customer_segments
from tests.fixtures import A, txn, txn_df


def test_segments_split_made_up_profiles(spark):
    # Made-up customers: big, frequent, many-product buyers versus small one-off buyers long ago.
    rows = []
    n = 1
    for c in range(6):
        for k in range(30):
            rows.append(txn(A, n, str(n), "1", f"Big{c}", "Peru", f"{1 + k % 12}/1/2024", f"P{k % 10}", "50", "900"))
            n += 1
    for c in range(6):
        rows.append(txn(A, n, str(n), "1", f"Small{c}", "Peru", "1/1/2019", "P0", "50", "1"))
        n += 1
    accepted, _ = validate_txns(txn_df(spark, rows))
    seg = {r["customer_name"]: r["segment"] for r in customer_segments(accepted, warehouse.build_products(accepted), k=2).collect()}
    assert len(seg) == 12
    big = {seg[f"Big{c}"] for c in range(6)}
    small = {seg[f"Small{c}"] for c in range(6)}
    assert len(big) == 1 and len(small) == 1 and big != small
