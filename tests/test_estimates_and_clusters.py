"""Estimates stay within their stated error; name clusters equal a brute-force union-find."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from salesmart.operators.clustering import name_clusters
from salesmart.plans import entrypoints as ep
from tests.conftest import sf_dir


def _nf(s):
    t = unicodedata.normalize("NFKC", s).casefold()
    t = "".join(ch for ch in t if not unicodedata.category(ch).startswith("P"))
    return " ".join(t.split())


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forms = {n: _nf(n) for n in names}
    names = sorted(names)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            fa, fb = forms[a], forms[b]
            if fa == fb or (len(fa) >= 8 and len(fb) >= 8 and abs(len(fa) - len(fb)) <= 1 and _lev(fa, fb) == 1):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps: dict[str, list] = {}
    for n in names:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        root = min(m.encode("utf-8") for m in members).decode("utf-8")
        for m in members:
            out[m] = (root, len(members))
    return out


# Made-up variants: case, punctuation, spacing, one edit, a chain of single edits, short names.
MADE_UP = [
    "Acme Health Ltd", "ACME HEALTH LTD", "Acme, Health Ltd.", "Acme  Health Ltd", "Acme Health Ltda",
    "Acme Healtb Ltda", "Acne Healtb Ltda", "Bolt", "Bolts", "Ｆｕｌｌｗｉｄｔｈ Co", "Fullwidth Co",
    "Straße Apotheke", "STRASSE APOTHEKE", "Zed Clinic", "Zed Clinics", "Zen Clinics", "Solo Name Here",
]


@pytest.mark.parametrize("source", ["made_up", "sf0.01"])
def test_clusters_match_brute_force(spark, source):
    if source == "made_up":
        names = MADE_UP
    else:
        names = [r[0] for r in ep.accepted_records(spark, sf_dir("sf0.01")).select("customer_name").distinct().collect()]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["customer_name"]: (r["cluster_id"], r["cluster_size"]) for r in name_clusters(df).collect()}
    assert got == _brute(set(names))


def test_approx_distinct_within_bounds(spark):
    path = sf_dir("sf0.01")
    est = {(r["country"], r["year"]): r["n_customers_est"] for r in ep.approx_distinct_customers(spark, path).collect()}
    exact = {
        (r["country"], r["year"]): r["n"]
        for r in ep.accepted_records(spark, path).groupBy("country", "year").agg(F.countDistinct("customer_name").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_approx_quantiles_within_rank_error(spark):
    path = sf_dir("sf0.01")
    q = {r["product_name"]: r for r in ep.approx_qty_quantiles(spark, path).collect()}
    qty = {}
    for r in ep.accepted_records(spark, path).select("product_name", "qty").collect():
        qty.setdefault(r[0], []).append(r[1])
    for name, values in qty.items():
        n = len(values)
        assert q[name]["n_records"] == n
        for col, p in (("qty_p50", 0.5), ("qty_p90", 0.9)):
            v = q[name][col]
            assert v in values
            assert sum(x < v for x in values) <= (p + 0.01) * n
            assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_heavy_products(spark):
    path = sf_dir("sf0.01")
    got = {r["product_name"]: r["units_est"] for r in ep.approx_top_products_by_units(spark, path).collect()}
    units = {
        r[0]: r[1]
        for r in ep.accepted_records(spark, path).where("qty > 0").groupBy("product_name").agg(F.sum("qty")).collect()
    }
    total = sum(units.values())
    for name, u in units.items():
        if u >= 0.01 * total:
            assert name in got
        if u < 0.005 * total:
            assert name not in got
    assert all(abs(got[n] - units[n]) <= 0.001 * total for n in got)
