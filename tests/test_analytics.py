"""Analytical jobs against brute force, exact answers or held-out data."""

from __future__ import annotations

import math
import os
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from landfall.operators import typos
from landfall.operators.graph import connected_components, star_edges
from landfall.plans import analytics
from landfall.plans.loading import conformed
from landfall.catalog import CUSTOMERS, ORDERS
from tests.raw_tables import write_extracts


def union_find_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    random.seed(3)
    nodes = [f"C{i:04d}" for i in range(400)]
    emails = {n: (f"e{random.randint(0, 120)}" if random.random() < 0.7 else None) for n in nodes}
    phones = {n: (f"p{random.randint(0, 150)}" if random.random() < 0.5 else None) for n in nodes}
    # One shared address held by many rows, as a hot group.
    for n in nodes[:60]:
        emails[n] = "hot@example.invalid"
    rows = [(n, emails[n], phones[n]) for n in nodes]
    df = spark.createDataFrame(rows, "id string, email string, phone string")
    edges = star_edges(df, "id", "email").unionByName(star_edges(df, "id", "phone"))
    got = {r.id: r.component for r in connected_components(df.select("id"), "id", edges).collect()}
    links = []
    for attr in (emails, phones):
        groups = {}
        for n, v in attr.items():
            if v is not None:
                groups.setdefault(v, []).append(n)
        for members in groups.values():
            links += [(members[0], m) for m in members[1:]]
    assert got == union_find_components(nodes, links)


def test_clusters_cover_every_customer(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = analytics.customer_match_clusters(spark, base)
    dim = conformed(spark, base, CUSTOMERS).rows
    assert out.count() == dim.count()
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0
    assert out.where(F.col("cluster_id") > F.col("customer_id")).count() == 0


def test_hash_sample_is_deterministic_and_sized(spark):
    df = spark.range(200_000).select(F.col("id").cast("string").alias("k"))
    a = analytics.hash_sample(df, "k", 0.05, 11)
    b = analytics.hash_sample(df.repartition(13), "k", 0.05, 11)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    n = a.count()
    assert abs(n - 10_000) < 4 * math.sqrt(10_000)


def test_sampled_rates_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = {r.rule_id: (r.sampled_rows, r.est_share) for r in
           analytics.sampled_rule_failure_rates(spark, base, 0.2, 5).collect()}
    fact_n = conformed(spark, base, ORDERS).rows.count()
    from landfall.plans.validation import validate_orders_table

    hits = {r.rule_id: r.n for r in validate_orders_table(spark, base).groupBy("rule_id")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    m = 0.2 * fact_n
    for rule, (_, share) in est.items():
        p = hits.get(rule, 0) / fact_n
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {(r.measure, r.q): r.value for r in analytics.approx_amount_quantiles(spark, base).collect()}
    vals = sorted(r[0] for r in conformed(spark, base, ORDERS).rows.select("net_amount").collect())
    n = len(vals)
    for q in analytics.QUANTILES:
        v = got[("net_amount", q)]
        lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
        target = math.ceil(q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_credit_imputation_beats_global_median(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    dim = conformed(spark, base, CUSTOMERS).rows.where(F.col("credit_limit").isNotNull())
    held = dim.where(F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0)
    median = dim.subtract(held).approxQuantile("credit_limit", [0.5], 0.0)[0]
    proposals = analytics.impute_credit_limits(dim.subtract(held), held.drop("credit_limit"))
    j = proposals.join(held.select("customer_id", "credit_limit"), "customer_id")
    err = j.agg(
        F.avg(F.abs(F.col("proposed_credit_limit") - F.col("credit_limit"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("credit_limit"))).alias("base"),
    ).first()
    assert err.model <= err.base * 1.05


def test_spelling_suggestions(spark, data_dir, tmp_path):
    """Customers made up for the test: only those behind a spelling can tell that it means Spain or India."""
    codes = {"Spain": "34", "India": "91", "Brazil": "55", "USA": "1", "China": "86"}
    people = [(country, f"+{code}-555-{n}") for country, code in codes.items() for n in range(40)]
    people += [("Espana", f"+34-555-{n}") for n in range(8)] + [("Bharat", f"+91-555-{n}") for n in range(8)]
    people += [("Brasil", None), ("Untied States", "5551234567")]
    people += [("Atlantis", f"+{code}-555-{n}") for code in codes.values() for n in range(3)]
    people += [("Deutschland", f"+49-555-{n}") for n in range(9)]
    base = write_extracts(spark, str(tmp_path), {"customers": [
        ("20240101", i, {"customer_id": f"C{i}", "country": c, "phone": p}) for i, (c, p) in enumerate(people, 2)
    ]})
    got = {r.spelling: r.suggested_country for r in analytics.country_spelling_resolution(spark, base).collect()}
    assert got == {
        "Espana": "Spain", "Bharat": "India", "Brasil": "Brazil", "Untied States": "USA", "Atlantis": None, "Deutschland": None,
    }
    real = analytics.country_spelling_resolution(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {r.spelling: r.suggested_country for r in real if r.spelling in ("Atlantis", "Deutschland")} == {"Atlantis": None, "Deutschland": None}


def test_components_follow_a_chain_of_any_length(spark):
    links = [(i, i + 1) for i in range(400)] + [(1000, 900), (901, 1000)]
    nodes = spark.createDataFrame([(i,) for i in {n for link in links for n in link} | {5000}], "id long")
    edges = spark.createDataFrame(links, "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, "id", edges).collect()}
    want = {i: 0 for i in range(401)} | {900: 900, 901: 900, 1000: 900, 5000: 5000}
    assert got == want


def test_misspelt_product_names_are_near_duplicates(spark, monkeypatch):
    # Names and misspellings made up for this test.
    names = {
        "P1": "Widget Pro", "P2": "Widgit Pro", "P3": "WIDGIT-PRO v2", "P4": "Widgits Pro", "P5": "Gadget Pro",
        "P6": "Adapter 182", "P7": "Adapter 183", "P8": "Adatper 182", "P9": "Key board 7", "Q1": "Keyboard 7",
        "Q2": "x" * 5000, "Q3": "x" * 4999 + "y", "Q4": None, "Q5": "Hub 1", "Q6": "Hut 1",
    }
    products = spark.createDataFrame(list(names.items()), "product_id string, product_name string")
    monkeypatch.setattr(analytics, "conformed", lambda *_: SimpleNamespace(rows=products))
    got = {r.product_id: (r.canonical_id, r.duplicates) for r in analytics.product_name_near_duplicates(spark, "").collect()}
    groups = [["P1", "P2", "P3", "P4"], ["P6", "P8"], ["P9", "Q1"], ["Q2", "Q3"]]
    assert got == {i: (min(g), len(g)) for g in groups for i in g}


def test_typo_keys_equal_a_direct_comparison():
    def one_typo(a, b):
        if len(a) == len(b):
            i, *more = [i for i in range(len(a)) if a[i] != b[i]]
            letters = all(x.isalpha() for k in (i, *more) for x in (a[k], b[k]))
            return letters and (not more or (more == [i + 1] and a[i] == b[i + 1] and b[i] == a[i + 1]))
        long, short = sorted((a, b), key=len, reverse=True)
        return any(
            long[:i] + long[i + 1 :] == short and not c.isdigit() and not (long[:i][-1:].isdigit() and long[i + 1 : i + 2].isdigit())
            for i, c in enumerate(long)
        )

    r = random.Random(8)
    names = sorted({"".join(r.choice("abab1 ") for _ in range(r.randint(5, 8))) for _ in range(900)})
    names = [n for n in names if sum(map(str.isalpha, n)) >= typos.MIN_LETTERS]
    keys = {n: set(typos.typo_keys(n)) for n in names}
    for i, a in enumerate(names):
        for b in names[:i]:
            patterns = any(role == typos.PATTERN for role, _ in keys[a] & keys[b])
            shorter = any((typos.SHORTER, k) in keys[x] for x, y in ((a, b), (b, a)) for role, k in keys[y] if role == typos.NAME)
            assert (patterns or shorter) == one_typo(a, b), (a, b)
