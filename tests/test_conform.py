"""Reject, keep-last and surrogate-key semantics on small hand-built extracts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ORDERS
from landfall.operators import keys
from landfall.operators.conform import conform, dropped_duplicates

CUST_COLS = ["source_file", "record_no", "extracted_at", *CUSTOMERS.source_columns]
ORDER_COLS = ["source_file", "record_no", "extracted_at", *ORDERS.source_columns]


def customers(spark, rows):
    full = [
        (f, n, None, cid, "First", last, "a@b.co", None, "usa", "2020-01-01", "smb", "10")
        for f, n, cid, last in rows
    ]
    schema = ", ".join(
        f"{c} {'bigint' if c == 'record_no' else 'timestamp' if c == 'extracted_at' else 'string'}"
        for c in CUST_COLS
    )
    return spark.createDataFrame(full, schema)


def orders(spark, rows):
    schema = ", ".join(
        f"{c} {'bigint' if c == 'record_no' else 'timestamp' if c == 'extracted_at' else 'string'}"
        for c in ORDER_COLS
    )
    return spark.createDataFrame([(f, n, None, *r) for f, n, r in rows], schema)


def test_keep_last_number_by_first(spark):
    # A, B, A' where A' blanks the last name: A' wins whole, and keeps key 1.
    df = customers(
        spark,
        [("f1.csv", 2, "A", "Old"), ("f1.csv", 3, "B", "Bee"), ("f2.csv", 2, " A ", None)],
    )
    got = {
        r.customer_id: (r.customer_key, r.last_name)
        for r in conform(df, CUSTOMERS, "2027-01-01 00:00:00").target.collect()
    }
    assert got == {"A": (1, None), "B": (2, "Bee")}


def test_keys_case_sensitive_and_trimmed(spark):
    df = customers(
        spark,
        [("f.csv", 2, "c1", "x"), ("f.csv", 3, "C1", "y"), ("f.csv", 4, "  C1\t", "z")],
    )
    got = sorted(
        (r.customer_id, r.last_name)
        for r in conform(df, CUSTOMERS, "2027-01-01 00:00:00").target.collect()
    )
    assert got == [("C1", "z"), ("c1", "x")]


def test_identical_copies_count_once(spark):
    rows = [("f.csv", 2, "A", "x"), ("f.csv", 2, "A", "x"), ("f.csv", 3, None, "y"), ("f.csv", 3, None, "y")]
    c = conform(customers(spark, rows), CUSTOMERS, "2027-01-01 00:00:00")
    assert c.target.count() == 1
    assert c.rejects.count() == 1


def test_rejected_later_record_does_not_displace(spark):
    good = ("O1", "C1", "P1", "2024-01-01", "2", "10", "0", "completed")
    bad = ("O1", "C1", "  ", "2024-01-02", "3", "11", "0", "shipped")
    c = conform(orders(spark, [("a.csv", 2, good), ("b.csv", 2, bad)]), ORDERS, "2027-01-01")
    rows = c.target.collect()
    assert len(rows) == 1 and rows[0].quantity == 2 and rows[0].status == "COMPLETED"
    assert c.rejects.count() == 1


def test_measures(spark):
    r = [
        ("a.csv", 2, ("O1", "C", "P", None, None, "10", "abc", "x")),
        ("a.csv", 3, ("O2", "C", "P", None, "2", "2.675", "200", "completed")),
        ("a.csv", 4, ("O3", "C", "P", None, "2.7", "1.115", "", "completed")),
    ]
    got = {
        x.order_id: (x.quantity, x.discount_pct, x.gross_amount, x.net_amount)
        for x in conform(orders(spark, r), ORDERS, "2027-01-01").target.collect()
    }
    assert got["O1"] == (None, 0.0, 0.0, 0.0)
    assert got["O2"] == (2, 200.0, round(2 * 2.675, 2), round(2 * 2.675 * (1 - 200 / 100.0), 2))
    assert got["O3"] == (2, 0.0, round(2 * 1.115, 2), round(2 * 1.115, 2))


def test_dropped_duplicates(spark):
    df = customers(
        spark, [("f1.csv", 2, "A", "x"), ("f1.csv", 3, "B", "y"), ("f2.csv", 2, "A", "z")]
    )
    got = [tuple(r) for r in dropped_duplicates(df, CUSTOMERS).collect()]
    assert got == [("A", "f1.csv", 2, "f2.csv", 2)]


def test_number_densely_across_many_buckets(spark):
    random.seed(7)
    rows = [(f"f{random.randint(0, 9)}", random.randint(2, 5000)) for _ in range(3000)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "f string, n long")
    numbered = keys.number_densely(
        df, "k", [F.col("f"), F.col("n")], [F.col("f"), F.shiftright(F.col("n"), 6)]
    )
    got = sorted((r.k, r.f, r.n) for r in numbered.collect())
    assert got == [(i + 1, f, n) for i, (f, n) in enumerate(rows)]


def test_mark_known_both_paths(spark):
    rows = [(i, f"K{i % 7}") for i in range(200)] + [(999, None)]
    df = spark.createDataFrame(rows, "id long, k string")
    ref = spark.createDataFrame([(f"K{i}",) for i in range(0, 7, 2)], "k string")
    expected = {i: (k is not None and int(k[1:]) % 2 == 0) for i, k in rows}
    for limit in (10, 0):
        got = keys.mark_known(df, "k", ref, "k", "known", salt_col="id", broadcast_limit=limit)
        assert {r.id: r.known for r in got.collect()} == expected


def test_many_missing_keys_are_not_broadcast(spark):
    """Stored keys are small files, which Spark by itself would broadcast whatever they expand to."""
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("K"), "id")).alias("k"))
    ref = spark.range(0, 3000, 2).select(F.concat(F.lit("K"), "id").alias("k"))
    got = keys.mark_known(df, "k", ref, "k", "known", salt_col="id", broadcast_limit=10, hot_rows=100)
    assert {r.id for r in got.where("known").collect()} == set(range(0, 3000, 6))
    assert got.count() == 3000
    assert "SortMergeJoin" in got._jdf.queryExecution().executedPlan().toString()


def test_stored_reference_keys_are_not_broadcast(spark):
    df = spark.range(100).select(F.concat(F.lit("K"), "id").alias("k"))
    misses = keys._misses(df, "k", df.where("k < 'K5'"), "k")
    assert "BroadcastExchange" not in misses._jdf.queryExecution().executedPlan().toString()
    assert misses.count() == 55


def test_join_unique_hot_keys(spark):
    rows = [(i, "HOT" if i % 3 else f"k{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string")
    uniq = spark.createDataFrame([("HOT", 1), ("k0", 2), ("k3", 3)], "u string, v int")
    got = keys.join_unique(df, "k", uniq, "u", "left", hot_rows=10)
    m = {r.id: r.v for r in got.collect()}
    assert len(m) == 300
    assert all(m[i] == (1 if i % 3 else {0: 2, 3: 3}.get(i)) for i in range(300))
