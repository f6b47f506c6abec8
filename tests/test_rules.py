"""Rule boundaries, NULL policies and exception numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from landfall.operators import rules as rl
from landfall.operators.conform import conform

from .test_conform import customers, orders

AS_OF = dt.date(2026, 6, 20)


def fired(spark, ent, df, dims=None):
    rows = conform(df, ent, "2027-01-01").rows
    if ent.foreign_keys:
        rows = rl.with_reference_flags(rows, ent, dims)
    v = rl.violations(rows, ent, rl.rule_scope(AS_OF))
    return sorted((r.natural_key, r.rule_id, r.bad_value) for r in v.collect())


def cust_row(cid, email="a@b.co", segment="SMB", credit="0", signup="2026-06-20"):
    return (cid, "F", "L", email, None, "usa", signup, segment, credit)


def test_customer_boundaries_pass(spark):
    df = spark.createDataFrame(
        [("f.csv", 2, None, *cust_row("C1"))],
        ", ".join(f"{c} string" if c not in ("record_no", "extracted_at") else
                  f"{c} {'bigint' if c == 'record_no' else 'timestamp'}"
                  for c in ["source_file", "record_no", "extracted_at", *CUSTOMERS.source_columns]),
    )
    assert fired(spark, CUSTOMERS, df) == []


def test_customer_rules_fire(spark):
    schema = ", ".join(
        f"{c} {'bigint' if c == 'record_no' else 'timestamp' if c == 'extracted_at' else 'string'}"
        for c in ["source_file", "record_no", "extracted_at", *CUSTOMERS.source_columns]
    )
    rows = [
        ("f.csv", 2, None, *cust_row("C1", email=None, segment=None, credit=None, signup=None)),
        ("f.csv", 3, None, *cust_row("C2", email="x@@y.z", credit="-5000", signup="2026-06-21")),
        ("f.csv", 4, None, *cust_row("C3", segment="Partner", credit="-12345678.5")),
    ]
    got = fired(spark, CUSTOMERS, spark.createDataFrame(rows, schema))
    assert got == [
        ("C1", "C-CREDIT-01", "None"),
        ("C1", "C-DATE-01", "None"),
        ("C1", "C-EMAIL-01", "None"),
        ("C1", "C-SEG-01", "None"),
        ("C2", "C-CREDIT-02", "-5000.0"),
        ("C2", "C-DATE-02", "2026-06-21"),
        ("C2", "C-EMAIL-01", "x@@y.z"),
        ("C3", "C-CREDIT-02", "-12345678.5"),
        ("C3", "C-SEG-01", "Partner"),
    ]


def order_rows(spark):
    return orders(
        spark,
        [
            ("a.csv", 2, ("O1", "C1", "P1", "2024-01-01", "10000", "0.01", "0", "completed")),
            ("a.csv", 3, ("O2", "C1", "P1", "2024-01-01", "1", "5", "100", "shipped")),
            ("a.csv", 4, ("O3", "CX", "P1", None, "0", "0", "100.01", "Lost")),
            ("a.csv", 5, ("O4", "C1", "PX", "2024-01-01", "10001", None, "-5", "pending")),
        ],
    )


def test_order_rules(spark):
    dims = {
        "customers": spark.createDataFrame([("C1",)], "customer_id string"),
        "products": spark.createDataFrame([("P1",)], "product_id string"),
    }
    got = fired(spark, ORDERS, order_rows(spark), dims)
    assert got == [
        ("O3", "O-DATE-01", "None"),
        ("O3", "O-DISC-01", "100.01"),
        ("O3", "O-FK-01", "CX"),
        ("O3", "O-PRICE-01", "0.0"),
        ("O3", "O-QTY-01", "0"),
        ("O3", "O-STATUS-01", "None"),
        ("O4", "O-DISC-01", "-5.0"),
        ("O4", "O-FK-02", "PX"),
        ("O4", "O-PRICE-01", "None"),
        ("O4", "O-QTY-02", "10001"),
    ]


def test_exception_ids_follow_load_and_rule_order(spark):
    c = customers(spark, [("f.csv", 2, None, "x"), ("f.csv", 3, "A", "y")])
    o = orders(
        spark,
        [
            ("b.csv", 3, ("O9", None, "P", None, "1", "1", "0", "completed")),
            ("a.csv", 2, ("O1", "C", "P", None, "0", "0", "0", None)),
        ],
    )
    parts = {"customers": c, "orders": o}
    conf = {e.name: conform(parts[e.name], e, "2027-01-01") for e in (CUSTOMERS, ORDERS)}
    scope = rl.rule_scope(AS_OF)
    orows = conf["orders"].rows.withColumn("_known_customer_id", F.lit(True)).withColumn(
        "_known_product_id", F.lit(True)
    )
    log = rl.exception_log(
        [(e, rl.key_rejections(conf[e.name].rejects, e)) for e in (CUSTOMERS, ORDERS)],
        [
            (CUSTOMERS, rl.violations(conf["customers"].rows, CUSTOMERS, scope)),
            (ORDERS, rl.violations(orows, ORDERS, scope)),
        ],
        "RUN-1",
        "2027-01-01 00:00:00",
    )
    got = [(r.exception_id, r.rule_id, r.natural_key, r.bad_value) for r in log.orderBy("exception_id").collect()]
    assert got == [
        (1, "C-PK-01", None, ""),
        (2, "O-PK-01", "O9", "O9/None/P"),
        (3, "O-QTY-01", "O1", "0"),
        (4, "O-PRICE-01", "O1", "0.0"),
        (5, "O-STATUS-01", "O1", "None"),
        (6, "O-DATE-01", "O1", "None"),
    ]


def test_summaries(spark):
    log = spark.createDataFrame(
        [("customers", "C-PK-01", "ERROR"), ("orders", "O-QTY-02", "WARN"), ("orders", "O-QTY-02", "WARN")],
        "entity string, rule_id string, severity string",
    )
    assert sorted(tuple(r) for r in rl.severity_counts(log).collect()) == [("ERROR", 1), ("WARN", 2)]
    assert [tuple(r) for r in rl.rule_counts(log).collect()] == [
        ("O-QTY-02", "WARN", "orders", 2),
        ("C-PK-01", "ERROR", "customers", 1),
    ]
    ent = {r.entity: r.violations for r in rl.entity_counts(log, ENTITIES).collect()}
    assert ent == {"customers": 0, "products": 0, "orders": 2, None: 3}
    assert tuple(rl.verdict(log.where(F.col("severity") == "WARN")).first()) == (0, 2, "GO")
    assert rl.verdict(log).first().verdict == "NO-GO"
    empty = log.limit(0)
    assert tuple(rl.verdict(empty).first()) == (0, 0, "GO")


def test_product_rules(spark):
    schema = ", ".join(
        f"{c} {'bigint' if c == 'record_no' else 'timestamp' if c == 'extracted_at' else 'string'}"
        for c in ["source_file", "record_no", "extracted_at", *PRODUCTS.source_columns]
    )
    rows = [
        ("p.csv", 2, None, "P1", "n", "c", "0", "usd", "Y", None),
        ("p.csv", 3, None, "P2", "n", "c", "-399", None, "N", None),
        ("p.csv", 4, None, "   ", "n", "c", "1", "EUR", "Y", None),
    ]
    df = spark.createDataFrame(rows, schema)
    assert fired(spark, PRODUCTS, df) == [
        ("P2", "P-CCY-01", "None"),
        ("P2", "P-PRICE-02", "-399.0"),
    ]
    rej = rl.key_rejections(conform(df, PRODUCTS, "2027-01-01").rejects, PRODUCTS).collect()
    assert [(r.natural_key, r.source_row, r.bad_value) for r in rej] == [(None, 4, "   ")]
