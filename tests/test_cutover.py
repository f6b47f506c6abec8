"""Cutover, rehearsals and trends on a few records made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from landfall.plans import migration, trends
from landfall.sources.store import LayerStore
from tests.raw_tables import write_extracts

JUNE, DECEMBER = "2024-06-30", "2024-12-31"


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    return write_extracts(spark, str(tmp_path_factory.mktemp("raw")), {
        "customers": [
            ("20240101", 2, {"customer_id": "C1"}),
            ("20240101", 3, {"customer_id": "C2", "country": "Spain", "email": "bad"}),
            ("20240801", 2, {"customer_id": " C2 ", "country": "Spain", "email": "worse"}),
            ("20240801", 3, {"customer_id": "C3", "country": None, "signup_date": None}),
        ],
        "products": [("20240101", 2, {"product_id": "P1"}), ("20240101", 3, {"product_id": "P2", "currency": "XYZ"})],
        "orders": [
            ("20240115", 2, {"order_id": "O1"}),
            ("20240115", 3, {"order_id": "O2", "customer_id": "C2"}),
            ("20240115", 4, {"order_id": "O3", "product_id": "P2"}),
            ("20240115", 5, {"order_id": "O4", "customer_id": "C9"}),
            ("20240115", 6, {"order_id": "O5", "quantity": "0"}),
            ("20240901", 2, {"order_id": "O5", "quantity": "3"}),
            ("20240901", 3, {"order_id": "O6", "customer_id": "C2", "order_date": "2024-08-20"}),
            ("20240901", 4, {"order_id": " "}),
        ],
    })


def rows_of(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_signup_cohorts(spark, base_dir):
    may = dt.date(2023, 5, 1)
    assert rows_of(trends.signup_cohort_revenue(spark, base_dir), "*") == {
        (may, 8, 2, 2, Decimal("45.00")), (may, 15, 2, 1, Decimal("10.00")), (None, None, 1, 1, Decimal("10.00")),
    }


def test_attributes_that_change(spark, base_dir):
    got = trends.dimension_change_rate_by_column(spark, base_dir).collect()
    assert len(got) == 8 and {(r.entity, r.extract_month, r.versions) for r in got} == {("customers", dt.date(2024, 8, 1), 1)}
    assert {r.attribute: r.change_rate for r in got if r.changed} == {"email": 1.0}


def test_entities_by_configuration(spark, tmp_path):
    nan = float("nan")
    tables = {
        "customer": ("c_custkey long, c_acctbal double", [(1, 5.0), (2, -1.0), (3, nan), (None, 1.0)]),
        "orders": ("o_orderkey long, o_custkey long, o_totalprice double", [(10, 1, 9.5), (11, 7, 1.0), (12, 2, 0.0), (13, None, 1.0), (None, 1, 1.0)]),
        "lineitem": ("l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double",
                     [(10, 1, 1.0, 2.0), (10, 1, 3.0, 4.0), (10, 2, 1.0, 1.0), (13, 1, 1.0, 1.0), (10, None, 1.0, 1.0)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = rows_of(migration.migrate_entities(spark, str(tmp_path), out_dir=str(tmp_path / "out")).where("metric <> 'note'"), "item", "metric", "value")
    want = {("cutover", "verdict", "NO-GO"), ("ERROR", "count", "7"), ("WARN", "count", "2")}
    hits = {"ACC-PK-01": 1, "PUR-PK-01": 2, "LIN-PK-01": 1, "ACC-BAL-01": 2, "PUR-FK-01": 1, "PUR-PRICE-01": 1, "LIN-FK-01": 1}
    want |= {(rule, "hits", str(n)) for rule, n in hits.items()}
    for name, staged, loaded in (("accounts", 4, 3), ("purchases", 5, 3), ("lines", 5, 3)):
        want |= {(name, "staging_rows", str(staged)), (name, "target_rows", str(loaded)), (name, "delta", str(staged - loaded))}
    assert got == want
    lines = LayerStore(spark, str(tmp_path / "out")).read("exceptions").where("entity = 'lines'")
    assert rows_of(lines, "natural_key", "rule_id", "bad_value") == {("13/1", "LIN-FK-01", "13"), (None, "LIN-PK-01", "10/None")}
