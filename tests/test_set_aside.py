"""What loading sets aside, on a few order records made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from landfall.catalog import ENTITIES, ORDERS
from landfall.plans import loading

OLD, NEW = "erp_orders_20240101.csv", "erp_orders_20240201.csv"


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw"))
    landed = {OLD: dt.datetime(2024, 1, 1, 5), NEW: dt.datetime(2024, 2, 3, 6)}
    orders = [
        (OLD, 2, "O1", "C1", "2", "5.00"),
        (OLD, 2, "O1", "C1", "2", "5.00"),  # the same record, landed twice
        (OLD, 3, "O2", "C1", "1", "1.25"),
        (OLD, 4, "O3", " ", "1", "7.00"),
        (NEW, 2, " O1 ", "C1", "3", "5.00"),
    ]
    for e in ENTITIES:
        fields = ", ".join(f"{c} string" for c in e.source_columns)
        schema = f"source_file string, record_no long, extracted_at timestamp, {fields}"
        rows = []
        for file, number, order, customer, quantity, price in orders if e is ORDERS else []:
            known = {"order_id": order, "customer_id": customer, "product_id": "P1", "quantity": quantity, "unit_price": price}
            rows.append((file, number, landed[file], *[known.get(c) for c in e.source_columns]))
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{e.raw_table}.parquet")
    return path


def test_late_files(spark, base_dir):
    (late,) = loading.late_extract_files(spark, base_dir).collect()
    assert (late.entity, late.source_file, late.delay_hours, late.records) == ("orders", NEW, 54, 1)


def test_quarantined_records(spark, base_dir, tmp_path):
    (row,) = loading.quarantine_rejected_records(spark, base_dir, str(tmp_path)).collect()
    assert (row.entity, row.source_file, row.record_no, row.rule_id) == ("orders", OLD, 4, "O-PK-01")
    assert '"customer_id":" "' in row.raw_record
