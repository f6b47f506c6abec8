"""Jobs compared with their reference SQL in DuckDB, on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from landfall.plans import (
    loading,
)
from tests.raw_tables import write_extracts

TABLES = ("raw_customers", "raw_products", "raw_orders")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(df, sql, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.sql(sql)
    cols = res.columns
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
    got = sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)
    return want, got


def test_rehearsals_are_compared_without_storing_them(spark, tmp_path):
    orders = [("20240105", 2, {"order_id": "O1"}), ("20240105", 3, {"order_id": "O2"}),
              ("20240801", 2, {"order_id": "O2", "quantity": "3"}), ("20240801", 3, {"order_id": "O3"})]
    path = write_extracts(spark, str(tmp_path), {"orders": orders})
    delta = loading.rehearsal_delta_counts(spark, path)
    assert [tuple(r) for r in delta.where("entity = 'orders'").collect()] == [("orders", 1, 1, 1, 0)]
    assert all("/raw_" in f for f in delta.inputFiles())
