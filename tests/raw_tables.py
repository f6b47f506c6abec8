"""Raw extracts of a few records for tests; whatever a record doesn't state is well formed."""

from __future__ import annotations

import datetime as dt

from landfall.catalog import ENTITIES

USUAL = {
    "customers": {
        "first_name": "Ann", "last_name": "Lee", "email": "ann@example.org", "phone": "1", "country": "USA",
        "signup_date": "2023-05-10", "segment": "SMB", "credit_limit": "100",
    },
    "products": {"product_name": "Lamp", "category": "Home", "unit_price": "5", "currency": "EUR", "active": "Y", "launch_date": "2020-01-01"},
    "orders": {
        "customer_id": "C1", "product_id": "P1", "order_date": "2024-01-05", "quantity": "2", "unit_price": "5.00",
        "discount_pct": "0", "status": "completed",
    },
}


def write_extracts(spark, path: str, records: dict[str, list[tuple]]) -> str:
    """Write the records (yyyymmdd of the file, record number, fields) of each entity under ``path``."""
    for e in ENTITIES:
        schema = "source_file string, record_no long, extracted_at timestamp, " + ", ".join(f"{c} string" for c in e.source_columns)
        rows = []
        for day, number, fields in records.get(e.name, []):
            values = USUAL[e.name] | fields
            landed = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(hours=5)
            rows.append((f"feed_{day}.csv", number, landed, *[values.get(c) for c in e.source_columns]))
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{e.raw_table}.parquet")
    return path
