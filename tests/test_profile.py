"""Profile edge cases: empty tables, blank columns, sample order."""

from __future__ import annotations

from landfall.catalog import CUSTOMERS, PRODUCTS
from landfall.operators import profile as prof


def raw(spark, ent, rows):
    cols = ["source_file", "record_no", "extracted_at", *ent.source_columns]
    schema = ", ".join(
        f"{c} {'bigint' if c == 'record_no' else 'timestamp' if c == 'extracted_at' else 'string'}"
        for c in cols
    )
    return spark.createDataFrame(rows, schema)


def test_empty_table_and_blank_column(spark):
    empty = raw(spark, PRODUCTS, [])
    rows = [
        ("f.csv", 2, None, "C2", "Zoe", None, "b@x.io", None, " usa", "2020-01-01", "SMB", "1000000"),
        ("f.csv", 3, None, "C1", "amy", "  ", "a@x.io", None, "UK", None, "smb", "2"),
        ("f.csv", 3, None, "C1", "amy", "  ", "a@x.io", None, "UK", None, "smb", "2"),
        ("f.csv", 4, None, "c3", "\u00c9mile", None, "a@x.io", None, "UK", None, "Partner", "30"),
    ]
    p = prof.profile(spark, [(CUSTOMERS, raw(spark, CUSTOMERS, rows)), (PRODUCTS, empty)])
    got = {(r.entity, r.column): r for r in p.collect()}
    assert len(got) == len(CUSTOMERS.source_columns) + len(PRODUCTS.source_columns)
    pid = got[("products", "product_id")]
    assert (pid.total_rows, pid.populated, pid.populated_pct, pid.distinct, pid.min_len, pid.sample_values) == (
        0, 0, 0.0, 0, 0, ""
    )
    phone = got[("customers", "phone")]
    assert (phone.total_rows, phone.populated, phone.null_blank, phone.sample_values) == (3, 0, 3, "")
    first = got[("customers", "first_name")]
    assert first.sample_values == "Zoe, amy, \u00c9mile"
    assert (first.min_len, first.max_len) == (3, 5)
    credit = got[("customers", "credit_limit")]
    assert credit.sample_values == "1000000, 2, 30"
    last = got[("customers", "last_name")]
    assert (last.populated, last.populated_pct) == (0, 0.0)
    country = got[("customers", "country")]
    assert (country.distinct, country.sample_values) == (2, "UK, usa")
    assert prof.incomplete_columns(p).where("entity = 'customers'").count() == 3
