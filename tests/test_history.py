"""Customer version history against a record-by-record walk in Python."""

from __future__ import annotations

import os
from itertools import groupby

from landfall.catalog import CUSTOMERS
from landfall.operators import keys
from landfall.operators.conform import cleanse_fields, conform, split_rejects
from landfall.plans import loading
from landfall.sources.extracts import distinct_records


def brute_force(spark, base):
    recs = spark.read.parquet(f"{base}/raw_customers.parquet")
    loadable, _ = split_rejects(recs, CUSTOMERS)
    c = cleanse_fields(
        distinct_records(loadable)
        .withColumnRenamed("source_file", "_sf")
        .withColumnRenamed("record_no", "_rn"),
        CUSTOMERS,
    )
    attrs = [f.name for f in CUSTOMERS.fields if f.name != "customer_id"]
    data = sorted((r.customer_id, r._sf, r._rn, tuple(r[a] for a in attrs)) for r in c.collect())
    out = []
    for k, grp in groupby(data, key=lambda t: t[0]):
        prev, versions = None, []
        for _, sf, rn, vals in grp:
            if prev is None:
                versions.append((sf, rn, ()))
            else:
                changed = tuple(a for a, x, y in zip(attrs, vals, prev) if x != y)
                if changed:
                    versions.append((sf, rn, changed))
            prev = vals
        for i, (sf, rn, ch) in enumerate(versions, 1):
            out.append((k, i, sf, rn, ch, i == len(versions)))
    return sorted(out)


def test_history_matches_walk_across_blocks(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "odd")
    # Blocks of two record numbers, so that most predecessors lie in another block.
    monkeypatch.setattr(keys, "BUCKET_BITS", 1)
    got = loading.customer_version_history(spark, base)
    rows = sorted(
        (r.customer_id, r.version, r.source_file, r.record_no, tuple(r.changed_columns), r.is_current)
        for r in got.collect()
    )
    assert rows == brute_force(spark, base)


def test_current_versions_match_dimension(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    hist = loading.customer_version_history(spark, base).where("is_current")
    dim = conform(spark.read.parquet(f"{base}/raw_customers.parquet"), CUSTOMERS, "2027-01-01").rows
    cur = {r.customer_id: r.version for r in hist.collect()}
    assert set(cur) == {r.customer_id for r in dim.select("customer_id").collect()}
