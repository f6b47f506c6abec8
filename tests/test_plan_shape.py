"""Physical plans of the main jobs stay in the JVM and never sort all rows in one task."""

from __future__ import annotations

import os

import pytest

from landfall.catalog import ENTITIES, ORDERS
from landfall.operators import profile as prof
from landfall.operators import rules as rl
from landfall.operators.conform import conform
from landfall.operators.keys import number_densely, range_bucket
from landfall.sources.csv import read_extract_csv
from landfall.sources.extracts import distinct_large, read_extract
from landfall.sources.store import materialize


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_conform_and_rules_have_no_python(spark, small):
    c = conform(read_extract(spark, small, ORDERS), ORDERS, "2027-01-01")
    v = rl.violations(
        c.rows.withColumn("_known_customer_id", c.rows["order_id"].isNotNull())
        .withColumn("_known_product_id", c.rows["order_id"].isNotNull()),
        ORDERS,
        rl.rule_scope("2026-06-20"),
    )
    for df in (c.rows, v):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "InPandas" not in plan


def test_profile_limits_samples_before_the_shuffle(spark, small):
    p = prof.profile(spark, [(e, read_extract(spark, small, e)) for e in ENTITIES])
    plan = plan_of(p)
    assert "EvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_numbering_windows_are_partitioned(spark, small):
    c = conform(read_extract(spark, small, ORDERS), ORDERS, "2027-01-01")
    c.rows.collect()
    plan = c.rows._jdf.queryExecution().executedPlan().toString()
    rows_windows = [
        line for line in plan.split("\n")
        if "row_number()" in line and "Window [" in line
    ]
    assert rows_windows
    assert all("_bk0" in line for line in rows_windows)


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables that are too large to be broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


def test_numbering_shuffles_the_rows_once(spark, large_tables):
    rows = spark.range(3_000_000).selectExpr("id * 7 % 3000000 AS place")
    numbered = number_densely(rows, "n", [rows["place"]], [range_bucket("place")])
    assert "SortMergeJoin" not in plan_of(numbered)
    assert numbered.where("n = place + 1").count() == 3_000_000


def test_csv_records_stay_where_they_are_read(spark, large_tables, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3,4\n")
    (tmp_path / "b.csv").write_text("y,x\n6,5\n")
    records = read_extract_csv(spark, str(tmp_path), ("x", "y"))
    assert "SortMergeJoin" not in plan_of(records)
    assert sorted(map(tuple, records.collect())) == [("1", "2", "a.csv", 2), ("3", "4", "a.csv", 3), ("5", "6", "b.csv", 2)]


def test_profile_counts_the_values_once(spark, small):
    p = prof.profile(spark, [(ORDERS, read_extract(spark, small, ORDERS))], distinct=True)
    p.collect()
    used = plan_of(p).split("== Initial Plan ==")[0]
    assert used.count("Generate inline") == 1


def test_only_records_with_copies_are_shuffled(spark, large_tables):
    # Every hundredth record of two files landed twice.
    rows = spark.range(20_000).selectExpr("concat('f', id % 2) AS source_file", "id AS record_no", "id * 2 AS value")
    landed = materialize(rows.unionByName(rows.where("record_no % 100 = 0")))
    for limit in (1000, 10):
        assert sorted(distinct_large(landed, limit).collect()) == sorted(rows.collect())
    few = distinct_large(landed)
    assert "SortMergeJoin" not in plan_of(few)
    few.collect()
    exchanged = [line for line in plan_of(few).split("== Initial Plan ==")[0].split("\n") if " Exchange hashpartitioning" in line]
    assert len(exchanged) == 1


def test_stored_intermediates_are_compressed_well(spark):
    assert all(".zstd." in f for f in materialize(spark.range(10)).inputFiles())
