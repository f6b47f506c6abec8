"""The full migration job: layer invariants, reruns and resuming after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ENTITIES, ORDERS
from landfall.plans.migration import Migration, migrate_csv_extracts, migration_cutover_run, resume_migration
from landfall.sources.store import LayerStore


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def summary_map(df):
    return {(r.section, r.item, r.metric): r.value for r in df.collect()}


def test_layers_and_invariants(spark, small, tmp_path):
    out = str(tmp_path / "m")
    s = summary_map(migration_cutover_run(spark, small, out))
    m = Migration(spark, small, out)
    log = m.store.read("exceptions")
    n = log.count()
    ids = log.agg(F.min("exception_id"), F.max("exception_id"), F.count_distinct("exception_id")).first()
    assert tuple(ids) == (1, n, n)
    for e in ENTITIES:
        staged = m.store.read(e.staging_table).count()
        target = m.store.read(e.target_table)
        rejects = m.store.read(f"rejects_{e.name}").count()
        t = target.count()
        keys = target.agg(F.min(e.surrogate_key), F.max(e.surrogate_key), F.count_distinct(e.key)).first()
        assert tuple(keys) == (1, t, t)
        assert s[("row_counts", e.name, "staging_rows")] == str(staged)
        assert s[("row_counts", e.name, "target_rows")] == str(t)
        assert staged >= t + rejects
    orphans = int(s[("orphans", "orders", "orphan_orders")])
    assert orphans == log.where(F.col("rule_id") == "O-FK-01").count()
    errors = log.where(F.col("severity") == "ERROR").count()
    assert s[("verdict", "cutover", "verdict")] == ("GO" if errors == 0 else "NO-GO")
    runlog = m.store.read("run_log")
    assert runlog.count() == 15 and runlog.select("run_id").distinct().count() == 1
    report = spark.read.option("header", "true").csv(m.store.path("reports/exceptions"))
    assert report.columns[0] == "entity" and report.count() == n
    profile = spark.read.option("header", "true").csv(m.store.path("reports/profile"))
    assert profile.count() == sum(len(e.source_columns) for e in ENTITIES)


def test_rerun_replaces_layers(spark, small, tmp_path):
    out = str(tmp_path / "m")
    first = summary_map(migration_cutover_run(spark, small, out))
    second = summary_map(migration_cutover_run(spark, small, out))
    assert first == second
    m = Migration(spark, small, out)
    staged = m.store.read(CUSTOMERS.staging_table)
    assert staged.count() == staged.select("_source_file", "_source_row").distinct().count()


def test_resume_after_stop(spark, small, tmp_path):
    out = str(tmp_path / "r")
    partial = Migration(spark, small, out, resume=True)
    for e in ENTITIES:
        partial.stage(e)
    partial.conform(CUSTOMERS)
    run_id = partial.ctx.run_id
    # The job stops here; starting it again resumes.
    resumed = resume_migration(spark, small, out)
    store = LayerStore(spark, out)
    assert store.marker("run")["run_id"] == run_id
    fact = store.read(ORDERS.target_table)
    assert fact.count() == fact.select("order_key").distinct().count()
    uninterrupted = migration_cutover_run(spark, small, str(tmp_path / "u"))
    assert summary_map(resumed) == summary_map(uninterrupted)


def test_resume_starts_afresh_when_the_input_changed(spark, small, tmp_path):
    base, out = tmp_path / "in", str(tmp_path / "r")
    for e in ENTITIES:
        spark.read.parquet(f"{small}/{e.raw_table}.parquet").limit(200).write.parquet(f"{base}/{e.raw_table}.parquet")
    resume_migration(spark, str(base), out)
    stopped = Migration(spark, str(base), out, resume=True)
    stopped.stage(ORDERS)
    orders = f"{base}/{ORDERS.raw_table}.parquet"
    spark.read.parquet(orders).limit(1).write.mode("append").parquet(orders)
    spark.read.parquet(f"{small}/{ORDERS.raw_table}.parquet").write.mode("append").parquet(orders)
    resumed = summary_map(resume_migration(spark, str(base), out))
    assert resumed == summary_map(migration_cutover_run(spark, str(base), str(tmp_path / "u")))


def test_a_stopped_rewrite_leaves_the_old_layer(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    before = store.write("t", spark.range(5))

    def stop(path):
        spark.range(2).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.replace("t", stop)
    assert store.read("t").count() == 5
    assert store.write("t", spark.range(3)).count() == 3
    assert before.count() == 5  # what was read earlier stays readable


def test_migration_from_csv_files(spark, tmp_path):
    """Records made up for the test, with known defects."""
    files = {
        "customers": "segment,customer_id,email,signup_date,credit_limit,country\n"
        "Retail,C1,a@example.com,2024-01-05,100,US\nRetail,C1,b@example.com,2024-01-05,100,US\nRetail,,c@example.com,2024-01-05,5,US\n",
        "products": "product_id,product_name,unit_price,currency,active,launch_date\nP1,\"Lamp,\nsmall\",2.50,USD,Y,2024-01-01\n",
        "orders": "order_id,customer_id,product_id,order_date,quantity,unit_price,discount_pct,status\n"
        "O1,C1,P1,2024-02-01,2,2.50,0,Completed\nO2,C9,P1,2024-02-01,1,2.50,0,Completed\n",
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"erp_{name}_20240301.csv").write_text(text, encoding="utf-8")
    dirs = {name: str(tmp_path / name) for name in files}
    for _ in range(2):
        s = summary_map(migrate_csv_extracts(spark, dirs, str(tmp_path / "out")))
        assert s[("row_counts", "customers", "staging_rows")] == "3"
        assert s[("row_counts", "customers", "target_rows")] == "1"
        assert s[("row_counts", "orders", "target_rows")] == "2"
        assert s[("orphans", "orders", "orphan_orders")] == "1"
        assert s[("verdict", "cutover", "verdict")] == "NO-GO"
