"""Incremental merges and streaming jobs on small landed batches built here."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from landfall.catalog import ORDERS
from landfall.operators.conform import conform
from landfall.operators.incremental import CurrentTable, conformed_candidates
from landfall.plans import incremental
from landfall.plans.incremental import merge_incrementally
from landfall.sources.store import LayerStore
from landfall.streaming import orders as st

from .raw_tables import write_extracts
from .test_conform import orders

UTC = dt.timezone.utc
LINEAGE_AND_ORDER_COLS = ["source_file", "record_no", "extracted_at", *ORDERS.source_columns]


def test_late_older_file_never_overwrites(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    table = CurrentTable(spark, store, ORDERS)
    newer = orders(spark, [("oms_20240105.csv", 2, ("O1", "C", "P", None, "2", "1", "0", "shipped"))])
    older = orders(
        spark,
        [
            ("oms_20240101.csv", 2, ("O1", "C", "P", None, "1", "1", "0", "pending")),
            ("oms_20240101.csv", 3, ("O2", "C", "P", None, "1", "1", "0", "pending")),
        ],
    )
    for batch in (newer, older, older):
        cand, _ = conformed_candidates(batch, ORDERS)
        table.merge(cand, dt.datetime(2027, 1, 1, tzinfo=UTC))
    got = {r.order_id: (r.order_key, r.status) for r in table.target().collect()}
    assert got == {"O1": (1, "SHIPPED"), "O2": (2, "PENDING")}


def test_incremental_equals_full_load(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    inc = merge_incrementally(spark, base, ORDERS, str(tmp_path / "inc"), batches=3)
    again = merge_incrementally(spark, base, ORDERS, str(tmp_path / "inc"), batches=3)
    full = conform(
        spark.read.parquet(f"{base}/raw_orders.parquet"), ORDERS, "2027-01-01"
    ).target
    cols = [f.name for f in ORDERS.fields]
    assert sorted(map(tuple, inc.select(*cols).collect()), key=repr) == sorted(
        map(tuple, full.select(*cols).collect()), key=repr
    )
    keys = inc.agg(F.count_distinct("order_key"), F.count(F.lit(1))).first()
    assert keys[0] == keys[1]
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, inc.collect()), key=repr)


def test_a_batch_reads_only_its_own_records(spark, tmp_path, monkeypatch):
    days = [f"202401{d:02d}" for d in range(1, 7)]
    base = write_extracts(spark, str(tmp_path), {"orders": [(d, 2, {"order_id": f"O{d}"}) for d in days]})
    one = spark.read.parquet(f"{base}/raw_orders.parquet").coalesce(1)
    one.write.parquet(f"{base}/one/raw_orders.parquet")
    read = []

    def seen(records, entity):
        read.append({r[0] for r in records.select(F.input_file_name()).distinct().collect()})
        return conformed_candidates(records, entity)

    monkeypatch.setattr(incremental, "conformed_candidates", seen)
    merged = merge_incrementally(spark, f"{base}/one", ORDERS, str(tmp_path / "inc"), batches=3)
    assert merged.count() == 6
    assert len(read) == 3 and len(set.union(*read)) == sum(map(len, read))


def landing_folder(tmp_path):
    """Three landed files made up for the test, one holding a re-landed copy."""
    folder = tmp_path / "landing"
    folder.mkdir()
    t0 = dt.datetime(2024, 1, 1, 6, 0, tzinfo=UTC)
    files = {
        "oms_orders_20240101_n000.csv": (t0, [
            (2, "O1", "C1", "P1", "2024-01-01", "1", "10", "0", "Pending"),
            (3, "O2", "C1", "P1", "2024-01-01", "2", "5", "0", "completed"),
            (4, "O3", None, "P1", "2024-01-01", "1", "1", "0", "completed"),
        ]),
        "oms_orders_20240102_n000.csv": (t0 + dt.timedelta(days=1), [
            (2, "O1", "C1", "P1", "2024-01-01", "1", "10", "0", "Completed"),
            (3, "O4", "C1", "P1", None, "0", "0", "0", "Lost"),
        ]),
        "oms_orders_20231220_n000.csv": (t0 + dt.timedelta(days=2), [
            (2, "O2", "C1", "P1", "2023-12-20", "9", "9", "0", "cancelled"),
        ]),
    }
    order = 0
    for name, (landed, rows) in files.items():
        for suffix, body in (("", rows), (".copy", rows[:1])):
            pdf = pd.DataFrame(
                [(name, r[0], landed, *r[1:]) for r in body], columns=LINEAGE_AND_ORDER_COLS
            )
            path = folder / f"{name}{suffix}.parquet"
            pq.write_table(
                pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us"
            )
            order += 1
            stamp = landed.timestamp() + order
            os.utime(path, (stamp, stamp))
    return str(folder)


def test_streams(spark, tmp_path):
    folder = landing_folder(tmp_path)
    schema = spark.read.parquet(folder).schema
    out = str(tmp_path / "out")
    staged = st.stream_stage_orders(spark, folder, schema, f"{out}/stage", files_per_trigger=1)
    assert staged.count() == 6
    fact = st.stream_conform_orders(spark, folder, schema, f"{out}/fact", files_per_trigger=1)
    got = {r.order_id: r.status for r in fact.collect()}
    # O2's record from the late-landing older file must not win.
    assert got == {"O1": "COMPLETED", "O2": "COMPLETED", "O4": None}
    exc = st.stream_order_exceptions(spark, folder, schema, f"{out}/exc", files_per_trigger=1)
    rules = sorted((r.natural_key, r.rule_id) for r in exc.collect())
    assert rules == [
        ("O3", "O-PK-01"),
        ("O4", "O-DATE-01"),
        ("O4", "O-PRICE-01"),
        ("O4", "O-QTY-01"),
        ("O4", "O-STATUS-01"),
    ]
    rev = st.stream_completed_revenue(spark, folder, schema, f"{out}/rev", files_per_trigger=1).first()
    assert (rev.completed_orders, float(rev.completed_net_revenue)) == (2, 20.0)
    vol = st.stream_landing_volume_by_day(spark, folder, schema, f"{out}/vol", files_per_trigger=1)
    got = {r.landing_day.isoformat(): tuple(r)[1:] for r in vol.collect()}
    assert got == {
        "2024-01-01": (1, 3, 1, 1, 0),
        "2024-01-02": (1, 2, 1, 0, 0),
        "2024-01-03": (1, 1, 1, 0, 1),
    }
    # A restart with nothing new changes nothing.
    again = st.stream_stage_orders(spark, folder, schema, f"{out}/stage", files_per_trigger=1)
    assert again.count() == 6


def test_many_small_files_are_one_micro_batch(spark, tmp_path):
    """Seventy landed files of one order each, made up for the test."""
    folder = tmp_path / "landing"
    folder.mkdir()
    landed = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)
    for n in range(70):
        row = (f"oms_orders_20240101_n{n:03}.csv", 2, landed, f"O{n}", "C1", "P1", "2024-01-01", "1", "10", "0", "shipped")
        pdf = pd.DataFrame([row], columns=LINEAGE_AND_ORDER_COLS)
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), folder / f"{n}.parquet", coerce_timestamps="us")
    schema = spark.read.parquet(str(folder)).schema
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    for job in (st.stream_stage_orders, st.stream_conform_orders, st.stream_landing_volume_by_day):
        out = tmp_path / job.__name__
        rows = job(spark, str(folder), schema, str(out))
        assert rows.agg(F.sum("records")).first()[0] == 70 if "records" in rows.columns else rows.count() == 70
        assert [f.name for f in (out / "_checkpoint/offsets").iterdir() if f.name.isdigit()] == ["0"]
    # The keys that the staging stream remembers are on disk, not in files that are loaded whole into memory.
    state = tmp_path / "stream_stage_orders/_checkpoint/state"
    assert list(state.rglob("*.changelog")) + list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
    assert spark.conf.get(provider) == before


def stored_files(path) -> dict[str, int]:
    return {str(f): f.stat().st_size for f in path.rglob("*.parquet")}


def test_a_small_batch_writes_little_and_a_stop_loses_nothing(spark, tmp_path, monkeypatch):
    """Orders made up for the test: 5,000 at first, then a batch of ten."""
    store = LayerStore(spark, str(tmp_path))
    table = CurrentTable(spark, store, ORDERS)
    now = dt.datetime(2027, 1, 1, tzinfo=UTC)
    many = [("oms_20240101.csv", n, (f"O{n}", "C", "P", None, "1", "1", "0", "pending")) for n in range(2, 5002)]
    table.merge(conformed_candidates(orders(spark, many), ORDERS)[0], now)
    keys = {r.order_id: r.order_key for r in table.target().collect()}
    before = stored_files(tmp_path / ORDERS.target_table)

    few = [("oms_20240102.csv", n, (f"O{n * 700}", "C", "P", None, "1", "1", "0", "shipped")) for n in range(1, 11)]
    batch, _ = conformed_candidates(orders(spark, few), ORDERS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(LayerStore, "set_marker", stop)
        try:
            table.merge(batch, now)
        except RuntimeError:
            pass
    assert {r.order_id: r.order_key for r in table.target().collect()} == keys

    table.merge(batch, now)
    after = stored_files(tmp_path / ORDERS.target_table)
    assert before.items() <= after.items()  # nothing stored is written again
    assert spark.read.parquet(*[f for f in after if f not in before]).count() == 20  # the stopped try and the whole one
    for _ in range(2):
        got = {r.order_id: (r.order_key, r.status) for r in table.target().collect()}
        assert len(got) == 5003 and keys.items() <= {k: v[0] for k, v in got.items()}.items()
        assert len({v[0] for v in got.values()}) == 5003
        assert sorted(k for k, v in got.items() if v[1] == "SHIPPED") == sorted(f"O{n * 700}" for n in range(1, 11))
        table.compact()
    assert len(table._state()["folders"]) == 1


def test_a_merge_does_not_read_what_is_stored(spark, tmp_path, monkeypatch):
    """Orders made up for the test; the folders of single batches are joined on the way."""
    monkeypatch.setattr("landfall.operators.incremental.COMPACT_AFTER", 2)
    table = CurrentTable(spark, LayerStore(spark, str(tmp_path)), ORDERS)
    stored = []
    for day in range(1, 5):
        rows = [(f"oms_2024010{day}.csv", n, (f"O{n * day}", "C", "P", None, str(day), "1", "0", "shipped")) for n in (1, 2, 3)]
        batch, _ = conformed_candidates(orders(spark, rows), ORDERS)
        with monkeypatch.context() as blind:
            blind.setattr(CurrentTable, "read", None)
            blind.setattr(CurrentTable, "current", None, raising=False)
            table.merge(batch, dt.datetime(2027, 1, day, tzinfo=UTC))
        stored.append({r.order_id: (r.order_key, r.quantity, r._loaded_at.day) for r in table.target().collect()})
    for earlier, later in zip(stored, stored[1:]):
        assert all(later[order][0] == key for order, (key, *_) in earlier.items())
    assert {k: v[:2] for k, v in stored[-1].items()} == {
        "O1": (1, 1), "O2": (2, 2), "O3": (3, 3), "O4": (4, 4), "O6": (5, 3), "O9": (6, 3), "O8": (7, 4), "O12": (8, 4)
    }
    assert len(table._state()["folders"]) == 2
