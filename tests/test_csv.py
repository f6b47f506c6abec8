"""CSV extracts bound by header, record numbers, and report round trips."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.catalog import PRODUCTS
from landfall.sources.csv import read_extract_csv, read_report_csv, write_report_csv

COLS = ("a", "b", "c")


def write(path, text, bom=False):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("\ufeff")
        fh.write(text)


def python_records(path):
    """Brute force: Python's csv reader, records numbered from 2, bound by name."""
    with open(path, encoding="utf-8-sig", newline="") as fh:
        rows = list(csv.DictReader(fh))
    return [
        tuple((r.get(c) or None) for c in COLS) + (os.path.basename(path), i + 2)
        for i, r in enumerate(rows)
    ]


def test_bind_by_header_and_lineage(spark, tmp_path):
    d = tmp_path / "in"
    d.mkdir()
    write(d / "x_20240101.csv", 'c,a,extra\n3,1,z\n"6 ""q""",4,z\n', bom=True)
    write(d / "y_20240102.csv", 'b,a\n\n" sp ",7\n"line\nbreak",8\n')
    got = sorted(tuple(r) for r in read_extract_csv(spark, str(d), COLS).collect())
    expected = sorted(python_records(d / "x_20240101.csv") + python_records(d / "y_20240102.csv"))
    assert got == expected
    assert ("4", None, '6 "q"', "x_20240101.csv", 3) in got
    assert ("8", "line\nbreak", None, "y_20240102.csv", 3) in got


def test_record_numbers_across_splits(spark, tmp_path):
    d = tmp_path / "big"
    d.mkdir()
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["b", "a", "c"])
    for i in range(20000):
        w.writerow([f"b{i}", f"a{i}" * (1 + i % 5), ""])
    write(d / "big.csv", buf.getvalue())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_extract_csv(spark, str(d), COLS, multi_line=False)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r._source_row, r.b) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted((i + 2, f"b{i}") for i in range(20000))


def test_report_round_trip(spark, tmp_path):
    schema = StructType(
        [StructField("k", LongType()), StructField("s", StringType()), StructField("t", StringType())]
    )
    # Values made up for the test: commas, quotes, line breaks, padding, empty and NULL.
    rows = [
        (1, "a,b", ' "q" '),
        (2, "line\nbreak", ""),
        (3, None, "  lead"),
        (4, "trail  ", "\ttab"),
        (5, "cr\r\n", None),
    ]
    df = spark.createDataFrame(rows, schema).orderBy("k")
    path = str(tmp_path / "report")
    write_report_csv(df, path)
    back = read_report_csv(spark, path, schema)
    assert [tuple(r) for r in back.collect()] == rows


def test_scan_products_missing_column(spark, tmp_path):
    d = tmp_path / "p"
    d.mkdir()
    header = ["launch_date", "legacy", "product_id", "unit_price", "currency", "active", "product_name"]
    write(d / "erp_products_20240101.csv", ",".join(header) + "\n2024-01-01,x, P1 ,1.5,usd,Y,Lamp\n")
    got = read_extract_csv(spark, str(d), PRODUCTS.source_columns).collect()
    r = got[0]
    assert (r.product_id, r.category, r.unit_price, r.product_name) == (" P1 ", None, "1.5", "Lamp")


def test_full_refresh_replaces(spark, tmp_path):
    from landfall.sources.store import full_refresh, read_current

    path = str(tmp_path / "t")
    first = full_refresh(spark, spark.range(5), path)
    assert first.count() == 5
    second = full_refresh(spark, spark.range(3), path)
    assert second.count() == 3
    assert read_current(spark, path).count() == 3


def test_columns_beyond_the_sixty_fourth(spark, tmp_path):
    names = [f"x{i}" for i in range(150)] + ["a"]
    write(tmp_path / "wide.csv", ",".join(names) + "\n" + ",".join(["0"] * 150 + ["last"]) + "\n")
    write(tmp_path / "narrow.csv", "a\nonly\n")
    got = read_extract_csv(spark, str(tmp_path), ("a",)).collect()
    assert sorted(r.a for r in got) == ["last", "only"]
