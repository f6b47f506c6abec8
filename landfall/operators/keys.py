"""Distributed numbering and key-membership building blocks.

``number_densely`` gives rows the numbers 1..n in a total order without
sorting all rows in one task: rows are cut into ordered buckets, buckets are
counted, a running sum over the (small) bucket table gives each bucket's
offset, and rows are numbered within their bucket.

``mark_known`` flags whether a column's value occurs in a set of reference
keys.  Distinct probe values are checked first, so a hot value that holds a
large share of the rows is looked up once; only the misses are attached back
to the rows, by broadcast when their count is under a checked limit and by a
shuffle join otherwise, in which the rows of hot values are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.store import materialize

# Rows per bucket when a bucket is a range of record numbers or keys.
BUCKET_BITS = 20

# Largest number of distinct missing keys attached back by broadcast.  A key
# takes some hundred bytes of the driver while its table is built.
BROADCAST_KEY_LIMIT = 250_000

# Parts that the rows of a hot key are spread over in the shuffle join used beyond that limit.
SALT_BUCKETS = 64

# A key with more rows than this is hot.
HOT_KEY_ROWS = 1_000_000


def range_bucket(c: Column | str) -> Column:
    """The block of 2**BUCKET_BITS consecutive numbers that ``c`` falls in."""
    col = F.col(c) if isinstance(c, str) else c
    return F.shiftright(col.cast("long"), BUCKET_BITS)


def number_densely(
    df: DataFrame,
    name: str,
    order_cols: list[Column],
    bucket_cols: list[Column],
) -> DataFrame:
    """Add ``name`` = 1..n following ``order_cols``.

    ``bucket_cols`` must coarsen the order: sorting by the buckets and then by
    ``order_cols`` equals sorting by ``order_cols``.  The bucket table is
    sorted in a single task, so buckets must be few (files plus one per
    2**BUCKET_BITS rows); each bucket is numbered in its own task.
    ``order_cols`` must be unique for the result to be deterministic.
    """
    b_names = [f"_bk{i}" for i in range(len(bucket_cols))]
    with_b = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, b_names)])
    counts = with_b.groupBy(*b_names).agg(F.count(F.lit(1)).alias("_bk_n"))
    before = Window.orderBy(*b_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(n).alias(f"{n}_o") for n in b_names],
        F.coalesce(F.sum("_bk_n").over(before), F.lit(0)).alias("_bk_off"),
    )
    cond = [F.col(n).eqNullSafe(F.col(f"{n}_o")) for n in b_names]
    # Without the hint, all rows would be shuffled to this small table and then again to be numbered.
    joined = with_b.join(F.broadcast(offsets), cond, "inner")
    within = Window.partitionBy(*b_names).orderBy(*order_cols)
    return joined.withColumn(
        name, (F.col("_bk_off") + F.row_number().over(within)).cast("long")
    ).drop(*b_names, *[f"{n}_o" for n in b_names], "_bk_off")


def _misses(df: DataFrame, column: str, ref_keys: DataFrame, ref_col: str) -> DataFrame:
    probe = df.select(F.col(column).alias("_mk")).where(F.col("_mk").isNotNull()).distinct()
    ref = ref_keys.select(F.col(ref_col).alias("_mk")).where(F.col("_mk").isNotNull())
    # Keys compress so well that Spark would take millions of stored ones for a small table and broadcast them.
    return probe.join(ref.hint("merge"), "_mk", "left_anti")


def _join_misses(df: DataFrame, column: str, misses: DataFrame, spread: Column, hot_rows: int) -> DataFrame:
    """Left join of rows to their misses by shuffle; ``spread`` deals the rows of hot keys to parts."""
    counts = df.groupBy(F.col(column).alias("_mk_hot")).agg(F.count(F.lit(1)).alias("_mk_n"))
    hot = F.broadcast(counts.where((F.col("_mk_n") > hot_rows) & F.col("_mk_hot").isNotNull()).select("_mk_hot"))
    left = df.join(hot, F.col(column) == F.col("_mk_hot"), "left").withColumn(
        "_mk_salt", F.when(F.col(column).isNull() | F.col("_mk_hot").isNotNull(), spread).otherwise(0)
    ).drop("_mk_hot")
    parts = F.when(F.col("_mk_hot").isNotNull(), F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(F.array(F.lit(0)))
    right = misses.join(hot, F.col("_mk") == F.col("_mk_hot"), "left").select(
        "_mk", "_mk_miss", F.explode(parts).alias("_mk_part")
    )
    cond = (F.col(column) == F.col("_mk")) & (F.col("_mk_salt") == F.col("_mk_part"))
    return left.join(right.hint("merge"), cond, "left").drop("_mk", "_mk_salt", "_mk_part")


def mark_known(
    df: DataFrame,
    column: str,
    ref_keys: DataFrame,
    ref_col: str,
    flag: str,
    salt_col: str | None = None,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-NULL and equals some ``ref_col``.

    ``salt_col`` names a column that spreads rows evenly (a unique id), by
    default all columns together; it is used only when the misses are too many
    to broadcast.
    """
    misses = _misses(df, column, ref_keys, ref_col).withColumn("_mk_miss", F.lit(True))
    # The misses are sized and then joined; store them so they are computed once.
    misses = materialize(misses)
    small = misses.limit(broadcast_limit + 1).count() <= broadcast_limit
    if small:
        joined = df.join(F.broadcast(misses), F.col(column) == F.col("_mk"), "left")
        out = joined.drop("_mk")
    else:
        spread = F.pmod(F.xxhash64(*([salt_col] if salt_col else df.columns)), F.lit(SALT_BUCKETS))
        out = _join_misses(df, column, misses, spread, hot_rows)
    return out.withColumn(
        flag, F.col(column).isNotNull() & F.col("_mk_miss").isNull()
    ).drop("_mk_miss")


def keys_missing_from(
    df: DataFrame, column: str, ref_keys: DataFrame, ref_col: str
) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``column`` matches no ``ref_col`` value."""
    return mark_known(df, column, ref_keys, ref_col, "_known").where(
        F.col(column).isNotNull() & ~F.col("_known")
    ).drop("_known")


def join_unique(
    df: DataFrame,
    key: str,
    unique: DataFrame,
    unique_key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` to ``unique`` (one row per key) without a hot-key task.

    Keys holding more than ``hot_rows`` rows of ``df`` are found by a
    partially aggregated count; there are at most ``rows / hot_rows`` of
    them, so their partners are broadcast.  All other keys take an ordinary
    shuffle join.  ``how`` is ``inner`` or ``left``.
    """
    hot = (
        df.groupBy(F.col(key).alias("_hk"))
        .agg(F.count(F.lit(1)).alias("_hn"))
        .where(F.col("_hn") > hot_rows)
        .select("_hk")
    )
    hot_b = F.broadcast(hot)
    df_hot = df.join(hot_b, F.col(key) == F.col("_hk"), "left_semi")
    df_cold = df.join(hot_b, F.col(key) == F.col("_hk"), "left_anti")
    partners_hot = unique.join(hot_b, F.col(unique_key) == F.col("_hk"), "left_semi")
    cond_h = df_hot[key] == partners_hot[unique_key]
    cond_c = df_cold[key] == unique[unique_key]
    part_hot = df_hot.join(F.broadcast(partners_hot), cond_h, how)
    part_cold = df_cold.join(unique, cond_c, how)
    return part_hot.unionByName(part_cold)
