"""Analytical jobs on the conformed tables: matching, outliers, estimates, models.

All of them read the conformed tables built from the raw extracts and run
as ordinary Spark aggregations and joins; hot keys go through the skew-safe
helpers of :mod:`landfall.operators.keys`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.catalog import CUSTOMERS, ORDERS, PRODUCTS
from landfall.functions import clean_text, standardize_country
from landfall.functions.codes import COUNTRY_CODES
from landfall.operators import rules as rl
from landfall.operators.graph import connected_components, star_edges
from landfall.operators.keys import join_unique, mark_known
from landfall.operators.typos import typo_links
from landfall.plans.loading import conformed
from landfall.sources.extracts import distinct_records, read_extract
from landfall.sources.store import materialize

from landfall.plans import sql_common as q

# A phone links customers only when it has at least this many digits.
MIN_PHONE_DIGITS = 7


def customer_match_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that are probably one party, linked by e-mail or phone digits."""
    dim = conformed(spark, base_dir, CUSTOMERS).rows
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    keyed = dim.select(
        "customer_id",
        "email",
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits).alias("_phone"),
    )
    edges = star_edges(keyed, "customer_id", "email").unionByName(
        star_edges(keyed, "customer_id", "_phone")
    )
    comp = connected_components(keyed.select("customer_id"), "customer_id", edges)
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_unique(comp, "component", sizes, "_c").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# Products need this many priced orders before their prices are scored.
MIN_PRICED_ORDERS = 20
# A price further than this many MADs from the product median is flagged.
OUTLIER_MADS = 10


def order_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders priced far from their product's usual price (median and MAD).

    Medians are exact percentiles per product; the aggregation buffers hold
    each product's distinct prices with counts, merged across map tasks.
    """
    fact = conformed(spark, base_dir, ORDERS).rows
    priced = fact.where(F.col("unit_price") > 0).select("order_id", "product_id", "unit_price")
    med = priced.groupBy(F.col("product_id").alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile("unit_price", 0.5).alias("median_price")
    )
    with_med = join_unique(priced, "product_id", med, "_p")
    dev = with_med.withColumn("_dev", F.abs(F.col("unit_price") - F.col("median_price")))
    mad = dev.groupBy(F.col("product_id").alias("_q")).agg(F.percentile("_dev", 0.5).alias("_mad"))
    scored = join_unique(dev, "product_id", mad, "_q").where(
        (F.col("_n") >= MIN_PRICED_ORDERS) & (F.col("_mad") > 0)
    )
    return scored.where(F.col("_dev") > F.lit(OUTLIER_MADS) * F.col("_mad")).select(
        "order_id",
        "product_id",
        "unit_price",
        "median_price",
        (F.col("_dev") / F.col("_mad")).alias("score"),
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of net amounts and credit limits from a mergeable sketch."""
    net = conformed(spark, base_dir, ORDERS).rows.select(F.col("net_amount").alias("v"))
    credit = conformed(spark, base_dir, CUSTOMERS).rows.select(F.col("credit_limit").alias("v"))
    parts = []
    for name, df in (("net_amount", net), ("credit_limit", credit)):
        qs = df.where(F.col("v").isNotNull()).agg(
            F.percentile_approx("v", list(QUANTILES), QUANTILE_ACCURACY).alias("_q")
        )
        parts.append(
            qs.select(
                F.lit(name).alias("measure"),
                F.posexplode_outer(F.coalesce(F.col("_q"), F.array(*[F.lit(None).cast("double")] * len(QUANTILES)))),
            ).select(
                "measure",
                F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("pos") + 1).alias("q"),
                F.col("col").cast("double").alias("value"),
            )
        )
    return parts[0].unionByName(parts[1])


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, never on how the
    rows are partitioned, so the same input and seed give the same sample.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(u < F.lit(fraction))


def sampled_rule_failure_rates(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each order rule's failure share on a random sample of the order fact."""
    fact = conformed(spark, base_dir, ORDERS).rows
    sample = hash_sample(fact, "order_id", fraction, seed)
    for fk in ORDERS.foreign_keys:
        ref = conformed(spark, base_dir, CUSTOMERS if fk.entity == "customers" else PRODUCTS).rows
        sample = mark_known(sample, fk.column, ref, fk.ref_column, rl.known_flag(fk.column))
    scope = rl.rule_scope("2026-06-20")
    agg = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        *[F.count_if(r.fires(scope)).alias(r.rule_id) for r in ORDERS.rules],
    )
    rows = [
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.rule_id).alias("_hits"))
        for r in ORDERS.rules
    ]
    return agg.select("sampled_rows", F.inline(F.array(*rows))).select(
        "rule_id",
        "sampled_rows",
        F.when(F.col("sampled_rows") > 0, F.col("_hits") / F.col("sampled_rows"))
        .otherwise(F.lit(0.0))
        .alias("est_share"),
    )


# A median needs this many customers behind it to be used.
MIN_SUPPORT = 5


def impute_credit_limits(known: DataFrame, targets: DataFrame) -> DataFrame:
    """Propose credit limits for ``targets`` from customers in ``known``.

    The model is a hierarchy of medians learned from ``known``: per
    (segment, country), then per segment, then overall; the most specific
    level with at least ``MIN_SUPPORT`` customers is used.  Medians come
    from a mergeable quantile sketch, so a group as large as the whole table
    still aggregates in bounded memory; the group tables have one row per
    segment and country.
    """
    def median(c: str) -> F.Column:
        return F.percentile_approx(c, 0.5, QUANTILE_ACCURACY)

    by_both = known.groupBy("segment", "country").agg(
        median("credit_limit").alias("_m2"), F.count(F.lit(1)).alias("_n2")
    )
    by_seg = known.groupBy("segment").agg(
        median("credit_limit").alias("_m1"), F.count(F.lit(1)).alias("_n1")
    )
    m0, n0 = known.agg(median("credit_limit"), F.count(F.lit(1))).first()
    j = (
        targets.join(by_both, ["segment", "country"], "left")
        .join(by_seg, ["segment"], "left")
        .withColumn("_m0", F.lit(m0).cast("double"))
        .withColumn("_n0", F.lit(n0).cast("long"))
    )
    enough2 = F.coalesce(F.col("_n2") >= MIN_SUPPORT, F.lit(False))
    enough1 = F.coalesce(F.col("_n1") >= MIN_SUPPORT, F.lit(False))
    level = (
        F.when(enough2, F.lit("segment_country"))
        .when(enough1, F.lit("segment"))
        .otherwise(F.lit("overall"))
    )
    value = F.when(enough2, F.col("_m2")).when(enough1, F.col("_m1")).otherwise(F.col("_m0"))
    support = F.when(enough2, F.col("_n2")).when(enough1, F.col("_n1")).otherwise(F.col("_n0"))
    return j.select(
        "customer_id",
        "segment",
        "country",
        value.alias("proposed_credit_limit"),
        level.alias("basis"),
        support.cast("long").alias("support"),
    )


def credit_limit_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed credit limits for loaded customers whose limit is missing."""
    dim = conformed(spark, base_dir, CUSTOMERS).rows
    known = dim.where(F.col("credit_limit").isNotNull())
    return impute_credit_limits(known, dim.where(F.col("credit_limit").isNull()))


# A country is suggested only if it is at least this likely.
LIKELY_COUNTRY = 0.9

# Customers of an average mix that each country's calling codes are smoothed with.
CODE_PRIOR = 10.0

# What a spelling as close as two different countries' names are says is 0; each hundredth beyond counts this much.
SPELLING_WEIGHT = 0.2


def _similarity(a: F.Column, b: F.Column) -> F.Column:
    """1 for equal texts, down to 0 by the share of letters to change."""
    return F.lit(1.0) - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def _calling_codes(known: DataFrame, names: list[str]) -> DataFrame:
    """(code, says): how much more common a calling code is in each country than anywhere, as logarithms."""
    counts = known.groupBy("code").agg(*[F.count_if(F.col("country") == n).alias(str(i)) for i, n in enumerate(names)])
    rows = counts.collect()  # a code has three digits at most
    sizes = [sum(r[str(i)] for r in rows) for i in range(len(names))]
    found = []
    for r in rows:
        average = sum(r[str(i)] for i in range(len(names))) / sum(sizes)
        shares = [(r[str(i)] + CODE_PRIOR * average) / (size + CODE_PRIOR) for i, size in enumerate(sizes)]
        found.append((r.code, [math.log(share / average) for share in shares]))
    return known.sparkSession.createDataFrame(found, "code string, says array<double>")


def country_spelling_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely standard country for each unknown country spelling, or null if none is likely.

    The customers of known spellings show which calling codes each country
    has.  The customers behind an unknown spelling then speak for a country
    as far as their codes are more common there than anywhere.  A spelling
    that is closer to a known one than the names of different countries are to
    each other speaks for that country too, and one further away against it.
    Both are added up as logarithms of odds, against the chance that the
    spelling means none of the known countries.
    """
    names = sorted(set(COUNTRY_CODES.values()))
    records = distinct_records(read_extract(spark, base_dir, CUSTOMERS)).select(
        clean_text("country").alias("spelling"), standardize_country("country").alias("country"),
        F.nullif(F.regexp_extract("phone", r"^\s*\+([0-9]{1,3})", 1), F.lit("")).alias("code"),
    ).where("spelling is not null")
    is_known = F.col("country").isin(*names)
    codes = _calling_codes(records.where(is_known & F.col("code").isNotNull()), names)

    per_code = records.where(~is_known).groupBy("spelling", "code").agg(F.count(F.lit(1)).alias("n"))
    heard = per_code.join(F.broadcast(codes), "code", "left")
    customers = [F.coalesce(F.sum(F.col("n") * F.get("says", F.lit(i))), F.lit(0.0)) for i in range(len(names))]
    unknown = heard.groupBy("spelling").agg(F.sum("n").alias("records"), F.array(*customers).alias("customers"))

    apart = [(a, b) for a, x in COUNTRY_CODES.items() for b, y in COUNTRY_CODES.items() if x < y]
    chance = F.greatest(*[_similarity(F.lit(a), F.lit(b)) for a, b in apart])
    low = F.lower("spelling")
    options = []
    for i, name in enumerate(names):
        known = [k for k, v in COUNTRY_CODES.items() if v == name]
        closest = F.array_max(F.array(*[F.struct(_similarity(low, F.lit(k)).alias("similarity"), F.lit(k).alias("k")) for k in known]))
        odds = F.get("customers", F.lit(i)) + 100 * SPELLING_WEIGHT * (closest["similarity"] - chance)
        options.append(F.struct(F.least(odds, F.lit(500.0)).alias("odds"), F.lit(name).alias("country"), closest.alias("closest")))
    scored = unknown.select("spelling", "records", F.array(*options).alias("options"))
    best = F.array_max("options")
    total = F.aggregate("options", F.lit(1.0), lambda a, o: a + F.exp(o["odds"]))
    likely = scored.select("spelling", "records", best.alias("best"), (F.exp(best["odds"]) / total).alias("probability"))
    return likely.select(
        "spelling", "records",
        F.when(F.col("probability") >= LIKELY_COUNTRY, F.col("best.country")).alias("suggested_country"),
        "probability",
        F.col("best.closest.k").alias("closest_known_spelling"),
        F.col("best.closest.similarity").alias("similarity"),
    )


def product_name_key(c: F.Column) -> F.Column:
    """Name normalised for matching: lower case, no punctuation, no version suffix."""
    v = F.lower(clean_text(c))
    v = F.regexp_replace(v, r"[^\p{L}\p{N}]+", " ")
    v = F.regexp_replace(v, r"\s+v[0-9]+$", "")
    return F.trim(F.regexp_replace(v, r"\s+", " "))


def product_name_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose normalised names are equal or one typo apart, directly or through others.

    Equal names are collapsed first; the different ones are linked through
    shared typo keys, never compared pairwise.  Each member of a group with
    two or more ids is listed with the group's size and its smallest id as
    the canonical product.
    """
    dim = conformed(spark, base_dir, PRODUCTS).rows
    keyed = dim.select(
        "product_id", "product_name", product_name_key(F.col("product_name")).alias("name_key")
    ).where(F.col("name_key") != "")
    keyed = materialize(keyed)
    names = materialize(keyed.groupBy(F.col("name_key").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_first")
    ))
    groups = connected_components(names, "_first", typo_links(names, "_first", "_k")).withColumnRenamed("_first", "_f")
    placed = names.join(groups, F.col("_first") == F.col("_f"))
    sizes = placed.groupBy(F.col("component").alias("canonical_id")).agg(F.sum("_n").alias("duplicates"))
    found = join_unique(placed, "component", sizes.where(F.col("duplicates") >= 2), "canonical_id")
    return join_unique(keyed, "name_key", found.select("_k", "duplicates", "canonical_id"), "_k").select(
        "name_key", "product_id", "product_name", "duplicates", "canonical_id"
    )


ORDER_PRICE_OUTLIERS_SQL = q.with_more_ctes(
    """p AS (SELECT order_id, product_id, unit_price FROM fact_orders WHERE unit_price > 0),
m AS (SELECT product_id, count(*) AS n, median(unit_price) AS med FROM p GROUP BY product_id),
d AS (SELECT p.*, m.n, m.med, abs(p.unit_price - m.med) AS dev FROM p JOIN m USING (product_id)),
a AS (SELECT product_id, median(dev) AS mad FROM d GROUP BY product_id)""",
    """SELECT order_id, product_id, unit_price, med AS median_price, dev / mad AS score
FROM d JOIN a USING (product_id) WHERE n >= 20 AND mad > 0 AND dev > 10 * mad""",
)
