"""Mix sources to target weights by capped water-filling, without Python in the tasks.

Each source is to get words in proportion to its weight.  A source can be
repeated ``max_epochs`` times at most; what a source cannot take is shared
out again among the others by weight, until no source is above its limit.

A source's target is then sampled: every document is taken as often as whole
epochs fit, and a seeded choice of documents once more for the rest.  The
choice takes documents in the order of a hash until their words reach the
rest, so a source misses its target by half a document at most, and the same
rows always give the same mix.  The place where the choice ends is found from
sums over ranges of the hash; only the rows of one range per source are ever
sorted together.

Defined results: a null text has no words; rows with a null source form a
source of their own; a source without words, or with a weight of zero, gets
nothing; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.keys import number_densely
from landfall.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in the order of their names, repeated as needed.
CYCLE = (5, 2, 1)

# Each source's hashes are cut into 2**RANGE_BITS ranges.
RANGE_BITS = 16


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def weights_by_name(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """(source, weight): weights repeat over the sources by code point, null last."""
    names = sources.select("source").distinct()
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    ranked = number_densely(names, "_rank", order, [order[0], F.substring(order[1], 1, 2)])
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("_rank") - 1, len(cycle)) + 1).cast("int"))
    return ranked.select("source", weight.cast("double").alias("weight"))


def fill_to_level(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): words to take of each source.

    The targets add up to ``share`` of all words unless every source is at
    its limit.  Each round clamps the sources that the common level lifts
    above their limit and raises the level for the others.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    total = sources.agg(F.sum("source_size") * F.lit(share), F.sum("weight")).first()
    level, clamped = (total[0] or 0.0) / (total[1] or 1.0), 0
    while True:
        above = F.col("weight") * F.lit(level) >= limit
        full, free, n = sources.agg(
            F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if n == clamped or not free:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))
        level, clamped = (total[0] - (full or 0.0)) / free, n


def repetitions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: DataFrame | None = None,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    carry: list[str] | None = None,
) -> DataFrame:
    """The columns ``carry`` with how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``.
    ``weights`` has one row (source, weight) for each source; without it the
    weights follow the sources' names (:data:`CYCLE`).
    """
    carry = [id_col] if carry is None else carry
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = docs.select(
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)],
        F.col(source_col).alias("_source"),
        word_count(text_col).alias("_size"),
        draw.alias("_draw"),
    )
    narrow = materialize(sized.select(F.col("_source").alias("source"), F.col("_size").alias("size"), F.col("_draw").alias("draw")))
    part = F.shiftright("draw", 64 - RANGE_BITS)
    ranges = materialize(narrow.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = sources.join(
        (weights or weights_by_name(sources)).withColumnRenamed("source", "_named"),
        F.col("source").eqNullSafe(F.col("_named")),
        "left",
    ).select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    targets = fill_to_level(materialize(weighted), share, max_epochs)
    epochs = F.col("target") / F.greatest("source_size", F.lit(1))
    plan = materialize(
        targets.select(
            F.col("source").alias("of"), "source_size", "target",
            F.floor(epochs).alias("whole"), ((epochs - F.floor(epochs)) * F.col("source_size")).alias("rest"),
        )
    )
    same = F.col("source").eqNullSafe(F.col("of"))

    running = Window.partitionBy("source").orderBy("part")
    last = (
        ranges.withColumn("upto", F.sum("words").over(running))
        .join(plan.select("of", "rest"), same)
        .where(F.col("upto") > F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("part", (F.col("upto") - F.col("words")).alias("before"), "rest")).alias("last"))
        .select(F.col("source").alias("of"), "last.*")
    )
    in_range = narrow.withColumn("_part", part).join(last, same & (F.col("_part") == F.col("part")))
    by_draw = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(by_draw) - F.col("size") / 2
    ends = (
        in_range.withColumn("taken", middle <= F.col("rest"))
        .groupBy(F.col("source").alias("_ended"))
        .agg(
            F.coalesce(F.max(F.when(F.col("taken"), F.col("draw"))), F.try_subtract(F.shiftleft(F.min("part"), 64 - RANGE_BITS), F.lit(1))).alias("_end")
        )
    )
    # Stored, so that Spark knows its size: as long as it is small, documents stay where they are.
    plan = materialize(plan.join(ends, F.col("of").eqNullSafe(F.col("_ended")), "left"))
    chosen = sized.join(plan, F.col("_source").eqNullSafe(F.col("of")))
    once_more = F.coalesce(F.col("_draw") <= F.col("_end"), F.lit(False)).cast("long")
    return chosen.select(
        *[F.col(f"_c{i}").alias(c) for i, c in enumerate(carry)],
        F.col("_size").alias("size"), "source_size", "target", (F.col("whole") + once_more).alias("copies"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (see :func:`repetitions`)."""
    packed = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")
    taken = repetitions(packed, carry=["_row"], **options)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.where(F.col("copies") > 0).select("_row", copies).select("_row.*")


def mixed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return repetitions(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
