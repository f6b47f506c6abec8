"""Connected components of a link relation, as iterated DataFrame joins.

Links come from shared attribute values.  A group of rows sharing a value is
linked as a star (every member to the group's smallest id), never as all
pairs, so edges grow linearly with rows.  Components are found by turning the
links into stars: each round moves every link closer to the smallest node it
can reach, which takes a number of rounds that grows with the logarithm of
the longest chain.  Every round is written out, so a lost executor never
replays the whole iteration, and hub nodes are joined by shuffle joins whose
large partitions Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.keys import join_unique
from landfall.sources.store import materialize


def star_edges(rows: DataFrame, node: str, attr: str) -> DataFrame:
    """(src, dst) edges linking each row's node to the smallest node of its attribute value."""
    members = rows.where(F.col(attr).isNotNull()).select(F.col(node).alias("src"), F.col(attr).alias("_a"))
    hubs = members.groupBy("_a").agg(F.min("src").alias("dst")).withColumnRenamed("_a", "_ha")
    joined = join_unique(members, "_a", hubs, "_ha")
    return joined.where(F.col("src") != F.col("dst")).select("src", "dst")


def _pointing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node (``src``) to its smaller one (``dst``)."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_stars(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return links.join(least.withColumnRenamed("src", "_at"), F.col("dst") == F.col("_at")).select(
        "src", F.least("dst", "_low").alias("dst")
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = links.join(least.withColumnRenamed("src", "_at"), F.col("src") == F.col("_at")).select(
        F.col("dst").alias("src"), F.col("_low").alias("dst")
    )
    return moved.unionByName(least.select("src", F.col("_low").alias("dst")))


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """(node, component): the component is the smallest node id it is connected to.

    ``edges`` has the columns ``src`` and ``dst``; their direction and
    repeated links don't matter.
    """
    seen = None
    links = materialize(_pointing_down(edges))
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = materialize(_pointing_down(_small_stars(_pointing_down(_large_stars(links)))))
    labels = links.select(F.col("src").alias("_member"), F.col("dst").alias("_root"))
    ids = nodes.select(node).distinct()
    return ids.join(labels, F.col(node) == F.col("_member"), "left").select(
        node, F.coalesce("_root", node).alias("component")
    )
