"""Connected components of a link table, without gathering links anywhere.

Alternates two rewrites of the links until only stars are left: every vertex hands
its larger neighbours to its smallest neighbour, then every vertex moves itself
and its smaller neighbours there. Each rewrite is a grouped minimum and a join,
so a vertex with very many links is pre-aggregated and its join partition can be
split. A few rounds leave one star per component, centred on its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex.

    ``links`` has two integer columns, in any order and with repeats; links
    with a null end and links from a vertex to itself are ignored. Returns
    ``node`` and ``component`` (the smallest vertex it can reach), one row per
    linked vertex; no rows for an empty table.
    """
    checkpoint_root(links.sparkSession)
    a, b = (links[name] for name in links.columns[:2])
    links = _state(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")))
    while not _are_stars(links):
        links = _state(_to_smallest(_larger_to_smallest(links)))
    centres = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(centres)


def _state(links: DataFrame) -> DataFrame:
    """Distinct links in a reliable checkpoint."""
    return links.distinct().checkpoint()


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex has either one smaller neighbour or only larger ones: then nothing is left to rewrite."""
    ends = (links.select("node", F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
            .unionByName(links.select(F.col("other").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))))
    return (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
            .where("smaller > 0 and smaller + larger > 1").isEmpty())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return (both.join(smallest, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = (links.join(smallest, "node").where(F.col("other") != F.col("smallest"))
             .select(F.col("other").alias("node"), F.col("smallest").alias("other")))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "other"))
