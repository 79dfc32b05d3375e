"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import checkpoint


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node of its connected component.

    Roots themselves are not listed. The number of iterations grows with the logarithm of the component size. Neighbours
    are only aggregated to their minimum and never collected, so a node may have any degree.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links_df = checkpoint(directed_df.filter("node <> root").distinct())
    while not _is_star_forest(links_df):
        links_df = checkpoint(_small_star(_large_star(links_df)))
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root also appears in the ``node`` column."""
    endpoints_df = links_df.select("node", F.lit(True).alias("is_leaf")).union(
        links_df.select("root", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_leaf AND links > 1").count() == 0


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood."""
    # Spark splits a skewed join key only when both sides are plain shuffles, so checkpoint the aggregate first.
    min_neighbours_df = checkpoint(
        links_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return links_df.join(min_neighbours_df, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = links_df.groupBy("node").agg(F.min("root").alias("least"))
    relinked_df = (
        links_df.join(min_neighbours_df, "node")
        .filter("root <> least")
        .select("root", "least")
    )
    return min_neighbours_df.union(relinked_df).toDF("node", "root").distinct()
