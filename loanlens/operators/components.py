"""Connected components for graphs that are too large or too skewed for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from loanlens.operators.joins import lookup
from loanlens.sources.scratch import materialize, scratch_path, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. Each iteration applies the small-star and large-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). These halve path lengths without
    adding edges and use only min aggregations and joins, so adjacency lists are never collected.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    result_path = scratch_path(edges.sparkSession, "components")
    with scratch_scope(edges.sparkSession):
        links = materialize(links.filter(col("node") != col("root")))
        while True:
            links = materialize(_compress_paths(_merge_roots(links)))
            if links.filter("moved").isEmpty():
                return materialize(links.select("node", "root"), result_path)


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _merge_roots(links: DataFrame) -> DataFrame:
    """Keep each node's smallest root and link its other roots to that one."""
    needs_merge = col("root") != col("smallest")
    return lookup(links, _min_root_per_node(links), ["node"]).select(
        when(needs_merge, col("root")).otherwise(col("node")).alias("node"),
        col("smallest").alias("root"),
        needs_merge.alias("moved"),
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's smallest parent, if it has one."""
    parents = _min_root_per_node(links).withColumnRenamed("node", "root")
    return (
        lookup(links, parents, ["root"], "left")
        .groupBy("node", coalesce("smallest", "root").alias("root"))
        .agg(bool_or(col("moved") | isnotnull("smallest")).alias("moved"))
    )
