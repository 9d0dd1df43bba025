"""Distributed near-duplicate detection for embeddings using LSH collision counting.

A window on a random projection contains a fixed fraction of all vectors, so counting collisions
over a whole table would be quadratic. They are counted within LSH buckets (``cell``) instead: each
of several hash tables (``division``) groups vectors by the signs of a few additional projections.
Cells stay small as the data grows, and the number of hash tables is calibrated together with the
collision count.

Skew is handled without dropping rows. Identical vectors are deduplicated before the search. Vectors
within half the threshold angle of an anchor all match by the triangle inequality, so the edges of
such a clique are counted without pairwise comparison. The rest of a skewed cell is split into
tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanlens.llm.collisions import CollisionTest, random_lines, normalize_vectors
from loanlens.llm.graph import group_roots, local_connected_components
from loanlens.llm.ragged import row_lists
from loanlens.llm.runtime import ship_library
from loanlens.operators.joins import lookup
from loanlens.sources.scratch import materialize

_CELL_KEY = ["division", "cell"]


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    n_lines: int = 32,
    cell_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors in ``embedding`` match if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives; a pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs almost always. For each input row,
    ``component_id`` is the smallest id in its connected component; the row with that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, and
    neither do rows with a null id or vectors of different dimensions. Duplicate rows are counted
    like any other identical vectors.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    ship_library(vectors.sparkSession)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = df.withColumn("embedding", when(_is_valid_vector(), col("embedding")))
    step_recall = math.sqrt(recall)
    cells = _assign_cells(
        *_cell_layout(vectors.count() / cell_rows, threshold, step_recall), seed + 1
    )
    points = df.dropna().groupBy("embedding")
    points = points.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    points = materialize(points.withColumn("cells", cells))
    tile_rows = 2 * cell_rows
    points, skewed_cells = _find_skewed_cells(points, threshold, tile_rows)

    collision_test = CollisionTest.calibrated(threshold, step_recall, n_lines, seed)

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, collision_test)

    tiles = _replicate_to_tiles(points, skewed_cells, tile_rows).groupBy(
        *_CELL_KEY, "first", "second"
    )
    tile_edges = materialize(
        tiles.applyInArrow(link_tile, "node long, n_links long, root long")
    )
    edges = tile_edges.unionByName(_clique_links(points))
    roots = group_roots(edges.filter("node != root").select("node", "root"))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = lookup(
        lookup(points, degrees, ["node"], "left"), roots, ["node"], "left"
    )
    component_id = coalesce("root", "node", "vec_id")
    return lookup(df, node_stats, ["embedding"], "left").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _cell_layout(n_cells: float, threshold: float, recall: float) -> tuple[int, int]:
    """Return the bits per hash table and the number of tables needed to achieve ``recall``."""
    n_bits = math.ceil(math.log2(max(n_cells, 1)))
    p_miss = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
    return n_bits, math.ceil(math.log(1 - recall, p_miss)) if p_miss else 1


def _assign_cells(n_bits: int, n_tables: int, seed: int) -> Column:
    @arrow_udf("array<long>")
    def hash_to_cells(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.zeros((len(embeddings), n_tables), np.int64)
        for rows, vectors in _unit_vectors_by_dimension(embeddings):
            signs = (
                vectors @ random_lines(vectors.shape[1], n_tables * n_bits, seed).T > 0
            )
            hashes = signs.reshape(len(vectors), n_tables, n_bits) @ (
                1 << np.arange(n_bits)
            )
            cell_ids[rows] = vectors.shape[1] << n_bits | hashes
        return row_lists(cell_ids)

    return hash_to_cells("embedding")


def _explode_cells(points: DataFrame) -> DataFrame:
    return points.select("*", posexplode("cells").alias(*_CELL_KEY))


def _find_skewed_cells(
    points: DataFrame, threshold: float, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with a nullable ``clique`` column, and the cells over ``limit`` points.

    Each skewed cell has its size (``n_points``), its largest clique (``core``) and the number of
    its points in that clique (``n_core``).
    """
    sizes = _explode_cells(points).groupBy(*_CELL_KEY).agg(count("*").alias("n_points"))
    skewed_cells = materialize(sizes.filter(col("n_points") > limit))
    null_long = lit(None).cast("long")
    if skewed_cells.isEmpty():
        empty_df = skewed_cells.withColumns({"core": null_long, "n_core": null_long})
        return points.withColumn("clique", null_long), empty_df

    members = _clique_members(
        lookup(_explode_cells(points), skewed_cells, _CELL_KEY), threshold
    )
    points = materialize(lookup(points, members, ["embedding"], "left"))
    clique_sizes = (
        _explode_cells(points)
        .filter(isnotnull("clique"))
        .groupBy(*_CELL_KEY, "clique")
        .count()
    )
    largest_cliques = clique_sizes.groupBy(*_CELL_KEY).agg(
        max_by("clique", "count").alias("core"), F.max("count").alias("n_core")
    )
    return points, materialize(lookup(skewed_cells, largest_cliques, _CELL_KEY, "left"))


def _clique_members(skewed_points: DataFrame, threshold: float) -> DataFrame:
    """Map each ``embedding`` within half the threshold angle of an anchor to its ``clique``.

    A cell's anchor is the member with the smallest node hash. The hash is the same in every hash
    table, so a dense cluster ends up as a single clique.
    """

    @arrow_udf("double")
    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        similarities = np.zeros(len(first))
        for (rows, left), (_, right) in zip(
            _unit_vectors_by_dimension(first), _unit_vectors_by_dimension(second)
        ):
            similarities[rows] = (left * right).sum(axis=1)
        return pa.array(similarities)

    anchor = F.min(struct(xxhash64("node").alias("lot"), "node", "embedding"))
    anchors = materialize(skewed_points.groupBy(*_CELL_KEY).agg(anchor.alias("anchor")))
    is_near = (
        cosine("embedding", "anchor.embedding") > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    members = lookup(skewed_points, anchors, _CELL_KEY).filter(is_near)
    return members.groupBy("embedding").agg(
        min_by("anchor.node", "anchor.lot").alias("clique")
    )


def _replicate_to_tiles(
    points: DataFrame, skewed_cells: DataFrame, tile_rows: int
) -> DataFrame:
    """Salt cells into blocks and replicate each point to every tile (block pair) of its block.

    Blocks of a cell's largest clique have negative ids and are never paired with each other.
    """
    n_core = zeroifnull("n_core")
    n_core_blocks = ceil(n_core / tile_rows)
    n_other_blocks = coalesce(ceil((col("n_points") - n_core) / tile_rows), lit(1))
    salt = xxhash64("embedding")
    in_core = coalesce(col("clique") == col("core"), lit(False))
    cell_points = lookup(
        _explode_cells(points), skewed_cells, _CELL_KEY, "left"
    ).filter(n_other_blocks > 0)
    block = when(in_core, -1 - pmod(salt, n_core_blocks)).otherwise(
        pmod(salt, n_other_blocks)
    )
    paired_blocks = sequence(
        when(in_core, 0).otherwise(-n_core_blocks), n_other_blocks - 1
    )
    replicated_df = cell_points.select(
        *points.columns,
        *_CELL_KEY,
        block.alias("part"),
        explode(paired_blocks).alias("partner"),
    )
    return replicated_df.withColumns(
        {"first": least("part", "partner"), "second": greatest("part", "partner")}
    )


def _link_tile(tile: pa.Table, collision_test: CollisionTest) -> pa.Table:
    """Return each matched point in a tile with its tile-local edge count and component root.

    To avoid double counting, a pair only counts in the first hash table where it shares a cell.
    """
    first, second, table_index = (
        tile[name][0].as_py() for name in ("first", "second", "division")
    )
    tile = tile.sort_by("node")
    left, right = (
        np.flatnonzero(tile["part"].to_numpy() == block) for block in (first, second)
    )
    pair_mask = (left[:, None] < right) | (first != second)
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    pair_mask &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    for cell_ids in _to_matrix(tile["cells"].combine_chunks()).T[:table_index]:
        pair_mask &= cell_ids[left, None] != cell_ids[right]
    if pair_mask.any():
        unit_vectors = normalize_vectors(_to_matrix(tile["embedding"].combine_chunks()))
        pair_mask = collision_test.links(
            unit_vectors[left], unit_vectors[right], pair_mask
        )

    rows, columns = np.nonzero(pair_mask)
    left = left[rows]
    right = right[columns]
    nodes = tile["node"]
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes.take(local_connected_components(len(tile), left, right))
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _clique_links(points: DataFrame) -> DataFrame:
    members = points.filter(isnotnull("clique")).select("node", "copies", "clique")
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("n_members"))
    joined_df = lookup(members, clique_sizes, ["clique"])
    return joined_df.selectExpr(
        "node", "n_members - copies AS n_links", "clique AS root"
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = embeddings.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, normalize_vectors(_to_matrix(embeddings.take(rows)))
