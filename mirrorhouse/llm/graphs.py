"""Link similar rows without enumerating all pairs, and compute connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.llm.tasks import ship_package
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.sources.storage import materialize

Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
"""Takes a block of rows and returns a function that filters candidate row indices to those matching a given row."""

# The first pass uses this many times more blocks, since that adds parallelism while replicating only the leader.
INITIAL_SPLIT_FACTOR = 8

_FOREST_SCHEMA = "group bigint, node bigint, root bigint"


def connect_within_groups(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all matching pairs within each group.

    ``members`` is a materialized table of ``(group, node, weight, centrality)`` plus the columns ``matcher`` needs.
    Each task processes one or two blocks of about ``block_weight``, skips pairs it has already connected, and emits
    at most one edge per row.

    Large groups are split into blocks, and the most central member (the *leader*) is replicated to each block.
    Near-duplicates all connect through the leader, so they are resolved in linear time. Only members not connected to
    the leader (*stragglers*) are compared across blocks, at a cost of O(stragglers * group size).
    """
    ship_package(members.sparkSession)

    def build_forest(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(matcher, tile)

    leader = F.max(F.struct("centrality", "node"))["node"].alias("leader")
    initial_block_count = _block_count(
        F.col("weight") * INITIAL_SPLIT_FACTOR, block_weight
    ).alias("blocks")
    group_stats = members.groupBy("group").agg(initial_block_count, leader)
    large_groups = materialize(group_stats.filter("blocks > 1"), "large-groups")

    is_leader = F.col("node").eqNullSafe(F.col("leader"))
    block_ids = F.when(is_leader, _all_block_ids(F.col("blocks"))).otherwise(
        F.array(_assign_block(F.coalesce("blocks", F.lit(1))))
    )
    assigned = (
        skew_join(members, large_groups, ["group"])
        .withColumn("block", F.explode(block_ids))
        .withColumn("leads", is_leader)
    )
    forest = materialize(
        assigned.groupBy("group", "block").applyInArrow(build_forest, _FOREST_SCHEMA),
        "forest",
    )
    if not large_groups.isEmpty():
        tiles = _build_straggler_tiles(members, large_groups, forest, block_weight)
        forest = forest.union(
            tiles.groupBy("group", "first", "second").applyInArrow(
                build_forest, _FOREST_SCHEMA
            )
        )
    return forest.select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node linked to another, where ``root`` is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count and
    shorten paths geometrically. Each step is materialized, so losing an executor does not recompute earlier steps.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        large_star = skew_join(
            edges, _min_neighbors(edges).withColumnRenamed("node", "root"), ["root"]
        )
        edges = materialize(
            large_star.select(
                "node", F.coalesce("lowest", "root").alias("root")
            ).distinct(),
            "edges",
        )
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = skew_join(edges, _min_neighbors(edges), ["node"], "inner")
        edges = materialize(
            small_star.select(
                source_node.alias("node"), F.col("lowest").alias("root")
            ).distinct(),
            "edges",
        )
    return edges.union(edges.select("root", "root").distinct())


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    ).groupBy("end")
    return (
        endpoints.agg(F.expr("max(points) = 1 AND count(*) > 1").alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _build_straggler_tiles(
    members: DataFrame, large_groups: DataFrame, forest: DataFrame, block_weight: int
) -> DataFrame:
    """Re-split large groups, stragglers first, and pair each straggler block with itself and all later blocks."""
    leaders = large_groups.select("group", F.col("leader").alias("root"))
    connected = (
        skew_join(forest, leaders, ["group", "root"], "left_semi")
        .select("group", "node")
        .union(leaders)
    )
    large_group_members = skew_join(members, large_groups, ["group"], "left_semi")
    flagged = large_group_members.join(
        connected.withColumn("is_led", F.lit(True)), ["group", "node"], "left"
    )
    flagged = materialize(flagged.fillna({"is_led": False}), "large-members")
    is_connected = F.col("is_led")
    weight = F.col("weight")
    block_counts = flagged.groupBy("group").agg(
        _block_count(F.when(~is_connected, weight), block_weight).alias("straggling"),
        _block_count(F.when(is_connected, weight), block_weight).alias("led"),
    )
    unconnected = F.col("straggling")
    connected = F.col("led")
    assigned = skew_join(
        flagged,
        materialize(block_counts.filter(unconnected > 0), "large-groups"),
        ["group"],
        "inner",
    ).select(
        "*",
        F.when(is_connected, unconnected + _assign_block(connected))
        .otherwise(_assign_block(unconnected))
        .alias("block"),
        F.explode(
            _all_block_ids(
                F.when(is_connected, unconnected).otherwise(unconnected + connected)
            )
        ).alias("other"),
    )
    tile_keys = {
        "first": F.least("block", "other"),
        "second": F.greatest("block", "other"),
    }
    return assigned.withColumns({**tile_keys, "leads": F.lit(False)})


def _build_spanning_forest(matcher: Matcher, tile: pa.Table) -> pa.Table:
    """Build a spanning forest of the matches within one block or between two. A leader is always its tree's root."""
    tile = tile.sort_by(
        [("block", "ascending"), ("leads", "descending"), ("node", "ascending")]
    )
    nodes = tile["node"].to_numpy()
    block_ids = tile["block"].to_numpy()
    find_matches = matcher(tile)
    second_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
    roots = np.arange(len(nodes))
    for row in range(second_block_start or len(nodes) - 1):
        start = second_block_start or row + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table(
        {"group": tile["group"], "node": nodes, "root": nodes[roots]}
    ).filter(nodes != nodes[roots])


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.least(F.ceil(F.sum(weight) / block_weight), F.count(weight))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), num_blocks - 1)
