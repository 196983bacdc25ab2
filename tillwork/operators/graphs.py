"""Iterative graph algorithms for finding roots, ancestors and connected components.

Pointer jumping doubles the distance covered per iteration, so a chain of a million edges takes
about twenty iterations. Loops run until convergence, with no fixed iteration limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.checkpoints import ScratchTables, materialize
from tillwork.operators.joins import join_dimension


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Replace ``parent`` with each node's ``root`` and its ``depth`` below that root.

    A node is a root if its parent is null, itself or not a known node. Nodes in a longer cycle, or
    leading into one, get nulls. ``node`` must be unique; other columns are passed through.
    """
    passthrough_cols = [name for name in edges.columns if name != "parent"]
    is_resolved = F.col("arrived")
    resolved_dfs: list[DataFrame] = []
    pointers = _advance_to_parent(edges, passthrough_cols)
    while True:
        pointers = materialize(pointers)
        resolved = pointers.filter(is_resolved)
        pending = pointers.filter(~is_resolved)
        # Every iteration resolves at least the pending node closest to a root. If none was
        # resolved, all remaining nodes are in a cycle or lead into one.
        if pending.isEmpty() or resolved.isEmpty():
            break
        hops = reduce(DataFrame.unionByName, resolved_dfs, pointers).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("ahead"),
        )
        resolved_dfs.append(resolved)
        pointers = join_dimension(pending, hops, "root", "inner", spread="node").select(
            *passthrough_cols,
            "ahead.root",
            (F.col("depth") + F.col("ahead.depth")).alias("depth"),
            "ahead.arrived",
        )
    return reduce(DataFrame.unionByName, resolved_dfs, pointers).select(
        *passthrough_cols,
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("root", "depth")),
    )


def _advance_to_parent(edges: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Point each node at its parent, or itself if none, and flag whether that is a known root."""
    edges = edges.withColumn("parent", F.nullif("parent", "node"))
    parents = edges.select(
        F.col("node").alias("parent"), F.col("parent").isNull().alias("parent_is_root")
    )
    has_parent = F.col("parent_is_root").isNotNull()
    return join_dimension(edges, parents, "parent", spread="node").select(
        *passthrough_cols,
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("root"),
        has_parent.cast("int").alias("depth"),
        F.coalesce("parent_is_root", F.lit(True)).alias("arrived"),
    )


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``ancestor``, counting each node as its own ancestor.

    Traversal follows ``parent`` links and stops at an unknown parent. Cycles are traversed once.
    """
    paths = tree.select(
        "node", F.array("node").alias("path"), F.col("parent").alias("next")
    )
    while True:
        hops = paths.select(
            F.col("node").alias("next"), F.struct("path", "next").alias("ahead")
        )
        full_path = F.coalesce(F.concat("path", "ahead.path"), "path")
        visited = F.array_distinct(full_path)
        extended_paths = join_dimension(paths, hops, "next", spread="node").select(
            "node",
            visited.alias("path"),
            F.when(F.size(visited) == F.size(full_path), F.col("ahead.next")).alias(
                "next"
            ),
        )
        paths = materialize(extended_paths)
        if paths.filter(F.col("next").isNotNull()).isEmpty():
            return paths.select("node", F.explode("path").alias("ancestor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given ``(high, low)`` edges.

    Edges must satisfy ``high > low``. The root is the component's lowest node and has no row of
    its own. In each iteration, a node takes its lowest neighbour as its parent. The edge to the
    parent is redirected to the grandparent, and every other edge to the parents of its endpoints.
    The edge count never grows, and the algorithm converges when each component is a star. See Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    """
    scratch = ScratchTables()
    edges = scratch.keep(edges.select("high", "low").distinct())
    while True:
        edges = scratch.replace(edges, _contract_edges(edges))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = join_dimension(
        edges, parents.toDF("high", "above_high"), "high", spread="low"
    )
    joined = join_dimension(
        joined, parents.toDF("low", "above_low"), "low", spread="high", profile=edges
    )

    is_parent_edge = F.col("low") == F.col("above_high")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    dst = F.coalesce("above_low", "low")
    return (
        joined.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(F.bool_or(~is_parent_edge | F.col("above_low").isNotNull()).alias("moved"))
    )
