"""Exact Jaccard matching within groups of any size, without materializing all pairs in a group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwork.llm.arrays import Vocabulary, from_lists
from tillwork.llm.corpus import with_group_totals
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.joins import join_dimension

# A block holds about this many shingles or this many sets, whichever is reached first.
_BLOCK_SHINGLES = 2**18
_BLOCK_SETS = 1024

_SLAB_COLUMNS = 4096


def find_connecting_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_ratio: tuple[int, int],
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting all components with a Jaccard match in a group.

    ``members`` has one row per ``group`` and ``node``, with its ``n_shingles`` and the ``root`` of
    its current component. Rows flagged ``outside`` are compared with every member of the group; the
    rest must share one root. Both sides are hash-partitioned into blocks, and each task computes
    the intersection sizes for a pair of blocks by matrix multiplication.
    """
    block_fraction = (
        F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS))
        / _BLOCK_SHINGLES
    )
    aggregates = [
        F.ceil(F.sum(F.when(F.col("outside"), block_fraction))).alias("rows"),
        F.ceil(F.sum(block_fraction)).alias("columns"),
        (F.min("root") < F.max("root")).alias("divided"),
    ]
    members = scratch.keep(
        with_group_totals(members, "group", aggregates, "node", having="divided")
    )
    members = join_dimension(
        members,
        shingle_sets.select("node", "shingles"),
        "node",
        "inner",
        spread="group",
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        block_ids = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        df = df.withColumn(hash_axis, F.pmod(F.xxhash64("node"), hash_axis)).withColumn(
            replicate_axis, block_ids
        )
        # Re-alias the columns, since Spark cannot cogroup DataFrames that share column references.
        return df.toDF(*df.columns).groupBy("group", "rows", "columns")

    def find_edges(outside: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_tile_edges(outside, candidates, *threshold_ratio)

    outside = group_by_tile(
        members.filter("outside"), hash_axis="rows", replicate_axis="columns"
    )
    return outside.cogroup(
        group_by_tile(members, hash_axis="columns", replicate_axis="rows")
    ).applyInArrow(find_edges, "high bigint, low bigint")


def _find_tile_edges(
    left: pa.Table, right: pa.Table, numerator: int, denominator: int
) -> pa.Table:
    """Return one edge for each root that this tile's matches connect to a lower root."""
    intersection_sizes = _compute_intersection_sizes(
        *(side["shingles"].combine_chunks() for side in (left, right))
    )
    size_sums = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy()
    rows, columns = np.nonzero(
        intersection_sizes * (numerator + denominator) >= size_sums * numerator
    )

    roots, root_indices = np.unique(
        np.append(left["root"], right["root"]), return_inverse=True
    )
    edges = root_indices[np.array([rows, len(left) + columns])]
    parents = np.arange(len(roots))
    while (edges := parents[edges[:, edges[0] != edges[1]]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_merged = roots[parents] != roots
    return pa.table({"high": roots[is_merged], "low": roots[parents][is_merged]})


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    sides = [
        (values.to_numpy().view(np.uint64), rows)
        for values, rows in map(from_lists, (left, right))
    ]
    shared_shingles = Vocabulary(np.intersect1d(sides[0][0], sides[1][0]))
    sparse_indices = [
        (rows, *shared_shingles.find(shingles)) for shingles, rows in sides
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SLAB_COLUMNS):
        width = min(_SLAB_COLUMNS, len(shared_shingles) - start)
        matrices = [np.zeros((n_rows, width), np.float32) for n_rows in sizes.shape]
        for matrix, (rows, positions, columns) in zip(matrices, sparse_indices):
            in_range = (columns >= start) & (columns < start + width)
            matrix[rows[positions[in_range]], columns[in_range] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
