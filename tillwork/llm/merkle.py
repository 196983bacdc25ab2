"""Merkle manifests: a root digest for a dataset and a short inclusion proof for each row.

Each source has a tree over its rows, and a top tree combines their subroots. Only every
``stride``-th level is stored. Intermediate nodes belong to aligned, fixed-size subtrees, so proof
generation recomputes them from the stored level below and keeps only the required siblings. No step
collects more than one such subtree, regardless of source size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, is_true
from tillwork.llm.corpus import assign_node_ids
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import with_running_count
from tillwork.sources.locations import Location

# The sibling digests before and after the path node at each level, from the leaf up.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

_SUBTREE_KEYS = ["tree", "subtree"]
_SETTINGS_FILE = "manifest.json"


@dataclass(frozen=True)
class TreeConfig:
    """Merkle tree settings: leaves hash ``columns``, and each node has up to ``fan_in`` children.

    Every ``stride``-th level is stored, which trades storage for hashing without affecting digests.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_in: int = 3
    stride: int = 4

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.stride < 1:
            raise ValueError(
                "a tree needs a fan-in of at least 2 and a stride of at least 1"
            )

    def leaf(self) -> Column:
        """Hash a row, encoding nulls as ``-`` and other values as ``<bytes>:<value>``."""
        values = (F.col(name).cast("string") for name in self.columns)
        fields = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256
        )

    def subtree(self) -> Column:
        """Return a node's aligned subtree index: its ancestor's position in the next stored level."""
        return F.expr(f"position div {self.fan_in**self.stride}")

    def regenerated(self, nodes: DataFrame) -> DataFrame:
        """Recompute each ``subtree`` from stored nodes, with one array per level from ``level_0``."""
        digests = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        subtrees = nodes.groupBy(*_SUBTREE_KEYS).agg(digests.alias("level_0"))
        for height in range(self.stride):
            level = F.col(f"level_{height}")
            parents = F.transform(
                F.sequence(F.lit(1), F.size(level), F.lit(self.fan_in)),
                lambda start: _combine_digests(F.slice(level, start, self.fan_in)),
            )
            next_level = F.when(_is_root(level), level).otherwise(parents)
            subtrees = subtrees.withColumn(f"level_{height + 1}", next_level)
        return subtrees

    def siblings(self) -> Column:
        """Return the proof steps from the node at ``position`` to its recomputed subtree's root."""
        steps = []
        for height in range(self.stride):
            level = F.col(f"level_{height}")
            node_index = F.expr(
                f"int(position % {self.fan_in**self.stride} div {self.fan_in**height})"
            )
            child_index = node_index % self.fan_in
            step = F.struct(
                F.slice(level, node_index - child_index + 1, child_index).alias(
                    "before"
                ),
                F.slice(level, node_index + 2, self.fan_in - 1 - child_index).alias(
                    "after"
                ),
            )
            steps.append(
                F.when(_is_root(level), _empty_proof()).otherwise(F.array(step))
            )
        return F.concat(*steps)


@dataclass(frozen=True)
class MerkleManifest:
    """The stored levels of the per-source trees and the top tree, ordered from the leaves up.

    Each level has ``tree``, ``position`` and ``digest``. ``root`` is ``None`` for an empty dataset.
    """

    shape: TreeConfig
    root: str | None
    source_levels: list[DataFrame]
    top_levels: list[DataFrame]

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``, to find which sources differ across datasets."""
        return self.top_levels[0].select(
            _source_from_tree("source_tree"), F.col("digest").alias("subroot")
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for all or given ids.

        Only the subtrees on the paths from those rows to the root are recomputed.
        """
        leaves = self.source_levels[0]
        if ids is not None:
            leaves = leaves.join(ids.select("doc_id"), "doc_id", "left_semi")
        proofs = self._proven(
            leaves.drop("digest"), self.source_levels, self._through_top
        )
        return proofs.select(
            "doc_id", _source_from_tree("tree"), "leaf", "subroot", "proof"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each row of a full or partial copy of the dataset against the root.

        Rows are matched to leaves on ``source`` and ``doc_id``. If several leaves match, one with
        an equal digest is preferred, falling back to the first. Returns the :meth:`proofs` columns
        for that leaf, the ``root``, the ``folded_root`` computed from the row's own digest, and a
        ``verified`` flag. Unmatched rows get nulls and fail verification.
        """
        scratch = ScratchTables()
        hashed = assign_node_ids(
            _build_leaves(documents, self.shape).withColumn("id_key", _id_key()),
            scratch,
        )
        leaves = self.source_levels[0].withColumn("id_key", _id_key())
        with_positions = hashed
        for name, join_keys in {"equal": ["digest"], "first": []}.items():
            join_keys = ["tree", "id_key", *join_keys]
            leaf_positions = (
                leaves.groupBy(*join_keys)
                .agg(F.min("position").alias(name))
                .hint("merge")
            )
            with_positions = join_dimension(
                with_positions, leaf_positions, join_keys, spread="node", profile=hashed
            )
        with_positions = with_positions.withColumn(
            "position", F.coalesce("equal", "first")
        )
        with_positions = scratch.replace(
            hashed, with_positions.drop("id_key", "equal", "first")
        )

        proofs = self._proven(
            with_positions, self.source_levels, self._through_top, spread="node"
        )
        return proofs.select(
            "doc_id",
            _source_from_tree("tree"),
            "leaf",
            "subroot",
            "proof",
            F.lit(self.root).cast("string").alias("root"),
            folded_root("digest", "proof").alias("folded_root"),
        ).withColumn("verified", is_true(F.col("folded_root") == F.col("root")))

    def save(self, path: str | os.PathLike) -> None:
        """Write the manifest to a new directory. Settings are written last as a completion marker."""
        location = Location(self.top_levels[0].sparkSession, path)
        trees = {"sources": self.source_levels, "top": self.top_levels}
        for name, levels in trees.items():
            for level_index, nodes in enumerate(levels):
                nodes.write.parquet(
                    f"{location.uri}/{name}-{level_index}", compression="zstd"
                )
        level_counts = {name: len(levels) for name, levels in trees.items()}
        settings = {
            "shape": asdict(self.shape),
            "root": self.root,
            "levels": level_counts,
        }
        (location / _SETTINGS_FILE).create_text(json.dumps(settings, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> MerkleManifest:
        location = Location(spark, path)
        settings = json.loads((location / _SETTINGS_FILE).read_text())
        source_levels, top_levels = (
            [
                spark.read.parquet(f"{location.uri}/{name}-{level_index}")
                for level_index in range(settings["levels"][name])
            ]
            for name in ("sources", "top")
        )
        return cls(
            TreeConfig(**settings["shape"]), settings["root"], source_levels, top_levels
        )

    def _proven(
        self,
        nodes: DataFrame,
        levels: list[DataFrame],
        add_root_proof: Callable[[DataFrame], DataFrame],
        spread: str | None = None,
    ) -> DataFrame:
        """Add the stored digest as ``leaf``, and its ``proof``, to nodes of the first level.

        If repeated nodes may skew the join, ``spread`` names a column that varies among them.
        """
        if len(levels) == 1:
            return add_root_proof(nodes)
        nodes = nodes.withColumn("subtree", self.shape.subtree())
        required_subtrees = nodes.select(*_SUBTREE_KEYS).distinct()
        ancestors = self._proven(
            required_subtrees.toDF("tree", "position"), levels[1:], add_root_proof
        )
        ancestors = ancestors.drop("leaf").withColumnRenamed("position", "subtree")

        # Use sort-merge joins: subtrees are far larger than the planner estimates from row counts.
        stored_nodes = levels[0].withColumn("subtree", self.shape.subtree())
        stored_nodes = stored_nodes.join(
            required_subtrees.hint("merge"), _SUBTREE_KEYS, "left_semi"
        )
        subtrees = self.shape.regenerated(stored_nodes).join(
            ancestors.hint("merge"), _SUBTREE_KEYS
        )
        subtrees = subtrees.hint("merge")
        joined = (
            join_dimension(nodes, subtrees, _SUBTREE_KEYS, spread=spread)
            if spread
            else nodes.join(subtrees, _SUBTREE_KEYS)
        )
        leaf_index = F.col("position") % self.shape.fan_in**self.shape.stride
        proof_columns = {
            "leaf": F.get("level_0", leaf_index.cast("int")),
            "proof": F.concat(self.shape.siblings(), "proof"),
        }
        level_columns = (f"level_{height}" for height in range(self.shape.stride + 1))
        return joined.withColumns(proof_columns).drop("subtree", *level_columns)

    def _through_top(self, roots: DataFrame) -> DataFrame:
        """Add the ``subroot`` and its ``proof`` in the top tree to the given source roots."""
        source_trees = roots.select(F.col("tree").alias("source_tree"))
        leaves = (
            self.top_levels[0]
            .drop("digest")
            .join(source_trees, "source_tree", "left_semi")
        )
        proofs = self._proven(
            leaves,
            self.top_levels,
            lambda root: root.withColumn("proof", _empty_proof()),
        )
        return proofs.select(
            F.col("source_tree").alias("tree"),
            F.lit(0).cast("bigint").alias("position"),
            F.col("leaf").alias("subroot"),
            "proof",
        )


def build_manifest(
    documents: DataFrame, config: TreeConfig = TreeConfig()
) -> MerkleManifest:
    """Build a manifest from rows with ``doc_id``, ``source`` and the configured leaf columns.

    Each source's leaves are sorted by ``doc_id``. Until one node remains, each group of ``fan_in``
    consecutive nodes is replaced by the SHA-256 of their concatenated hex digests. A shorter final
    group is hashed too, even if it has one node. The subroots, sorted bytewise by source, are
    combined into the root in the same way.

    Null sources and ids sort first. Rows with the same id are ordered by digest, and each duplicate
    row gets its own leaf. Null and empty texts hash differently, texts are hashed in full, and other
    columns are ignored. Empty input has no root and no proofs.
    """
    scratch = ScratchTables()
    hashed = assign_node_ids(_build_leaves(documents, config), scratch)
    leaves = scratch.replace(
        hashed, _assign_positions(hashed, "doc_id", "digest", "node").drop("node")
    )
    source_levels = _build_stored_levels(leaves, config, scratch)

    subroots = source_levels[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"
    )
    top_levels = _build_stored_levels(
        scratch.keep(_assign_positions(subroots, "source_tree")), config, scratch
    )
    root = top_levels[-1].first()
    return MerkleManifest(
        config, root.digest if root else None, source_levels, top_levels
    )


def folded_root(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root digest from a leaf and its proof, without access to the stored tree."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _combine_digests(
            F.concat(step.before, F.array(node), step.after)
        ),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return _combine_digests(
        F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))
    )


def _build_leaves(documents: DataFrame, config: TreeConfig) -> DataFrame:
    # The tree key is never null and preserves the sort order of the source.
    tree_key = F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    )
    return documents.select(
        tree_key.alias("tree"),
        F.col("doc_id").cast("bigint"),
        config.leaf().alias("digest"),
    )


def _source_from_tree(tree_column: str) -> Column:
    return F.when(F.col(tree_column) != "", F.substr(tree_column, F.lit(2))).alias(
        "source"
    )


def _id_key() -> Column:
    """Return ``doc_id`` as a null-safe join key."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit(""))


def _assign_positions(leaves: DataFrame, *order_by: str) -> DataFrame:
    numbered = with_running_count(leaves, "position", order_by, within=["tree"])
    return numbered.withColumn("position", F.col("position") - 1)


def _build_stored_levels(
    leaves: DataFrame, config: TreeConfig, scratch: ScratchTables
) -> list[DataFrame]:
    """Return the leaves and every ``stride``-th level above them. The last holds the tree roots."""
    (max_position,) = leaves.agg(F.max("position")).first()
    levels = [leaves]
    while max_position or len(levels) == 1:
        subtrees = config.regenerated(
            levels[-1].withColumn("subtree", config.subtree())
        )
        subtree_roots = subtrees.select(
            *_SUBTREE_KEYS, F.col(f"level_{config.stride}")[0]
        )
        levels.append(scratch.keep(subtree_roots.toDF("tree", "position", "digest")))
        max_position = (max_position or 0) // config.fan_in**config.stride
    return levels


def _is_root(level: Column) -> Column:
    """Check whether a level is the tree's root: a single node with no preceding subtrees."""
    return (F.col("subtree") == 0) & (F.size(level) == 1)


def _empty_proof() -> Column:
    return F.array().cast(PROOF_TYPE)


def _combine_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)
