"""Compute and apply row-level diffs between two snapshots of a keyed table.

A diff contains the key columns, an ``action``, and the before and after row images as the structs
``old`` and ``new``. ``old`` is null for inserts and ``new`` is null for deletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillwork.functions.columns import first_label
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_clustered_selection, anti_join_keys
from tillwork.operators.sizing import is_small

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def row_digest(df: DataFrame) -> Column:
    """Return a null-safe 64-bit hash of the entire row, including nested values."""
    return F.xxhash64(*_null_safe_hash_inputs(F.struct("*"), df.schema))


def diff_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], is_prefiltered: bool = False
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``.

    Keys must be unique and non-null, and the first key column must be an integer. Comparison is
    null-safe, and a column missing from one snapshot is treated as null. Large snapshots are first
    compared by one checksum per value of the first key, so only groups with changes are shuffled.
    Set ``is_prefiltered`` to skip this step if the inputs contain only those groups already.
    """
    schema_df = old.limit(0).unionByName(new.limit(0), allowMissingColumns=True)
    snapshots = [
        schema_df.unionByName(df, allowMissingColumns=True) for df in (old, new)
    ]
    if not is_prefiltered and not any(map(is_small, snapshots)):
        snapshots = [
            schema_df.unionByName(df)
            for df in _filter_to_changed_keys(*snapshots, keys)
        ]
    old, new = (
        df.select(*keys, F.struct("*").alias(side))
        for df, side in zip(snapshots, ("old", "new"))
    )
    return _build_diff(old.join(new, list(keys), "full"), keys)


def compact_diffs(diffs: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge consecutive diffs into one, dropping rows with no net change."""
    net_images = diffs.groupBy(*keys).agg(
        F.min_by("old", order).alias("old"), F.max_by("new", order).alias("new")
    )
    return _build_diff(net_images, keys)


def apply_diff(rows: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a diff's upserts and deletes to ``rows``. This operation is idempotent."""
    unchanged = anti_join_keys(rows, diff.select(*keys))
    return unchanged.unionByName(get_row_images(diff, "new"), allowMissingColumns=True)


def get_row_images(diff: DataFrame, side: str, *columns: Column) -> DataFrame:
    """Return the ``old`` or ``new`` row images, plus any extra columns derived from the diff."""
    return diff.filter(F.col(side).isNotNull()).select(f"{side}.*", *columns)


def _build_diff(row_images: DataFrame, keys: Sequence[str]) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    action = first_label({INSERT: old.isNull(), DELETE: new.isNull()}, UPDATE)
    return row_images.filter(~old.eqNullSafe(new)).select(
        *keys, action.alias("action"), old, new
    )


def _filter_to_changed_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Filter both snapshots to first-key values with changes, sharing one join and size check."""
    changed_ids = materialize(_find_changed_ids(old, new, keys[0]))
    tagged = old.withColumn("_is_new", F.lit(False)).union(
        new.withColumn("_is_new", F.lit(True))
    )
    affected = join_clustered_selection(
        tagged, changed_ids, keys[0], "left_semi", spread=keys
    )
    return [
        affected.filter(F.col("_is_new") == is_new).drop("_is_new")
        for is_new in (False, True)
    ]


def _find_changed_ids(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Find changed ids by XORing row hashes. Unchanged rows cancel out, mostly map-side."""
    combined = old.union(new)
    digests = combined.select(key, row_digest(combined).alias("digest"))
    checksums = digests.groupBy(key).agg(F.bit_xor("digest").alias("digest"))
    return checksums.filter(F.col("digest") != 0).select(key)


def _null_safe_hash_inputs(value: Column, kind: DataType) -> list[Column]:
    """Return the hash inputs for a value, with explicit null flags.

    Spark's hash functions skip nulls, so (1, null) and (null, 1) would otherwise collide.
    """
    if isinstance(kind, StructType):
        parts = [
            part
            for field in kind
            for part in _null_safe_hash_inputs(value[field.name], field.dataType)
        ]
    elif isinstance(kind, ArrayType):
        parts = [
            F.transform(
                value,
                lambda item: F.xxhash64(
                    *_null_safe_hash_inputs(item, kind.elementType)
                ),
            )
        ]
    else:
        parts = [value]
    return [value.isNull(), *parts]
