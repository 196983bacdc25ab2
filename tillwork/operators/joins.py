"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Most dimensions here are aggregates on the join key (latest cost per product, first row per
order), which AQE does not split, so these joins salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import Names, as_names, or_zero
from tillwork.operators.bitmaps import filter_by_bitmaps
from tillwork.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    find_hot_key_hashes,
    is_small,
    is_safely_broadcastable,
    measured_size_fits_broadcast,
    proves_small,
    row_bytes,
    get_shuffle_partitions,
)

# Join types that keep only matched fact rows.
JoinType = Literal["inner", "left_semi"]

_SALT_BUCKETS_PER_PARTITION = 4

# Ids are grouped into blocks of 2**_BLOCK_BITS. Up to _MAX_BLOCKS blocks are collected and merged
# into at most _MAX_RANGES ranges, since the scan tests every row against all range predicates.
_BLOCK_BITS = 16
_MAX_BLOCKS = 4096
_MAX_RANGES = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Names,
    how: str = "left",
    *,
    spread: Names,
    profile: DataFrame | None = None,
    measure: bool = False,
) -> DataFrame:
    """Join facts to a dimension that has one row, or a few, per key.

    A small dimension is left for Spark to broadcast. Otherwise, fact rows with a hot key are salted
    by the ``spread`` columns, which should vary within a key, and the matching dimension rows are
    replicated to every salt bucket. If the facts are expensive to compute, pass their source table
    as ``profile`` for hot key detection. Set ``measure`` to verify Spark's size estimate first;
    the dimension should then have a flat schema and be cheap to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched dimension rows, as a {how} join does"
        )
    keys = as_names(on)
    can_broadcast = proves_small if measure else is_small
    if can_broadcast(dimension):
        return facts.join(dimension, keys, how)
    if measure:
        dimension = dimension.hint("merge")
    return _salted_join(facts, dimension, keys, how, spread, profile)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread: tuple[str, str],
    profile: tuple[DataFrame, DataFrame] | None = None,
    measure: bool = False,
) -> DataFrame:
    """Inner-join two DataFrames that may both have duplicate keys, returning every match.

    Like :func:`join_dimension`, but ``spread`` and ``profile`` are (left, right) pairs, and a key
    is salted on whichever side it is hot.
    """
    can_broadcast = proves_small if measure else is_small
    if can_broadcast(left) or can_broadcast(right):
        return left.join(right, key)
    if measure:
        right = right.hint("merge")
    hot_left, hot_right = (
        find_hot_key_hashes(side, [key], with_nulls=False)
        for side in profile or (left, right)
    )
    hot_right = sorted(set(hot_right) - set(hot_left))
    if not hot_left and not hot_right:
        return left.join(right, key)
    key_hash = _key_hash(left, [key])
    left = _add_salt(
        left, key_hash, dealt=hot_left, spread=spread[0], repeated=hot_right
    )
    right = _add_salt(
        right, key_hash, dealt=hot_right, spread=spread[1], repeated=hot_left
    )
    return left.join(right, [key, "_slice"]).drop("_slice")


def join_selection(
    facts: DataFrame,
    selection: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    spread: Names,
) -> DataFrame:
    """Join facts to a filtered subset of a large table with one row per key.

    Spark cannot estimate the filter's selectivity and would shuffle all the facts, so the selection
    is measured first. It must have a flat schema and be cheap to compute. Its key range is pushed
    down to the fact scan: ids increase over time, so a report on one month skips the files of other
    months. The selection is broadcast if it fits. Otherwise both sides are shuffled, regardless of
    Spark's size estimates, and hot keys are salted as in :func:`join_dimension`.

    A ``left_semi`` join only filters, so Spark can push it below the joins that produce the facts.
    If its ids are too many to broadcast as rows, a bitmap filter is tried before a shuffle.
    """
    if _can_skip_size_check(facts, selection, how):
        return facts.join(selection, key, how)
    spark = facts.sparkSession
    min_key, max_key, row_count, size_bytes = selection.agg(
        F.min(key), F.max(key), F.count("*"), or_zero(F.sum(row_bytes(selection)))
    ).first()
    facts = facts.filter(F.col(key).between(min_key, max_key))
    if fits_broadcast(spark, row_count, size_bytes):
        return facts.join(F.broadcast(selection), key, how)
    if (
        how == "left_semi"
        and (matched := filter_by_bitmaps(facts, selection, key, how)) is not None
    ):
        return matched
    # A shuffle hash join avoids sorting the facts but cannot spill, so build partitions must be small.
    can_hash_join = size_bytes <= get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)
    selection = selection.hint("shuffle_hash" if can_hash_join else "merge")
    return _salted_join(facts, selection, [key], how, spread)


def join_clustered_selection(
    facts: DataFrame,
    selection: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    spread: Names,
) -> DataFrame:
    """Run :func:`join_selection` on clustered integer keys, such as those of a day's changes.

    One old document among recent ones would make a single key range span the whole table, so
    several range predicates are pushed down instead, skipping the largest gaps between keys.
    """
    if is_small(facts):
        return join_selection(facts, selection, key, how, spread=spread)
    blocks = selection.dropna(subset=key).groupBy(F.shiftright(key, _BLOCK_BITS))
    blocks = sorted(
        row[1:] for row in blocks.agg(F.min(key), F.max(key)).take(_MAX_BLOCKS + 1)
    )
    if 1 < len(blocks) <= _MAX_BLOCKS:
        gap_indices = sorted(
            range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
        )
        bounds = pairwise([0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(blocks)])
        ranges = (
            F.col(key).between(blocks[start][0], blocks[end - 1][1])
            for start, end in bounds
        )
        facts = facts.filter(reduce(or_, ranges))
    return join_selection(facts, selection, key, how, spread=spread)


def anti_join_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the fact rows with no match in ``keys``.

    ``keys`` must have a flat schema and be cheap to compute. It is always measured, because Spark
    greatly underestimates the size of key columns selected from a wide table.
    """
    if measured_size_fits_broadcast(keys):
        return facts.join(F.broadcast(keys), keys.columns, "left_anti")
    key, *other_keys = keys.columns
    if (
        not other_keys
        and (unmatched := filter_by_bitmaps(facts, keys, key, "left_anti")) is not None
    ):
        return unmatched
    return facts.join(keys.hint("merge"), keys.columns, "left_anti")


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to a join's right side unless verified small. Needs a flat schema."""
    return df if proves_small(df) else df.hint("merge")


def _can_skip_size_check(facts: DataFrame, selection: DataFrame, how: JoinType) -> bool:
    """Return whether the facts are too small for file skipping to help and a broadcast is safe."""
    return is_small(facts) and (
        is_safely_broadcastable(selection)
        or (how == "inner" and is_safely_broadcastable(facts))
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    spread: Names,
    profile: DataFrame | None = None,
) -> DataFrame:
    profile = facts if profile is None else profile
    # In joins that drop unmatched facts, null keys are filtered out before the shuffle.
    hot_hashes = find_hot_key_hashes(
        profile, keys, with_nulls=how in ("left", "left_anti")
    )
    if not hot_hashes:
        return facts.join(dimension, keys, how)
    key_hash = _key_hash(facts, keys)
    facts = _add_salt(facts, key_hash, dealt=hot_hashes, spread=spread)
    dimension = _add_salt(dimension, key_hash, repeated=hot_hashes)
    return facts.join(dimension, [*keys, "_slice"], how).drop("_slice")


def _key_hash(df: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys after casting them to their types in ``df``, as hashes depend on type."""
    dtypes = dict(df.dtypes)
    return F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))


def _add_salt(
    df: DataFrame,
    key_hash: Column,
    dealt: Sequence[int] = (),
    spread: Names = (),
    repeated: Sequence[int] = (),
) -> DataFrame:
    """Add the salt column ``_slice``.

    Rows whose key hash is in ``dealt`` are hashed to one bucket by ``spread``, those in
    ``repeated`` are replicated to every bucket, and all others get bucket 0. The salt is
    deterministic, so a retried task sends each row to the same partition.
    """
    buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt = F.lit(0)
    if dealt:
        salt = F.when(
            key_hash.isin(*dealt), F.pmod(F.hash(*as_names(spread)), buckets)
        ).otherwise(0)
    if repeated:
        max_salt = F.when(key_hash.isin(*repeated), buckets - 1).otherwise(salt)
        salt = F.explode(F.sequence(salt, max_salt))
    return df.withColumn("_slice", salt)
