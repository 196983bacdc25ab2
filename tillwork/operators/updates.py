"""Join-based updates that return the updated table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillwork.functions.columns import Names, as_names
from tillwork.operators.joins import join_dimension
from tillwork.operators.sizing import is_small


def update_rows(
    table: DataFrame,
    changes: DataFrame,
    on: Names,
    assignments: Mapping[str, Column],
    *,
    spread: str | None = None,
) -> DataFrame:
    """Apply the assignments to rows with a match in ``changes``, leaving other rows unchanged.

    ``changes`` must have one row per key, which assignments can reference as the struct ``change``.
    Column order and types are preserved. If the table has duplicate keys, set ``spread`` to a
    column that varies within a key so that hot keys can be salted.
    """
    keys = as_names(on)
    changes = changes.select(*keys, F.struct(*changes.columns).alias("change"))
    joined = (
        join_dimension(table, changes, keys, spread=spread)
        if spread
        else table.join(changes, keys, "left")
    )

    def update_column(name: str, value: Column) -> Column:
        target_type = table.schema[name].dataType
        value = (
            value.cast(target_type) if isinstance(target_type, AtomicType) else value
        )
        return F.when(F.col("change").isNotNull(), value).otherwise(F.col(name))

    return joined.withColumns(
        {name: update_column(name, value) for name, value in assignments.items()}
    ).select(*table.columns)


def update_rows_in_range(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
    *,
    spread: str | None = None,
) -> DataFrame:
    """Run :func:`update_rows` on a non-null key that increases over time.

    Changes mostly affect recent rows. When they are too large to broadcast, only rows within
    their key range are shuffled, and the rest of the table bypasses the join.
    """
    if is_small(changes) or is_small(table):
        return update_rows(table, changes, key, assignments, spread=spread)
    min_key, max_key = changes.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return table
    in_range = F.col(key).between(min_key, max_key)
    updated = update_rows(
        table.filter(in_range), changes, key, assignments, spread=spread
    )
    return updated.unionByName(table.filter(~in_range))
