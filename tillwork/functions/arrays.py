"""Column expressions for arrays of structs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def select_fields(array_col: str, *fields: str) -> Column:
    """Select fields from an array of structs in a form that allows nested schema pruning."""
    return F.arrays_zip(
        *(F.col(f"{array_col}.{field}").alias(field) for field in fields)
    )


def latest_element(array_col: str, *order_by: str) -> Column:
    """Return the element with the greatest ``order_by`` values, breaking ties by highest index.

    Elements with a null in any of those fields are ignored. Returns null if none remain.
    """

    def with_sort_key(element: Column, position: Column) -> Column:
        sort_keys = [element[field].alias(field) for field in order_by]
        has_all_keys = reduce(and_, (element[field].isNotNull() for field in order_by))
        return F.when(
            has_all_keys,
            F.struct(*sort_keys, position.alias("position"), element.alias("element")),
        )

    return F.array_max(F.transform(array_col, with_sort_key))["element"]
