"""Aggregate a report at multiple drill levels using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label


def aggregate_drill_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    label: str = "grain",
) -> DataFrame:
    """Aggregate at each named level. Keys that a level does not use are null on its rows.

    A level without keys returns exactly one grand total row, even if the input is empty.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    groupings = {name: level for name, level in levels.items() if level}

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << position
            for position, key in enumerate(reversed(keys))
            if key not in level
        )

    level_name = first_label(
        {
            name: F.grouping_id() == grouping_id(level)
            for name, level in groupings.items()
        }
    )
    result = df.groupingSets(list(groupings.values()), *keys).agg(
        *measures, level_name.alias(label)
    )
    for name in levels.keys() - groupings.keys():
        result = result.unionByName(
            df.agg(*measures, F.lit(name).alias(label)), allowMissingColumns=True
        )
    return result.select(label, *result.columns[:-1])
