"""Top-N selection, row numbers and running totals without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, is_true, or_zero
from tillwork.operators.checkpoints import materialize
from tillwork.operators.sizing import find_hot_key_hashes


def get_top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``place``. Tasks emit only their local top N."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. For the latest row, use ``F.desc``, which sorts nulls last."""
    return get_top_rows_per_key(df, keys, order_by, 1).drop("place")


def with_running_count(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Add an inclusive running count of all rows, or of those matching ``where``."""
    increment = F.lit(1) if where is None else is_true(where).cast("int")
    return with_running_totals(df, {output_col: increment}, order_by, within)


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in ``amounts``.

    ``order_by`` must be unique in each ``within`` group, and the ``within`` columns must be
    non-null. Rows are range-partitioned, and each partition adds the totals of the preceding
    partitions to its local running sum, so a group of any size is processed in parallel.
    """
    # Range boundaries can change between evaluations, so materialize to keep them stable.
    partitioned = df.repartitionByRange(*within, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    keys = [*within, "_range"]

    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset row per partition.
    preceding = Window.partitionBy(*within).orderBy("_range")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {f"_before_{name}": amount for name, amount in amounts.items()}
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in offset_cols.items()))
        .select(
            *keys, *(F.sum(name).over(preceding).alias(name) for name in offset_cols)
        )
        .dropna(how="all", subset=list(offset_cols))
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (or_zero(f"_before_{name}") + or_zero(F.sum(amount).over(window))).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned.join(F.broadcast(offsets), keys, "left").select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number per group, splitting groups across tasks if any key is hot."""
    if find_hot_key_hashes(df, within):
        return with_running_count(df, output_col, order_by, within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_col, row_number.cast("bigint"))
