"""Current costs and prices, computed once for all products from their history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import Names
from tillwork.model.documents import LINE_KEY, join_product_attributes
from tillwork.operators.joins import join_dimension
from tillwork.sources.schemas import STORED_QUANTITY
from tillwork.sources.tables import Tables

# History rows of these kinds are measurements. All other kinds are catalog changes.
MEASUREMENT_KINDS = ("COST", "PRICE", "COUNT")

# Maps each rate to its history row kind and the ordering columns used to select the maximum row.
# The amount is the final tiebreaker, and nulls sort lowest.
_RATE_DEFINITIONS = {
    "cost": ("COST", ("logged_at",)),
    "price": ("PRICE", ("logged_at", "list_no")),
    "list_price": ("PRICE", ("list_no", "logged_at")),
}


def get_current_rates(tables: Tables, *rates: str) -> DataFrame:
    """Compute any of ``cost``, ``price`` and ``list_price`` per ``product_id`` in a single pass.

    ``price`` is the latest to take effect; ``list_price`` comes from the highest-numbered list.
    """
    kinds = sorted({_RATE_DEFINITIONS[rate][0] for rate in rates})
    history = tables["product_history"].filter(F.col("kind").isin(kinds))
    return history.groupBy("product_id").agg(*map(_latest_amount, rates))


def get_unit_costs(tables: Tables) -> DataFrame:
    """Return the current ``unit_cost`` per product. Margins use it regardless of sale date."""
    return get_current_rates(tables, "cost").withColumnRenamed("cost", "unit_cost")


def with_unit_cost(tables: Tables, lines: DataFrame) -> DataFrame:
    """Replace each document line's stored ``unit_cost`` with the current one."""
    return convert_cost_to_traded_unit(
        tables, join_product_attributes(tables, lines, get_unit_costs(tables)), LINE_KEY
    )


def convert_cost_to_traded_unit(
    tables: Tables, df: DataFrame, spread: Names = "unit_cost"
) -> DataFrame:
    """Convert each row's ``unit_cost`` to the cost per traded ``unit``.

    Costs are stored per stock unit. The optional ``unit_factors`` table gives the number of stock
    units per box or pack of a product; a missing factor defaults to one. The ``spread`` columns
    should vary within a product so that skewed keys can be distributed across tasks.
    """
    if "unit_factors" not in tables:
        return df
    join_keys = ["product_id", "unit"]
    factors = (
        tables["unit_factors"].groupBy(*join_keys).agg(F.max("factor").alias("factor"))
    )
    converted_cost = F.col("unit_cost") * F.coalesce("factor", F.lit(1))
    return (
        join_dimension(
            df, factors, join_keys, spread=spread, profile=tables["doc_lines"]
        )
        .withColumn("unit_cost", converted_cost.cast(STORED_QUANTITY))
        .select(*df.columns)
    )


def _latest_amount(rate: str) -> Column:
    kind, order_columns = _RATE_DEFINITIONS[rate]
    candidate = F.when(F.col("kind") == kind, F.struct(*order_columns, "amount"))
    return F.max(candidate)["amount"].alias(rate)
