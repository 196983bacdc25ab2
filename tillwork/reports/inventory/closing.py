"""Month-end stock quantities and valuation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.functions.dates import month_of
from tillwork.functions.money import (
    extended_amount,
    sum_quantity,
    to_amount,
    to_quantity,
)
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import (
    is_confirmed,
    get_document_lines,
    get_live_documents,
)
from tillwork.model.products import is_kit
from tillwork.model.stock import STOCK_IN, STOCK_OUT, with_stock
from tillwork.scope import DEFAULT_AS_OF, Period, Scope
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

_PRODUCT_MONTH_KEY = ["product_id", "month"]


def month_end_stock(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    months: int = 25,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return movements and closing quantity per item and month, valued at the month-end cost.

    Covers the last ``months`` months through the month of ``as_of``, including months with no
    movements. Closing quantities are calculated backward from the current stock on hand.
    Publishes ``month_end_stock``.
    """
    tables = open_tables(spark, source)
    year, month = divmod(12 * as_of.year + as_of.month - months, 12)
    first_month = date(year, month + 1, 1)
    # Bucket all later movements into one extra month, dropped after the backward calculation.
    overflow_month = F.add_months(F.lit(first_month), months)

    items = with_stock(
        tables, tables["products"].filter(~is_kit()).select("product_id")
    )
    month_spine = F.explode(
        F.sequence(F.lit(first_month), overflow_month, F.expr("INTERVAL 1 MONTH"))
    )
    monthly_stock = (
        items.select("product_id", "on_hand", month_spine.alias("month"))
        .join(
            _monthly_movements(tables, first_month, overflow_month),
            _PRODUCT_MONTH_KEY,
            "left",
        )
        .join(_monthly_costs(tables, first_month), _PRODUCT_MONTH_KEY, "left")
    )
    product_window = Window.partitionBy("product_id")
    later_months_window = product_window.orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_net_flow = F.sum(or_zero("inflow") - or_zero("outflow")).over(
        later_months_window
    )
    monthly_stock = monthly_stock.select(
        *_PRODUCT_MONTH_KEY,
        or_zero("inflow"),
        or_zero("outflow"),
        to_quantity(F.col("on_hand") - or_zero(to_quantity(later_net_flow))).alias(
            "closing"
        ),
        F.max("last_cost")
        .over(product_window.orderBy("month"))["amount"]
        .alias("unit_cost"),
    )
    monthly_stock = monthly_stock.withColumn(
        "stock_value", to_amount(extended_amount("closing", "unit_cost"))
    )
    return publish_table(
        "month_end_stock",
        monthly_stock.filter(F.col("month") < overflow_month),
        out_dir,
    )


def _monthly_movements(
    tables: Tables, first_month: date, overflow_month: Column
) -> DataFrame:
    effect = F.col("effect")
    movement_headers = (
        get_live_documents(tables, scope=Scope(Period(first_month)))
        .filter(is_confirmed())
        .join(get_current_codes(tables, "OPERATION", "op", effect="tag"), "op")
        .filter(effect.isin(STOCK_IN, STOCK_OUT))
    )
    return (
        get_document_lines(
            tables,
            movement_headers,
            "effect",
            F.least(month_of("doc_date"), overflow_month).alias("month"),
        )
        .filter(~is_kit())
        .groupBy(*_PRODUCT_MONTH_KEY)
        .agg(
            sum_quantity("quantity", where=effect == STOCK_IN).alias("inflow"),
            sum_quantity("quantity", where=effect == STOCK_OUT).alias("outflow"),
        )
    )


def _monthly_costs(tables: Tables, first_month: date) -> DataFrame:
    """Return the latest cost per product and month, with earlier history in ``first_month``."""
    costs = tables["product_history"].filter("kind = 'COST' AND logged_at IS NOT NULL")
    month = F.greatest(month_of("logged_at"), F.lit(first_month)).alias("month")
    last_cost = F.max(F.struct("logged_at", "amount")).alias("last_cost")
    return costs.groupBy("product_id", month).agg(last_cost)
