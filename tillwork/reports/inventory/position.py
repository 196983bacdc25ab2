"""Stock position reports: availability, valuation, replenishment and stockouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.money import (
    extended_amount,
    sum_amount,
    sum_quantity,
    to_amount,
    to_quantity,
)
from tillwork.model.code_lists import (
    broadcast_if_small,
    get_current_codes,
    get_latest_entries,
)
from tillwork.model.documents import (
    is_paid,
    is_undelivered,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
    undelivered_quantity,
)
from tillwork.model.pricing import get_unit_costs
from tillwork.model.products import (
    get_active_products,
    is_for_resale,
    is_kit,
    is_listed,
)
from tillwork.model.stock import get_stock_totals, with_availability, with_stock
from tillwork.operators.ranking import get_top_rows
from tillwork.scope import UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# Open purchase orders dated before this cutoff are treated as abandoned.
OPEN_ORDERS_SINCE = date(2016, 1, 1)

# Maximum number of levels to roll up a product's category for stock valuation.
CATEGORY_LEVELS = 3


def stock_availability(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Return the stock position and sellable quantity of every item and kit.

    ``buy_now`` is true when the stock on hand is below the minimum or either value is null.
    Publishes ``stock_availability``.
    """
    tables = open_tables(spark, source)
    position = with_availability(tables, tables["products"]).select(
        "product_id",
        "on_hand",
        "reserved",
        "balance",
        "available",
        "last_count",
        (~is_true(F.col("on_hand") >= F.col("stock_minimum"))).alias("buy_now"),
    )
    return publish_table("stock_availability", position, out_dir)


def stock_valuation(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Value each item on hand at current cost, add its top category, and flag the top 15 by value.

    Publishes ``stock_values`` and their grand total, ``stock_value_total``.
    """
    tables = open_tables(spark, source)
    stock_values = (
        tables["products"]
        .filter(~is_kit())
        .join(get_stock_totals(tables).filter(F.col("on_hand") > 0), "product_id")
        .join(get_unit_costs(tables), "product_id", "left")
        .join(_get_ancestor_categories(tables), "category_code", "left")
        .select(
            "product_id",
            "on_hand",
            to_amount(extended_amount("on_hand", "unit_cost")).alias("stock_value"),
            "top_category",
        )
    )
    with publish(spark, out_dir) as release:
        stock_values = release.write("stock_values", stock_values)
        positive_values = stock_values.filter(F.col("stock_value") > 0)
        total = positive_values.agg(
            sum_amount("stock_value", empty=0).alias("stock_value")
        )
        release.write("stock_value_total", total)

    top_15 = get_top_rows(positive_values, [F.desc("stock_value"), "product_id"], 15)
    ranked = stock_values.join(
        F.broadcast(top_15.select("product_id", "place")), "product_id", "left"
    )
    return ranked.select(
        *stock_values.columns, F.col("place").isNotNull().alias("in_top_15")
    )


def replenishment_list(
    spark: SparkSession,
    source: Source,
    ordered_since: date = OPEN_ORDERS_SINCE,
    brands: Sequence[str] | None = None,
) -> DataFrame:
    """Return active items to replenish, with their inbound quantity from open purchase orders.

    An item qualifies when its balance is negative or at or below its minimum. Use ``brands`` to
    filter to the brands one buyer manages.
    """
    tables = open_tables(spark, source)
    open_orders = get_live_documents(
        tables, ops.INBOUND_ORDERS, Scope(Period(ordered_since))
    ).filter("is_open")
    on_order = (
        get_document_lines(tables, open_orders, "expected_date")
        .filter(is_undelivered())
        .groupBy("product_id")
        .agg(
            sum_quantity(undelivered_quantity()).alias("inbound"),
            F.min("expected_date").alias("next_receipt"),
        )
    )
    items = get_active_products(tables, brands).filter(~is_kit())
    balance = F.col("balance")
    is_low_stock = (balance <= F.col("min_stock")) & F.col("stock_minimum").isNotNull()
    return (
        with_stock(tables, items)
        .select(
            "product_id",
            first_label({"negative": balance < 0, "minimum": is_low_stock}).alias(
                "reason"
            ),
            "balance",
        )
        .filter(F.col("reason").isNotNull())
        .join(on_order, "product_id", "left")
        .withColumn("projected", to_quantity(balance + F.col("inbound")))
    )


def stockouts_with_sales(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return active items and kits that are out of stock, with listing status and paid sales."""
    tables = open_tables(spark, source)
    sales = (
        get_document_lines(tables, get_sales_orders(tables, scope).filter(is_paid()))
        .groupBy("product_id")
        .agg(
            sum_quantity("quantity").alias("quantity"),
            sum_amount(net_value()).alias("net"),
        )
    )
    is_sold_out = (
        is_for_resale() & ~is_true("may_go_negative") & (F.col("available") <= 0)
    )
    products = get_active_products(tables).withColumn("is_listed", is_listed())
    return (
        with_availability(tables, products)
        .filter(F.col("available") < 1)
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "available",
            "is_listed",
            is_true(is_sold_out).alias("sold_out"),
            or_zero("quantity"),
            or_zero("net"),
        )
    )


def _get_ancestor_categories(tables: Tables) -> DataFrame:
    """Map each category to its highest existing ancestor within ``CATEGORY_LEVELS``, or itself."""
    ancestors = get_latest_entries(tables, "CATEGORY").select(
        "code", "code", "parent_code"
    )
    ancestors = ancestors.toDF("category_code", "top_category", "above")
    parents = get_current_codes(
        tables, "CATEGORY", "above", parent="code", grandparent="parent_code"
    )
    for _ in range(CATEGORY_LEVELS):
        ancestors = ancestors.join(parents, "above", "left").select(
            "category_code",
            F.coalesce("parent", "top_category").alias("top_category"),
            F.col("grandparent").alias("above"),
        )
    return broadcast_if_small(tables, ancestors.drop("above"), "CATEGORY")
