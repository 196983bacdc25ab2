"""Sales per product, category and marketplace.

Document lines are heavily skewed towards one product, so they are aggregated by product before
being joined to the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import or_zero
from tillwork.functions.money import sum_amount, sum_quantity
from tillwork.model.code_lists import get_current_codes, get_latest_entries
from tillwork.model.documents import (
    is_component_line,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
)
from tillwork.operators.graphs import find_ancestors
from tillwork.operators.ranking import get_top_rows
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.tables import Source, open_tables


def sales_by_product(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Sum quantity and net revenue per product and payment status, excluding kit components."""
    tables = open_tables(spark, source)
    return (
        get_document_lines(tables, get_sales_orders(tables, scope), "payment_status")
        .filter(~is_component_line())
        .groupBy("product_id", "payment_status")
        .agg(
            F.count("*").alias("line_count"),
            sum_quantity("quantity").alias("quantity"),
            sum_amount(net_value()).alias("net"),
        )
        .join(tables["products"].select("product_id", "brand"), "product_id")
        .select(
            "product_id", "payment_status", "brand", "line_count", "quantity", "net"
        )
    )


def sales_by_category_tree(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return line counts and net sales per category, both direct and rolled up over its subtree.

    Kit lines and their component lines both count, each in its own product's category.
    """
    tables = open_tables(spark, source)
    direct_sales = (
        get_document_lines(tables, get_sales_orders(tables, scope))
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum(net_value()).alias("value"))
        .join(tables["products"], "product_id")
        .groupBy(F.col("category_code").alias("node"))
        .agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    )
    category_tree = (
        get_latest_entries(tables, "CATEGORY")
        .select("code", "parent_code")
        .toDF("node", "parent")
    )
    is_direct = F.col("node") == F.col("ancestor")
    return (
        find_ancestors(category_tree)
        .join(direct_sales, "node", "left")
        .groupBy(F.col("ancestor").alias("category_code"))
        .agg(
            or_zero(F.sum(F.when(is_direct, F.col("lines")))).alias("line_count"),
            sum_amount("value", where=is_direct, empty=0).alias("net"),
            or_zero(F.sum("lines")).alias("tree_line_count"),
            sum_amount("value", empty=0).alias("tree_net"),
        )
    )


def top_kit_components(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    count: int = 300,
) -> DataFrame:
    """Return the top kit components by quantity, counting documents from every order stage."""
    tables = open_tables(spark, source)
    component_quantities = (
        get_document_lines(tables, get_live_documents(tables, scope=scope))
        .filter(is_component_line())
        .groupBy("product_id")
        .agg(sum_quantity("quantity", empty=0).alias("quantity"))
        .join(tables["products"].select("product_id"), "product_id")
    )
    return get_top_rows(component_quantities, [F.desc("quantity"), "product_id"], count)


def marketplace_sales(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate web sales by affiliated marketplace: totals per day and net value per product."""
    tables = open_tables(spark, source)
    orders = (
        get_live_documents(tables, ops.WEB, scope)
        .join(get_current_codes(tables, "SELLER", marketplace="tag"), "seller_code")
        .filter(F.col("marketplace").isNotNull())
    )
    by_day = orders.groupBy(F.lit("day").alias("grain"), "marketplace", "doc_date").agg(
        F.count("*").alias("orders"), sum_amount("total").alias("amount")
    )
    by_product = (
        get_document_lines(tables, orders, "marketplace")
        .groupBy(F.lit("product").alias("grain"), "marketplace", "product_id")
        .agg(
            F.count_distinct("doc_id").alias("orders"),
            sum_quantity("quantity").alias("quantity"),
            sum_amount(net_value()).alias("amount"),
        )
    )
    return by_day.unionByName(by_product, allowMissingColumns=True).select(
        "grain", "marketplace", "doc_date", "product_id", "orders", "quantity", "amount"
    )


def open_orders_by_product(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """List the open orders and pick lists containing each product, with the responsible seller."""
    tables = open_tables(spark, source)
    open_documents = get_live_documents(
        tables, (*ops.SALES_AND_FREE, ops.PICK_LIST), scope
    ).filter("is_open")
    header_columns = ("order_number", "op", "doc_date", "payment_status", "seller_code")
    return (
        get_document_lines(tables, open_documents, *header_columns)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "doc_id", *header_columns)
        .agg(sum_quantity("quantity").alias("quantity"))
        .join(
            get_current_codes(tables, "SELLER", seller=F.rtrim("name")),
            "seller_code",
            "left",
        )
        .select("product_id", "doc_id", *header_columns, "seller", "quantity")
    )
