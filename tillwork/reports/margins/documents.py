"""Margin reports for orders and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.money import CENT, extended_amount, ratio, sum_amount, to_amount
from tillwork.model.documents import (
    goods_value,
    has_op,
    is_component_line,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
)
from tillwork.model.order_flow import get_first_control_rows
from tillwork.model.pricing import with_unit_cost
from tillwork.model.products import is_kit
from tillwork.operators.joins import join_dimension
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# Order numbers up to and including this value do not reliably identify an order.
LAST_UNTRACEABLE_ORDER_NUMBER = 200000


def order_margin_lines(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return net value, cost and margin per sales order line, using component lines for kits."""
    tables = open_tables(spark, source)
    return _get_lines_with_cost(tables, get_sales_orders(tables, scope), ~is_kit())


def order_margin(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return margin and markup per sales order, on goods alone and after the carrier charge.

    Publishes ``order_margin_lines``.
    """
    tables = open_tables(spark, source)
    lines = publish_table(
        "order_margin_lines", order_margin_lines(spark, tables, scope), out_dir
    )
    charges = get_first_control_rows(tables, "carrier_charge")
    cost = F.col("cost")
    delivered_cost = F.col("cost") + F.col("carrier_charge")
    orders = get_sales_orders(tables, scope)
    return (
        join_dimension(orders, charges, "order_number", spread="doc_id")
        .join(_document_costs(tables, orders, lines), "doc_id")
        .select(
            "doc_id",
            "cost",
            "carrier_charge",
            to_amount(goods_value() - cost).alias("goods_margin"),
            _markup(goods_value(), cost).alias("goods_markup"),
            to_amount(F.col("total") - delivered_cost).alias("delivered_margin"),
            _markup(F.col("total"), delivered_cost).alias("delivered_markup"),
        )
    )


def invoice_margin(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return margin and markup per sales invoice, based on its originating order if it has one.

    Publishes ``invoice_bases``, which maps each invoice to the document its margin is based on,
    and ``invoice_margin_lines``, the item lines of those documents with their costs.
    """
    tables = open_tables(spark, source)
    with publish(spark, out_dir) as release:
        invoices = release.write("invoice_bases", _get_invoice_bases(tables, scope))
        basis_doc_ids = invoices.select(
            F.col("basis_doc_id").alias("doc_id")
        ).distinct()
        lines = release.write(
            "invoice_margin_lines",
            _get_lines_with_cost(tables, basis_doc_ids, ~is_kit()),
        )

    costs = _document_costs(tables, basis_doc_ids, lines).withColumnRenamed(
        "doc_id", "basis_doc_id"
    )
    total, cost = F.col("total"), F.col("cost")
    return join_dimension(invoices, costs, "basis_doc_id", spread="doc_id").select(
        "doc_id",
        "basis_doc_id",
        "cost",
        to_amount(total - cost).alias("margin"),
        to_amount(goods_value() - cost).alias("goods_margin"),
        _markup(total, cost).alias("markup"),
        _markup(goods_value(), cost).alias("goods_markup"),
    )


def _get_invoice_bases(tables: Tables, scope: Scope) -> DataFrame:
    """Return each invoice with its earliest order's ID, total and freight, falling back to its own.

    Wholesale customers supply their own order numbers, so their join key includes ``partner_id``.
    """
    header = F.struct("doc_id", "total", "freight")
    has_traceable_number = F.col("order_number") > LAST_UNTRACEABLE_ORDER_NUMBER
    orders = get_sales_orders(tables).filter(has_traceable_number)
    is_wholesale = has_op(ops.WHOLESALE)
    retail = (
        orders.filter(~is_wholesale)
        .groupBy("order_number")
        .agg(F.min(header).alias("retail"))
    )
    wholesale = (
        orders.filter(is_wholesale)
        .groupBy("order_number", "partner_id")
        .agg(F.min(header).alias("wholesale"))
    )

    invoices = get_live_documents(tables, ops.INVOICE, scope)
    joined = join_dimension(invoices, retail, "order_number", spread="doc_id")
    joined = join_dimension(
        joined,
        wholesale,
        ["order_number", "partner_id"],
        spread="doc_id",
        profile=invoices,
    )
    basis = F.coalesce(
        F.when(F.col("is_free").isNull(), F.least("retail", "wholesale")), header
    )
    return joined.select("doc_id", basis.alias("basis")).select(
        "doc_id",
        F.col("basis.doc_id").alias("basis_doc_id"),
        "basis.total",
        "basis.freight",
    )


def _get_lines_with_cost(
    tables: Tables, headers: DataFrame, line_filter: Column
) -> DataFrame:
    """Return the lines of ``headers`` that match ``line_filter``, with current cost and margin."""
    lines = get_document_lines(tables, headers).filter(line_filter)
    cost = extended_amount("quantity", "unit_cost")
    return with_unit_cost(tables, lines).select(
        "doc_id",
        "line_no",
        "product_id",
        "unit",
        "quantity",
        "unit_price",
        "unit_cost",
        to_amount(net_value()).alias("net"),
        to_amount(cost).alias("cost"),
        to_amount(net_value() - to_amount(cost)).alias("margin"),
    )


def _document_costs(
    tables: Tables, headers: DataFrame, item_lines: DataFrame
) -> DataFrame:
    """Return the total cost per document, summed from unrounded line costs.

    A kit's cost comes from its component lines, which may include nested kits.
    """
    lines = item_lines.unionByName(
        _get_lines_with_cost(tables, headers, is_kit() & is_component_line())
    )
    return lines.groupBy("doc_id").agg(
        sum_amount(extended_amount("quantity", "unit_cost")).alias("cost")
    )


def _markup(revenue: Column, cost: Column) -> Column:
    """Divide revenue by cost, treating zero cost as one cent so those rows show up as outliers."""
    return ratio(revenue, F.when(cost == 0, CENT).otherwise(cost))
