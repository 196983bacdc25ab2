"""Reports on cancelled sales orders, including cancellations for non-payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import or_zero
from tillwork.functions.dates import month_of
from tillwork.functions.money import floor_ratio, ratio, sum_amount, sum_quantity
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import (
    documents,
    is_live,
    is_sold_line,
    get_document_lines,
    net_value,
)
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# LIKE pattern for "order without payment". Clerks enter the reason as free text, so wording varies.
NON_PAYMENT_REASON = "%pedido%sem%pagamento%"


def cancellations_by_seller(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compare live and cancelled sales per seller and channel, including the cancellation rate."""
    tables = open_tables(spark, source)
    measures = {}
    for group, condition in {
        "live": is_live(),
        "cancelled": ~is_live(),
        "unpaid": _is_cancelled_for_non_payment(),
    }.items():
        measures[f"{group}_orders"] = F.count_if(condition)
        measures[f"{group}_total"] = sum_amount("total", where=condition, empty=0)
    measures["cancelled_pct"] = ratio(100 * measures["cancelled_orders"], F.count("*"))
    return (
        documents(tables, ops.SALES, scope)
        .groupBy("seller_code", "op")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(
            get_current_codes(tables, "SELLER", sector="code_group"),
            "seller_code",
            "left",
        )
        .select("seller_code", "op", "sector", *measures)
    )


def cancellations_by_product(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Sum the quantity and net revenue lost to non-payment per channel and product."""
    tables = open_tables(spark, source)
    return (
        get_document_lines(tables, _get_unpaid_orders(tables, scope), "op")
        .filter(is_sold_line())
        .groupBy("op", "product_id")
        .agg(
            F.count_distinct("doc_id").alias("orders"),
            sum_quantity("quantity").alias("quantity"),
            sum_amount(net_value()).alias("net"),
        )
        .join(tables["products"].select("product_id"), "product_id")
        .select("op", "product_id", "orders", "quantity", "net")
    )


def unpaid_cancellations_by_day(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Count and sum the orders cancelled for non-payment per channel and order date."""
    by_day = _get_unpaid_orders(open_tables(spark, source), scope).groupBy(
        "op", "doc_date"
    )
    return by_day.agg(
        F.count("*").alias("orders"), sum_amount("total", empty=0).alias("total")
    )


def cancellation_summary(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate all cancellations by channel and month, with averages per day and per seller.

    Publishes ``unpaid_cancellations_by_day``.
    """
    tables = open_tables(spark, source)
    publish_table(
        "unpaid_cancellations_by_day",
        unpaid_cancellations_by_day(spark, tables, scope),
        out_dir,
    )

    order_count = F.count("*")
    total = sum_amount("total", empty=0)
    day_count = F.count_distinct("doc_date")
    seller_count = F.count_distinct("seller_code")
    return (
        documents(tables, ops.SALES, scope)
        .filter(~is_live())
        .groupBy("op", month_of("doc_date"))
        .agg(
            order_count.alias("orders"),
            total.alias("total"),
            day_count.alias("days"),
            seller_count.alias("sellers"),
            or_zero(floor_ratio(order_count, day_count)).alias("orders_per_day"),
            or_zero(ratio(total, day_count)).alias("total_per_day"),
            or_zero(ratio(total, seller_count)).alias("total_per_seller"),
            F.count_if(_is_cancelled_for_non_payment()).alias("unpaid_orders"),
        )
    )


def _is_cancelled_for_non_payment() -> Column:
    return ~is_live() & F.col("cancel_reason").ilike(NON_PAYMENT_REASON)


def _get_unpaid_orders(tables: Tables, scope: Scope) -> DataFrame:
    return documents(tables, ops.SALES, scope).filter(_is_cancelled_for_non_payment())
