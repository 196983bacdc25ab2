"""Phone desk commissions, calculated on goods value excluding freight."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label
from tillwork.functions.dates import month_of
from tillwork.functions.money import (
    amount_sums,
    percent_of,
    rounded_ratio,
    sum_amount,
    to_amount,
)
from tillwork.model.documents import goods_value, has_op, is_paid, get_live_documents
from tillwork.model.instalments import get_document_entries, get_settled_entries
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

COMMISSION_PERCENT = Decimal(1)
DESKS = {
    "outbound": (ops.OUTBOUND_PHONE, ops.OTHER_SALE),
    "inbound": (ops.INBOUND_PHONE,),
}
WEB_SHOP_SELLER = 0

# Orders placed on or after this date earn commission when the order is paid. Earlier orders earn
# it per instalment, on settlement.
ORDER_BASIS_FROM = date(2017, 4, 1)

_STATEMENT_KEY = ("month", "desk", "seller_code")


def order_commission_statement(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    percent: Decimal = COMMISSION_PERCENT,
) -> DataFrame:
    """Return one row per paid phone order, with its commissionable goods value.

    The per-order commission is informational: the payout is rounded once, on the monthly total.
    """
    orders = _get_desk_orders(open_tables(spark, source), scope).filter(is_paid())
    return orders.select(
        month_of("doc_date"),
        "desk",
        "seller_code",
        "doc_id",
        "doc_date",
        "partner_id",
        "total",
        "freight",
        to_amount(goods_value()).alias("goods"),
        percent_of(goods_value(), percent).alias("commission"),
    )


def commission_on_orders(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    percent: Decimal = COMMISSION_PERCENT,
    out_dir: OutDir = None,
) -> DataFrame:
    """Calculate monthly commission on paid orders per desk and seller.

    Publishes ``order_commission_statement``.
    """
    statement = order_commission_statement(spark, source, scope, percent)
    return (
        publish_table("order_commission_statement", statement, out_dir)
        .groupBy(*_STATEMENT_KEY)
        .agg(F.count("*").alias("orders"), *amount_sums("goods"))
        .withColumn("commission", percent_of("goods", percent))
    )


def receipt_commission_statement(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    percent: Decimal = COMMISSION_PERCENT,
    ordered_before: date | None = ORDER_BASIS_FROM,
    any_operation: bool = False,
) -> DataFrame:
    """Return one row per settled instalment, with commission on its amount net of prorated freight.

    The scope's period applies to the settlement date. Customer service staff earn commission on all
    document types; ``any_operation`` includes the non-phone documents under the desk ``other``.
    """
    tables = open_tables(spark, source)
    orders = _get_desk_orders(tables, scope.at_any_date(), any_operation)
    if ordered_before:
        orders = orders.filter(F.col("doc_date") < ordered_before)
    receipts = get_settled_entries(tables, scope.period).select(
        "doc_id", "entry_id", "settled_at", "instrument_code", "amount_due"
    )
    commission = rounded_ratio(
        F.col("amount_due") * goods_value() * percent, F.col("total") * 100
    )
    order_receipts = get_document_entries(
        receipts, orders, "desk", "seller_code", "partner_id", "total", "freight"
    )
    return order_receipts.select(
        month_of("settled_at"),
        "desk",
        "seller_code",
        *receipts.columns,
        "partner_id",
        to_amount(commission).alias("commission"),
    )


def commission_on_receipts(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    percent: Decimal = COMMISSION_PERCENT,
    ordered_before: date | None = ORDER_BASIS_FROM,
    any_operation: bool = False,
    out_dir: OutDir = None,
) -> DataFrame:
    """Calculate monthly commission on receipts per desk and seller, rounded per instalment.

    Publishes ``receipt_commission_statement``.
    """
    statement = receipt_commission_statement(
        spark, source, scope, percent, ordered_before, any_operation
    )
    return (
        publish_table("receipt_commission_statement", statement, out_dir)
        .groupBy(*_STATEMENT_KEY)
        .agg(
            F.count("*").alias("entries"),
            sum_amount("amount_due").alias("received"),
            *amount_sums("commission"),
        )
    )


def _get_desk_orders(
    tables: Tables, scope: Scope, any_operation: bool = False
) -> DataFrame:
    phone_ops = [op for desk_ops in DESKS.values() for op in desk_ops]
    orders = get_live_documents(tables, None if any_operation else phone_ops, scope)
    desk = first_label(
        {name: has_op(desk_ops) for name, desk_ops in DESKS.items()}, "other"
    )
    return orders.filter(F.col("seller_code") != WEB_SHOP_SELLER).withColumn(
        "desk", desk
    )
