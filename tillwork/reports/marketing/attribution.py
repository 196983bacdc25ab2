"""Marketing attribution for web and phone orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import or_zero
from tillwork.functions.money import amount_sums, ratio, sum_amount, sum_quantity
from tillwork.model.documents import (
    goods_value,
    is_paid,
    is_sold_line,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
)
from tillwork.model.order_flow import (
    PLACED,
    get_first_control_rows,
    get_main_flow_events,
)
from tillwork.model.products import tv_slots
from tillwork.operators.joins import join_dimension
from tillwork.operators.levels import aggregate_drill_levels
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.tables import Source, open_tables

_CAMPAIGN_KEY = ("source", "medium", "campaign")


def attributed_orders(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    paid_only: bool = True,
) -> DataFrame:
    """Return web orders that have a known traffic source, with source, medium and campaign."""
    tables = open_tables(spark, source)
    orders = get_live_documents(tables, ops.WEB, scope)
    if paid_only:
        orders = orders.filter(is_paid())
    traffic_sources = get_first_control_rows(tables, *_CAMPAIGN_KEY).filter(
        F.col("source").isNotNull()
    )
    return join_dimension(
        orders, traffic_sources, "order_number", "inner", spread="doc_id"
    ).select("doc_id", *_CAMPAIGN_KEY, "total", "freight")


def web_attribution(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    paid_only: bool = True,
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate web orders and revenue by traffic source, drilling down to medium and campaign.

    Includes only paid orders by default. Publishes ``attributed_orders`` and
    ``campaign_products``, the product sales on those orders.
    """
    tables = open_tables(spark, source)
    with publish(spark, out_dir) as release:
        orders = release.write(
            "attributed_orders", attributed_orders(spark, tables, scope, paid_only)
        )
        products = (
            get_document_lines(tables, orders, *_CAMPAIGN_KEY)
            .filter(is_sold_line())
            .groupBy(*_CAMPAIGN_KEY, "product_id")
            .agg(
                sum_amount(net_value()).alias("net"),
                sum_quantity("quantity").alias("quantity"),
            )
        )
        release.write("campaign_products", products)
    measures = [
        F.count("*").alias("orders"),
        sum_amount(goods_value()).alias("goods"),
        *amount_sums("freight", "total"),
    ]
    level_totals = aggregate_drill_levels(
        orders, {"campaign": _CAMPAIGN_KEY, "source": ["source"]}, measures
    )
    return level_totals.withColumn("average", ratio("total", "orders"))


def call_conversion(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return calls, orders and orders per 100 calls for each phone number shown on TV.

    The scope's period filters both the TV slots and the orders.
    """
    tables = open_tables(spark, source)
    calls_by_number = (
        tv_slots(tables["products"], "phone_number", "channel", "calls", "starts_at")
        .filter(F.col("phone_number").isNotNull() & scope.period.holds("starts_at"))
        .groupBy("phone_number")
        .agg(F.min("channel").alias("channel"), or_zero(F.sum("calls")).alias("calls"))
    )
    order_phone_numbers = (
        tables["order_control"]
        .select("order_ref", F.col("source").alias("phone_number"))
        .dropna()
    )
    placed_events = get_main_flow_events(tables, PLACED).select("order_ref", "doc_id")
    orders_by_number = (
        join_dimension(
            placed_events.distinct(),
            order_phone_numbers,
            "order_ref",
            "inner",
            spread="doc_id",
            profile=placed_events,
        )
        .select("doc_id", "phone_number")
        .distinct()
        .join(get_sales_orders(tables, scope), "doc_id")
        .groupBy("phone_number")
        .agg(F.count("*").alias("orders"), *amount_sums("total"))
    )
    return calls_by_number.join(orders_by_number, "phone_number", "left").select(
        *calls_by_number.columns,
        or_zero("orders"),
        or_zero("total"),
        ratio(100 * or_zero("orders"), "calls").alias("conversion"),
    )
