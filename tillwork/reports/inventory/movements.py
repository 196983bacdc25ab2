"""Inbound and outbound stock movement reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.money import (
    extended_amount,
    ratio,
    sum_amount,
    sum_quantity,
    to_quantity,
)
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import (
    has_op,
    is_confirmed,
    is_outbound,
    is_sold_line,
    is_undelivered,
    get_document_lines,
    get_live_documents,
    undelivered_quantity,
)
from tillwork.model.products import is_kit
from tillwork.model.stock import STOCK_IN, STOCK_OUT
from tillwork.operators.joins import shuffle_if_large
from tillwork.operators.sizing import repartition_by_row_count
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

TURNOVER_DAYS = (7, 15, 30, 45, 60, 90, 120, 150, 180)

_LEDGER_KEY = ("product_id", "unit", "effect", "op_group", "confirmed")


def stock_turnover(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    horizons: Sequence[int] = TURNOVER_DAYS,
) -> DataFrame:
    """Return the total and mean daily outbound quantity per product and lookback horizon."""
    tables = open_tables(spark, source)
    periods = {days: Period.last_days(days, as_of) for days in horizons}
    outbound = (
        get_document_lines(
            tables,
            get_live_documents(tables, scope=Scope(periods[max(periods)])),
            "doc_date",
        )
        .filter(is_outbound())
        .groupBy("product_id")
        .agg(
            *(
                sum_quantity("quantity", period.holds("doc_date")).alias(f"out_{days}")
                for days, period in periods.items()
            )
        )
    )
    horizon_structs = [
        F.struct(F.lit(days).alias("days"), or_zero(f"out_{days}").alias("quantity"))
        for days in periods
    ]
    return (
        tables["products"]
        .join(outbound, "product_id", "left")
        .select("product_id", F.inline(F.array(*horizon_structs)))
        .withColumn("daily_mean", ratio("quantity", "days"))
    )


def stock_ledger_documents(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the quantity per document and item, with the operation's stock effect.

    Effects use the current operation definition, not the version the document was created under.
    """
    tables = open_tables(spark, source)
    operations = get_current_codes(
        tables, "OPERATION", "op", effect="tag", op_group="code_group"
    )
    confirmed = is_true(is_confirmed()).alias("confirmed")
    lines = get_document_lines(
        tables, get_live_documents(tables, scope=scope), "op", "doc_date", confirmed
    )
    item_lines = lines.filter(F.col("product_id").isNotNull() & ~is_kit())
    max_line_count = tables.covering("doc_lines", scope.period, live_only=True).count()
    return (
        repartition_by_row_count(item_lines, max_line_count, "doc_id", "product_id")
        .groupBy("doc_id", "product_id", "unit", "op", "doc_date", "confirmed")
        .agg(sum_quantity("quantity", empty=0).alias("quantity"))
        .join(operations, "op")
        .select(*_LEDGER_KEY, "doc_id", "doc_date", "quantity")
    )


def stock_ledger(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate each item's movements by stock effect and operation group.

    Only confirmed movements count toward net flow. Publishes ``stock_ledger`` and ``stock_flow``.
    """
    tables = open_tables(spark, source)
    quantity = F.col("quantity")
    net_flow = (
        F.when(_is_confirmed_movement(STOCK_IN), quantity)
        .when(_is_confirmed_movement(STOCK_OUT), -quantity)
        .otherwise(0)
    )
    ledger = (
        stock_ledger_documents(spark, tables, scope)
        .groupBy(*_LEDGER_KEY)
        .agg(
            F.count("*").alias("documents"), sum_quantity("quantity").alias("quantity")
        )
        .withColumn("net_flow", net_flow)
    )
    with publish(spark, out_dir) as release:
        ledger = release.write("stock_ledger", ledger)
        release.write("stock_flow", _stock_flow_by_product(tables, ledger))
    return ledger


def stock_flow(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return each item's confirmed inflow and outflow, their difference, and the stock on hand.

    Over the full history, the difference should equal the stock on hand; a mismatch needs a
    recount. The location comes from the product, falling back to the lowest location code among
    its stock rows.
    """
    tables = open_tables(spark, source)
    return _stock_flow_by_product(tables, stock_ledger_documents(spark, tables, scope))


def requisition_and_discard_lines(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return undelivered requisition lines valued at cost and discard lines at their line amount."""
    tables = open_tables(spark, source)
    is_requisition = has_op(ops.REQUISITION)
    requesters = get_current_codes(
        tables, "SELLER", requester=F.rtrim("name"), sector="code_group"
    )
    headers = (
        get_live_documents(tables, scope=scope)
        .filter((is_requisition & is_confirmed()) | has_op(ops.DISCARD))
        .join(requesters, "seller_code", "left")
    )
    header_columns = ("doc_date", "sector", "seller_code", "requester")
    return (
        get_document_lines(tables, headers, "op", *header_columns)
        .filter(~is_requisition | (is_sold_line() & is_undelivered()))
        .select(
            first_label({"requisition": is_requisition}, "discard").alias("kind"),
            "doc_id",
            "line_no",
            *header_columns,
            "product_id",
            F.when(is_requisition, undelivered_quantity())
            .otherwise(F.col("quantity"))
            .alias("quantity"),
            F.when(is_requisition, extended_amount(undelivered_quantity(), "unit_cost"))
            .otherwise(F.col("amount"))
            .alias("worth"),
        )
    )


def requisitions_and_discards(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return the value of open requisitions and of discards per sector and product.

    Publishes ``requisition_and_discard_lines``.
    """
    lines = requisition_and_discard_lines(spark, source, scope)
    lines = publish_table("requisition_and_discard_lines", lines, out_dir)
    return lines.groupBy("kind", "sector", "product_id").agg(
        F.count_distinct("doc_id").alias("documents"),
        sum_quantity("quantity").alias("quantity"),
        sum_amount("worth").alias("worth"),
    )


def _is_confirmed_movement(effect: str) -> Column:
    return F.col("confirmed") & (F.col("effect") == effect)


def _stock_flow_by_product(tables: Tables, movements: DataFrame) -> DataFrame:
    products = tables["products"].select("product_id", "brand", "location_code")
    flow = (
        movements.groupBy("product_id", "unit")
        .agg(
            sum_quantity(
                "quantity", where=_is_confirmed_movement(STOCK_IN), empty=0
            ).alias("inflow"),
            sum_quantity(
                "quantity", where=_is_confirmed_movement(STOCK_OUT), empty=0
            ).alias("outflow"),
        )
        .withColumn("difference", to_quantity(F.col("inflow") - F.col("outflow")))
        .join(shuffle_if_large(products), "product_id", "left")
    )
    stock = (
        tables["stock_levels"]
        .groupBy("product_id")
        .agg(
            sum_quantity("on_hand").alias("on_hand"),
            F.min("location_code").alias("stocked_at"),
        )
    )
    return flow.join(shuffle_if_large(stock), "product_id", "left").select(
        "product_id",
        "unit",
        "brand",
        F.coalesce("location_code", "stocked_at").alias("location_code"),
        "inflow",
        "outflow",
        "difference",
        or_zero("on_hand"),
    )
