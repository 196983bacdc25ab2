"""Reports on open and stalled pick lists and the products blocking them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import is_true, or_zero
from tillwork.functions.money import sum_quantity, to_quantity
from tillwork.functions.text import normalize_text
from tillwork.model import order_flow as flow
from tillwork.model.documents import (
    has_op,
    is_component_line,
    is_sold_line,
    get_document_lines,
    get_live_documents,
)
from tillwork.model.products import is_kit
from tillwork.model.stock import with_stock
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import get_top_rows
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# The order flow log is unreliable for pick lists before this date.
FLOW_LOG_SINCE = date(2016, 3, 16)


def pick_list_status(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return whether each pick list is open, has open lines and was invoiced.

    Invoices are matched by order number, and separately by order number and shipping label.
    """
    tables = open_tables(spark, source)
    label = normalize_text("ship_label")
    pick_lists = get_live_documents(tables, ops.PICK_LIST, scope).withColumn(
        "label", label
    )
    invoices = get_live_documents(tables, ops.INVOICE).withColumn("label", label)

    invoiced_orders = invoices.select(
        "order_number", F.lit(True).alias("has_invoice")
    ).distinct()
    invoiced_labels = invoices.groupBy("order_number", "label").agg(
        F.count("*").alias("label_invoices"), F.min("doc_date").alias("invoiced_on")
    )
    docs_with_open_lines = (
        tables["doc_lines"]
        .filter("is_open")
        .select("doc_id", F.lit(True).alias("has_open_line"))
        .distinct()
    )

    status = join_dimension(
        pick_lists, invoiced_orders, "order_number", spread="doc_id"
    )
    status = join_dimension(
        status,
        invoiced_labels,
        ["order_number", "label"],
        spread="doc_id",
        profile=pick_lists,
    )
    return status.join(docs_with_open_lines, "doc_id", "left").select(
        "doc_id",
        "doc_date",
        "is_open",
        is_true("has_open_line").alias("has_open_line"),
        is_true("has_invoice").alias("has_invoice"),
        or_zero("label_invoices"),
        "invoiced_on",
    )


def invoiced_pick_lists(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Count pick list and invoice pairs per invoice date, matched on order number and label.

    The scope filters only the pick lists. Both sides are pre-aggregated before the join.
    """
    tables = open_tables(spark, source)
    shipment_key = ["order_number", normalize_text("ship_label").alias("label")]
    pick_lists = get_live_documents(tables, ops.PICK_LIST, scope).groupBy(*shipment_key)
    invoices = get_live_documents(tables, ops.INVOICE).groupBy(
        *shipment_key, "doc_date"
    )
    return (
        pick_lists.agg(F.count("*").alias("pick_lists"))
        .join(invoices.agg(F.count("*").alias("invoices")), ["order_number", "label"])
        .groupBy(F.col("doc_date").alias("invoice_date"))
        .agg(
            F.sum(F.col("pick_lists") * F.col("invoices")).alias("pairs"),
            *(F.sum(name).alias(name) for name in ("pick_lists", "invoices")),
        )
    )


def open_shipments(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    since: date = FLOW_LOG_SINCE,
) -> DataFrame:
    """Return pick lists for orders in the warehouse that are not invoiced, posted or abandoned."""
    tables = open_tables(spark, source)
    warehouse_orders = flow.get_orders_with_event(
        tables,
        any_of=(flow.SENT_TO_WAREHOUSE, flow.PRINTED),
        none_of=(flow.INVOICED, flow.POSTED, flow.NOT_SHIPPED),
    )
    pick_lists = get_live_documents(tables, ops.PICK_LIST, scope).filter(
        F.col("doc_date") >= since
    )
    shipments = join_dimension(
        pick_lists, warehouse_orders, "order_number", "inner", spread="doc_id"
    )
    return shipments.select("doc_id", "order_number", "doc_date", "partner_id")


def pick_shortage(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    since: date = FLOW_LOG_SINCE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return open shipment demand per non-kit product and the shortfall against stock on hand.

    Publishes ``open_shipments``.
    """
    tables = open_tables(spark, source)
    shipments = publish_table(
        "open_shipments", open_shipments(spark, tables, scope, since), out_dir
    )
    demand = (
        get_document_lines(tables, shipments)
        .filter(~is_kit())
        .groupBy("product_id")
        .agg(
            F.count_distinct("doc_id").alias("pick_lists"),
            F.count("*").alias("line_count"),
            sum_quantity("quantity", empty=0).alias("demand"),
        )
        .join(tables["products"], "product_id")
        .select("product_id", "location_code", "pick_lists", "line_count", "demand")
    )
    shortfall = F.greatest(F.col("demand") - F.col("on_hand"), F.lit(0))
    return with_stock(tables, demand).select(
        *demand.columns, "on_hand", to_quantity(shortfall).alias("shortfall")
    )


def waiting_documents(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the open or pending documents for each product, with status flags.

    ``is_pending`` marks a pick list with open lines for the product; ``quantity`` is their total
    and ``source_doc_id`` is the originating order. ``is_held`` is true if any of that quantity is
    on hold. ``is_open`` marks any open order or pick list that contains the product.
    """
    tables = open_tables(spark, source)
    is_pick_list = has_op(ops.PICK_LIST)
    headers = get_live_documents(tables, scope=scope).filter(
        is_pick_list | (has_op(ops.SALES_AND_FREE) & F.col("is_open"))
    )
    is_pending = is_true(
        is_pick_list
        & F.col("is_open")
        & (is_component_line() | (is_sold_line() & ~is_kit()))
    )
    return (
        get_document_lines(
            tables,
            headers,
            "op",
            "source_doc_id",
            is_true("is_open").alias("header_is_open"),
        )
        .filter(
            F.col("product_id").isNotNull() & (is_pending | F.col("header_is_open"))
        )
        .groupBy("product_id", "doc_id", "op", "source_doc_id")
        .agg(
            F.bool_or("header_is_open").alias("is_open"),
            F.bool_or(is_pending).alias("is_pending"),
            F.bool_or(is_pending & is_true(F.col("held") > 0)).alias("is_held"),
            sum_quantity("quantity", where=is_pending, empty=0).alias("quantity"),
            sum_quantity("held", where=is_pending, empty=0).alias("held"),
        )
    )


def pending_demand(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return open and held quantities, stock balance and document counts per product to be picked.

    Publishes ``waiting_documents``, the detail for the held document, source order and open
    document counts.
    """
    tables = open_tables(spark, source)
    pending_order_id = F.when(F.col("is_pending"), F.col("source_doc_id"))
    demand = (
        publish_table(
            "waiting_documents", waiting_documents(spark, tables, scope), out_dir
        )
        .groupBy("product_id")
        .agg(
            sum_quantity("quantity").alias("quantity"),
            sum_quantity("held").alias("held"),
            F.count_if("is_held").alias("held_documents"),
            F.count_distinct(pending_order_id).alias("source_orders"),
            F.count_if("is_open").alias("open_documents"),
            F.bool_or("is_pending").alias("is_pending"),
        )
        .filter("is_pending")
        .drop("is_pending")
    )
    return with_stock(tables, demand).select(*demand.columns, "balance")


def stalled_pick_lists(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = 40,
    count: int = 10,
) -> DataFrame:
    """Return the oldest pick lists in the lookback window that were printed but never shipped.

    ``waiting_orders`` counts queued orders with a pick list dated on or after the oldest of them.
    """
    tables = open_tables(spark, source)
    recent_pick_lists = get_live_documents(
        tables, ops.PICK_LIST, Scope(Period.since_days_ago(days, as_of))
    )
    unfinished = join_dimension(
        recent_pick_lists,
        _get_unfinished_orders(tables),
        "order_number",
        "inner",
        spread="doc_id",
    )
    unfinished = materialize(
        unfinished.select("doc_id", "order_number", "doc_date", "stalled", "queued")
    )

    stalled = unfinished.filter("stalled").drop("stalled", "queued")
    since_oldest = F.col("doc_date") >= stalled.agg(F.min("doc_date")).scalar()
    queued_count = unfinished.filter(F.col("queued") & since_oldest).agg(
        F.count_distinct("order_number")
    )
    return get_top_rows(stalled, ["doc_date", "doc_id"], count).withColumn(
        "waiting_orders", queued_count.scalar()
    )


def _get_unfinished_orders(tables: Tables) -> DataFrame:
    """Return orders that are ``stalled`` after printing, ``queued`` in the warehouse, or both.

    An order is queued from when it is sent to the warehouse until it is invoiced or finished,
    unless the document on which it was sent is cancelled or reversed.
    """
    voided_docs = (
        flow.get_main_flow_events(tables, flow.CANCELLED, flow.REVERSED)
        .select("doc_id")
        .distinct()
    )
    sent_events = flow.get_main_flow_events(tables, flow.SENT_TO_WAREHOUSE).select(
        "doc_id", "order_number", "code"
    )
    valid_sent_events = join_dimension(
        sent_events.distinct(),
        voided_docs,
        "doc_id",
        "left_anti",
        spread="order_number",
        profile=sent_events,
    )
    progress_events = flow.get_main_flow_events(
        tables, flow.PRINTED, flow.INVOICED, flow.FINISHED, *flow.CLOSING_EVENTS
    )

    def has_event(*codes: str) -> Column:
        return F.bool_or(flow.is_event(*codes))

    return (
        valid_sent_events.unionByName(progress_events.select(*sent_events.columns))
        .groupBy("order_number")
        .agg(
            (has_event(flow.PRINTED) & ~has_event(*flow.CLOSING_EVENTS)).alias(
                "stalled"
            ),
            (
                has_event(flow.SENT_TO_WAREHOUSE)
                & ~has_event(flow.INVOICED, flow.FINISHED)
            ).alias("queued"),
        )
        .filter(F.col("stalled") | F.col("queued"))
    )
