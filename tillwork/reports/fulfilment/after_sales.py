"""Customer service reports: order status, uncollected parcels, returns and reshipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.arrays import latest_element
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.money import extended_amount, sum_amount, to_amount
from tillwork.functions.text import normalize_text, rtrim_columns
from tillwork.model import order_flow as flow
from tillwork.model.code_lists import get_code_versions, get_current_codes
from tillwork.model.documents import (
    awaits_payment,
    is_paid,
    is_sold_line,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
    join_product_attributes,
)
from tillwork.model.pricing import convert_cost_to_traded_unit, get_unit_costs
from tillwork.model.products import is_magazine
from tillwork.operators.checkpoints import materialize
from tillwork.operators.graphs import trace_to_roots
from tillwork.operators.joins import join_many_to_many, join_dimension
from tillwork.operators.ranking import with_row_number
from tillwork.scope import ALL_TIME, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.releases import OutDir, publish_tables
from tillwork.sources.tables import Source, Tables, open_tables

# Operation codes of customer-facing orders, and the operation codes for each order stage.
CUSTOMER_ORDERS = (*ops.SALES_AND_FREE, ops.RESHIPMENT)
STAGES = {
    "pending": (500, 501, 502, 503, 504, 508, 510, 515),
    "picking": (505, 509),
    "ready": (550, 556),
    "returned": (600,),
}

# Tracking statuses. The terminal ones are delivered, collected, lost and returned.
AWAITING_PICKUP = "W"
TERMINAL_TRACKING_CODES = ("B", "K", "L", "R")

RETURN_NOTE_LENGTH = 200

_SHIPMENT_KEY = ("order_ref", "reshipment_no", "doc_id")


def order_lines(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the sold lines of each customer order, excluding kit components."""
    tables = open_tables(spark, source)
    return (
        get_document_lines(tables, get_live_documents(tables, CUSTOMER_ORDERS, scope))
        .filter(is_sold_line())
        .select(
            "doc_id",
            "line_no",
            "product_id",
            "quantity",
            "unit_price",
            to_amount(net_value()).alias("net"),
        )
    )


def order_shipping(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return each order's total, freight, payment terms, shipping mode and shipping label.

    The label comes from the order's latest labelled pick list, falling back to the order's own.
    """
    tables = open_tables(spark, source)
    labels = (
        get_live_documents(tables, ops.PICK_LIST)
        .filter(F.col("ship_label").isNotNull())
        .groupBy("source_doc_id")
        .agg(F.max_by("ship_label", "doc_id"))
        .toDF("doc_id", "picked_label")
    )
    return (
        get_live_documents(tables, CUSTOMER_ORDERS, scope)
        .join(
            get_code_versions(tables, "TERMS", "terms", terms_name=F.rtrim("name")),
            ["terms", "terms_version"],
            "left",
        )
        .join(
            get_current_codes(tables, "MODE", mode_name=F.rtrim("name")),
            "mode_code",
            "left",
        )
        .join(labels, "doc_id", "left")
        .withColumn("ship_label", F.coalesce("picked_label", "ship_label"))
        .select(
            "doc_id",
            "total",
            "freight",
            "auth_code",
            "terms_name",
            "mode_name",
            "ship_label",
        )
    )


def order_status(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return each order's stage and payment status.

    The stage comes from the latest document billed under the order number, with free goods tracked
    separately. Publishes ``order_lines`` and ``order_shipping``.
    """
    tables = open_tables(spark, source)
    detail_tables = {
        "order_lines": order_lines(spark, tables, scope),
        "order_shipping": order_shipping(spark, tables, scope),
    }
    publish_tables(spark, detail_tables, out_dir)

    # Null-safe join key: a null flag must match another null but not false.
    free_state = F.coalesce(F.col("is_free").cast("int"), F.lit(-1))
    latest_documents = (
        get_live_documents(tables)
        .groupBy("order_number", free_state.alias("free_state"))
        .agg(F.max(F.struct("billed_at", "doc_id", "op")).alias("last"))
    )
    orders = get_live_documents(tables, CUSTOMER_ORDERS, scope).withColumn(
        "free_state", free_state
    )
    stage = first_label(
        {name: F.col("last.op").isin(*stage_ops) for name, stage_ops in STAGES.items()},
        "unknown",
    )
    payment_status = first_label(
        {"free": F.col("is_free"), "paid": is_paid(), "pending": awaits_payment()},
        "unknown",
    )
    return join_dimension(
        orders, latest_documents, ["order_number", "free_state"], spread="doc_id"
    ).select(
        "doc_id",
        "partner_id",
        F.col("last.doc_id").alias("last_doc_id"),
        stage.alias("stage"),
        payment_status.alias("payment"),
    )


def document_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's root document, depth and step number within its chain.

    Documents whose source links lead into a cycle have no root and get nulls.
    """
    headers = open_tables(spark, source)["doc_headers"]
    edges = headers.select(
        F.col("doc_id").alias("node"),
        F.col("source_doc_id").alias("parent"),
        "op",
        "doc_date",
    )
    traced = trace_to_roots(edges).withColumn("chain", F.coalesce("root", "node"))
    sort_keys = ["depth", F.asc_nulls_last("doc_date"), "node"]
    numbered = with_row_number(traced, "step_no", sort_keys, within=["chain"])
    return numbered.select(
        F.col("node").alias("doc_id"),
        "op",
        F.col("root").alias("root_doc_id"),
        "depth",
        F.when(F.col("root").isNotNull(), F.col("step_no").cast("int")).alias(
            "step_no"
        ),
    )


def parcels_awaiting_pickup(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return parcels awaiting pickup at a carrier branch, with the seller and customer contact."""
    tables = open_tables(spark, source)

    def is_pickup_notice(scan: Column) -> Column:
        return (
            normalize_text(scan.status) == AWAITING_PICKUP
        ) & scan.seen_at.isNotNull()

    has_terminal_scan = is_true(
        F.exists(
            "tracking",
            lambda scan: normalize_text(scan.status).isin(*TERMINAL_TRACKING_CODES),
        )
    )
    parcels = (
        tables["order_control"]
        .withColumn("notices", F.filter("tracking", is_pickup_notice))
        .filter((F.size("notices") > 0) & ~has_terminal_scan)
        .select(
            "order_ref",
            "order_number",
            F.array_min("notices.seen_at").alias("waiting_since"),
            latest_element("notices", "seen_at")["branch"].alias("branch"),
        )
    )
    orders = get_sales_orders(tables, scope)
    customers = tables["partners"].select(
        "partner_id", F.rtrim("name").alias("customer"), *rtrim_columns("phone")
    )
    salt_columns = ("doc_id", "order_ref")
    uncollected = join_many_to_many(
        orders, parcels, "order_number", spread=salt_columns
    )
    return join_dimension(
        uncollected, customers, "partner_id", spread=salt_columns, profile=orders
    ).select(
        "order_ref",
        "doc_id",
        "waiting_since",
        "branch",
        "seller_code",
        "customer",
        "phone",
    )


def reshipment_costs(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return each uncancelled reshipment's carrier charge and stock cost (null for magazines)."""
    tables = open_tables(spark, source)
    reshipments = materialize(_get_uncancelled_reshipments(tables, period))
    contents = _summarize_reshipment_contents(
        tables, reshipments.select("doc_id").distinct()
    )
    headers = get_live_documents(tables).select("doc_id", "free_reason")
    charges = tables["order_control"].select("order_ref", "reshipments").dropna()

    enriched = join_dimension(
        reshipments, headers, "doc_id", "inner", spread=_SHIPMENT_KEY
    )
    enriched = join_dimension(
        enriched, contents, "doc_id", spread=_SHIPMENT_KEY, profile=reshipments
    )
    enriched = join_dimension(
        enriched, charges, "order_ref", spread=_SHIPMENT_KEY, profile=reshipments
    )
    is_goods = ~is_true("has_magazine")
    return enriched.select(
        *_SHIPMENT_KEY,
        "placed_at",
        first_label({"goods": is_goods}, "subscription").alias("kind"),
        "free_reason",
        flow.reshipment_charge().alias("carrier_charge"),
        F.when(is_goods, or_zero("cost")).alias("cost"),
    )


def returned_orders(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """List returned shipments and reshipments with seller, carrier charge and billed freight."""
    tables = open_tables(spark, source)
    returns = _get_first_events(
        tables["order_events"], flow.RETURNED, "returned_at", period
    )
    parcels = tables["order_control"].select(
        "order_ref", "order_number", "carrier_charge", "reshipments"
    )
    returns = materialize(
        join_dimension(returns, parcels, "order_ref", "inner", spread=_SHIPMENT_KEY)
    )

    note = F.coalesce(F.upper(F.substring("note", 1, RETURN_NOTE_LENGTH)), F.lit(""))
    notes = get_live_documents(tables).select("doc_id", note.alias("note"))
    orders = (
        get_sales_orders(tables)
        .groupBy("order_number")
        .agg(
            *(
                F.min_by(name, "doc_id").alias(name)
                for name in ("seller_code", "freight")
            )
        )
    )
    enriched = join_dimension(returns, notes, "doc_id", "inner", spread=_SHIPMENT_KEY)
    enriched = join_dimension(
        enriched, orders, "order_number", spread=_SHIPMENT_KEY, profile=returns
    )

    is_original = flow.is_main_flow()
    charge = F.when(is_original, F.col("carrier_charge")).otherwise(
        flow.reshipment_charge()
    )
    sectors = get_current_codes(tables, "SELLER", sector="code_group")
    return enriched.join(sectors, "seller_code", "left").select(
        *_SHIPMENT_KEY,
        "returned_at",
        "note",
        "seller_code",
        "sector",
        charge.alias("carrier_charge"),
        F.when(is_original, F.col("freight")).alias("freight"),
    )


def _get_first_events(
    events: DataFrame, code: str, output_column: str, period: Period
) -> DataFrame:
    """Return the first ``code`` event time per shipment and document, if it is in the period."""
    first_events = (
        events.filter(flow.is_event(code))
        .groupBy(*_SHIPMENT_KEY)
        .agg(F.min("event_at").alias(output_column))
    )
    return first_events.filter(period.holds(output_column))


def _get_uncancelled_reshipments(tables: Tables, period: Period) -> DataFrame:
    reshipment_key = ["order_ref", "reshipment_no"]
    events = tables["order_events"].filter(
        F.col("order_ref").isNotNull() & ~flow.is_main_flow()
    )
    placed = _get_first_events(events, flow.PLACED, "placed_at", period)
    cancelled = (
        events.filter(flow.is_event(flow.CANCELLED)).select(*reshipment_key).distinct()
    )
    return join_dimension(
        placed, cancelled, reshipment_key, "left_anti", spread="doc_id", profile=events
    )


def _summarize_reshipment_contents(tables: Tables, reshipments: DataFrame) -> DataFrame:
    """Return each document's total line cost and whether it contains a magazine issue."""
    magazines = (
        tables["products"]
        .filter(is_magazine())
        .select("product_id", F.lit(True).alias("is_magazine"))
    )
    product_attributes = get_unit_costs(tables).join(magazines, "product_id", "full")
    lines = join_product_attributes(
        tables, get_document_lines(tables, reshipments), product_attributes
    )
    return (
        convert_cost_to_traded_unit(tables, lines, spread="doc_id")
        .groupBy("doc_id")
        .agg(
            F.bool_or("is_magazine").alias("has_magazine"),
            sum_amount(extended_amount("quantity", "unit_cost")).alias("cost"),
        )
    )
