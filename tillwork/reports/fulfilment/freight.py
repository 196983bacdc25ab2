"""Reconciliation of freight billed to customers against carrier charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.dates import month_of
from tillwork.functions.money import (
    extended_amount,
    ratio,
    sum_amount,
    sum_quantity,
    to_amount,
)
from tillwork.model.documents import (
    is_paid,
    is_sold_line,
    get_document_lines,
    get_live_documents,
    get_sales_orders,
    join_product_attributes,
)
from tillwork.model.instalments import get_settled_entries
from tillwork.model.order_flow import POSTED, get_main_flow_events
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_many_to_many, join_selection, join_dimension
from tillwork.scope import ALL_TIME, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# The ledger account class for carrier payments.
FREIGHT_NATURE = 220301

# The private carrier's shipping modes, and the sales channels it serves.
PRIVATE_CARRIER_MODES = (10, 11)
PRIVATE_CARRIER_ORDERS = (ops.OUTBOUND_PHONE, ops.INBOUND_PHONE, ops.WEB, ops.WHOLESALE)


def freight_audit(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    times_quantity: bool = False,
    out_dir: OutDir = None,
) -> DataFrame:
    """Compare each posted order's calculated weight and billed freight with the carrier's values.

    The period filters on the order's first posting date, to match the carrier's bill.

    ``problem`` has one letter (L for lower, H for higher) per comparison: calculated vs. volumetric
    weight, calculated vs. carrier weight, and billed freight vs. carrier charge. Product weight is
    counted once per line unless ``times_quantity`` is set. Publishes ``freight_audit``,
    ``freight_totals``, ``freight_problems`` and ``free_shipping``.
    """
    tables = open_tables(spark, source)
    with publish(spark, out_dir) as release:
        audit = release.write(
            "freight_audit", _audit_parcels(tables, scope, times_quantity)
        )
        release.write_all(_build_audit_summaries(audit))
    return audit


def carrier_bill_statement(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Compare carrier charges with billed freight by posting day and month.

    The period filters on the order's first posting date. Publishes the parcel-level detail as
    ``carrier_shipments``.
    """
    tables = open_tables(spark, source)
    shipments = _get_shipments(tables, scope, times_quantity=False).dropna(
        subset="posted_on"
    )
    shipments = shipments.select(
        "doc_id", "order_ref", "posted_on", "freight", "carrier_charge"
    )
    shipments = publish_table("carrier_shipments", shipments, out_dir)

    periods = F.create_map(
        F.lit("day"), F.col("posted_on"), F.lit("month"), month_of("posted_on")
    )
    difference = F.col("freight") - F.col("carrier_charge")
    is_free = F.col("freight") == 0
    return (
        shipments.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.count("*").alias("shipments"),
            sum_amount("freight", empty=0).alias("billed"),
            sum_amount("carrier_charge", empty=0).alias("charged"),
            sum_amount(difference, empty=0).alias("difference"),
            F.count_if(difference < 0).alias("losses"),
            F.count_if(is_free).alias("free_shipments"),
            sum_amount("carrier_charge", where=is_free, empty=0).alias("free_charged"),
        )
    )


def carrier_invoices(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    modes: Sequence[int] = PRIVATE_CARRIER_MODES,
) -> DataFrame:
    """Return private carrier invoices with order date and freight, for reconciling its bill."""
    tables = open_tables(spark, source)
    invoices = get_live_documents(tables, ops.INVOICE, scope).filter(
        F.col("mode_code").isin(*modes)
    )
    invoices = invoices.select(
        "order_number",
        "doc_id",
        F.col("doc_date").alias("invoice_date"),
        "einvoice_key",
    )
    orders = get_live_documents(tables, PRIVATE_CARRIER_ORDERS).select(
        "order_number",
        F.col("doc_id").alias("order_doc_id"),
        F.col("doc_date").alias("order_date"),
        "freight",
    )
    return join_many_to_many(
        invoices, orders, "order_number", spread=("doc_id", "order_doc_id")
    ).select(
        "doc_id",
        "order_doc_id",
        "invoice_date",
        "order_date",
        "einvoice_key",
        "freight",
    )


def freight_vs_ledger(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Compare monthly freight billed on paid orders with freight payments in the ledger."""
    tables = open_tables(spark, source)
    billed = (
        get_sales_orders(tables, Scope(period))
        .filter(
            is_paid() & F.col("doc_date").isNotNull() & F.col("freight").isNotNull()
        )
        .groupBy(month_of("doc_date"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("freight") > 0).alias("charged_orders"),
            sum_amount("freight").alias("billed"),
        )
    )
    paid_out = (
        get_settled_entries(tables, period)
        .filter(~F.col("is_forecast") & (F.col("nature_code") == FREIGHT_NATURE))
        .groupBy(month_of("settled_at"))
        .agg(sum_amount("amount_settled").alias("paid_out"))
    )
    return billed.join(paid_out, "month", "full").select(
        "month",
        or_zero("orders"),
        or_zero("charged_orders"),
        or_zero("billed"),
        ratio("billed", "orders").alias("mean_billed"),
        or_zero("paid_out"),
    )


def _get_shipments(tables: Tables, scope: Scope, times_quantity: bool) -> DataFrame:
    """Join posted orders of known products to their charged parcels, adding order ``weight``."""
    posted = (
        get_main_flow_events(tables, POSTED)
        .groupBy("order_number")
        .agg(F.min("event_at").cast("date").alias("posted_on"))
        .filter(scope.period.holds("posted_on"))
    )
    orders = get_sales_orders(tables, scope.at_any_date()).select(
        "doc_id", "order_number", "freight"
    )
    if scope.period != ALL_TIME:
        posted = materialize(posted)
        order_numbers = posted.select("order_number")
        orders = materialize(
            join_selection(orders, order_numbers, "order_number", spread="doc_id")
        )
    sold_lines = get_document_lines(tables, orders).filter(is_sold_line())
    products = tables["products"].select("product_id", "weight")
    line_weight = (
        extended_amount("quantity", "weight") if times_quantity else F.col("weight")
    )
    order_weights = (
        join_product_attributes(tables, sold_lines, products, "inner")
        .groupBy("doc_id")
        .agg(sum_quantity(line_weight).alias("weight"))
    )
    charged_parcels = tables["order_control"].filter(
        F.col("carrier_charge").isNotNull()
    )
    return join_many_to_many(
        orders.join(order_weights, "doc_id"),
        join_dimension(
            charged_parcels, posted, "order_number", "inner", spread="order_ref"
        ),
        "order_number",
        spread=("doc_id", "order_ref"),
        profile=(orders, charged_parcels),
    )


def _audit_parcels(tables: Tables, scope: Scope, times_quantity: bool) -> DataFrame:
    parcels = _get_shipments(tables, scope, times_quantity)
    difference = F.col("freight") - F.col("carrier_charge")
    problem_code = F.concat(
        _classify_difference("weight", "volumetric_weight"),
        _classify_difference("weight", "carrier_weight"),
        _classify_difference("freight", "carrier_charge"),
    )
    return parcels.select(
        "doc_id",
        "order_ref",
        "weight",
        "freight",
        "carrier_charge",
        to_amount(difference).alias("difference"),
        is_true(difference < 0).alias("is_loss"),
        is_true(F.col("freight") == 0).alias("free_shipping"),
        problem_code.alias("problem"),
    )


def _build_audit_summaries(audit: DataFrame) -> dict[str, DataFrame]:
    is_free = F.col("free_shipping")
    free_orders = F.count_if(is_free)
    free_charge = sum_amount("carrier_charge", where=is_free, empty=0)
    return {
        "freight_totals": audit.agg(
            sum_amount("freight", empty=0).alias("billed"),
            sum_amount("carrier_charge", empty=0).alias("charged"),
        ),
        "freight_problems": audit.groupBy("problem").agg(F.count("*").alias("orders")),
        "free_shipping": audit.agg(
            free_orders.alias("free_orders"),
            free_charge.alias("carrier_charge"),
            ratio(free_charge, free_orders).alias("mean_carrier_charge"),
            F.count_if(F.col("freight") > 0).alias("charged_orders"),
        ),
    }


def _classify_difference(left: str, right: str) -> Column:
    """Return L if ``left`` is lower, H if higher, or null if equal, which nulls ``problem``."""
    return first_label(
        {"L": F.col(left) < F.col(right), "H": F.col(left) > F.col(right)}
    )
