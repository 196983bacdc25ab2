"""Reports on e-invoices approved or rejected by the tax authority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.arrays import latest_element
from tillwork.functions.columns import first_label
from tillwork.functions.money import amount_sums
from tillwork.model.documents import is_approved, get_live_documents, get_sales_orders
from tillwork.model.instalments import get_document_instrument_groups
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.tables import Source, open_tables

# Operations whose documents are sent to the tax authority for approval.
SUBMITTED_OPERATIONS = (550, 556, 600)


def invoices_by_status(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate invoices by approval status and the payment instrument groups of their orders.

    An invoice counts in full in each of its groups. Invoices are pre-aggregated and payments
    deduplicated before the join, so a reused order number does not cause join fan-out.
    """
    tables = open_tables(spark, source)
    order_instruments = get_sales_orders(tables).join(
        get_document_instrument_groups(tables), "doc_id"
    )
    return (
        get_live_documents(tables, ops.INVOICE, scope)
        .groupBy(
            "order_number",
            first_label({"approved": is_approved()}, "error").alias("verdict"),
        )
        .agg(F.count("*").alias("invoices"), *amount_sums("total"))
        .join(
            order_instruments.select("order_number", "instrument_group").distinct(),
            "order_number",
        )
        .groupBy("verdict", "instrument_group")
        .agg(F.sum("invoices").alias("invoices"), *amount_sums("total"))
    )


def rejected_invoices(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return unapproved e-invoices that have a response, with all fields of the latest response."""
    return (
        get_live_documents(open_tables(spark, source), SUBMITTED_OPERATIONS, scope)
        .filter(~is_approved())
        .withColumn("response", latest_element("responses", "response_date", "hhmmss"))
        .filter(F.col("response").isNotNull())
        .select("doc_id", "order_number", "einvoice_status", "response.*")
    )
