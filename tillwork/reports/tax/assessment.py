"""Sales tax assessment and tax reconciliation between invoice headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label
from tillwork.functions.dates import month_of
from tillwork.functions.money import amount_sums, sum_amount, to_amount
from tillwork.model.code_lists import get_code_versions, get_current_codes
from tillwork.model.documents import (
    has_op,
    is_approved,
    is_confirmed,
    get_document_lines,
    get_live_documents,
)
from tillwork.model.products import is_kit
from tillwork.operators.joins import join_dimension
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.tables import Source, open_tables

PRODUCTION_ENVIRONMENT = 1

# Operations on which tax is owed, and the customer returns on which it is credited back.
TAXED_OUTBOUND = (150, 151, 152, 153, 154, 550, 554, 555, 556, 559, 560, 561, 562, 563)
CREDITED_RETURNS = (600, 604)


def invoice_tax_reconciliation(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return the header tax, item line tax and their difference for each approved invoice.

    Publishes ``invoice_tax_reconciliation`` and ``invoice_tax_by_month``.
    """
    tables = open_tables(spark, source)
    invoices = (
        get_live_documents(tables, ops.INVOICE, scope)
        .filter(is_approved() & (F.col("einvoice_env") == PRODUCTION_ENVIRONMENT))
        .select("doc_id", "doc_date", "total", "icms_base", "icms")
    )
    line_tax = (
        get_document_lines(tables, invoices)
        .filter(~is_kit())
        .groupBy("doc_id")
        .agg(
            sum_amount("icms_base").alias("line_icms_base"),
            sum_amount("icms").alias("line_icms"),
        )
    )
    reconciliation = invoices.join(line_tax, "doc_id", "left").withColumn(
        "gap", to_amount(F.col("icms") - F.col("line_icms"))
    )
    with publish(spark, out_dir) as release:
        reconciliation = release.write("invoice_tax_reconciliation", reconciliation)
        by_month = reconciliation.groupBy(month_of("doc_date")).agg(
            F.count("*").alias("invoices"),
            *amount_sums("total", "icms_base", "icms", "line_icms_base", "line_icms"),
        )
        release.write("invoice_tax_by_month", by_month)
    return reconciliation


def tax_debits_and_credits(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate monthly tax debits and credits by operation group and partner's state."""
    tables = open_tables(spark, source)
    is_debit = has_op(TAXED_OUTBOUND) & is_approved()
    is_credit = (has_op(ops.PURCHASES) & is_confirmed()) | (
        has_op(CREDITED_RETURNS) & is_approved()
    )
    operations = (*TAXED_OUTBOUND, *ops.PURCHASES, *CREDITED_RETURNS)
    taxed_documents = get_live_documents(tables, operations, scope).filter(
        is_debit | is_credit
    )
    taxed_documents = taxed_documents.withColumn(
        "side", first_label({"debit": is_debit}, "credit")
    )
    return (
        join_dimension(
            taxed_documents,
            tables["partners"].select("partner_id", "city_code"),
            "partner_id",
            spread="doc_id",
        )
        .join(
            get_code_versions(tables, "OPERATION", "op", op_group="code_group"),
            ["op", "op_version"],
        )
        .join(get_current_codes(tables, "CITY", state="tag"), "city_code", "left")
        .groupBy("side", month_of("doc_date"), "op_group", "state")
        .agg(
            F.count("*").alias("documents"),
            *amount_sums("total", "icms_base", "icms", "difal_dest", "difal_origin"),
        )
    )
