"""Accounts payable reports: supplier payments and barter partner balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label
from tillwork.functions.dates import payment_week_of
from tillwork.functions.money import amount_sums, sum_amount, to_amount
from tillwork.model.documents import has_op, is_confirmed, get_live_documents
from tillwork.model.instalments import get_document_entries, get_open_entries
from tillwork.scope import ALL_TIME, DEFAULT_AS_OF, Period
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, open_tables

# Accounts used to pay suppliers, and operation codes of purchase invoices paid in money.
PAYING_ACCOUNTS = (4, 5)
PAYABLE_PURCHASES = (100, 101, 102, 103, 104, 107, 108, 109)

# Purchase invoices for goods received in barter.
BARTER_INVOICES = (111, 113)


def payables_by_document(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Return the outstanding amount of each confirmed purchase or purchase order by due date."""
    tables = open_tables(spark, source)
    purchases = get_live_documents(
        tables, ops.PAYABLE_PURCHASE_ORDERS + PAYABLE_PURCHASES
    ).filter(is_confirmed())
    is_forecast = F.col("is_forecast")
    open_entries = get_open_entries(tables, Period(as_of, until)).filter(
        F.col("account_code").isin(*PAYING_ACCOUNTS)
    )
    return (
        get_document_entries(
            open_entries.filter(is_forecast.isNotNull()), purchases, "partner_id"
        )
        .groupBy(payment_week_of("due_date"), "due_date", "doc_id", "partner_id")
        .agg(
            F.count("*").alias("entries"),
            sum_amount("amount_due", where=~is_forecast, empty=0).alias("actual"),
            sum_amount("amount_due", where=is_forecast, empty=0).alias("forecast"),
            sum_amount("amount_due", empty=0).alias("total"),
        )
    )


def payables_calendar(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    until: date | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate upcoming supplier payments, actual and forecast, by week.

    Weeks run from Saturday to Friday, because amounts due on a weekend are paid the following week.
    Publishes ``payables_by_document`` and ``payables_by_day``, which roll up to the weekly totals.
    """
    totals = [
        F.sum("entries").alias("entries"),
        *amount_sums("actual", "forecast", "total"),
    ]
    with publish(spark, out_dir) as release:
        by_document = release.write(
            "payables_by_document", payables_by_document(spark, source, as_of, until)
        )
        by_day = release.write(
            "payables_by_day", by_document.groupBy("week", "due_date").agg(*totals)
        )
    return by_day.groupBy("week").agg(*totals)


def barter_entries(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return each barter partner's entries, with credits positive and all debit types negative.

    Barter orders contribute their instalments on the due date. Invoices and open orders contribute
    their total on the document date.
    """
    tables = open_tables(spark, source)
    is_credit = has_op(ops.BARTER_SALE)
    orders = get_live_documents(tables, (ops.BARTER_SALE, ops.BARTER_PURCHASE))
    instalment_entries = get_document_entries(
        tables["instalments"], orders, "partner_id", "op"
    ).select(
        "partner_id",
        "doc_id",
        "entry_id",
        first_label({"credit": is_credit}, "debit").alias("kind"),
        F.col("due_date").alias("day"),
        F.when(is_credit, F.col("amount_due"))
        .otherwise(-F.col("amount_due"))
        .alias("amount"),
    )
    is_invoice = has_op(BARTER_INVOICES)
    document_debits = (
        get_live_documents(tables)
        .filter(is_invoice | (has_op(ops.BARTER_PURCHASE) & F.col("is_open")))
        .select(
            "partner_id",
            "doc_id",
            first_label({"invoiced_debit": is_invoice}, "open_debit").alias("kind"),
            F.col("doc_date").alias("day"),
            (-F.col("total")).alias("amount"),
        )
    )
    entries = instalment_entries.unionByName(document_debits, allowMissingColumns=True)
    return entries.filter(F.col("partner_id").isNotNull() & period.holds("day"))


def barter_balance(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return each barter partner's credits, debits, and order-based and invoice-based balances.

    Publishes ``barter_entries``.
    """
    tables = open_tables(spark, source)
    entries = publish_table(
        "barter_entries", barter_entries(spark, tables, period), out_dir
    )
    # Include partners whose documents have no entries.
    barter_docs = get_live_documents(
        tables, (ops.BARTER_SALE, ops.BARTER_PURCHASE, *BARTER_INVOICES)
    )
    partners = barter_docs.select("partner_id").dropna()

    def sum_entries(*kinds: str) -> Column:
        return sum_amount("amount", where=F.col("kind").isin(*kinds), empty=0)

    return (
        entries.unionByName(partners, allowMissingColumns=True)
        .groupBy("partner_id")
        .agg(
            sum_entries("credit").alias("credit"),
            *(
                to_amount(-sum_entries(kind)).alias(kind)
                for kind in ("debit", "invoiced_debit", "open_debit")
            ),
            sum_entries("credit", "debit").alias("order_balance"),
            sum_entries("credit", "invoiced_debit", "open_debit").alias(
                "invoice_balance"
            ),
        )
    )
