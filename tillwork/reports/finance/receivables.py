"""Accounts receivable reports: bank slips, underpayments and service instalments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import or_zero
from tillwork.functions.dates import month_of
from tillwork.functions.money import ratio, sum_amount, to_amount
from tillwork.functions.text import contains_text, rtrim_columns
from tillwork.model.code_lists import get_code_versions, get_current_codes
from tillwork.model.documents import (
    PAYMENT_SLIP_TERMS,
    awaits_payment,
    documents,
    is_confirmed,
    is_live,
    is_paid,
    is_sold_line,
    get_document_lines,
    get_live_documents,
    net_value,
    get_sales_orders,
)
from tillwork.model.instalments import (
    get_document_entries,
    get_open_entries,
    get_settled_entries,
)
from tillwork.model.order_flow import get_first_control_rows
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_many_to_many, join_dimension
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.tables import Source, open_tables

WEB_SLIP_TERMS = 33

# Name prefixes of payment terms where customers enter the amount themselves: bank slips and
# deposits.
SELF_PAID_TERMS = ("BOLETO", "DEPOSIT")


def unpaid_slips(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    due_since: date | None = None,
) -> DataFrame:
    """Return due, unpaid bank slips on web orders, with store and contact for collection calls."""
    tables = open_tables(spark, source)
    orders = get_live_documents(tables, ops.WEB).filter(
        F.col("terms") == WEB_SLIP_TERMS
    )
    customers = tables["partners"].select(
        "partner_id",
        F.rtrim("name").alias("customer"),
        *rtrim_columns("phone", "email"),
    )
    stores = get_first_control_rows(tables, "store_code")
    contacts = join_dimension(orders, customers, "partner_id", "inner", spread="doc_id")
    contacts = join_dimension(
        contacts, stores, "order_number", "inner", spread="doc_id", profile=orders
    )

    overdue_entries = get_open_entries(tables, Period(due_since, as_of))
    slips = join_dimension(
        overdue_entries, contacts, "doc_id", "inner", spread="entry_id"
    )
    return slips.select(
        "entry_id",
        "order_number",
        "due_date",
        "amount_due",
        "store_code",
        "customer",
        "phone",
        "email",
    )


def slip_conversion(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    by: Sequence[str] = ("month", "op"),
) -> DataFrame:
    """Compute the payment conversion of bank slip orders. Cancelled orders count as unpaid."""
    paid = is_live() & is_paid()
    unpaid = ~is_live() | awaits_payment() | F.col("payment_status").isNull()
    return (
        documents(open_tables(spark, source), ops.SALES, scope)
        .filter(F.col("terms").isin(*PAYMENT_SLIP_TERMS) & (paid | unpaid))
        .withColumn("month", month_of("doc_date"))
        .groupBy(*by)
        .agg(
            F.count_if(paid).alias("paid_orders"),
            F.count_if(unpaid).alias("unpaid_orders"),
            sum_amount("total", where=paid, empty=0).alias("paid_total"),
            sum_amount("total", where=unpaid, empty=0).alias("unpaid_total"),
        )
        .withColumn(
            "paid_pct",
            ratio(
                100 * F.col("paid_total"), F.col("paid_total") + F.col("unpaid_total")
            ),
        )
    )


def underpayments(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return slips and deposits settled for less than the amount due, with seller and supervisor.

    The scope's period filters on the settlement date.
    """
    tables = open_tables(spark, source)
    is_self_paid = reduce(
        or_, (F.upper("name").startswith(prefix) for prefix in SELF_PAID_TERMS)
    )
    orders = (
        get_sales_orders(tables, scope.at_any_date())
        .join(
            get_code_versions(tables, "TERMS", "terms", is_self_paid=is_self_paid),
            ["terms", "terms_version"],
        )
        .filter("is_self_paid")
        .join(
            get_current_codes(tables, "SELLER", supervisor_code="parent_code"),
            "seller_code",
        )
        .join(get_current_codes(tables, "SELLER", "supervisor_code"), "supervisor_code")
    )
    shortfall = to_amount(F.col("amount_due") - F.col("amount_settled"))
    underpaid_entries = get_settled_entries(tables, scope.period).filter(
        F.col("amount_settled") < F.col("amount_due")
    )
    return get_document_entries(
        underpaid_entries, orders, "seller_code", "supervisor_code"
    ).select(
        "entry_id",
        "doc_id",
        "settled_at",
        shortfall.alias("shortfall"),
        "seller_code",
        "supervisor_code",
    )


def orders_by_bank_reference(
    spark: SparkSession, source: Source, search: str = "77"
) -> DataFrame:
    """Find documents whose bank reference contains ``search``, to reconcile an unmatched payment.

    Cancelled documents are included, because a slip is often paid after its order has expired.
    """
    tables = open_tables(spark, source)
    matched_entries = tables["instalments"].filter(
        contains_text("bank_reference", search)
    )
    matched_docs = materialize(
        matched_entries.groupBy("doc_id").agg(F.count("*").alias("matches"))
    )
    sales_totals = (
        get_document_lines(tables, matched_docs)
        .filter(is_sold_line())
        .groupBy("doc_id")
        .agg(F.count("*").alias("sold_lines"), sum_amount(net_value()).alias("net"))
    )
    headers = documents(tables).select(
        "doc_id",
        "order_number",
        "partner_id",
        "total",
        (~is_live()).alias("is_cancelled"),
    )
    return (
        headers.join(matched_docs, "doc_id")
        .join(sales_totals, "doc_id", "left")
        .withColumn("sold_lines", or_zero("sold_lines"))
    )


def service_instalments(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Allocate each line of a confirmed service order evenly across all of the order's instalments.

    The scope's period filters instalments by due date and does not affect the allocated amounts.
    """
    tables = open_tables(spark, source)
    orders = get_live_documents(tables, ops.SERVICE, scope.at_any_date()).filter(
        is_confirmed()
    )
    instalments = get_document_entries(tables["instalments"], orders)
    counts = instalments.groupBy("doc_id").agg(F.count("*").alias("instalments"))
    lines = get_document_lines(tables, orders).select(
        "doc_id", "line_no", "product_id", "amount"
    )
    instalment_lines = join_many_to_many(
        instalments.filter(scope.period.holds("due_date")),
        join_dimension(
            lines,
            counts,
            "doc_id",
            "inner",
            spread="line_no",
            profile=tables["doc_lines"],
        ),
        "doc_id",
        spread=("entry_id", "line_no"),
        profile=(tables["instalments"], tables["doc_lines"]),
    )
    return instalment_lines.withColumn(
        "line_share", ratio("amount", "instalments")
    ).select(
        "entry_id",
        "line_no",
        "doc_id",
        "product_id",
        "due_date",
        "amount_due",
        "line_share",
    )
