"""Profit and loss reports by cost centre, account class ("nature") and line of business."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label
from tillwork.functions.dates import month_of
from tillwork.functions.money import CENT, extended_amount, sum_amount, to_amount
from tillwork.functions.text import normalize_text
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import (
    has_op,
    is_paid,
    get_document_lines,
    get_live_documents,
)
from tillwork.model.instalments import (
    is_expense,
    is_income,
    get_settled_entries,
    signed_amount,
)
from tillwork.model.pricing import convert_cost_to_traded_unit, get_unit_costs
from tillwork.model.products import is_kit
from tillwork.operators.joins import join_dimension
from tillwork.scope import ALL_TIME, Period, Scope
from tillwork.sources.releases import OutDir, publish_tables
from tillwork.sources.tables import Source, Tables, open_tables

MAIN_COMPANY = 1
LEDGER_ACCOUNTS = (4, 5, 7, 8, 11, 16)
RESULT_ACCOUNTS = (4, 5, 7, 8, 11, 16, 17, 18, 19, 26, 27)

# Payment instruments excluded from the signed ledger.
OFF_LEDGER_INSTRUMENTS = (7, 8, 9, 12)

# Wholesale revenue is recognised once paid, or immediately for this sector; never on these terms.
COMMERCIAL_SECTOR = "COMERCIAL"
NON_REVENUE_TERMS = 49

# Maps income statement lines to the subscription site's payment methods.
SUBSCRIPTION_LINES = {"recurring": "RECURRING", "slip": "SLIP"}

_CHANNELS = (ops.OUTBOUND_PHONE, ops.INBOUND_PHONE, ops.WEB, ops.WHOLESALE)


def signed_ledger(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = LEDGER_ACCOUNTS,
    company: int = MAIN_COMPANY,
) -> DataFrame:
    """Return a company's settled entries with signed amount, partner, cost centre and its parent.

    Refunds for returns are excluded.
    """
    tables = open_tables(spark, source)
    parent_or_self = F.when(F.col("parent_code") < 0, F.col("code")).otherwise(
        F.col("parent_code")
    )
    entries = get_settled_entries(tables, period, accounts).filter(
        (is_income() | is_expense())
        & (F.col("settling_company") == company)
        & ~has_op(ops.RETURN)
        & ~F.col("instrument_code").isin(*OFF_LEDGER_INSTRUMENTS)
    )
    partners = tables["partners"].select("partner_id", F.rtrim("name").alias("partner"))
    amount = to_amount(signed_amount("amount_settled"))
    return (
        join_dimension(entries, partners, "partner_id", "inner", spread="entry_id")
        .join(
            get_current_codes(tables, "CENTER", parent_center=parent_or_self),
            "center_code",
        )
        .select(
            "entry_id",
            "settled_at",
            amount.alias("amount"),
            "partner",
            "center_code",
            "parent_center",
        )
    )


def allocated_entries(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = RESULT_ACCOUNTS,
    company: int | None = None,
    center: int | None = None,
) -> DataFrame:
    """Return signed settled entries, allocating shared entries to cost centres by percentage.

    Allocated amounts are not rounded, and percentages that do not sum to 100 are not rescaled, so
    discrepancies stay visible. ``center`` filters on the booked cost centre, before allocation.
    """
    full_allocation = F.array(F.struct("center_code", F.lit(100).alias("share")))
    allocation = F.explode(
        F.when(F.col("is_allocated"), F.col("allocations")).otherwise(full_allocation)
    )
    amount = (signed_amount("amount_settled") * F.col("piece.share")).cast(
        "decimal(34,6)"
    ) * CENT
    return (
        _get_income_statement_entries(
            open_tables(spark, source), period, accounts, company, center
        )
        .withColumn("piece", allocation)
        .select(
            "entry_id",
            "settled_at",
            "nature_code",
            "direction",
            "piece.*",
            amount.alias("amount"),
        )
    )


def result_by_nature(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = RESULT_ACCOUNTS,
    company: int | None = None,
    center: int | None = None,
) -> DataFrame:
    """Sum signed amounts by account class, parent class and direction, without allocation."""
    tables = open_tables(spark, source)
    return (
        _get_income_statement_entries(tables, period, accounts, company, center)
        .groupBy("nature_code", "direction")
        .agg(sum_amount(signed_amount("amount_settled")).alias("amount"))
        .join(
            get_current_codes(tables, "NATURE", parent_nature="parent_code"),
            "nature_code",
            "left",
        )
        .select("parent_nature", "nature_code", "direction", "amount")
    )


def allocated_ledger(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = RESULT_ACCOUNTS,
    company: int | None = None,
    center: int | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return monthly profit and loss by account class and cost centre, after allocation.

    The first digit of a cost centre code identifies its root centre.
    Publishes ``allocated_entries`` and ``result_by_nature``.
    """
    tables = open_tables(spark, source)
    detail_tables = {
        "allocated_entries": allocated_entries(
            spark, tables, period, accounts, company, center
        ),
        "result_by_nature": result_by_nature(
            spark, tables, period, accounts, company, center
        ),
    }
    allocations = publish_tables(spark, detail_tables, out_dir)["allocated_entries"]
    first_digit = F.substring(
        F.abs(F.col("center_code").cast("bigint")).cast("string"), 1, 1
    ).cast("int")
    return (
        allocations.groupBy(
            month_of("settled_at"), "nature_code", "center_code", "direction"
        )
        .agg(sum_amount("amount").alias("amount"))
        .withColumn("root_center", first_digit * 10000)
        .join(
            get_current_codes(tables, "NATURE", parent_nature="parent_code"),
            "nature_code",
            "left",
        )
        .select(
            "month",
            "nature_code",
            "center_code",
            "direction",
            "root_center",
            "parent_nature",
            "amount",
        )
    )


def income_statement(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return monthly revenue by line of business (including subscriptions) and cost of goods."""
    tables = open_tables(spark, source)
    return (
        _channel_revenue(tables, period)
        .unionByName(_subscription_revenue(tables, period))
        .unionByName(_cost_of_goods(tables, period))
    )


def _get_income_statement_entries(
    tables: Tables,
    period: Period,
    accounts: Sequence[int],
    company: int | None,
    center: int | None,
) -> DataFrame:
    entries = get_settled_entries(tables, period, accounts).filter(
        ~F.col("is_forecast")
    )
    if company is not None:
        entries = entries.filter(F.col("company") == company)
    if center is not None:
        entries = entries.filter(F.col("center_code") == center)
    return entries


def _channel_revenue(tables: Tables, period: Period) -> DataFrame:
    is_earned_wholesale = (F.col("terms") != NON_REVENUE_TERMS) & (
        is_paid() | (F.col("sector") == COMMERCIAL_SECTOR)
    )
    line = first_label(
        {
            "call_center": has_op((ops.OUTBOUND_PHONE, ops.INBOUND_PHONE)) & is_paid(),
            "web": has_op(ops.WEB) & is_paid(),
            "wholesale": has_op(ops.WHOLESALE) & is_earned_wholesale,
        }
    )
    sectors = get_current_codes(tables, "SELLER", sector="code_group")
    orders = get_live_documents(tables, _CHANNELS, Scope(period)).join(
        sectors, "seller_code", "left"
    )
    return _aggregate_statement_lines(orders, "doc_date", line, F.col("total"))


def _subscription_revenue(tables: Tables, period: Period) -> DataFrame:
    payments = tables["partners"].select(F.inline("access_payments"))
    payments = payments.filter(F.col("paid_at").isNotNull() & period.holds("paid_at"))
    line = first_label(
        {
            name: normalize_text("method") == method
            for name, method in SUBSCRIPTION_LINES.items()
        }
    )
    return _aggregate_statement_lines(payments, "paid_at", line, F.col("amount"))


def _cost_of_goods(tables: Tables, period: Period) -> DataFrame:
    """Return monthly cost of goods, including unpaid and free orders since those still ship."""
    orders = get_live_documents(tables, (*_CHANNELS, ops.FREE_ORDER), Scope(period))
    shipped_quantities = (
        get_document_lines(tables, orders, month_of("doc_date"))
        .filter(~is_kit())
        .groupBy("month", "product_id", "unit")
        .agg(F.sum("quantity").alias("quantity"))
        .join(get_unit_costs(tables), "product_id", "left")
    )
    cost = extended_amount("quantity", "unit_cost")
    return _aggregate_statement_lines(
        convert_cost_to_traded_unit(tables, shipped_quantities),
        "month",
        F.lit("cost_of_goods"),
        cost,
    )


def _aggregate_statement_lines(
    df: DataFrame, date_col: str, line: Column, amount: Column
) -> DataFrame:
    by_line = df.filter(line.isNotNull()).groupBy(
        month_of(date_col), line.alias("line")
    )
    return by_line.agg(sum_amount(amount, empty=0).alias("amount"))
