"""Sales totals by time, channel, seller and customer, computed from headers without reading lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.dates import month_of
from tillwork.functions.money import amount_sums, ratio, sum_amount, to_amount
from tillwork.functions.text import normalize_text
from tillwork.model.code_lists import get_code_versions, get_current_codes
from tillwork.model.documents import (
    documents,
    goods_value,
    is_live,
    is_paid,
    get_sales_orders,
)
from tillwork.model.order_flow import PLACED, get_main_flow_events
from tillwork.operators.joins import join_dimension
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.tables import Source, Tables, open_tables

# Daily totals at which the sales gauge moves into its next band.
GAUGE_THRESHOLDS = (5000, 15000, 25000, 35000)

# Seller codes excluded from the seller ranking.
UNRANKED_SELLERS = (22,)


def sales_summary(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    by: Sequence[str] = ("month", "op", "payment_status"),
) -> DataFrame:
    """Return revenue, freight and average order value per month, channel and payment status.

    ``by`` accepts ``month`` and any header columns. Leave it empty for a single grand total row.
    """
    orders = get_sales_orders(open_tables(spark, source), scope).withColumn(
        "month", month_of("doc_date")
    )
    totals = orders.groupBy(*by).agg(
        F.count("*").alias("orders"),
        *amount_sums("total", "freight"),
        sum_amount(goods_value()).alias("goods"),
    )
    return totals.withColumns(
        {f"avg_{name}": ratio(name, "orders") for name in ("total", "freight", "goods")}
    )


def sales_by_seller(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    supervisor: int | None = None,
    exclude: Sequence[int] = UNRANKED_SELLERS,
) -> DataFrame:
    """Rank sellers by monthly sales total, optionally filtered by supervisor. Ties share a rank.

    Sellers are grouped by nickname and sector, so codes that share both count as one seller.
    """
    tables = open_tables(spark, source)
    sellers = get_current_codes(
        tables,
        "SELLER",
        nickname=normalize_text("name"),
        sector="code_group",
        supervisor="parent_code",
    )
    if supervisor is not None:
        sellers = sellers.filter(F.col("supervisor") == supervisor)
    return (
        get_sales_orders(tables, scope)
        .filter(~F.col("seller_code").isin(*exclude))
        .join(sellers, "seller_code")
        .groupBy(month_of("doc_date"), "nickname", "sector")
        .agg(
            F.count("*").alias("orders"),
            sum_amount("total", empty=0).alias("total"),
            sum_amount("total", where=is_paid(), empty=0).alias("paid_total"),
        )
        .withColumn(
            "place", F.rank().over(Window.partitionBy("month").orderBy(F.desc("total")))
        )
    )


def sales_by_day(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    thresholds: Sequence[int] = GAUGE_THRESHOLDS,
) -> DataFrame:
    """Return daily sales per channel, with the running total and each day's gauge band."""
    daily_totals = _daily_totals(
        get_sales_orders(open_tables(spark, source), scope), "op"
    )
    running_total = F.sum("total").over(Window.partitionBy("op").orderBy("doc_date"))
    return daily_totals.withColumns(
        {"running_total": to_amount(running_total), "band": _gauge_band(thresholds)}
    )


def sales_by_supervisor(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    thresholds: Sequence[int] = GAUGE_THRESHOLDS,
) -> DataFrame:
    """Return daily sales and gauge band per channel and team. Unsupervised sellers form one team."""
    tables = open_tables(spark, source)
    teams = get_current_codes(tables, "SELLER", supervisor_code="parent_code")
    orders = get_sales_orders(tables, scope).join(teams, "seller_code", "left")
    return _daily_totals(orders, "op", "supervisor_code").withColumn(
        "band", _gauge_band(thresholds)
    )


def daily_documents(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Count and sum live documents of all types per day, operation and seller."""
    tables = open_tables(spark, source)
    return document_totals(tables, documents(tables, scope=scope))


def document_totals(tables: Tables, headers: DataFrame) -> DataFrame:
    """Aggregate batch or streaming headers into daily totals and add each seller's supervisor."""
    return (
        headers.filter(is_live() & F.col("doc_date").isNotNull())
        .groupBy("doc_date", "op", "seller_code")
        .agg(F.count("*").alias("documents"), *amount_sums("total"))
        .join(
            get_current_codes(tables, "SELLER", supervisor_code="parent_code"),
            "seller_code",
            "left",
        )
        .select(
            "doc_date", "op", "seller_code", "supervisor_code", "documents", "total"
        )
    )


def sales_by_hour(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate sales by channel and hour of day, using each order's earliest ``PLACED`` event."""
    tables = open_tables(spark, source)
    order_hours = (
        get_main_flow_events(tables, PLACED)
        .filter(F.col("event_at").isNotNull())
        .groupBy("doc_id")
        .agg(F.hour(F.min("event_at")).alias("hour"))
    )
    orders = get_sales_orders(tables, scope).join(order_hours, "doc_id")
    return orders.groupBy("op", "hour").agg(
        F.count("*").alias("orders"), *amount_sums("total")
    )


def compare_sales_periods(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    first: Period | None = None,
    second: Period | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare sales for two periods in a single row. Orders in the overlap count in both.

    Defaults to comparing the previous calendar year with the last 365 days.
    """
    first = first or Period(date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31))
    second = second or Period.last_days(365, as_of)

    def build_measures(period_number: int, in_period: Column) -> list[Column]:
        order_count = F.count_if(in_period)
        total = sum_amount("total", where=in_period, empty=0)
        return [
            order_count.alias(f"orders_{period_number}"),
            total.alias(f"total_{period_number}"),
            sum_amount("freight", where=in_period, empty=0).alias(
                f"freight_{period_number}"
            ),
            ratio(total, order_count).alias(f"average_{period_number}"),
        ]

    in_first = first.holds("doc_date")
    in_second = second.holds("doc_date")
    orders = get_sales_orders(open_tables(spark, source), scope).filter(
        in_first | in_second
    )
    return orders.agg(*build_measures(1, in_first), *build_measures(2, in_second))


def new_vs_returning_by_referral(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate orders from new and returning customers by channel and referral source.

    A customer is returning only if ``registered_at`` is non-null and precedes the order date.
    """
    tables = open_tables(spark, source)
    customers = tables["partners"].select("partner_id", "registered_at")
    customer_type = F.when(
        F.col("registered_at") < F.col("doc_date"), "returning"
    ).otherwise("new")
    return (
        join_dimension(
            get_sales_orders(tables, scope),
            customers,
            "partner_id",
            "inner",
            spread="doc_id",
        )
        .join(
            get_current_codes(tables, "REFERRAL", referral=normalize_text("name")),
            "referral_code",
            "left",
        )
        .groupBy("op", "referral", customer_type.alias("customer_type"))
        .agg(F.count("*").alias("orders"), *amount_sums("total"))
    )


def seller_order_book(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """List each seller's live and cancelled orders with customer, payment terms and discounts.

    Pass ``Scope(sellers=[code])`` to restrict a seller to their own orders.
    """
    tables = open_tables(spark, source)
    orders = documents(tables, ops.SALES, scope).filter(
        F.col("seller_code").isNotNull()
    )
    customers = tables["partners"].select(
        "partner_id", F.rtrim("name").alias("customer")
    )
    terms = get_code_versions(tables, "TERMS", "terms", terms_name=F.rtrim("name"))
    return (
        join_dimension(orders, customers, "partner_id", spread="doc_id")
        .join(terms, ["terms", "terms_version"], "left")
        .select(
            "doc_id",
            "seller_code",
            "doc_date",
            "customer",
            "terms_name",
            "payment_status",
            "total",
            to_amount(F.col("discount") + F.col("line_discounts")).alias("discounts"),
            (~is_live()).alias("is_cancelled"),
        )
    )


def _daily_totals(orders: DataFrame, *by: str) -> DataFrame:
    dated_orders = orders.filter(F.col("doc_date").isNotNull())
    return dated_orders.groupBy(*by, "doc_date").agg(
        F.count("*").alias("orders"), sum_amount("total", empty=0).alias("total")
    )


def _gauge_band(thresholds: Sequence[int]) -> Column:
    """Return the number of thresholds that ``total`` meets or exceeds."""
    return sum(
        ((F.col("total") >= threshold).cast("int") for threshold in thresholds),
        F.lit(0),
    )
