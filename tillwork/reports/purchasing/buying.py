"""Product cost, receipt and demand reports for purchasing decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.arrays import select_fields
from tillwork.functions.columns import or_zero
from tillwork.functions.money import (
    extended_amount,
    ratio,
    sum_amount,
    sum_quantity,
    to_quantity,
)
from tillwork.model.documents import (
    has_op,
    is_outbound,
    is_undelivered,
    get_document_lines,
    get_live_documents,
    get_sales_orders,
    undelivered_quantity,
)
from tillwork.model.pricing import get_current_rates
from tillwork.model.products import AIRED, is_kit
from tillwork.model.stock import get_component_coverage, with_stock
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import get_first_per_key
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.tables import Source, Tables, open_tables

# Lookback window for recent receipts, in days.
RECEIPT_DAYS = 180

_RECEIPT_SORT_COLUMNS = ("doc_date", "doc_id", "line_no")


def landed_cost_and_last_purchase(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each product's tax-inclusive purchase cost and latest receipt in the lookback window."""
    tables = open_tables(spark, source)
    receipts = get_live_documents(tables, ops.RECEIPTS, scope)
    is_purchase = F.col("purchased")
    landed_cost = F.col("amount") + F.col("ipi") + F.col("substitution_tax")
    is_recent = Period.last_days(RECEIPT_DAYS, as_of).holds("doc_date")
    latest_receipt = F.max(
        F.when(is_recent, F.struct(*_RECEIPT_SORT_COLUMNS, "unit_price", "quantity"))
    )
    return (
        get_document_lines(
            tables, receipts, "doc_date", has_op(ops.PURCHASES).alias("purchased")
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            sum_quantity("quantity", where=is_purchase).alias("quantity"),
            *(
                sum_amount(name, where=is_purchase).alias(name)
                for name in ("amount", "icms", "ipi", "substitution_tax")
            ),
            sum_amount(landed_cost, where=is_purchase).alias("landed_cost"),
            latest_receipt["doc_date"].alias("last_date"),
            latest_receipt["unit_price"].alias("last_unit_price"),
            latest_receipt["quantity"].alias("last_quantity"),
            F.bool_or(is_purchase).alias("ever_purchased"),
        )
        .filter("ever_purchased")
        .drop("ever_purchased")
    )


def last_receipts(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = RECEIPT_DAYS,
) -> DataFrame:
    """Return each product's latest receipt line within ``days``: supplier, price, discount and taxes."""
    lines = _get_recent_receipt_lines(open_tables(spark, source), as_of, days).select(
        "product_id",
        *_RECEIPT_SORT_COLUMNS,
        "partner_id",
        "quantity",
        "unit_price",
        "discount",
        "icms",
        "ipi",
        "substitution_tax",
    )
    return get_first_per_key(
        lines, ["product_id"], [F.desc(name) for name in _RECEIPT_SORT_COLUMNS]
    )


def receipt_intervals(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = RECEIPT_DAYS,
) -> DataFrame:
    """Return the quantity received per product and day, with the days since the previous receipt.

    The first receipt in the lookback window has an interval of 0.
    """
    previous_date = F.lag("doc_date").over(
        Window.partitionBy("product_id").orderBy("doc_date")
    )
    return (
        _get_recent_receipt_lines(open_tables(spark, source), as_of, days)
        .groupBy("product_id", "doc_date")
        .agg(sum_quantity("quantity").alias("quantity"))
        .withColumn("days_since", or_zero(F.datediff("doc_date", previous_date)))
    )


def kit_requirements(
    spark: SparkSession, source: Source, requested_kits: DataFrame | None = None
) -> DataFrame:
    """Calculate component requirements for kit demand and how many kits each component's stock covers.

    ``requested_kits`` has ``kit_id`` and ``quantity``. It defaults to the open sales order backlog.
    """
    tables = open_tables(spark, source)
    if requested_kits is None:
        undelivered_lines = get_document_lines(
            tables, get_sales_orders(tables).filter("is_open")
        ).filter(is_undelivered())
        requested_kits = undelivered_lines.select(
            F.col("product_id").alias("kit_id"),
            undelivered_quantity().alias("quantity"),
        )
    demand = requested_kits.groupBy("kit_id").agg(
        sum_quantity("quantity").alias("kits_wanted")
    )
    requirements = join_dimension(
        get_component_coverage(tables),
        demand,
        "kit_id",
        spread="component_id",
        profile=tables["kit_components"],
    )
    return requirements.select(
        "kit_id",
        "component_id",
        or_zero("kits_wanted"),
        to_quantity(extended_amount(or_zero("kits_wanted"), "quantity")).alias(
            "required"
        ),
        "balance",
        "covers",
        "usable",
    )


def product_buying_dashboard(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return turnover, stock balance, last receipt, markup and TV slot count per non-kit product."""
    tables = open_tables(spark, source)
    last_30_days = Period.last_days(30, as_of)
    last_180_days = Period.last_days(180, as_of)
    recent_docs = get_live_documents(tables, scope=Scope(last_180_days))
    is_recent_outbound = is_outbound() & last_30_days.holds("doc_date")
    movements = (
        get_document_lines(
            tables, recent_docs, "doc_date", has_op(ops.RECEIPTS).alias("received")
        )
        .groupBy("product_id")
        .agg(
            sum_quantity("quantity", where=is_recent_outbound).alias("out_30"),
            sum_quantity("quantity", where=is_outbound()).alias("out_180"),
            F.max(F.when(F.col("received"), F.col("doc_date"))).alias("last_receipt"),
        )
    )
    aired_slots = F.filter(
        select_fields("tv_slots", "status", "starts_at"),
        lambda slot: F.upper(slot.status).startswith(AIRED)
        & last_30_days.holds(slot.starts_at),
    )
    items = (
        tables["products"]
        .filter(~is_kit())
        .select("product_id", F.array_size(aired_slots).alias("aired_30"))
    )
    return (
        with_stock(tables, items)
        .join(movements, "product_id", "left")
        .join(get_current_rates(tables, "cost", "price"), "product_id", "left")
        .select(
            "product_id",
            or_zero("out_30"),
            or_zero("out_180"),
            "balance",
            "last_receipt",
            ratio("price", "cost").alias("markup"),
            or_zero("aired_30").cast("bigint"),
        )
    )


def _get_recent_receipt_lines(tables: Tables, as_of: date, days: int) -> DataFrame:
    receipts = get_live_documents(
        tables, ops.RECEIPTS, Scope(Period.last_days(days, as_of))
    )
    return get_document_lines(tables, receipts, "doc_date", "partner_id").filter(
        F.col("product_id").isNotNull()
    )
