"""Supplier purchasing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.dates import month_of
from tillwork.functions.money import sum_amount, sum_quantity
from tillwork.model.documents import has_op, get_document_lines, get_live_documents
from tillwork.operators.joins import join_dimension
from tillwork.operators.levels import aggregate_drill_levels
from tillwork.operators.ranking import get_top_rows_per_key
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.tables import Source, open_tables


def purchases_by_supplier(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Sum invoiced and ordered amounts per supplier and month, per supplier, and overall."""
    tables = open_tables(spark, source)
    suppliers = tables["partners"].select(
        "partner_id", F.rtrim(F.coalesce("legal_name", "name")).alias("supplier")
    )
    monthly_totals = (
        get_live_documents(tables, ops.PURCHASES + ops.PAYABLE_PURCHASE_ORDERS, scope)
        .groupBy("partner_id", month_of("doc_date"))
        .agg(
            sum_amount("total", where=has_op(ops.PURCHASES)).alias("invoiced"),
            sum_amount("total", where=has_op(ops.PAYABLE_PURCHASE_ORDERS)).alias(
                "ordered"
            ),
        )
        .join(suppliers, "partner_id")
    )
    return aggregate_drill_levels(
        monthly_totals,
        {
            "month": ["partner_id", "month", "supplier"],
            "supplier": ["partner_id", "supplier"],
            "all": [],
        },
        [sum_amount(name, empty=0).alias(name) for name in ("invoiced", "ordered")],
    )


def supplier_best_sellers(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` products purchased from each supplier, ranked by quantity sold.

    Purchases are filtered by the full scope; sales are filtered by its period only.
    """
    tables = open_tables(spark, source)
    purchases = get_live_documents(tables, ops.PURCHASES, scope).filter(
        F.col("partner_id").isNotNull()
    )
    supplier_products = (
        get_document_lines(tables, purchases, "partner_id")
        .select("partner_id", "product_id")
        .distinct()
    )
    product_sales = (
        get_document_lines(
            tables, get_live_documents(tables, ops.SALES_AND_FREE, Scope(scope.period))
        )
        .groupBy("product_id")
        .agg(sum_quantity("quantity", empty=0).alias("quantity"))
    )
    candidates = join_dimension(
        supplier_products,
        product_sales,
        "product_id",
        "inner",
        spread="partner_id",
        profile=tables["doc_lines"],
    )
    top_products = get_top_rows_per_key(
        candidates, ["partner_id"], [F.desc("quantity"), "product_id"], count
    )
    return top_products.select("partner_id", "product_id", "quantity", "place")


def expected_receipts(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return line counts and ordered quantities per expected receipt date, supplier and unit.

    The scope's period filters on ``expected_date``.
    """
    tables = open_tables(spark, source)
    orders = get_live_documents(tables, ops.PURCHASE_ORDERS, scope.at_any_date())
    expected_orders = orders.filter(
        F.col("expected_date").isNotNull() & scope.period.holds("expected_date")
    )
    return (
        get_document_lines(tables, expected_orders, "expected_date", "partner_id")
        .groupBy("expected_date", "partner_id", "unit")
        .agg(
            F.count("product_id").alias("line_count"),
            sum_quantity("quantity").alias("quantity"),
        )
        .join(tables["partners"], "partner_id")
        .select(
            "expected_date",
            "partner_id",
            "unit",
            F.rtrim("name").alias("supplier"),
            "line_count",
            "quantity",
        )
    )
