"""Author royalties and the sales used to calculate instructor payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true
from tillwork.functions.money import (
    amount_sums,
    extended_amount,
    percent_of,
    sum_quantity,
    to_amount,
    to_quantity,
)
from tillwork.model.documents import (
    has_op,
    is_component_line,
    is_paid,
    get_document_lines,
    get_lines_for_products,
    get_live_documents,
)
from tillwork.model.pricing import get_current_rates
from tillwork.model.products import name_contains, product_label
from tillwork.operators.joins import join_dimension
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# Prefixes of a product's royalty type.
PERCENT_OF_AMOUNT, PER_UNIT = "01", "02"

# Invoice operations that earn royalties once paid, and those that earn them with no payment status.
INVOICES_WHEN_PAID = (550, 562)
INVOICES_WITHOUT_STATUS = (556, 562)


def royalty_statement(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Calculate royalties per product, separately on a paid-order basis and an invoice basis.

    The invoice basis excludes free goods and authors' purchases of their own work. Publishes
    ``royalty_statement`` and its totals, ``royalties_by_author``.
    """
    tables = open_tables(spark, source)
    with publish(spark, out_dir) as release:
        statement = release.write(
            "royalty_statement", _royalties_by_product(tables, scope)
        )
        author_totals = statement.groupBy("basis", "author_id").agg(
            sum_quantity("quantity").alias("quantity"),
            *amount_sums("amount", "royalty"),
        )
        release.write("royalties_by_author", author_totals)
    return statement


def product_rate_card(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Return each product's label, current cost and prices, and royalty per unit.

    Publishes ``product_rate_card`` for downstream jobs.
    """
    tables = open_tables(spark, source)
    unit_royalty = _by_royalty_type(
        percent_of("list_price", F.col("royalty_rate")), F.col("royalty_rate")
    )
    has_author_and_list_price = (
        F.col("author_id").isNotNull() & F.col("list_price").isNotNull()
    )
    rates = get_current_rates(tables, "cost", "price", "list_price")
    rate_card = (
        tables["products"]
        .join(rates, "product_id", "left")
        .select(
            "product_id",
            product_label().alias("label"),
            "cost",
            "price",
            "list_price",
            to_quantity(F.when(has_author_and_list_price, unit_royalty)).alias(
                "unit_royalty"
            ),
        )
    )
    return publish_table("product_rate_card", rate_card, out_dir)


def instructor_sales(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    search: str = "curso",
) -> DataFrame:
    """Return paid retail quantity and current price for products whose name contains ``search``."""
    tables = open_tables(spark, source)
    courses = tables["products"].filter(name_contains(search)).select("product_id")
    paid_orders = get_live_documents(tables, ops.RETAIL_SALES, scope).filter(is_paid())
    return (
        get_document_lines(tables, paid_orders)
        .filter(~is_component_line())
        .groupBy("product_id")
        .agg(sum_quantity("quantity").alias("quantity"))
        .join(courses, "product_id")
        .join(get_current_rates(tables, "price"), "product_id", "left")
    )


def _royalties_by_product(tables: Tables, scope: Scope) -> DataFrame:
    royalty_products = (
        tables["products"]
        .filter("pays_royalty")
        .select("product_id", "author_id", "royalty_type", "royalty_rate")
    )
    lines = get_lines_for_products(tables, royalty_products)
    royalty_docs = _get_royalty_documents(tables, scope)
    sales = (
        join_dimension(
            lines,
            royalty_docs,
            "doc_id",
            "inner",
            spread="line_no",
            profile=tables["doc_lines"],
        )
        .filter(
            (F.col("basis") == "order") | (F.col("partner_id") != F.col("author_id"))
        )
        .groupBy("basis", *royalty_products.columns)
        .agg(*amount_sums("amount"), sum_quantity("quantity").alias("quantity"))
    )
    authors = tables["partners"].select(F.col("partner_id").alias("author_id"))
    royalty = _by_royalty_type(
        percent_of("amount", F.col("royalty_rate")),
        extended_amount("quantity", "royalty_rate"),
    )
    return join_dimension(
        sales,
        authors,
        "author_id",
        "inner",
        spread="product_id",
        profile=royalty_products,
    ).select(
        "basis",
        "product_id",
        "author_id",
        "amount",
        "quantity",
        to_amount(royalty).alias("royalty"),
    )


def _get_royalty_documents(tables: Tables, scope: Scope) -> DataFrame:
    is_eligible_order = has_op(ops.SALES) & is_paid()
    is_eligible_invoice = ~is_true("is_free") & (
        (has_op(INVOICES_WHEN_PAID) & is_paid())
        | (has_op(INVOICES_WITHOUT_STATUS) & F.col("payment_status").isNull())
    )
    operations = (*ops.SALES, *INVOICES_WHEN_PAID, *INVOICES_WITHOUT_STATUS)
    royalty_docs = get_live_documents(tables, operations, scope).filter(
        is_eligible_order | is_eligible_invoice
    )
    return royalty_docs.select(
        "doc_id",
        "partner_id",
        first_label({"order": is_eligible_order}, "invoice").alias("basis"),
    )


def _by_royalty_type(percent_of_amount: Column, per_unit: Column) -> Column:
    royalty_type = F.col("royalty_type")
    return (
        F.when(royalty_type.startswith(PERCENT_OF_AMOUNT), percent_of_amount)
        .when(royalty_type.startswith(PER_UNIT), per_unit)
        .otherwise(0)
    )
