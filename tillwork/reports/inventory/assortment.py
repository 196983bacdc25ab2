"""Assortment reports: listed products, unlisted stock and discontinued products."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import is_true, or_zero
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import get_document_lines, get_live_documents
from tillwork.model.products import (
    LISTED_VALUES,
    get_active_products,
    is_discontinued,
    is_for_resale,
    is_kit,
    is_listed,
    stores_with_listing_status,
)
from tillwork.model.stock import get_reservations, with_availability, with_stock
from tillwork.operators.joins import join_dimension
from tillwork.scope import DEFAULT_AS_OF, Period
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, open_tables

MAIN_STORES = (0, 1, 2, 3)

# Inclusive range of category codes for internal-use goods.
INTERNAL_CATEGORIES = (200000, 499999)


def assortment_matrix(
    spark: SparkSession,
    source: Source,
    stores: Sequence[int] = MAIN_STORES,
    brands: Sequence[str] | None = None,
    search: str | None = None,
) -> DataFrame:
    """Return sellable products with their availability and one listing flag per store.

    ``is_thin`` flags in-stock products whose balance is below the number of stores listing them.
    """
    tables = open_tables(spark, source)
    is_sellable_item = (
        ~is_kit()
        & is_for_resale()
        & ~F.col("category_code").between(*INTERNAL_CATEGORIES)
    )
    sellable = get_active_products(tables, brands, search).filter(
        is_kit() | is_sellable_item
    )
    sellable = sellable.withColumn(
        "listed_in", stores_with_listing_status(*LISTED_VALUES)
    )
    balance = F.col("balance")
    store_count = F.size("listed_in")
    return with_availability(tables, sellable).select(
        "product_id",
        "available",
        *(
            F.array_contains("listed_in", store).alias(f"store_{store}")
            for store in stores
        ),
        store_count.alias("stores"),
        ((F.col("on_hand") > 0) & (balance > 0) & (balance < store_count)).alias(
            "is_thin"
        ),
    )


def unlisted_stock(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    bought_within_days: int = 30,
) -> DataFrame:
    """Find missed sales: in-stock or recently purchased items, per store with a disabled listing."""
    tables = open_tables(spark, source)
    unlisted_stores = F.array_except(
        F.array_compact("listings.store_code"),
        stores_with_listing_status(*LISTED_VALUES),
    )
    items = (
        get_active_products(tables)
        .filter(~is_kit() & ~is_discontinued())
        .select(
            "product_id",
            "category_code",
            F.explode(unlisted_stores).alias("store_code"),
        )
    )
    purchases = get_document_lines(
        tables, get_live_documents(tables, ops.PURCHASES), "doc_date"
    )
    is_recently_purchased = Period.since_days_ago(bought_within_days, as_of).holds(
        "last_bought"
    )
    return (
        with_stock(tables, items)
        .join(
            purchases.groupBy("product_id").agg(F.max("doc_date").alias("last_bought")),
            "product_id",
            "left",
        )
        .filter((F.col("balance") > 0) | is_recently_purchased)
        .join(
            get_current_codes(tables, "CATEGORY", parent_category="parent_code"),
            "category_code",
            "left",
        )
        .select("product_id", "store_code", "balance", "last_bought", "parent_category")
    )


def discontinued_kit_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return kit-component pairs where either is discontinued but still active and on sale."""
    tables = open_tables(spark, source)
    discontinued_on_sale = (
        get_active_products(tables)
        .filter(is_discontinued() & _is_on_sale())
        .select("product_id", F.lit(True))
    )
    pairs = tables["kit_components"].select("kit_id", "component_id")
    flagged_pairs = join_dimension(
        pairs,
        discontinued_on_sale.toDF("kit_id", "kit_lingers"),
        "kit_id",
        spread="component_id",
    )
    flagged_pairs = join_dimension(
        flagged_pairs,
        discontinued_on_sale.toDF("component_id", "component_lingers"),
        "component_id",
        spread="kit_id",
        profile=pairs,
    )
    return flagged_pairs.filter(
        F.col("kit_lingers") | F.col("component_lingers")
    ).select(
        "kit_id",
        "component_id",
        *(is_true(name).alias(name) for name in ("kit_lingers", "component_lingers")),
    )


def discontinued_products(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return the sale status, kit usage, stock and reservations of active discontinued products.

    Reservations are recomputed from open documents because the stored values drift. Publishes
    ``discontinued_kit_pairs``.
    """
    tables = open_tables(spark, source)
    publish_table(
        "discontinued_kit_pairs", discontinued_kit_pairs(spark, tables), out_dir
    )

    discontinued = (
        get_active_products(tables)
        .filter(is_discontinued())
        .withColumn("on_sale", _is_on_sale())
    )
    kit_counts = (
        tables["kit_components"]
        .groupBy(F.col("component_id").alias("product_id"))
        .agg(F.count("*").alias("kits"))
    )
    reserved = or_zero("reservation")
    return (
        with_stock(tables, discontinued)
        .join(kit_counts, "product_id", "left")
        .join(get_reservations(tables, as_of), "product_id", "left")
        .select(
            "product_id",
            "on_sale",
            or_zero("kits"),
            "on_hand",
            reserved.alias("reserved"),
            (reserved == 0).alias("unreserved"),
        )
    )


def _is_on_sale() -> Column:
    return is_true("telesales") | is_listed()
