"""Cycle count progress reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import day_of
from tillwork.functions.money import rounded_ratio
from tillwork.model.products import get_active_products, is_kit, product_label
from tillwork.model.stock import STOCK_KEY
from tillwork.operators.joins import join_dimension
from tillwork.scope import ALL_TIME, DEFAULT_AS_OF, Period
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.schemas import STORED_AMOUNT
from tillwork.sources.tables import Source, open_tables

# Inclusive range of category codes for physical goods subject to stock counts.
COUNTABLE_CATEGORIES = (100000, 199999)
SERVICE_USAGE = "S"


def countable_products(
    spark: SparkSession,
    source: Source,
    period: Period | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return countable products with their last count time in the period (default: year to date)."""
    tables = open_tables(spark, source)
    period = period or Period(date(as_of.year, 1, 1), as_of)
    counts = tables["product_history"].filter(
        (F.col("kind") == "COUNT") & period.holds("logged_at")
    )
    return (
        get_active_products(tables)
        .filter(
            ~is_kit()
            & (F.col("usage") != SERVICE_USAGE)
            & F.col("category_code").between(*COUNTABLE_CATEGORIES)
        )
        .select("product_id", product_label().alias("label"), "brand", "location_code")
        .join(
            counts.groupBy("product_id").agg(F.max("logged_at").alias("last_count")),
            "product_id",
            "left",
        )
    )


def stock_count_coverage(
    spark: SparkSession,
    source: Source,
    period: Period | None = None,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return the percentage of products counted per brand in the period (default: year to date).

    Publishes ``countable_products``, its subset ``uncounted_products``, and
    ``stock_counts_by_day``.
    """
    was_counted = F.col("last_count").isNotNull()
    with publish(spark, out_dir) as release:
        products = release.write(
            "countable_products", countable_products(spark, source, period, as_of)
        )
        daily_counts = (
            products.filter(was_counted)
            .groupBy(day_of("last_count"))
            .agg(F.count("*").alias("products"))
        )
        uncounted = products.filter(~was_counted).drop("last_count")
        release.write_all(
            {"uncounted_products": uncounted, "stock_counts_by_day": daily_counts}
        )
    return products.groupBy("brand").agg(
        F.count("*").alias("products"),
        F.count("last_count").alias("counted"),
        rounded_ratio(100 * F.count("last_count"), F.count("*"))
        .cast(STORED_AMOUNT)
        .alias("counted_pct"),
        F.max("last_count").alias("last_count"),
    )


def counted_stock_rows(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return stock rows last counted in the period, for any product, to reconcile count sheets."""
    tables = open_tables(spark, source)
    counted = tables["stock_levels"].filter(
        F.col("last_count").isNotNull() & period.holds("last_count")
    )
    products = tables["products"].select(
        "product_id", product_label().alias("label"), "brand"
    )
    return join_dimension(
        counted, products, "product_id", "inner", spread=STOCK_KEY
    ).select(*STOCK_KEY, "label", "brand", "on_hand", "reserved", "last_count")
