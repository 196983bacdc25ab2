"""TV scheduling and exposure reports for products and sponsors."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.dates import day_of, month_of
from tillwork.functions.text import normalize_text
from tillwork.model.products import (
    AIRED,
    CANCELLED,
    PLANNED,
    RECORDED,
    SHOWN,
    DISABLED_VALUES,
    product_label,
    stores_with_listing_status,
    tv_slots,
)
from tillwork.model.stock import with_availability
from tillwork.operators.joins import join_dimension
from tillwork.scope import ALL_TIME, DEFAULT_AS_OF, Period
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, open_tables

# Campaign types that show a product without selling it.
NON_SELLING_CAMPAIGNS = ("PAR_ARTIST", "MERCHAN")

# Stores that TV slots direct viewers to.
ADVERTISED_STORES = (0, 1)

AIRED_DAYS = (7, 15, 30, 45, 60, 120, 150, 180)
PLANNED_DAYS = (7, 15, 30)

_EXPOSURE_METRICS = ("mentions", "sold", "views", "airtime")


def media_schedule(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return uncancelled TV slots by day, so the phone desks know what callers have seen."""
    products = open_tables(spark, source)["products"].withColumn(
        "label", product_label()
    )
    slots = tv_slots(
        products,
        "starts_at",
        "ends_at",
        "channel",
        "is_live",
        "status",
        keep=("label",),
    )
    scheduled_slots = slots.filter(
        (F.col("status") != CANCELLED)
        & F.col("starts_at").isNotNull()
        & period.holds("starts_at")
    )
    return scheduled_slots.select(day_of("starts_at"), "*")


def media_readiness(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return TV sales slots, with a warning if the product is out of stock or its listing is disabled.

    Publishes ``media_schedule``.
    """
    tables = open_tables(spark, source)
    publish_table("media_schedule", media_schedule(spark, tables, period), out_dir)

    is_disabled = F.arrays_overlap(
        stores_with_listing_status(*DISABLED_VALUES), F.lit(list(ADVERTISED_STORES))
    )
    featured_products = (
        tables["products"]
        .filter(F.size("tv_slots.status") > 0)
        .select("product_id", "unit", is_disabled.alias("is_off"))
    )
    featured_products = with_availability(tables, featured_products)
    slots = tv_slots(
        tables["products"], "starts_at", "channel", "status", "campaign_type"
    ).filter(
        F.col("status").isin(PLANNED, RECORDED, SHOWN)
        & ~F.col("campaign_type").isin(*NON_SELLING_CAMPAIGNS)
        & period.holds("starts_at")
    )
    warning = first_label(
        {"no_stock": F.col("available") < 1, "not_listed": F.col("is_off")}
    )
    return join_dimension(
        slots, featured_products, "product_id", "inner", spread="slot_no"
    ).select(
        "product_id",
        "slot_no",
        "starts_at",
        "channel",
        "available",
        warning.alias("warning"),
    )


def sponsor_slots(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate mentions, units sold, views and airtime per sponsor and slot."""
    return (
        tv_slots(
            open_tables(spark, source)["products"], "starts_at", "channel", "sponsors"
        )
        .filter(F.col("starts_at").isNotNull() & period.holds("starts_at"))
        .select("product_id", "slot_no", "starts_at", "channel", F.inline("sponsors"))
        .groupBy(
            "product_id",
            "slot_no",
            "starts_at",
            "channel",
            normalize_text("brand").alias("brand"),
        )
        .agg(*(or_zero(F.sum(name)).alias(name) for name in _EXPOSURE_METRICS))
    )


def sponsor_exposure(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate each sponsor's exposure per month and channel. Publishes ``sponsor_slots``."""
    return (
        publish_table("sponsor_slots", sponsor_slots(spark, source, period), out_dir)
        .groupBy(month_of("starts_at"), "channel", "brand")
        .agg(
            F.count("*").alias("slots"),
            *(F.sum(name).alias(name) for name in _EXPOSURE_METRICS),
        )
    )


def media_frequency(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each product's recent and upcoming TV slots, standalone or as a kit component.

    Slots are pre-aggregated per featured product, so only the counts are joined to kit
    components.
    """
    tables = open_tables(spark, source)
    yesterday = as_of - timedelta(days=1)
    horizons = {
        ("aired", days): (AIRED, Period.last_days(days, as_of)) for days in AIRED_DAYS
    }
    horizons |= {
        ("planned", days): (PLANNED, Period(yesterday, as_of + timedelta(days=days)))
        for days in PLANNED_DAYS
    }
    matching_horizons = (
        F.when(
            (F.col("status") == status) & period.holds("starts_at"),
            F.struct(F.lit(kind), F.lit(days)),
        )
        for (kind, days), (status, period) in horizons.items()
    )
    direct_counts = (
        tv_slots(tables["products"], "starts_at", "status")
        .select(
            "product_id",
            F.inline(F.array_compact(F.array(*matching_horizons))).alias(
                "kind", "days"
            ),
        )
        .groupBy("product_id", "kind", "days")
        .agg(F.count("*").alias("slots"))
    )
    components = tables["kit_components"].filter(
        F.col("kit_id") != F.col("component_id")
    )
    kit_counts = direct_counts.withColumnRenamed("product_id", "kit_id")
    component_counts = join_dimension(
        components, kit_counts, "kit_id", "inner", spread="component_id"
    ).select(F.col("component_id").alias("product_id"), "kind", "days", "slots")
    return (
        direct_counts.unionByName(component_counts)
        .groupBy("product_id", "kind", "days")
        .agg(F.sum("slots").alias("slots"))
        .join(tables["products"].select("product_id"), "product_id")
    )
