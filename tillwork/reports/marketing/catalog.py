"""Catalog change reports and display labels for report filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import is_true
from tillwork.functions.dates import day_of
from tillwork.functions.text import normalize_text
from tillwork.model.code_lists import get_latest_entries
from tillwork.model.order_flow import EVENT_LABELS
from tillwork.model.pricing import MEASUREMENT_KINDS
from tillwork.model.products import (
    LISTED_VALUES,
    DISABLED_VALUES,
    product_label,
    stores_with_listing_status,
)
from tillwork.operators.levels import aggregate_drill_levels
from tillwork.scope import ALL_TIME, Period
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# Code list kinds that hold numeric values rather than selectable options.
UNLABELLED_KINDS = ("BALANCE", "STATISTIC", "LABEL_RANGE")


def last_catalog_changes(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return the latest change time per product and change kind, with store listing status."""
    tables = open_tables(spark, source)
    statuses_by_column = {
        "listed_in": LISTED_VALUES,
        "switched_off_in": DISABLED_VALUES,
    }
    listings = tables["products"].select(
        "product_id",
        *(
            F.array_join(
                F.sort_array(stores_with_listing_status(*statuses)).cast(
                    "array<string>"
                ),
                ",",
            ).alias(name)
            for name, statuses in statuses_by_column.items()
        ),
    )
    return (
        _get_catalog_changes(tables, period)
        .groupBy("product_id", "kind")
        .agg(F.max("logged_at").alias("last_change"))
        .join(listings, "product_id", "left")
        .fillna("", list(statuses_by_column))
    )


def catalog_change_activity(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    out_dir: OutDir = None,
) -> DataFrame:
    """Count distinct changed products by day and change kind, by day, and by kind.

    Publishes ``last_catalog_changes``.
    """
    tables = open_tables(spark, source)
    publish_table(
        "last_catalog_changes", last_catalog_changes(spark, tables, period), out_dir
    )
    return aggregate_drill_levels(
        _get_catalog_changes(tables, period).withColumn("day", day_of("logged_at")),
        {"day_kind": ["day", "kind"], "day": ["day"], "kind": ["kind"]},
        [
            F.count_distinct("product_id").alias("products"),
            F.max("logged_at").alias("last_change"),
        ],
    )


def current_code_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each code's current label for filter options, flagging sellers who are supervisors."""
    tables = open_tables(spark, source)
    supervisors = (
        get_latest_entries(tables, "SELLER")
        .select(F.lit("SELLER"), "parent_code", F.lit(True))
        .distinct()
    )
    return (
        tables["code_lists"]
        .filter(~F.col("kind").isin(*UNLABELLED_KINDS))
        .groupBy("kind", "code")
        .agg(
            F.max("version").alias("version"),
            F.count("*").alias("versions"),
            F.rtrim(F.max_by("name", "version")).alias("label"),
        )
        .join(
            supervisors.toDF("kind", "code", "is_supervisor"), ["kind", "code"], "left"
        )
        .withColumn("is_supervisor", is_true("is_supervisor"))
    )


def entity_labels(
    spark: SparkSession,
    source: Source,
    entity: str | None = None,
    keys: Sequence[str] | None = None,
    event_labels: Mapping[str, str] = EVENT_LABELS,
) -> DataFrame:
    """Return partner, product and order event display labels for titles and drill-downs.

    Pass ``entity`` to read only that entity's table, and ``keys`` to look up specific keys. Logged
    event codes that are missing from ``event_labels`` get a null label.
    """
    tables = open_tables(spark, source)
    label_with_brand = F.concat(product_label(), F.lit(" ["), "brand", F.lit("]"))
    label_builders = {
        "partner": lambda: _select_labels(
            tables["partners"], "partner_id", F.rtrim("name"), keys
        ),
        "product": lambda: _select_labels(
            tables["products"],
            "product_id",
            F.when(F.col("name").isNotNull(), label_with_brand),
            keys,
        ),
        "event": lambda: _get_event_labels(tables, event_labels, keys),
    }
    if entity is not None and entity not in label_builders:
        raise ValueError(
            f"there are no labels for {entity}; choose from {', '.join(label_builders)}"
        )
    entity_names = list(label_builders) if entity is None else [entity]
    label_dfs = (
        label_builders[name]().select(F.lit(name), "*") for name in entity_names
    )
    return reduce(DataFrame.union, label_dfs).toDF("entity", "entity_key", "label")


def _select_labels(
    df: DataFrame, key: str, label: Column, keys: Sequence[str] | None
) -> DataFrame:
    if keys is not None:
        df = df.filter(
            F.col(key).isin([F.lit(str(value)).try_cast("bigint") for value in keys])
        )
    return df.select(F.col(key).cast("string"), label)


def _get_event_labels(
    tables: Tables, labels: Mapping[str, str], keys: Sequence[str] | None
) -> DataFrame:
    key_value_arrays = (
        F.lit(list(items)).cast("array<string>") for items in (labels, labels.values())
    )
    known_labels = tables.spark.range(1, numPartitions=1).select(
        F.explode(F.map_from_arrays(*key_value_arrays))
    )
    logged_codes = (
        tables["order_events"]
        .dropna(subset="code")
        .select("code", F.lit(None))
        .distinct()
    )
    codes = (
        known_labels.select(normalize_text("key"), "value")
        .union(logged_codes)
        .toDF("code", "label")
    )
    if keys is not None:
        codes = codes.filter(
            F.col("code").isin([normalize_text(F.lit(str(key))) for key in keys])
        )
    return codes.groupBy("code").agg(F.max("label"))


def _get_catalog_changes(tables: Tables, period: Period) -> DataFrame:
    return tables["product_history"].filter(
        ~F.col("kind").isin(*MEASUREMENT_KINDS)
        & F.col("product_id").isNotNull()
        & F.col("logged_at").isNotNull()
        & period.holds("logged_at")
    )
