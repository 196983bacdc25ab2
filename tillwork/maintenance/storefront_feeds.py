"""Final stage of the storefront sync: publish per-store update feeds and clear the dirty flags."""

from __future__ import annotations

from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, is_true
from tillwork.functions.money import extended_amount
from tillwork.functions.text import normalize_text
from tillwork.maintenance.storefronts import (
    CATALOG_SYNC_TIMES_TABLE,
    flag_edits,
    refresh_stock,
    renewed_sync_times,
    get_unsynced_edits,
    apply_flagged_edits,
    apply_refreshed_availability,
)
from tillwork.model.products import LISTED_VALUES
from tillwork.model.stock import with_scoped_availability
from tillwork.operators.checkpoints import materialize
from tillwork.operators.ranking import get_first_per_key
from tillwork.sources.layout import section_of
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import STOREFRONT_FEEDS, declared_schema
from tillwork.sources.tables import Source, Tables, open_tables, read_paths


def publish_storefront_feeds(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Flag changed products, write each store's update feed and clear the dirty flags.

    Combines ``flag_catalog_changes`` and ``propagate_stock_changes`` with a single write of the
    products table. The action is ``withdraw`` if the store no longer offers the product,
    ``product`` (full reload) if it was edited, and ``stock`` otherwise. Each run appends to
    ``storefront_feeds`` under the next ``feed_no``, partitioned by store, so updates remain
    available until fetched. Feeds and flags are published atomically, so a restart neither loses
    nor duplicates updates. Returns this run's updates.
    """
    tables = open_tables(spark, source)
    products = tables.stored("products")
    with next_snapshot(tables, out_dir, "publish_storefront_feeds") as release:
        unsynced_edits = materialize(
            get_unsynced_edits(tables).select("product_id", "edited_at", "sync")
        )
        flagged, (refreshed, stock_sync_times) = flag_edits(
            release, unsynced_edits
        ), refresh_stock(tables, release)
        products = apply_refreshed_availability(
            apply_flagged_edits(products, flagged), refreshed
        )

        dirty_products = products.filter(_is_dirty()).withColumn(
            "unit", normalize_text("unit")
        )
        dirty_products = materialize(
            dirty_products.select("product_id", "unit", "is_active", "listings", "sync")
        )
        updates = materialize(
            _build_feed_updates(with_scoped_availability(tables, dirty_products))
        )
        if dirty_products.isEmpty():
            return updates

        feed_no = len(set(map(dirname, tables.published(STOREFRONT_FEEDS) or []))) + 1
        feeds = updates.select(F.lit(feed_no).cast("bigint").alias("feed_no"), "*")
        sync_times = unsynced_edits.join(stock_sync_times, "product_id", "full").select(
            "product_id",
            F.coalesce("edited_at", "catalog_synced_at"),
            F.coalesce("touched_at", "sync.modified_at"),
        )
        release.divide(STOREFRONT_FEEDS, "store_code")
        release.write_all(
            replace={
                "products": _clear_dirty_flags(products),
                CATALOG_SYNC_TIMES_TABLE: renewed_sync_times(tables, sync_times),
            },
            append={STOREFRONT_FEEDS: feeds},
        )
    return updates


def read_store_feed(tables: Tables, store_code: int, after: int = 0) -> DataFrame:
    """Return a store's updates with ``feed_no > after``, reading only that store's partitions."""
    partitions = tables.published(STOREFRONT_FEEDS) or []
    store_partitions = [
        path for path in partitions if section_of(path) == str(store_code)
    ]
    feeds = read_paths(
        tables.spark, store_partitions, declared_schema(STOREFRONT_FEEDS)
    )
    return feeds.filter(F.col("feed_no") > after)


def _is_dirty() -> Column:
    return F.col("sync.stock_dirty") | F.col("sync.product_dirty")


def _clear_dirty_flags(products: DataFrame) -> DataFrame:
    sync, false_lit = F.col("sync"), F.lit(False)
    cleared = sync.withField("stock_dirty", false_lit).withField(
        "product_dirty", false_lit
    )
    return products.withColumn("sync", F.when(_is_dirty(), cleared).otherwise(sync))


def _build_feed_updates(dirty_products: DataFrame) -> DataFrame:
    """Build one update per store and product, using the last listing if there are duplicates."""
    listings = dirty_products.select(
        "*", F.posexplode("listings").alias("position", "listing")
    )
    listings = listings.select(
        "product_id",
        "is_active",
        "sync.product_dirty",
        "available",
        "position",
        "listing.*",
    )
    listings = get_first_per_key(
        listings.dropna(subset="store_code"),
        ["product_id", "store_code"],
        [F.desc("position")],
    )
    is_offered = is_true(
        F.col("is_active") & normalize_text("listed").isin(*LISTED_VALUES)
    )
    action = first_label(
        {"withdraw": ~is_offered, "product": F.col("product_dirty")}, "stock"
    )
    allocation = F.call_function(
        "div", extended_amount("available", "stock_percent"), F.lit(100)
    )
    return listings.select(
        "store_code",
        "product_id",
        action.alias("action"),
        F.greatest(F.when(is_offered, allocation), F.lit(0)).alias("quantity"),
        F.when(is_offered, F.col("price")).alias("price"),
    )
