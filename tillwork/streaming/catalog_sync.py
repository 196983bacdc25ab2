"""Flag products for storefront sync as document and catalog changes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.maintenance.storefronts import (
    is_unsynced,
    shows_stock,
    get_storefront_edits,
    with_catalog_sync_time,
)
from tillwork.model.stock import (
    get_direct_touch_times,
    get_stock_touch_times,
    with_scoped_availability,
)
from tillwork.operators.joins import join_clustered_selection
from tillwork.sources.releases import OutDir
from tillwork.sources.tables import Source, Tables, open_tables
from tillwork.streaming.live_table import Batch, LiveTable

CATALOG_SYNC = LiveTable(
    "live_catalog_sync",
    keys=("product_id",),
    schema="""product_id bigint, available decimal(28,4), stock_dirty boolean,
        product_dirty boolean, modified_at timestamp_ntz""",
)


def stream_catalog_sync(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag products that need a storefront refresh, from streamed headers and product history.

    A header and its lines may arrive in either order. The stored table also holds each product's
    availability, which is recomputed on every stock change.
    """
    tables = open_tables(spark, source)
    document_changes = tables.stream("doc_headers", files_per_batch).select(
        "doc_id", "changed_at"
    )
    catalog_changes = get_storefront_edits(
        tables.stream("product_history", files_per_batch)
    )
    changes = document_changes.unionByName(catalog_changes, allowMissingColumns=True)
    if tables.is_arriving("doc_lines"):
        lines = tables.stream("doc_lines", files_per_batch).select("doc_id")
        changes = changes.unionByName(lines, allowMissingColumns=True)
    sync_state = CATALOG_SYNC.follow(
        changes, out_dir, interval, partial(_get_changed_products, tables)
    )
    return sync_state.drop("available")


def _get_changed_products(tables: Tables, batch: Batch) -> DataFrame:
    """Return updated sync rows for the products affected by a micro-batch.

    Changes are compared with the product's stored sync time, not with earlier batches. Flags are
    never cleared and timestamps never decrease, so the result is independent of arrival order.
    """
    # Refresh the snapshot to include lines and stock that arrived after the stream started.
    tables = tables.reopened()
    edits = (
        batch.rows.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max("edited_at").alias("edited_at"))
    )
    headers = _get_changed_headers(tables, batch)
    lines = join_clustered_selection(
        tables["doc_lines"], headers, "doc_id", spread="line_no"
    )
    stock_changes = get_stock_touch_times(tables, get_direct_touch_times(lines))
    change_times = batch.scratch.keep(stock_changes.join(edits, "product_id", "full"))
    products = tables["products"].select(
        "product_id", "unit", "may_go_negative", "sync"
    )
    products = join_clustered_selection(
        products, change_times, "product_id", spread="product_id"
    )

    stock_changed = shows_stock() & is_unsynced("touched_at")
    catalog_changed = is_unsynced("edited_at", since="catalog_synced_at")
    state = batch.stored(CATALOG_SYNC, change_times.select("product_id"))
    nested_state = state.select(
        "product_id", F.struct(*state.columns[1:]).alias("flagged")
    )
    changed_products = batch.scratch.keep(
        with_catalog_sync_time(tables, products)
        .filter(stock_changed | catalog_changed)
        .join(nested_state, "product_id", "left")
    )
    prev_sync = F.coalesce("flagged", "sync")
    timestamps = (
        F.when(stock_changed, F.col("touched_at")),
        F.when(catalog_changed, F.col("edited_at")),
        prev_sync.modified_at,
    )
    return with_scoped_availability(tables, changed_products).select(
        "product_id",
        F.when(stock_changed, F.col("available"))
        .otherwise(prev_sync.available)
        .alias("available"),
        (stock_changed | prev_sync.stock_dirty).alias("stock_dirty"),
        (catalog_changed | prev_sync.product_dirty).alias("product_dirty"),
        F.greatest(*timestamps).alias("modified_at"),
    )


def _get_changed_headers(tables: Tables, batch: Batch) -> DataFrame:
    """Return ``doc_id`` and ``changed_at`` from the batch, looking up headers missing from it."""
    changes = batch.rows.groupBy("doc_id").agg(F.max("changed_at").alias("changed_at"))
    if tables.is_arriving("doc_lines"):
        lookup_ids = changes.filter(F.col("changed_at").isNull()).select("doc_id")
        headers = tables["doc_headers"].select("doc_id", "changed_at")
        changes = changes.union(
            join_clustered_selection(headers, lookup_ids, "doc_id", spread="doc_id")
        )
    return batch.scratch.keep(changes.dropna())
