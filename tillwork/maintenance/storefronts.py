"""Detect and flag products that have changed since their last storefront sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import is_true
from tillwork.model.documents import LINE_KEY
from tillwork.model.stock import (
    get_direct_touch_times,
    get_stock_touch_times,
    with_containing_kits,
    with_scoped_availability,
)
from tillwork.operators.checkpoints import ScratchTables, materialize
from tillwork.operators.diffs import DELETE, get_row_images
from tillwork.operators.joins import (
    join_many_to_many,
    join_clustered_selection,
    join_dimension,
    shuffle_if_large,
)
from tillwork.operators.updates import update_rows
from tillwork.sources.change_sets import ChangeSets
from tillwork.sources.cursors import FileCursor
from tillwork.sources.releases import OutDir, Release, next_snapshot
from tillwork.sources.schemas import DOCUMENT_KEYS, STORED_QUANTITY
from tillwork.sources.tables import Source, Tables, open_tables

# Kinds of catalog change that must be synced to storefronts.
STOREFRONT_CHANGE_KINDS = ("IMAGE", "CROSS_SELL")

# A stock change advances ``sync.modified_at`` without syncing catalog edits, and a feed syncs edits
# without advancing it. This table therefore stores a separate catalog watermark,
# ``catalog_synced_at``, which is valid as long as ``sync.modified_at`` equals ``moved_to``.
CATALOG_SYNC_TIMES_TABLE = "catalog_sync_times"

# Progress tables for change-set-based and file-based stock propagation.
PROPAGATED_CHANGE_SETS_TABLE = "propagated_change_sets"
PROPAGATED_FILES = "propagated_files"
LAST_TOUCHES = "last_stock_touches"


def is_unsynced(timestamp_column: str, since: str = "sync.modified_at") -> Column:
    """True for storefront products never synced or last synced before ``timestamp_column``."""
    last_sync = F.col(since)
    return (
        F.col("sync").isNotNull()
        & F.col(timestamp_column).isNotNull()
        & (last_sync.isNull() | (F.col(timestamp_column) > last_sync))
    )


def shows_stock() -> Column:
    """True if storefronts show the product's stock.

    Products that allow negative stock are always available, so their stock is ignored.
    """
    return ~is_true("may_go_negative")


def with_catalog_sync_time(tables: Tables, products: DataFrame) -> DataFrame:
    """Add ``catalog_synced_at``, the sync watermark for a product's images and cross-sells."""
    last_sync = F.col("sync.modified_at")
    if CATALOG_SYNC_TIMES_TABLE not in tables:
        return products.withColumn("catalog_synced_at", last_sync)
    stored_watermark = F.when(
        F.col("moved_to").eqNullSafe(last_sync), F.col("catalog_synced_at")
    )
    return (
        products.join(tables[CATALOG_SYNC_TIMES_TABLE], "product_id", "left")
        .withColumn("catalog_synced_at", stored_watermark.otherwise(last_sync))
        .drop("moved_to")
    )


def renewed_sync_times(tables: Tables, updates: DataFrame) -> DataFrame:
    """Return ``CATALOG_SYNC_TIMES_TABLE`` with ``updates`` upserted. Columns match by position."""
    updates = updates.toDF("product_id", "catalog_synced_at", "moved_to")
    if CATALOG_SYNC_TIMES_TABLE not in tables:
        return updates
    return updates.unionByName(
        tables[CATALOG_SYNC_TIMES_TABLE].join(updates, "product_id", "left_anti")
    )


def get_storefront_edits(history: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``edited_at`` for catalog changes relevant to storefronts."""
    edits = history.filter(F.col("kind").isin(*STOREFRONT_CHANGE_KINDS))
    return edits.select("product_id", F.col("logged_at").alias("edited_at"))


def get_unsynced_edits(tables: Tables) -> DataFrame:
    """Return products whose latest edit (``edited_at``) has not been synced to storefronts."""
    latest_edits = (
        get_storefront_edits(tables["product_history"])
        .groupBy("product_id")
        .agg(F.max("edited_at").alias("edited_at"))
    )
    edited = with_catalog_sync_time(
        tables, tables["products"].join(latest_edits, "product_id")
    )
    return edited.filter(is_unsynced("edited_at", since="catalog_synced_at"))


def touched_stock(
    tables: Tables, change_sets: ChangeSets, scratch: ScratchTables
) -> DataFrame:
    """Return products with storefront-visible stock that are affected by the change sets.

    A document affects the products on its current and former lines, and every kit containing them.
    The result has the number of affecting ``documents``, how many of those involve a deleted line
    (``removals``), and the ``old_available`` and current ``available`` quantities.
    """
    line_changes = change_sets.rows("doc_lines")
    doc_ids = scratch.keep(change_sets.doc_ids())
    lines = tables["doc_lines"].select(
        "doc_id", "product_id", F.lit(False).alias("removed")
    )
    lines = lines if change_sets else lines.limit(0)
    lines = join_clustered_selection(
        lines, doc_ids, "doc_id", "left_semi", spread="product_id"
    )
    for side in ("old", "new"):
        row_images = get_row_images(
            line_changes, side, (F.col("action") == DELETE).alias("removed")
        )
        lines = lines.unionByName(row_images.select(*lines.columns))
    product_docs = lines.dropna(subset="product_id").groupBy("product_id", "doc_id")
    product_docs = scratch.keep(product_docs.agg(F.bool_or("removed").alias("removed")))

    doc_counts = scratch.keep(_count_affecting_documents(tables, product_docs, scratch))
    products = tables["products"].filter(shows_stock() & F.col("sync").isNotNull())
    products = products.select(
        "product_id", "unit", F.col("sync.available").alias("old_available")
    )
    products = scratch.keep(
        join_clustered_selection(
            products, doc_counts, "product_id", spread="product_id"
        )
    )
    return with_scoped_availability(tables, products).select(
        "product_id", "documents", "removals", "old_available", "available"
    )


def propagate_change_set(
    spark: SparkSession,
    source: Source,
    changes: Source | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Refresh storefront stock from unprocessed document change sets.

    Unlike :func:`propagate_stock_changes`, this does not rely on timestamps, so it also detects
    deleted documents, removed lines and backdated changes. It reads only the lines of changed
    documents. Change sets come from ``changes`` if given, otherwise from ``source``, which must
    already reflect them in either case. Processed sets are recorded in ``propagated_change_sets``
    in the same write as the products. Returns the result of :func:`touched_stock`.
    """
    tables = open_tables(spark, source)
    products = tables.stored("products")
    pending = ChangeSets(open_tables(spark, changes or tables)).not_in(
        tables, PROPAGATED_CHANGE_SETS_TABLE
    )
    with next_snapshot(
        tables, out_dir, "propagate_change_set", *pending.names
    ) as release:
        with ScratchTables() as scratch:
            affected = release.write(
                "touched_stock", touched_stock(tables, pending, scratch)
            )
        if pending:
            availability = shuffle_if_large(affected.select("product_id", "available"))
            products = update_rows(
                products, availability, "product_id", {"sync": _refreshed_stock_sync()}
            )
            processed = pending.added_to(tables, PROPAGATED_CHANGE_SETS_TABLE)
            release.write_all(
                {"products": products, PROPAGATED_CHANGE_SETS_TABLE: processed}
            )
    return affected


def propagate_stock_changes(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Refresh the availability of products and kits whose documents changed since their last sync.

    Returns those products with the change timestamp and their old and new availability. The job
    persists each product's latest change timestamp and the files processed so far. When run on its
    own output, it therefore reads only documents from new files, including backdated ones. A
    recorded timestamp is retained even if its document is later deleted.
    """
    tables = open_tables(spark, source)
    products = tables.stored("products")
    with next_snapshot(tables, out_dir, "propagate_stock_changes") as release:
        refreshed, sync_updates = refresh_stock(tables, release)
        if not refreshed.isEmpty():
            products, sync_times = apply_refreshed_availability(
                products, refreshed
            ), renewed_sync_times(tables, sync_updates)
            release.write_all(
                {"products": products, CATALOG_SYNC_TIMES_TABLE: sync_times}
            )
    return refreshed


def flag_catalog_changes(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Flag products whose images or cross-sells changed since their last sync.

    Returns the newly flagged products. Detects the same edits whether it runs before or after
    :func:`propagate_stock_changes`, even with late-arriving history rows.
    """
    tables = open_tables(spark, source)
    products = tables.stored("products")
    with next_snapshot(tables, out_dir, "flag_catalog_changes") as release:
        flagged = flag_edits(release, get_unsynced_edits(tables))
        if not flagged.isEmpty():
            release.write("products", apply_flagged_edits(products, flagged))
    return flagged


def refresh_stock(tables: Tables, release: Release) -> tuple[DataFrame, DataFrame]:
    """Write ``refreshed_availability``; return it with updates for :func:`renewed_sync_times`."""
    cursor = FileCursor(tables, PROPAGATED_FILES, *DOCUMENT_KEYS)
    progress_tables = {
        LAST_TOUCHES: _update_last_touches(tables, cursor)
    } | cursor.advanced()
    touch_times = get_stock_touch_times(
        tables, release.write_all(progress_tables)[LAST_TOUCHES]
    )
    stale = (
        tables["products"].filter(shows_stock()).select("product_id", "unit", "sync")
    )
    stale = stale.join(touch_times, "product_id").filter(is_unsynced("touched_at"))
    stale = materialize(with_catalog_sync_time(tables, stale))
    refreshed = with_scoped_availability(tables, stale).select(
        "product_id",
        "touched_at",
        F.col("sync.available").alias("old_available"),
        "available",
    )
    sync_updates = stale.select("product_id", "catalog_synced_at", "touched_at")
    return release.write("refreshed_availability", refreshed), sync_updates


def flag_edits(release: Release, unsynced_edits: DataFrame) -> DataFrame:
    """Write the unflagged rows of :func:`get_unsynced_edits` to ``flagged_catalog_changes``."""
    unflagged = unsynced_edits.filter(~is_true("sync.product_dirty"))
    return release.write(
        "flagged_catalog_changes", unflagged.select("product_id", "edited_at")
    )


def apply_refreshed_availability(
    products: DataFrame, refreshed: DataFrame
) -> DataFrame:
    sync = _refreshed_stock_sync().withField("modified_at", F.col("change.touched_at"))
    return update_rows(products, refreshed, "product_id", {"sync": sync})


def apply_flagged_edits(products: DataFrame, flagged: DataFrame) -> DataFrame:
    sync = F.col("sync").withField("product_dirty", F.lit(True))
    return update_rows(products, flagged, "product_id", {"sync": sync})


def _refreshed_stock_sync() -> Column:
    """Return the ``sync`` struct with availability from ``change`` and ``stock_dirty`` set."""
    return (
        F.col("sync")
        .withField("available", F.col("change.available").cast(STORED_QUANTITY))
        .withField("stock_dirty", F.lit(True))
    )


def _count_affecting_documents(
    tables: Tables, product_docs: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Count distinct ``documents`` and ``removals`` per product or kit, including its components.

    A best seller is a hot key in both documents and kits, so joining the two directly would
    explode. Each kit instead starts from the counts of its member with the most documents
    (``busiest``) and joins only the other members' documents to count what they add.
    """
    counts = product_docs.groupBy("product_id").agg(
        F.count("*").alias("documents"), F.count_if("removed").alias("removals")
    )
    members = with_containing_kits(
        tables, counts.withColumn("member", F.col("product_id"))
    )
    members = scratch.keep(members.withColumnRenamed("product_id", "touched"))
    base_counts = members.groupBy("touched").agg(
        F.max(F.struct("documents", "removals", "member")).alias("busiest")
    )
    top_members = base_counts.select("touched", "busiest.member")
    other_members = members.select("touched", F.col("member").alias("product_id"))
    other_members = join_dimension(
        other_members, top_members, "touched", spread="product_id", measure=True
    )
    other_members = scratch.keep(other_members.filter("product_id != member"))
    top_member_docs = shuffle_if_large(
        product_docs.toDF("member", "doc_id", "of_busiest")
    )

    is_new = F.col("of_busiest").isNull()
    was_removed = is_true("of_busiest")
    increments = (
        join_many_to_many(
            product_docs,
            other_members,
            "product_id",
            spread=("doc_id", "touched"),
            measure=True,
        )
        .groupBy("touched", "member", "doc_id")
        .agg(F.bool_or("removed").alias("removed"))
        .join(top_member_docs, ["member", "doc_id"], "left")
        .select(
            "touched", is_new.cast("int"), (F.col("removed") & ~was_removed).cast("int")
        )
    )
    return (
        base_counts.select("touched", "busiest.documents", "busiest.removals")
        .union(increments)
        .groupBy(F.col("touched").alias("product_id"))
        .agg(*(F.sum(name).alias(name) for name in ("documents", "removals")))
    )


def _update_last_touches(tables: Tables, cursor: FileCursor) -> DataFrame:
    """Return ``LAST_TOUCHES`` merged with the change timestamps from unprocessed files."""
    headers, lines = map(cursor.new_rows, DOCUMENT_KEYS)
    headers = headers.select("doc_id", "changed_at")
    lines = lines.select(*LINE_KEY, "product_id")
    if not cursor.has_started:
        return get_direct_touch_times(
            join_dimension(lines, headers, "doc_id", "inner", spread="line_no")
        )

    # A header and its lines may arrive in different batches, so look both up in the full tables.
    doc_ids = materialize(
        headers.select("doc_id").union(lines.select("doc_id")).distinct()
    )
    headers = cursor.all_rows("doc_headers").select(*headers.columns)
    headers = materialize(
        join_clustered_selection(headers, doc_ids, "doc_id", spread="doc_id")
    )
    if headers.isEmpty():
        return tables[LAST_TOUCHES]
    lines = join_clustered_selection(
        cursor.all_rows("doc_lines"), headers, "doc_id", spread="line_no"
    )
    return get_direct_touch_times(
        lines.select("product_id", "changed_at").union(tables[LAST_TOUCHES])
    )
