"""Incrementally maintain daily sales as documents are edited, moved to another day or cancelled.

A running sum does not track individual rows, so each change retracts the document's old
contribution and adds its new one. A batch therefore reads and writes only the affected days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import sum_amount
from tillwork.model.documents import is_live
from tillwork.operators.diffs import get_row_images
from tillwork.sources.releases import OutDir
from tillwork.sources.tables import Source, open_tables
from tillwork.streaming.live_table import (
    Batch,
    Changes,
    LiveTable,
    id_range_partition_expr,
)

SALES_KEY = ("doc_date", "op", "seller_code")

# ``priced`` counts documents with a non-null total, so the sum can revert to null when none remain.
SALES_SCHEMA = """doc_date date, op int, seller_code int, documents bigint, edited bigint,
    total decimal(28,2), priced bigint, has_documents boolean"""

REVISED_SALES = LiveTable(
    "live_revised_sales", SALES_KEY, SALES_SCHEMA, present="has_documents"
)

# State for REVISED_SALES: each document's highest revision so far, with only the columns it needs.
_REVISION_COLUMNS = ("revision", "cancelled_at", *SALES_KEY, "total")
_LATEST_REVISIONS = LiveTable(
    "latest_revisions",
    keys=("doc_id",),
    schema="""doc_id bigint, latest struct<revision: bigint, cancelled_at: timestamp_ntz,
        doc_date: date, op: int, seller_code: int, total: decimal(18,2)>""",
    section=id_range_partition_expr("doc_id"),
)


def stream_sales_revisions(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the count and total of documents per day, operation and seller from their revisions.

    The table ``doc_revisions`` contains full headers with a ``revision`` number. Each document is
    counted once, using its highest revision, unless that revision is cancelled or has no date. It
    counts as ``edited`` if the revision number is above 1. Groups with no remaining documents are
    deleted. Revisions may be duplicated or arrive out of order. Ties on revision number are broken
    by taking the greatest row, which gives cancellations precedence.
    """
    revisions = open_tables(spark, source).stream("doc_revisions", files_per_batch)
    updates = revisions.withColumn("revision", F.col("revision").cast("bigint"))
    updates = updates.dropna(subset="doc_id").select(
        "doc_id", F.struct(*_REVISION_COLUMNS).alias("new")
    )
    return REVISED_SALES.follow(
        updates, out_dir, interval, _compute_revision_changes
    ).drop("priced")


def restate_sales(
    batch: Batch, table: LiveTable, diff: DataFrame, is_edited: Column
) -> DataFrame:
    """Return the updated rows of a sales table, given a diff of ``old`` and ``new`` headers."""
    retractions, additions = (
        get_row_images(diff, side, F.lit(sign).alias("sign"))
        for side, sign in (("old", -1), ("new", 1))
    )
    sign = F.col("sign")
    contributions = retractions.unionByName(additions).filter(
        is_live() & F.col("doc_date").isNotNull()
    )
    deltas = batch.scratch.keep(
        contributions.groupBy(*SALES_KEY).agg(
            F.sum(sign).alias("documents"),
            F.sum(F.when(is_edited, sign).otherwise(0)).alias("edited"),
            sum_amount(sign * F.col("total")).alias("total"),
            F.sum(F.when(F.col("total").isNotNull(), sign).otherwise(0)).alias(
                "priced"
            ),
        )
    )
    existing_totals = batch.stored(table, deltas.select("doc_date").distinct())
    return (
        deltas.withColumn("moved", F.lit(True))
        .unionByName(existing_totals, allowMissingColumns=True)
        .groupBy(*SALES_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("documents", "edited", "priced")),
            F.when(F.sum("priced") > 0, sum_amount("total")).alias("total"),
            (F.sum("documents") > 0).alias("has_documents"),
            F.bool_or("moved").alias("moved"),
        )
        .filter("moved")
    )


def _compute_revision_changes(batch: Batch) -> Changes:
    incoming_revisions = batch.rows.groupBy("doc_id").agg(F.max("new").alias("new"))
    stored_revisions = batch.stored(
        _LATEST_REVISIONS, incoming_revisions.select("doc_id")
    ).toDF("doc_id", "old")
    joined = incoming_revisions.join(stored_revisions, "doc_id", "left")
    diff = batch.scratch.keep(joined.filter("old IS NULL OR new > old"))
    return {
        REVISED_SALES: restate_sales(batch, REVISED_SALES, diff, F.col("revision") > 1),
        _LATEST_REVISIONS: diff.withColumnRenamed("new", "latest"),
    }
