"""Live tables fed by change data capture (CDC) from the document import and repair jobs.

The source is a folder that has been initialized with ``record_document_changes`` and that the jobs
update in place. The stream reads its manifests, so it sees a job only after it publishes and never
sees an aborted one. Each table is bootstrapped from a snapshot of the documents in its first batch
and then reads only change sets. The number of processed change sets is committed with its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import to_amount
from tillwork.maintenance.storefronts import touched_stock
from tillwork.operators.diffs import DELETE, INSERT, UPDATE
from tillwork.sources.change_sets import HEADER_CHANGES, RECORD_CHANGES_JOB, ChangeSets
from tillwork.sources.releases import OutDir
from tillwork.sources.schemas import DOCUMENT_KEYS, SCHEMAS
from tillwork.sources.tables import Source, Tables, open_tables
from tillwork.streaming.live_table import (
    Batch,
    Changes,
    LiveTable,
    id_range_partition_expr,
)
from tillwork.streaming.revisions import SALES_KEY, SALES_SCHEMA, restate_sales

JOB_AUDIT_TRAIL = LiveTable(
    "live_job_trail",
    keys=("sequence", "doc_id"),
    schema="""sequence bigint, job string, doc_id bigint, action string, old_partner_id bigint,
        partner_id bigint, total_change decimal(28,2)""",
    section="sequence div 100",
)
HEADER_COPY, LINE_COPY = (
    LiveTable(
        f"live_{table}",
        keys,
        f"{SCHEMAS[table]}, is_stored boolean",
        present="is_stored",
        section=id_range_partition_expr("doc_id"),
        beside=JOB_AUDIT_TRAIL,
    )
    for table, keys in DOCUMENT_KEYS.items()
)
PUBLISHED_SALES = LiveTable(
    "live_published_sales", SALES_KEY, SALES_SCHEMA, "has_documents"
)
PUBLISHED_STOCK = LiveTable(
    "live_published_stock",
    ("product_id",),
    "product_id bigint, available decimal(28,4)",
)

# An update is recorded in the audit trail only if it changes one of these columns.
AUDITED_COLUMNS = ("partner_id", "total", "is_open")


def stream_job_changes(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    releases_per_batch: int | None = None,
) -> DataFrame:
    """Stream an audit trail of each job's header changes and replicate both document tables.

    The audit trail has one row per ``job`` run and header that was inserted, deleted, or had its
    partner, total or open flag changed. The stored table also includes the run's ``sequence``. The
    replicas are the live tables ``live_doc_headers`` and ``live_doc_lines``.
    """

    def compute_changes(
        batch: Batch, tables: Tables, change_sets: ChangeSets
    ) -> Changes:
        replica_changes = {
            replica: _compute_net_changes(batch, tables, change_sets, table_name)
            .select(F.coalesce("new", "old").alias("row"), "action")
            .select("row.*", (F.col("action") != DELETE).alias("is_stored"))
            for table_name, replica in zip(DOCUMENT_KEYS, (HEADER_COPY, LINE_COPY))
        }
        return replica_changes | {
            JOB_AUDIT_TRAIL: _build_audit_trail(change_sets.rows("doc_headers"))
        }

    tables = open_tables(spark, source)
    audit_trail = _consume_change_sets(
        JOB_AUDIT_TRAIL, tables, out_dir, interval, releases_per_batch, compute_changes
    )
    return audit_trail.drop("sequence")


def stream_published_sales(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    releases_per_batch: int | None = None,
) -> DataFrame:
    """Stream the count and total of live documents per day, operation and seller from job changes.

    Each change includes the old row, so no per-document state is needed.
    """

    def compute_changes(
        batch: Batch, tables: Tables, change_sets: ChangeSets
    ) -> Changes:
        diff = _compute_net_changes(batch, tables, change_sets, "doc_headers")
        return {
            PUBLISHED_SALES: restate_sales(batch, PUBLISHED_SALES, diff, F.lit(False))
        }

    tables = open_tables(spark, source)
    sales = _consume_change_sets(
        PUBLISHED_SALES, tables, out_dir, interval, releases_per_batch, compute_changes
    )
    return sales.drop("edited", "priced")


def stream_published_stock(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    releases_per_batch: int | None = None,
) -> DataFrame:
    """Stream the products whose storefront stock a job affected, with availability at that time.

    Deleted documents and removed lines are included, as in ``propagate_change_set``.
    """

    def compute_changes(
        batch: Batch, tables: Tables, change_sets: ChangeSets
    ) -> Changes:
        return (
            {PUBLISHED_STOCK: touched_stock(tables, change_sets, batch.scratch)}
            if change_sets
            else {}
        )

    tables = open_tables(spark, source)
    return _consume_change_sets(
        PUBLISHED_STOCK, tables, out_dir, interval, releases_per_batch, compute_changes
    )


def _consume_change_sets(
    table: LiveTable,
    tables: Tables,
    out_dir: OutDir,
    interval: str | None,
    releases_per_batch: int | None,
    compute_changes: Callable[[Batch, Tables, ChangeSets], Changes],
) -> DataFrame:
    """Apply each change set exactly once and in order, regardless of manifest listing order."""
    if RECORD_CHANGES_JOB not in tables.jobs:
        raise ValueError(
            "this source publishes no changes; record_document_changes starts that"
        )

    def process_batch(batch: Batch) -> Changes:
        current_tables = tables.reopened()
        change_sets = ChangeSets(current_tables)
        if batch.number == 0:
            return {
                **compute_changes(batch, current_tables, change_sets),
                **batch.marking(handled=len(change_sets)),
            }
        start_offset = int(batch.marks()["handled"])
        (end_offset,) = batch.rows.agg(F.max("parts")).first()
        if (end_offset or 0) <= start_offset:
            return {}
        new_change_sets = change_sets[start_offset:end_offset]
        return {
            **compute_changes(batch, current_tables, new_change_sets),
            **batch.marking(handled=end_offset),
        }

    releases = tables.stream_releases(HEADER_CHANGES, releases_per_batch)
    return table.follow(releases, out_dir, interval, process_batch)


def _compute_net_changes(
    batch: Batch, tables: Tables, change_sets: ChangeSets, table_name: str
) -> DataFrame:
    """Return a batch's net changes to a document table. The first batch inserts a full snapshot."""
    if batch.number > 0:
        return change_sets.net(table_name)
    inserts = tables.stored(table_name).select(
        F.lit(INSERT).alias("action"), F.struct("*").alias("new")
    )
    return inserts.withColumn("old", F.lit(None).cast(inserts.schema["new"].dataType))


def _build_audit_trail(changes: DataFrame) -> DataFrame:
    old, new = (
        F.struct(*(F.col(side)[name].alias(name) for name in AUDITED_COLUMNS))
        for side in ("old", "new")
    )
    return changes.filter((F.col("action") != UPDATE) | ~old.eqNullSafe(new)).select(
        "sequence",
        "job",
        "doc_id",
        "action",
        old.partner_id.alias("old_partner_id"),
        new.partner_id.alias("partner_id"),
        to_amount(new.total - old.total).alias("total_change"),
    )
