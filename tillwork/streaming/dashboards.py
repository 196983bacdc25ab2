"""Streaming metrics for the sales and warehouse dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model.documents import is_live
from tillwork.model.order_flow import INVOICED, PRINTED
from tillwork.operators.joins import join_clustered_selection
from tillwork.reports.fulfilment.warehouse import (
    WORK_EVENT_KEY,
    daily_throughput,
    dated_events,
    order_progress,
    filter_work_events,
)
from tillwork.reports.sales.orders import document_totals
from tillwork.sources.releases import OutDir
from tillwork.sources.tables import Source, Tables, open_tables
from tillwork.streaming.live_table import (
    Batch,
    Changes,
    LiveTable,
    id_range_partition_expr,
)

DAILY_SALES = LiveTable(
    "live_daily_sales",
    keys=("doc_date", "op", "seller_code"),
    schema="""doc_date date, op int, seller_code int, supervisor_code int, documents bigint,
        total decimal(28,2)""",
)
WAREHOUSE_THROUGHPUT = LiveTable(
    "live_warehouse_throughput",
    keys=("day",),
    schema="day date, printed bigint, invoiced bigint, band string",
)
# Throughput state: events already counted (for deduplication) and events awaiting their header.
_COUNTED_EVENTS = LiveTable(
    "counted_work",
    WORK_EVENT_KEY,
    "doc_id bigint, code string, day date",
    section=id_range_partition_expr("doc_id"),
)
_PENDING_EVENTS = LiveTable(
    "pending_events",
    keys=(*WORK_EVENT_KEY, "is_main_flow"),
    schema="doc_id bigint, code string, day date, is_main_flow boolean, pending boolean",
    present="pending",
)
ORDER_BACKLOG = LiveTable(
    "live_order_backlog",
    keys=("order_number",),
    schema="""order_number bigint, first_printed_at timestamp_ntz, last_event_at timestamp_ntz,
        waiting boolean""",
    present="waiting",
)


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate streamed headers into live document counts and totals by day, operation and seller.

    Each header must arrive exactly once. If edited ones are resent, use ``stream_sales_revisions``.
    """
    tables = open_tables(spark, source)
    totals = document_totals(tables, tables.stream("doc_headers", files_per_batch))
    return DAILY_SALES.follow(totals, out_dir, interval)


def stream_warehouse_throughput(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct documents printed and invoiced per day from streamed order events.

    An event that arrives before its header is buffered and counted once the header arrives.
    """
    tables = open_tables(spark, source)
    input_stream = dated_events(
        tables.stream("order_events", files_per_batch), PRINTED, INVOICED
    )
    if tables.is_arriving("doc_headers"):
        headers = tables.stream("doc_headers", files_per_batch).select("doc_id")
        input_stream = input_stream.unionByName(headers, allowMissingColumns=True)
    return WAREHOUSE_THROUGHPUT.follow(
        input_stream.dropna(subset="doc_id"),
        out_dir,
        interval,
        partial(_compute_throughput_changes, tables),
    )


def stream_order_backlog(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track orders that are printed but neither posted nor closed, from streamed order events."""
    events = open_tables(spark, source).stream("order_events", files_per_batch)
    return ORDER_BACKLOG.follow(order_progress(events), out_dir, interval)


def _compute_throughput_changes(tables: Tables, batch: Batch) -> Changes:
    """Count a micro-batch's new and retried events, looking up only their document ids."""
    tables = tables.reopened()
    is_header = F.col("code").isNull()
    # Published headers are not streamed, so in that case retry every pending event.
    new_header_ids = batch.rows.filter(is_header).select("doc_id").distinct()
    pending_events = batch.stored(
        _PENDING_EVENTS, new_header_ids if tables.is_arriving("doc_headers") else None
    )
    events = batch.rows.filter(~is_header).withColumn("was_pending", F.lit(False))
    events = batch.scratch.keep(
        events.unionByName(pending_events.withColumn("was_pending", F.lit(True)))
        .groupBy(*_PENDING_EVENTS.keys)
        .agg(F.bool_or("was_pending").alias("was_pending"))
    )

    doc_ids = events.select("doc_id").distinct()
    headers = tables["doc_headers"].select(
        "doc_id", "is_free", is_live().alias("is_live")
    )
    headers = batch.scratch.keep(
        join_clustered_selection(headers, doc_ids, "doc_id", spread="doc_id")
    )
    work_events = (
        filter_work_events(headers.filter("is_live"), events)
        .select(*WORK_EVENT_KEY)
        .distinct()
    )
    work_events = batch.scratch.keep(
        work_events.join(
            batch.stored(_COUNTED_EVENTS, doc_ids), [*WORK_EVENT_KEY], "left_anti"
        )
    )

    prev_counts = batch.stored(
        WAREHOUSE_THROUGHPUT, work_events.select("day").distinct()
    )
    event_status = events.join(headers, "doc_id", "left").withColumn(
        "pending", F.isnull("is_live")
    )
    return {
        WAREHOUSE_THROUGHPUT: daily_throughput(work_events, prev_counts),
        _COUNTED_EVENTS: work_events,
        _PENDING_EVENTS: event_status.filter("pending != was_pending"),
    }
