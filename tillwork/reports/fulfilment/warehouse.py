"""Daily warehouse metrics and order fulfilment lead times."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.dates import (
    day_of,
    end_of_day,
    as_timestamp_ntz,
    month_of,
    seconds_between,
)
from tillwork.functions.money import floor_ratio, ratio
from tillwork.model.documents import has_op, is_paid, get_live_documents
from tillwork.model.order_flow import (
    CLOSING_EVENTS,
    INVOICED,
    PLACED,
    POSTED,
    PRINTED,
    is_event,
    is_main_flow,
    get_main_flow_events,
)
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.tables import Source, open_tables

# Operation codes for goods received at the warehouse dock.
DOCK_RECEIPTS = tuple(range(100, 113))

TRAILING_DAYS = 7

# Maximum number of documents by which invoicing can exceed printing in the "level" band.
THROUGHPUT_TOLERANCE = 15

# Deduplication key: each event code counts once per document per day.
WORK_EVENT_KEY = ("doc_id", "code", "day")

# A printed order must be posted or closed within this time.
DEADLINE_HOURS = 48

LEAD_TIME_STAGES = (PRINTED, INVOICED, POSTED)
LEAD_TIME_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def warehouse_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily document counts, paid backlog and invoicing compared with the trailing week.

    The trailing mean includes only days with invoice events, so weekends do not lower it.
    """
    tables = open_tables(spark, source)
    count_conditions = {
        "receipts": has_op(DOCK_RECEIPTS),
        "pick_lists": has_op(ops.PICK_LIST),
        "invoices": has_op(ops.INVOICE),
        "returned": has_op(ops.RETURN),
        "paid_backlog": has_op(ops.SALES_AND_FREE) & is_paid() & F.col("is_open"),
    }
    document_counts = (
        get_live_documents(tables)
        .filter(F.col("doc_date").isNotNull())
        .groupBy(day_of("doc_date"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    invoice_events = dated_events(tables["order_events"], INVOICED)
    invoice_events = invoice_events.groupBy(*invoice_events.columns).count()
    invoice_events = filter_work_events(get_live_documents(tables), invoice_events)
    event_counts = invoice_events.groupBy("day").agg(
        F.sum("count").alias("invoice_events")
    )

    # An unpartitioned window is safe here: the input has one row per day regardless of table size.
    trailing_window = Window.orderBy(F.unix_date("day")).rangeBetween(
        -TRAILING_DAYS, -1
    )
    trailing_total = F.sum("invoice_events").over(trailing_window)
    active_days = F.count("invoice_events").over(trailing_window)
    return document_counts.join(event_counts, "day", "full").select(
        "day",
        *map(or_zero, count_conditions),
        or_zero("invoice_events"),
        floor_ratio(trailing_total, active_days).alias("trailing_mean"),
        (
            ratio(or_zero("invoice_events"), ratio(trailing_total, active_days)) - 1
        ).alias("change_ratio"),
    )


def warehouse_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct documents printed and invoiced per day, and classify the difference."""
    tables = open_tables(spark, source)
    events = dated_events(tables["order_events"], PRINTED, INVOICED).distinct()
    work_events = (
        filter_work_events(get_live_documents(tables), events)
        .select(*WORK_EVENT_KEY)
        .distinct()
    )
    return daily_throughput(work_events)


def daily_throughput(
    work_events: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate deduplicated work events into daily throughput, adding any previous counts."""
    counts = work_events.select(
        "day",
        is_event(PRINTED).cast("bigint").alias("printed"),
        is_event(INVOICED).cast("bigint").alias("invoiced"),
    )
    if previous_counts is not None:
        counts = counts.unionByName(previous_counts.drop("band"))
    difference = F.col("invoiced") - F.col("printed")
    band = first_label(
        {"behind": difference < 0, "level": difference <= THROUGHPUT_TOLERANCE}, "ahead"
    )
    return (
        counts.groupBy("day")
        .agg(F.sum("printed").alias("printed"), F.sum("invoiced").alias("invoiced"))
        .withColumn("band", band)
    )


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that were printed but have not been posted or closed."""
    return (
        order_progress(open_tables(spark, source)["order_events"])
        .filter("waiting")
        .drop("waiting")
    )


def order_progress(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events per order, flagging those ``waiting`` in the warehouse.

    Every aggregate is unaffected by duplicate or out-of-order events, so a closing event applies
    regardless of when it arrives.
    """
    return (
        events.filter(is_main_flow() & F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            _first_event_time(PRINTED).alias("first_printed_at"),
            F.max("event_at").alias("last_event_at"),
            (
                F.bool_or(is_event(PRINTED)) & ~F.bool_or(is_event(*CLOSING_EVENTS))
            ).alias("waiting"),
        )
    )


def overdue_orders(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    deadline_hours: int = DEADLINE_HOURS,
) -> DataFrame:
    """Return printed orders whose deadline passed before they were posted or closed.

    Orders that shipped late are still included. ``as_of`` is a timestamp, or a date treated as the
    end of that day.
    """
    deadlines = order_deadlines(
        open_tables(spark, source)["order_events"], deadline_hours
    )
    is_past_due = F.col("due_at") < as_timestamp_ntz(end_of_day(as_of))
    return deadlines.filter(F.col("misses_deadline") & is_past_due).drop(
        "misses_deadline"
    )


def order_deadlines(events: DataFrame, hours: int) -> DataFrame:
    """Compute each order's due time and ``misses_deadline`` flag from batch or streaming events.

    Uses the earliest print and closing events, even if the closing event predates the print. An
    order with a null closing timestamp is treated as on time.
    """
    printed_at = _first_event_time(PRINTED)
    closed_at = _first_event_time(*CLOSING_EVENTS)
    due_at = printed_at + timedelta(hours=hours)
    is_on_time = is_true(closed_at <= due_at) | F.bool_or(
        is_event(*CLOSING_EVENTS) & F.isnull("event_at")
    )
    return (
        events.filter(is_main_flow() & is_event(PRINTED, *CLOSING_EVENTS))
        .dropna(subset="order_number")
        .groupBy("order_number")
        .agg(
            printed_at.alias("printed_at"),
            due_at.alias("due_at"),
            closed_at.alias("closed_at"),
            (due_at.isNotNull() & ~is_on_time).alias("misses_deadline"),
        )
    )


def approx_fulfilment_lead_times(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly percentiles of seconds from placement to printing, invoicing and posting.

    Percentiles use mergeable sketches to avoid sorting a high-volume month in a single task. Each
    is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    events = get_main_flow_events(open_tables(spark, source), PLACED, *LEAD_TIME_STAGES)
    placed_at = _first_event_time(PLACED)
    percentiles = F.percentile_approx(
        "seconds", list(LEAD_TIME_PERCENTILES.values()), accuracy
    )
    return (
        events.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            month_of(placed_at),
            *(
                seconds_between(placed_at, _first_event_time(code)).alias(code)
                for code in LEAD_TIME_STAGES
            ),
        )
        .unpivot("month", list(LEAD_TIME_STAGES), "stage", "seconds")
        .filter(F.col("seconds").isNotNull())
        .groupBy("month", "stage")
        .agg(
            F.count("*").alias("orders"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LEAD_TIME_PERCENTILES)
            ),
        )
    )


def dated_events(events: DataFrame, *codes: str) -> DataFrame:
    """Select ``doc_id``, ``code``, ``day`` and ``is_main_flow`` from batch or streaming events.

    Keeps only events with one of the given codes and a non-null timestamp.
    """
    filtered = events.filter(is_event(*codes) & F.col("event_at").isNotNull())
    return filtered.select(
        "doc_id", "code", day_of("event_at"), is_main_flow().alias("is_main_flow")
    )


def filter_work_events(live_headers: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the dated events that count as warehouse work: live orders and free reshipments."""
    live_events = events.join(live_headers.select("doc_id", "is_free"), "doc_id")
    return live_events.filter(F.col("is_main_flow") | F.col("is_free"))


def _first_event_time(*codes: str) -> Column:
    return F.min(F.when(is_event(*codes), F.col("event_at")))
