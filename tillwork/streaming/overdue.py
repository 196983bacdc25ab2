"""Alert the warehouse once for each printed order that has not shipped by its deadline.

An event that invalidates an alert may arrive weeks late, so order state is never evicted. A single
aggregate per order tracks both print and closing events, instead of a watermarked stream-stream
join. Orders that will become overdue without further events are stored in a small table that is
scanned on each clock update.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, is_true
from tillwork.functions.dates import end_of_day, as_timestamp_ntz
from tillwork.reports.fulfilment.warehouse import DEADLINE_HOURS, order_deadlines
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.locations import resolve_output_folder
from tillwork.sources.releases import OutDir
from tillwork.sources.tables import Source, open_tables
from tillwork.streaming.clock import BusinessClock, batch_time_stream
from tillwork.streaming.live_table import (
    Batch,
    Changes,
    LiveTable,
    id_range_partition_expr,
)

_ORDER_TIMES_SCHEMA = """order_number bigint, printed_at timestamp_ntz, due_at timestamp_ntz,
    closed_at timestamp_ntz"""

OVERDUE_ORDERS = LiveTable(
    "live_overdue_orders",
    keys=("order_number",),
    schema=f"{_ORDER_TIMES_SCHEMA}, is_overdue boolean",
    present="is_overdue",
    section=id_range_partition_expr("order_number"),
)
OVERDUE_NOTICES = LiveTable(
    "live_overdue_notices",
    keys=("batch_no", "order_number"),
    schema=f"batch_no bigint, notice string, noticed_at timestamp_ntz, {_ORDER_TIMES_SCHEMA}",
    section="batch_no div 10000",
    beside=OVERDUE_ORDERS,
)
_WATCHED_ORDERS = LiveTable(
    "watched_orders",
    ("order_number",),
    f"{_ORDER_TIMES_SCHEMA}, is_watched boolean",
    present="is_watched",
)


def stream_overdue_orders(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = DEFAULT_AS_OF,
    deadline_hours: int = DEADLINE_HOURS,
    wall_clock: bool = False,
) -> DataFrame:
    """Stream order events to detect orders not posted or closed in time after their first print.

    The clock starts at ``as_of``, a timestamp or the end of a date, and is monotonic. Advance it
    with :func:`advance_clock` to raise any alerts that become due, even without new events. The
    table ``live_overdue_notices`` gets a row each time an alert is ``raised``, or ``withdrawn``
    because a late event invalidates it. The rules match the ``overdue_orders`` report.

    With ``wall_clock``, each batch uses its own start time instead, in the session time zone. This
    setting cannot be changed for an existing output folder.
    """
    out_dir = resolve_output_folder(spark, out_dir).uri
    events = open_tables(spark, source).stream("order_events", files_per_batch)
    clock_stream = (
        batch_time_stream(spark)
        if wall_clock
        else BusinessClock(spark, OVERDUE_ORDERS, out_dir).readings()
    )
    stream = order_deadlines(events, deadline_hours).unionByName(
        clock_stream, allowMissingColumns=True
    )
    compute_changes = partial(_compute_overdue_changes, deadline_hours)
    if not wall_clock:
        if files_per_batch:
            # Drain the backlog first, or early files would raise alerts that later files withdraw.
            OVERDUE_ORDERS.follow(stream, out_dir, None, compute_changes)
        advance_clock(spark, out_dir, as_of)
    return OVERDUE_ORDERS.follow(stream, out_dir, interval, compute_changes)


def advance_clock(spark: SparkSession, out_dir: OutDir, as_of: date) -> None:
    """Advance the clock of a running or stopped stream to a timestamp or the end of a date."""
    BusinessClock(spark, OVERDUE_ORDERS, out_dir).advance(end_of_day(as_of))


def _compute_overdue_changes(deadline_hours: int, batch: Batch) -> Changes:
    """Recompute the overdue status of updated orders and of watched orders past their deadline."""
    metadata = batch.marks()
    if metadata.get("deadline_hours", str(deadline_hours)) != str(deadline_hours):
        raise ValueError(
            "these alerts were raised under another deadline; start in a new folder"
        )
    (clock_time,) = batch.rows.agg(F.max("now")).first()
    now = max(
        datetime.fromisoformat(metadata.get("now", str(datetime.min))),
        clock_time or datetime.min,
    )
    is_past_due = F.col("due_at") < as_timestamp_ntz(now)

    updated_orders = batch.rows.dropna(subset="order_number").drop("now")
    watched_orders = batch.scratch.keep(batch.stored(_WATCHED_ORDERS))
    past_due_orders = watched_orders.filter(is_past_due).join(
        updated_orders, "order_number", "left_anti"
    )
    orders = updated_orders.unionByName(
        past_due_orders.withColumn("misses_deadline", F.lit(True))
    )
    alerted_orders = batch.stored(OVERDUE_ORDERS, orders.select("order_number"))
    for flag_col, df in {
        "was_watched": watched_orders,
        "was_overdue": alerted_orders,
    }.items():
        flags = df.select("order_number", F.lit(True).alias(flag_col))
        orders = orders.join(flags, "order_number", "left").withColumn(
            flag_col, is_true(flag_col)
        )
    misses_deadline = F.col("misses_deadline")
    orders = batch.scratch.keep(
        orders.withColumns(
            {
                "is_overdue": misses_deadline & is_past_due,
                "is_watched": misses_deadline & ~is_past_due,
            }
        )
    )
    notice_columns = {
        "batch_no": F.lit(batch.number),
        "notice": first_label({"raised": F.col("is_overdue")}, "withdrawn"),
        "noticed_at": as_timestamp_ntz(now),
    }
    return {
        OVERDUE_ORDERS: orders.filter("is_overdue OR was_overdue"),
        OVERDUE_NOTICES: orders.filter("is_overdue != was_overdue").withColumns(
            notice_columns
        ),
        _WATCHED_ORDERS: orders.filter("is_watched OR was_watched"),
        **batch.marking(now=now, deadline_hours=deadline_hours),
    }
