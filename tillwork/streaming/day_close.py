"""Finalize each day once on an unbounded stream, with bounded state.

Rows are aggregated in one-day windows with a watermark. When the watermark passes the end of a day,
Spark emits the window and evicts its state. Spark would then silently drop late rows for that day,
so the raw rows also bypass the aggregation, and those for a closed day are counted as late. Days
before 1970 are treated as already closed. With ``end_of_input``, any open days are closed
permanently when the stream ends.

A single bad timestamp could advance the watermark past days that have not started. Rows dated more
than ``max_hours_ahead`` after their processing time are therefore counted as late and do not
advance the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.dates import day_of
from tillwork.functions.money import amount_sums
from tillwork.model.documents import is_live, get_live_documents
from tillwork.model.order_flow import INVOICED, PRINTED, is_event, is_main_flow
from tillwork.operators.joins import join_clustered_selection
from tillwork.reports.fulfilment.warehouse import WORK_EVENT_KEY, filter_work_events
from tillwork.sources.locations import resolve_output_folder
from tillwork.sources.releases import OutDir
from tillwork.sources.tables import Source, Tables, open_tables
from tillwork.streaming.clock import BusinessClock
from tillwork.streaming.live_table import Batch, Changes, LiveTable
from tillwork.streaming.revisions import SALES_KEY

ALLOWED_LATENESS_HOURS = 48
ALLOWED_BACKDATING_DAYS = 2

CLOSED_DAYS = LiveTable(
    "live_closed_days",
    ("day",),
    "day date, events bigint, printed bigint, invoiced bigint",
)
LATE_EVENTS = LiveTable(
    "live_late_events", ("day",), "day date, events bigint", beside=CLOSED_DAYS
)

_DAILY_SALES_SCHEMA = (
    "doc_date date, op int, seller_code int, documents bigint, total decimal(28,2)"
)
CLOSED_SALES = LiveTable("live_closed_sales", SALES_KEY, _DAILY_SALES_SCHEMA)
LATE_SALES = LiveTable(
    "live_late_sales", SALES_KEY, _DAILY_SALES_SCHEMA, beside=CLOSED_SALES
)

_EVENT_DEDUP_KEY = (*WORK_EVENT_KEY, "is_main_flow")
_HOUR, _DAY = 3600, 86400


def stream_day_close(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
    max_hours_ahead: int | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Stream daily counts of distinct printed and invoiced documents, and of late events.

    A day is closed and written once, after an event dated ``lateness_hours`` past its end arrives.
    ``events`` counts all of its events, including duplicates, and ``late_events`` counts those that
    arrived after the close.

    Headers are looked up only for emitted or late documents. This avoids a full header scan in
    every batch and allows a header to arrive at any time before the close.
    """
    tables = open_tables(spark, source)
    day_close = _DayClose(
        spark, CLOSED_DAYS, resolve_output_folder(spark, out_dir).uri, lateness_hours
    )
    events = (
        tables.stream("order_events", files_per_batch)
        .filter(is_event(PRINTED, INVOICED))
        .dropna(subset=["doc_id", "event_at"])
        .withColumns({"day": day_of("event_at"), "is_main_flow": is_main_flow()})
        .select(
            *_EVENT_DEDUP_KEY,
            F.lit(1).alias("events"),
            *_event_time_columns("event_at", max_hours_ahead),
        )
    )
    daily_windows = _aggregate_daily_windows(
        day_close.watermarked(events), _EVENT_DEDUP_KEY, F.sum("events").alias("events")
    )
    day_close.run(
        daily_windows,
        events,
        interval,
        end_of_input,
        partial(_compute_day_close_changes, tables),
    )

    late_events = LATE_EVENTS.read(spark, day_close.out_dir).withColumnRenamed(
        "events", "late_events"
    )
    return late_events.join(
        CLOSED_DAYS.read(spark, day_close.out_dir), "day", "full"
    ).select(
        "day",
        (or_zero("events") + or_zero("late_events")).alias("events"),
        *map(or_zero, ("late_events", "printed", "invoiced")),
    )


def stream_sales_close(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    backdating_days: int = ALLOWED_BACKDATING_DAYS,
    max_hours_ahead: int | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Stream daily totals of live documents per operation and seller, split into on-time and late.

    A day is closed and written once, after a document dated more than ``backdating_days`` later
    arrives. Until then, redelivered headers are deduplicated, keeping the first; to track edits,
    use ``stream_sales_revisions``. Arrivals for a closed day are summed in rows flagged ``late``.
    """
    # A document's event time is the end of its day and the watermark falls at noon, so
    # deduplication and the window aggregation agree on which documents are late.
    lateness_hours = 24 * backdating_days + 12
    day_close = _DayClose(
        spark, CLOSED_SALES, resolve_output_folder(spark, out_dir).uri, lateness_hours
    )
    headers = (
        open_tables(spark, source)
        .stream("doc_headers", files_per_batch)
        .filter(is_live() & F.col("doc_date").isNotNull())
        .select(
            "doc_id",
            *SALES_KEY,
            "total",
            *_event_time_columns("doc_date", max_hours_ahead),
        )
        .withColumns({"documents": F.lit(1), "seconds": F.col("seconds") + _DAY - 1})
    )
    deduplicated = day_close.watermarked(headers).dropDuplicatesWithinWatermark(
        ["doc_id", "seconds"]
    )
    daily_windows = _aggregate_daily_windows(
        deduplicated, SALES_KEY, *_sales_aggregates()
    )
    day_close.run(
        daily_windows, headers, interval, end_of_input, _compute_sales_close_changes
    )

    on_time_sales, late_sales = (
        table.read(spark, day_close.out_dir).withColumn(
            "late", F.lit(table is LATE_SALES)
        )
        for table in (CLOSED_SALES, LATE_SALES)
    )
    return on_time_sales.union(late_sales)


@dataclass(frozen=True)
class _DayClose:
    """Shared day-close logic for any aggregation. Rows must include :func:`_event_time_columns`."""

    spark: SparkSession
    table: LiveTable
    out_dir: str
    lateness_hours: int

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Apply the watermark, adding a companion row in the latest day that each row can close.

        Companions have null data columns. They ensure that a close always appears in the output,
        even for a day with no events yet.
        """
        lateness_seconds = self.lateness_hours * _HOUR
        is_companion = F.col("is_companion")
        end_markers = (
            self._clock()
            .readings()
            .select((_to_epoch_seconds("now") + 1 + lateness_seconds).alias("seconds"))
        )
        valid_rows = df.filter(F.col("stage") == "arrived").drop("stage")
        column_exprs = {
            name: F.when(~is_companion, F.col(name)) for name in valid_rows.columns
        }
        column_exprs["seconds"] = F.col("seconds") - F.when(
            is_companion, lateness_seconds + _DAY
        ).otherwise(0)
        return (
            valid_rows.unionByName(end_markers, allowMissingColumns=True)
            .withColumn("is_companion", F.explode(F.lit([False, True])))
            .withColumns(column_exprs)
            .withColumn("time", F.timestamp_seconds("seconds"))
            .withWatermark("time", f"{self.lateness_hours} hours")
        )

    def run(
        self,
        daily_windows: DataFrame,
        raw_rows: DataFrame,
        interval: str | None,
        end_of_input: bool,
        compute_changes: Callable[[Batch, DataFrame], Changes],
    ) -> None:
        """Pass closed windows, flagged ``on_time``, and late raw rows to ``compute_changes``."""

        def process_batch(batch: Batch) -> Changes:
            closed_until = int(batch.marks().get("closed_until", 0))
            stage = F.col("stage")
            settled = batch.rows.filter(
                (stage != "arrived") | (F.col("seconds") < closed_until)
            )
            (max_window_end,) = batch.rows.agg(or_zero(F.max("end"))).first()
            return {
                **compute_changes(
                    batch, settled.withColumn("on_time", stage == "closed")
                ),
                **batch.marking(closed_until=max(closed_until, max_window_end)),
            }

        stream = daily_windows.unionByName(raw_rows, allowMissingColumns=True)
        self.table.follow(stream, self.out_dir, interval, process_batch, "append")
        if end_of_input:
            self._clock().advance(datetime.max)
            self.table.follow(stream, self.out_dir, None, process_batch, "append")

    def _clock(self) -> BusinessClock:
        return BusinessClock(self.spark, self.table, self.out_dir)


def _to_epoch_seconds(time_col: str) -> Column:
    """Convert a naive timestamp to epoch seconds as if in UTC, so windows end at local midnight."""
    return F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', to_timestamp_ntz({time_col}))"
    )


def _event_time_columns(time_col: str, max_hours_ahead: int | None) -> list[Column]:
    """Return epoch ``seconds`` and ``stage``: ``ahead`` if too far in the future, else ``arrived``."""
    is_ahead = F.lit(False)
    if max_hours_ahead is not None:
        is_ahead = F.col(time_col) > F.localtimestamp() + timedelta(
            hours=max_hours_ahead
        )
    stage = first_label({"ahead": is_ahead}, "arrived")
    return [_to_epoch_seconds(time_col).alias("seconds"), stage.alias("stage")]


def _aggregate_daily_windows(
    watermarked: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        watermarked.groupBy(F.window("time", "1 day"), *keys)
        .agg(*aggregates)
        .withColumns({"stage": F.lit("closed"), "end": F.unix_seconds("window.end")})
        .drop("window")
    )


def _compute_day_close_changes(
    tables: Tables, batch: Batch, settled: DataFrame
) -> Changes:
    event_count = F.sum("events").alias("events")
    document_events = (
        settled.dropna(subset="doc_id")
        .groupBy(*_EVENT_DEDUP_KEY, "on_time")
        .agg(event_count)
    )
    document_events = batch.scratch.keep(document_events)
    if document_events.isEmpty():
        return {}
    headers = get_live_documents(tables.reopened()).select("doc_id", "is_free")
    headers = join_clustered_selection(
        headers, document_events.select("doc_id").distinct(), "doc_id", spread="doc_id"
    )
    daily_counts = batch.scratch.keep(
        filter_work_events(headers, document_events)
        .groupBy(*WORK_EVENT_KEY, "on_time")
        .agg(event_count)
        .groupBy("day", "on_time")
        .agg(
            event_count,
            F.count_if(is_event(PRINTED)).alias("printed"),
            F.count_if(is_event(INVOICED)).alias("invoiced"),
        )
    )
    late_totals = _merge_late_totals(
        batch, LATE_EVENTS, daily_counts.filter("NOT on_time"), event_count
    )
    return {CLOSED_DAYS: daily_counts.filter("on_time"), LATE_EVENTS: late_totals}


def _compute_sales_close_changes(batch: Batch, settled: DataFrame) -> Changes:
    settled = settled.dropna(subset="documents")
    late_totals = _merge_late_totals(
        batch, LATE_SALES, settled.filter("NOT on_time"), *_sales_aggregates()
    )
    return {CLOSED_SALES: settled.filter("on_time"), LATE_SALES: late_totals}


def _sales_aggregates() -> list[Column]:
    return [F.sum("documents").alias("documents"), *amount_sums("total")]


def _merge_late_totals(
    batch: Batch, table: LiveTable, late_rows: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add late rows to the table's existing totals for the same days."""
    existing_totals = batch.stored(table, late_rows.select(table.keys[0]).distinct())
    return (
        late_rows.select(*existing_totals.columns)
        .union(existing_totals)
        .groupBy(*table.keys)
        .agg(*aggregates)
    )
