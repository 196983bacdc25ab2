"""Tests for watermark-based day closing and overdue order alerts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.shops import CANCELLED, append_table_file, event, order, values
from tests.streams import crashing_after_publishing, running
from tillwork.reports.fulfilment.warehouse import overdue_orders, warehouse_throughput
from tillwork.streaming.day_close import (
    CLOSED_DAYS,
    stream_day_close,
    stream_sales_close,
)
from tillwork.streaming.overdue import (
    OVERDUE_NOTICES,
    OVERDUE_ORDERS,
    advance_clock,
    stream_overdue_orders,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def make_work_event(
    doc_id: int, event_code: str, day: int, time: str = "12:00", **columns: object
) -> dict:
    return event(
        doc_id, event_code, f"2017-11-{day:02} {time}", doc_id=doc_id, **columns
    )


def get_days_in_state(spark, out: str) -> list[int]:
    """Return the day of the month for each warehouse work entry still in the state store."""
    checkpoint = CLOSED_DAYS.folder(spark, out) / "_checkpoint"
    state = spark.read.load(checkpoint.uri, format="statestore")
    return sorted(row.day.day for row in state.select("key.day").dropna().collect())


def test_day_closes_once_evicts_state_and_counts_late_events(
    spark, shop, out, configure
):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    source = shop(
        doc_headers=[*map(order, (1, 2, 3)), order(4, **CANCELLED)],
        order_events=[
            make_work_event(1, "I", 1, "00:00"),
            make_work_event(2, "I", 3, "23:59:59"),
            make_work_event(4, "I", 1),
        ],
    )
    assert stream_day_close(spark, source, out).isEmpty()
    assert get_days_in_state(spark, out) == [1, 1, 3]

    append_table_file(
        source,
        "order_events",
        [
            make_work_event(1, "I", 1, "23:59"),
            make_work_event(1, "V", 1),
            make_work_event(3, "I", 9),
        ],
    )
    expected_closed_days = [("2017-11-01", 3, 0, 1, 1), ("2017-11-03", 1, 0, 1, 0)]
    assert values(stream_day_close(spark, source, out)) == expected_closed_days
    assert get_days_in_state(spark, out) == [9]

    # November 6 closed with no events, and November 7 is still open.
    late_events = [
        make_work_event(2, "V", 1),
        make_work_event(2, "V", 1),
        make_work_event(4, "V", 1),
        make_work_event(2, "V", 6, "23:59"),
    ]
    append_table_file(
        source, "order_events", [*late_events, make_work_event(3, "V", 7, "00:00")]
    )
    with crashing_after_publishing():
        stream_day_close(spark, source, out)
    assert values(stream_day_close(spark, source, out, end_of_input=True)) == [
        ("2017-11-01", 5, 2, 1, 1),
        ("2017-11-03", 1, 0, 1, 0),
        ("2017-11-06", 1, 1, 0, 0),
        ("2017-11-07", 1, 0, 0, 1),
        ("2017-11-09", 1, 0, 1, 0),
    ]
    assert get_days_in_state(spark, out) == []
    written_df = spark.read.parquet(*CLOSED_DAYS.read(spark, out).inputFiles())
    assert written_df.count() == written_df.select("day").distinct().count() == 4


@pytest.mark.parametrize("jitter_hours", [0, 200], ids=["in order", "out of order"])
def test_day_close_counts_all_events_and_is_exact_for_ordered_input(
    spark, shop, jitter_hours
):
    rng, start = Random(9), datetime(2017, 11, 1)
    events = [
        event(
            1,
            rng.choice("IV"),
            str(start + timedelta(hours=hour - rng.randint(0, jitter_hours))),
            doc_id=rng.randint(1, 6),
        )
        for hour in range(400)
    ]
    source = shop(doc_headers=list(map(order, range(1, 7))), order_events=events[:100])
    for offset in (100, 200, 300):
        append_table_file(source, "order_events", events[offset : offset + 100])
    stream_days = stream_day_close(
        spark, source, files_per_batch=1, lateness_hours=5, end_of_input=True
    )
    stream_days, batch_days = values(stream_days), values(
        warehouse_throughput(spark, source)
    )

    assert sum(day[1] for day in stream_days) == len(events)
    assert any(day[2] for day in stream_days) == bool(jitter_hours)
    for (day, _, late_count, *stream_counts), (batch_day, *batch_counts, _) in zip(
        stream_days, batch_days, strict=True
    ):
        missing_counts = [
            expected - actual for expected, actual in zip(batch_counts, stream_counts)
        ]
        assert (
            day == batch_day
            and min(missing_counts) >= 0
            and sum(missing_counts) <= late_count
        )


def test_max_hours_ahead_prevents_future_timestamps_from_closing_open_days(spark, shop):
    source = shop(
        doc_headers=[order(1)], order_events=[event(1, "I", "2999-01-01", doc_id=1)]
    )
    append_table_file(source, "order_events", [make_work_event(1, "I", 1)])
    append_table_file(source, "order_events", [make_work_event(1, "V", 1)])
    closed_days = stream_day_close(
        spark, source, files_per_batch=1, max_hours_ahead=24, end_of_input=True
    )
    assert values(closed_days) == [
        ("2017-11-01", 2, 0, 1, 1),
        ("2999-01-01", 1, 1, 0, 0),
    ]


def test_sales_close_deduplicates_headers_and_aggregates_late_ones_separately(
    spark, shop, out
):
    def make_sale(doc_id: int, day: int, **columns: object) -> dict:
        return order(doc_id, doc_date=f"2017-11-{day:02}", total=doc_id, **columns)

    source = shop(
        doc_headers=[
            make_sale(1, 1),
            make_sale(1, 1),
            make_sale(2, 3),
            make_sale(3, 1, **CANCELLED),
        ]
    )
    assert stream_sales_close(spark, source, out).isEmpty()
    append_table_file(
        source, "doc_headers", [make_sale(1, 1), make_sale(4, 1), make_sale(5, 5)]
    )
    assert values(stream_sales_close(spark, source, out)) == [
        ("2017-11-01", 500, 7, 2, 5, False)
    ]

    append_table_file(
        source,
        "doc_headers",
        [make_sale(6, 1), make_sale(7, 2), make_sale(8, 3), make_sale(2, 3)],
    )
    with crashing_after_publishing():
        stream_sales_close(spark, source, out)
    closed_days = stream_sales_close(spark, source, out, end_of_input=True)
    assert values(closed_days, "doc_date", "late", "documents", "total") == [
        ("2017-11-01", False, 2, 5),
        ("2017-11-01", True, 1, 6),
        ("2017-11-02", True, 1, 7),
        ("2017-11-03", False, 2, 10),
        ("2017-11-05", False, 1, 5),
    ]


def test_reports_orders_that_miss_their_deadline(spark, shop):
    source = shop(
        order_events=[
            *(make_work_event(n, "I", 1) for n in range(1, 7)),
            make_work_event(1, "I", 9),
            make_work_event(2, "T", 3),
            make_work_event(3, "T", 3, "12:00:01"),
            event(4, "C", None),
            event(5, "R", "2001-01-01"),
            make_work_event(6, "T", 2, reshipment_no=1),
            make_work_event(7, "I", 9, "00:00"),
            event(8, "I", None),
        ]
    )
    assert values(overdue_orders(spark, source, date(2017, 11, 10))) == [
        (1, "2017-11-01 12:00:00", "2017-11-03 12:00:00", None),
        (3, "2017-11-01 12:00:00", "2017-11-03 12:00:00", "2017-11-03 12:00:01"),
        (6, "2017-11-01 12:00:00", "2017-11-03 12:00:00", None),
    ]
    shorter_deadline_df = overdue_orders(
        spark, source, date(2017, 11, 10), deadline_hours=47
    )
    assert values(shorter_deadline_df, "order_number") == [(1,), (2,), (3,), (6,), (7,)]


def test_advancing_clock_raises_alert_and_late_event_withdraws_it(spark, shop, out):
    source = shop(
        order_events=[
            make_work_event(1, "I", 1),
            make_work_event(2, "I", 1),
            make_work_event(3, "I", 2),
            make_work_event(4, "I", 2),
        ]
    )
    start_options = {"as_of": datetime(2017, 11, 3, 12)}
    with running(
        spark, stream_overdue_orders, source, out, **start_options
    ) as process_available:
        process_available()
        assert OVERDUE_ORDERS.read(spark, out).isEmpty()
        advance_clock(spark, out, datetime(2017, 11, 3, 12, 1))
        process_available()
        assert values(OVERDUE_ORDERS.read(spark, out), "order_number") == [(1,), (2,)]

    append_table_file(
        source,
        "order_events",
        [
            make_work_event(1, "T", 2),
            make_work_event(2, "T", 5),
            make_work_event(3, "T", 3),
        ],
    )
    with crashing_after_publishing():
        stream_overdue_orders(spark, source, out, as_of=date(2017, 11, 5))
    overdue_df = stream_overdue_orders(spark, source, out, **start_options)
    assert values(overdue_df) == values(
        overdue_orders(spark, source, date(2017, 11, 5))
    )
    assert values(
        OVERDUE_NOTICES.read(spark, out), "order_number", "notice", "noticed_at"
    ) == [
        (1, "raised", "2017-11-03 12:01:00"),
        (1, "withdrawn", "2017-11-06 00:00:00"),
        (2, "raised", "2017-11-03 12:01:00"),
        (4, "raised", "2017-11-06 00:00:00"),
    ]
    with pytest.raises(StreamingQueryException, match="another deadline"):
        stream_overdue_orders(spark, source, out, deadline_hours=24)


def test_overdue_stream_can_use_wall_clock_instead_of_business_time(spark, shop, out):
    source = shop(
        order_events=[event(1, "I", "2020-01-01"), event(2, "I", "2999-01-01")]
    )
    run_overdue_stream = partial(
        stream_overdue_orders, spark, source, out, wall_clock=True
    )
    assert values(run_overdue_stream(), "order_number") == [(1,)]
    append_table_file(source, "order_events", [event(3, "I", "2020-01-01")])
    assert values(run_overdue_stream(), "order_number") == [(1,), (3,)]
