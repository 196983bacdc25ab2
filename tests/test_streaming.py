"""Tests that live tables match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.comparison import connect
from tests.shops import append_table_file, event, line, order, stock, values
from tests.streams import running
from tests.unruly_shop import write_edge_case_shop
from tillwork import Tables
from tillwork.reports.fulfilment.warehouse import warehouse_throughput
from tillwork.sources.manifests import read_manifest
from tillwork.sources.releases import publish_table
from tillwork.sources.schemas import BACK_OFFICE_SCHEMAS
from tillwork.streaming.catalog_sync import CATALOG_SYNC, stream_catalog_sync
from tillwork.streaming.dashboards import (
    ORDER_BACKLOG,
    WAREHOUSE_THROUGHPUT,
    stream_daily_sales,
    stream_order_backlog,
    stream_warehouse_throughput,
)
from tillwork.streaming.live_table import LiveTable
from tillwork.streaming.overdue import stream_overdue_orders

STREAMED_TABLES = {
    stream_daily_sales: ["doc_headers"],
    stream_warehouse_throughput: ["order_events"],
    stream_order_backlog: ["order_events"],
    stream_overdue_orders: ["order_events"],
    stream_catalog_sync: ["doc_headers", "product_history"],
}


@pytest.fixture(scope="module")
def unruly_rows(spark, tmp_path_factory):
    folder = Path(write_edge_case_shop(tmp_path_factory.mktemp("unruly"), seed=4))
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in BACK_OFFICE_SCHEMAS
    }


def test_deduplicates_events_across_batches(spark, shop):
    print_events = [event(1, "I", doc_id=1)]
    source = shop(doc_headers=[order(1)], order_events=print_events)
    append_table_file(source, "order_events", print_events)
    assert values(stream_warehouse_throughput(spark, source, files_per_batch=1)) == [
        ("2017-12-01", 1, 0, "behind")
    ]


def test_backlog_adds_open_orders_and_permanently_removes_closed_orders(
    spark, shop, out
):
    source = shop(order_events=[event(1, "I"), event(2, "C", None)])
    assert values(stream_order_backlog(spark, source, out), "order_number") == [(1,)]
    append_table_file(
        source,
        "order_events",
        [event(1, "T", "2001-01-01"), event(2, "I"), event(3, "I")],
    )
    stream_order_backlog(spark, source, out)
    assert values(ORDER_BACKLOG.read(spark, out), "order_number") == [(3,)]


def test_running_stream_processes_new_files_and_uses_rocksdb_state_store(
    spark, shop, out
):
    source = shop(order_events=[event(1, "I")])
    with running(spark, stream_order_backlog, source, out) as process_available:
        process_available()
        assert values(ORDER_BACKLOG.read(spark, out), "order_number") == [(1,)]
        append_table_file(source, "order_events", [event(2, "I")])
        process_available()
    assert values(ORDER_BACKLOG.read(spark, out), "order_number") == [(1,), (2,)]
    assert "RocksDB" in next(Path(out).glob("*/_checkpoint/offsets/0")).read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_joins_events_and_headers_in_either_arrival_order(
    spark, shop, out
):
    source = shop(order_events=[event(1, "I", doc_id=1), event(3, "I", doc_id=3)])
    with running(spark, stream_warehouse_throughput, source, out) as process_available:
        process_available()
        append_table_file(source, "doc_headers", [order(1), order(2)])
        process_available()
        assert values(WAREHOUSE_THROUGHPUT.read(spark, out)) == [
            ("2017-12-01", 1, 0, "behind")
        ]
        append_table_file(
            source, "order_events", [event(2, "V", doc_id=2), event(1, "I", doc_id=1)]
        )
        process_available()
    assert values(WAREHOUSE_THROUGHPUT.read(spark, out)) == [
        ("2017-12-01", 1, 1, "level")
    ]

    append_table_file(source, "doc_headers", [order(3)])
    resumed_df = stream_warehouse_throughput(spark, source, out)
    assert values(resumed_df) == values(warehouse_throughput(spark, source))
    assert values(resumed_df) == [("2017-12-01", 2, 1, "behind")]


def test_retries_pending_events_against_published_headers(spark, shop, out):
    source = shop(order_events=[event(1, "I", doc_id=1)])
    publish_table("doc_headers", Tables(spark, source)["doc_headers"], source)
    assert stream_warehouse_throughput(spark, source, out).isEmpty()

    publish_table(
        "doc_headers",
        Tables(spark, shop(doc_headers=[order(1)]))["doc_headers"],
        source,
    )
    append_table_file(source, "order_events", [event(1, "V", doc_id=1)])
    assert values(stream_warehouse_throughput(spark, source, out)) == [
        ("2017-12-01", 1, 1, "level")
    ]


def test_headers_and_lines_mark_products_dirty_in_either_arrival_order(
    spark, shop, out
):
    source = shop(
        products=[{"product_id": n, "sync": {"available": 0}} for n in (1, 2, 3, 4)],
        doc_headers=[order(1, changed_at="2017-12-01")],
        doc_lines=[line(1, 1, 1), line(2, 1, 3), line(9, 1, 4)],
    )
    with running(spark, stream_catalog_sync, source, out) as process_available:
        process_available()
        append_table_file(source, "doc_lines", [line(1, 2, 2)])
        append_table_file(source, "doc_headers", [order(2, changed_at="2017-12-02")])
        process_available()
    assert values(
        CATALOG_SYNC.read(spark, out), "product_id", "stock_dirty", "modified_at"
    ) == [
        (1, True, "2017-12-01 00:00:00"),
        (2, True, "2017-12-01 00:00:00"),
        (3, True, "2017-12-02 00:00:00"),
    ]


def test_only_stock_changes_refresh_stored_availability(spark, shop, out):
    source = shop(
        products=[{"product_id": n, "sync": {"available": 99}} for n in (1, 2)],
        stock_levels=[stock(1, 5, 2), stock(2, 5, 2)],
        doc_headers=[order(1, changed_at="2017-12-01")],
        doc_lines=[line(1, 1, 1)],
        product_history=[{"product_id": 2, "kind": "IMAGE", "logged_at": "2017-12-01"}],
    )
    stream_catalog_sync(spark, source, out)
    stored_rows = values(
        CATALOG_SYNC.read(spark, out),
        "product_id",
        "available",
        "stock_dirty",
        "product_dirty",
    )
    assert stored_rows == [(1, 3, True, None), (2, 99, None, True)]


def test_live_table_compaction_preserves_rows(spark, out):
    table = LiveTable(
        "scores",
        ("key",),
        "key int, score int, listed boolean",
        present="listed",
        max_parts=2,
    )
    assert table.read(spark, out).isEmpty()
    expected = {}
    for batch_id, (key, listed) in enumerate(
        [(1, True), (2, True), (1, False), (3, True), (2, True), (1, True)]
    ):
        table.upsert(
            spark,
            out,
            spark.sql(f"SELECT {key} AS key, {batch_id} AS score, {listed} AS listed"),
            batch_id,
        )
        expected[key] = batch_id if listed else None
        assert values(table.read(spark, out)) == sorted(
            item for item in expected.items() if item[1] is not None
        )
        assert len(table.read(spark, out).inputFiles()) <= 2


def test_upsert_ignores_replayed_batch_and_detects_lost_checkpoint(spark, out):
    table = LiveTable("ids", ("id",), "id bigint")
    table.upsert(spark, out, spark.range(1), batch_id=5)
    table.upsert(spark, out, spark.range(9), batch_id=5)
    assert values(table.read(spark, out)) == [(0,)]
    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        table.upsert(spark, out, spark.range(9), batch_id=0)


def test_batch_reads_and_compacts_only_affected_partitions(spark, out):
    table = LiveTable(
        "scores", ("id",), "id bigint, score int", max_parts=2, section="id div 10"
    )

    def upsert_range(table: LiveTable, batch_id: int, *id_bounds: int) -> list[str]:
        df = spark.range(*id_bounds).selectExpr("id", f"{batch_id} AS score")
        table.upsert(spark, out, df, batch_id)
        return read_manifest(table.folder(spark, out)).tables["scores"]

    upsert_range(replace(table, section=None), 0, 0, 30)
    unaffected_parts = [
        part for part in upsert_range(table, 1, 25, 26) if not part.endswith("=2")
    ]
    for batch_id in (2, 3, 4):
        parts = upsert_range(table, batch_id, 24 + batch_id, 30)
        assert (
            len(unaffected_parts) == 2
            and set(unaffected_parts) < set(parts)
            and len(parts) <= 4
        )
    assert [score for _, score in values(table.read(spark, out))] == [0] * 25 + [
        1,
        2,
        3,
        4,
        4,
    ]

    matched_df = table.rows(
        spark, read_manifest(table.folder(spark, out)), spark.range(26, 27)
    )
    assert values(matched_df) == [(26, 2)]
    assert all("section=2" in file for file in matched_df.inputFiles())
