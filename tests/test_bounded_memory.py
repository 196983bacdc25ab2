"""Tests that memory use stays bounded when compressed file sizes understate in-memory size."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.large_tables import BROADCAST_THRESHOLD
from tests.shops import (
    code,
    make_component,
    line,
    order,
    get_physical_plan,
    product,
    stock,
    values,
)
from tillwork import Tables
from tillwork.maintenance import change_capture, storefronts
from tillwork.model.documents import get_document_lines, get_live_documents
from tillwork.operators import sizing
from tillwork.operators.diffs import diff_rows
from tillwork.reports.inventory import movements
from tillwork.streaming import job_changes

pytestmark = pytest.mark.usefixtures("small_broadcasts")

ROWS = 3000

# Each row takes at least two 8-byte words, so at most 1,250 rows fit in the broadcast limit.
LIMIT_BYTES, LEAST_ROW_BYTES = 20_000, 16


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Return the row count of the largest broadcast hash join build side in the plan."""
    spark, max_rows = df.sparkSession, 0
    plan_to_df = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "BroadcastHashJoin":
            build_side = children[node.buildSide().toString() == "BuildRight"]
            max_rows = max(
                max_rows,
                plan_to_df(
                    spark._jsparkSession, build_side.logicalLink().get()
                ).count(),
            )
        nodes += children
    return max_rows


@pytest.fixture
def small_broadcasts(configure):
    """Fail any write that would exceed the broadcast limit. Yields the writes' physical plans."""
    configure(BROADCAST_THRESHOLD, LIMIT_BYTES)
    original_write = DataFrameWriter.parquet
    plans = []

    def checked_write(writer, *args, **kwargs):
        assert get_max_broadcast_rows(writer._df) * LEAST_ROW_BYTES <= LIMIT_BYTES
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield plans


@pytest.fixture
def busy_shop(shop):
    """Return a factory for large datasets with a given quantity per order.

    Each order is for a distinct product, and each of those products belongs to one kit.
    """
    item_ids = range(ROWS)
    return lambda quantity: shop(
        doc_headers=[order(n, status="L", total=quantity) for n in item_ids],
        doc_lines=[line(n, 1, n, quantity=quantity) for n in item_ids],
        products=[
            product(n, unit="UN" if n in item_ids else "KT", sync={"available": 0})
            for n in range(2 * ROWS)
        ],
        kit_components=[make_component(ROWS + n, n, 2) for n in item_ids],
        stock_levels=[stock(n, 10) for n in item_ids],
        code_lists=[code("OPERATION", 500, tag="B", code_group="V")],
    )


def counted(df: DataFrame, *columns: str) -> list[tuple]:
    return values(df.groupBy(*columns).count())


@pytest.mark.parametrize(
    ("partitions", "join"), [(8, "ShuffledHashJoin"), (2, "SortMergeJoin")]
)
def test_document_lines_use_shuffle_join_for_many_documents(
    spark, busy_shop, configure, partitions, join
):
    configure("spark.sql.shuffle.partitions", partitions)
    tables = Tables(spark, busy_shop(1))
    lines_df = get_document_lines(tables, get_live_documents(tables))
    assert get_max_broadcast_rows(lines_df) == 0
    assert join in get_physical_plan(lines_df)
    assert values(lines_df, "doc_id") == [(n,) for n in range(ROWS)]


def test_large_change_set_is_applied_without_broadcasting_keys(
    spark, busy_shop, tmp_path
):
    old_dir = busy_shop(1)
    changes_dir = tmp_path / "changes"
    replica_dir = tmp_path / "copy"
    change_capture.diff_document_snapshots(spark, busy_shop(2), old_dir, changes_dir)
    change_capture.apply_change_sets(spark, old_dir, changes_dir, replica_dir)
    assert counted(Tables(spark, replica_dir)["doc_headers"], "total") == [(2, ROWS)]
    assert counted(Tables(spark, replica_dir)["doc_lines"], "quantity") == [(2, ROWS)]


def build_live_export(spark, source: str) -> dict[str, DataFrame]:
    tables = Tables(spark, source)
    headers_df = get_live_documents(tables)
    return {
        "doc_headers": headers_df,
        "doc_lines": get_document_lines(tables, headers_df),
    }


def test_large_exports_are_diffed_without_broadcasting_ids(spark, busy_shop):
    old, new = (build_live_export(spark, busy_shop(quantity)) for quantity in (1, 2))
    diff_df = change_capture.diff_document_snapshots(spark, new, old)
    assert counted(diff_df, "table_name", "action", "old_value", "new_value") == [
        ("doc_headers", "update", None, None, ROWS),
        ("doc_lines", "update", 1, 2, ROWS),
    ]


def test_unchanged_lines_are_filtered_before_shuffle_join_with_headers(
    spark, busy_shop
):
    lines_df = build_live_export(spark, busy_shop(1))["doc_lines"]
    diff_df = diff_rows(
        lines_df, lines_df.filter("doc_id NOT IN (7, 2900)"), ["doc_id", "line_no"]
    )
    joins_outermost_first = re.findall(
        r"(\w+HashJoin \w+) Build", get_physical_plan(diff_df)
    )
    assert (
        joins_outermost_first
        == ["ShuffledHashJoin Inner", "BroadcastHashJoin LeftSemi"] * 2
    )
    assert values(diff_df, "doc_id", "action") == [(7, "delete"), (2900, "delete")]


def test_large_change_set_updates_stock_without_broadcasting_products(
    spark, busy_shop, tmp_path
):
    new_dir = busy_shop(2)
    changes_dir = tmp_path / "changes"
    out = tmp_path / "out"
    change_capture.diff_document_snapshots(spark, new_dir, busy_shop(1), changes_dir)
    affected_df = storefronts.propagate_change_set(spark, new_dir, changes_dir, out)
    assert counted(affected_df, "documents", "available") == [
        (1, 5, ROWS),
        (1, 10, ROWS),
    ]
    assert counted(Tables(spark, out)["products"], "sync.available") == [
        (5, ROWS),
        (10, ROWS),
    ]


@pytest.fixture
def recording(spark, busy_shop, tmp_path):
    """Return a directory with change data capture enabled and a job updating all its documents."""
    old_dir = busy_shop(1)
    cdc_dir = tmp_path / "recording"
    changes_dir = tmp_path / "changes"
    change_capture.diff_document_snapshots(spark, busy_shop(2), old_dir, changes_dir)
    change_capture.record_document_changes(spark, old_dir, cdc_dir)
    return cdc_dir, lambda: change_capture.apply_change_sets(
        spark, cdc_dir, changes_dir, cdc_dir
    )


def test_bulk_changes_are_recorded_without_large_broadcast(spark, recording):
    cdc_dir, update_all_documents = recording
    update_all_documents()
    summary_df = change_capture.record_document_changes(spark, cdc_dir, cdc_dir)
    assert values(summary_df, "table_name", "action", "row_count") == [
        ("doc_headers", "update", ROWS),
        ("doc_lines", "update", ROWS),
    ]


def test_sales_stream_processes_bulk_changes_without_large_broadcast(
    spark, recording, out
):
    cdc_dir, update_all_documents = recording
    job_changes.stream_published_sales(spark, cdc_dir, out)
    update_all_documents()
    sales_df = job_changes.stream_published_sales(spark, cdc_dir, out)
    assert values(sales_df, "documents", "total") == [(ROWS, 2 * ROWS)]


def test_stock_stream_processes_bulk_changes_without_large_broadcast(
    spark, recording, out
):
    cdc_dir, update_all_documents = recording
    job_changes.stream_published_stock(spark, cdc_dir, out)
    update_all_documents()
    affected_df = job_changes.stream_published_stock(spark, cdc_dir, out)
    assert counted(affected_df, "available") == [(5, ROWS), (10, ROWS)]


@pytest.fixture
def hundred_rows_per_task(monkeypatch):
    monkeypatch.setattr(sizing, "GROUPED_ROWS_PER_TASK", 100)


@pytest.mark.usefixtures("hundred_rows_per_task")
def test_stock_ledger_scales_partitions_with_line_count(
    spark, busy_shop, small_broadcasts
):
    ledger_df = movements.stock_ledger(spark, busy_shop(2))
    assert re.search(
        r"hashpartitioning\(doc_id#\w+, product_id#\w+, \d+\)", small_broadcasts[0]
    )
    assert counted(ledger_df, "effect", "documents", "quantity", "net_flow") == [
        ("B", 1, 2, -2, ROWS)
    ]


@pytest.mark.usefixtures("hundred_rows_per_task")
def test_stock_flow_repartitions_lines_and_shuffles_large_catalog(spark, busy_shop):
    flow_df = movements.stock_flow(spark, busy_shop(2))
    assert re.search(
        r"hashpartitioning\(doc_id#\w+, product_id#\w+, \d+\)",
        get_physical_plan(flow_df),
    )
    assert get_max_broadcast_rows(flow_df) * LEAST_ROW_BYTES <= LIMIT_BYTES
    assert counted(flow_df, "inflow", "outflow", "on_hand") == [(0, 2, 10, ROWS)]


@pytest.mark.usefixtures("hundred_rows_per_task")
def test_hot_document_and_product_keys_do_not_skew_partitions(spark, shop):
    source = shop(
        doc_headers=list(map(order, range(1000))),
        doc_lines=[
            row for n in range(1000) for row in (line(n, 0, 5), line(0, n + 1, n))
        ],
        code_lists=[code("OPERATION", 500, tag="B")],
    )
    movements_df = movements.stock_ledger_documents(spark, source)
    partition_ids_df = movements_df.select(F.spark_partition_id().alias("task"))
    assert max(row_count for _, row_count in counted(partition_ids_df, "task")) < 150
    assert counted(movements_df, "quantity") == [(1, 1998), (2, 1)]
