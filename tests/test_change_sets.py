"""Tests for detecting, recording, applying and propagating document changes."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.plan_guard import guarded_writes
from tests.shops import (
    CANCELLED,
    append_table_file,
    make_component,
    make_history_entry,
    line,
    order,
    get_physical_plan,
    product,
    have_same_rows,
    stock,
    values,
    write_shop,
)
from tests.unruly_shop import write_edge_case_shop
from tillwork import Tables
from tillwork.maintenance import storefronts
from tillwork.maintenance.change_capture import (
    apply_change_sets,
    diff_document_snapshots,
    record_document_changes,
)
from tillwork.maintenance.datasets import load_document_tables
from tillwork.maintenance.document_changes import apply_document_changes
from tillwork.maintenance.reservations import reopen_orders
from tillwork.maintenance.storefronts import (
    flag_catalog_changes,
    propagate_change_set,
    propagate_stock_changes,
)
from tillwork.operators.diffs import row_digest
from tillwork.operators.joins import join_clustered_selection
from tillwork.sources.change_sets import ChangeSets, diff_releases
from tillwork.sources.schemas import DOCUMENT_KEYS

pytestmark = pytest.mark.usefixtures("two_partitions")

SYNCED = {"sync": {"available": 99, "modified_at": "2017-12-10"}}


def assert_same_documents(spark, left: str, right: str) -> None:
    for table in DOCUMENT_KEYS:
        assert have_same_rows(
            *(Tables(spark, source).stored(table) for source in (left, right))
        ), table


def test_row_digest_distinguishes_null_positions(spark):
    df = spark.sql(
        """VALUES (1, NULL, NULL), (NULL, 1, NULL), (NULL, 1, array()), (NULL, 1, array(NULL)),
                  (NULL, 1, array(named_struct('a', 1, 'b', int(NULL)))),
                  (NULL, 1, array(named_struct('a', int(NULL), 'b', 1))),
                  (NULL, 1, array(named_struct('a', int(NULL), 'b', int(NULL))))"""
    )
    assert df.select(row_digest(df)).distinct().count() == 7


def test_sparse_ids_are_pushed_down_as_separate_ranges(spark, shop, as_if_large):
    ids = (5, 900_000, 70_000_000, 70_000_009)
    headers = Tables(spark, shop(doc_headers=list(map(order, ids))))["doc_headers"]
    selected_ids = spark.sql("VALUES 5L, 70000000L, 70000009L, NULL AS wanted(doc_id)")
    result = join_clustered_selection(
        headers.select("doc_id"), selected_ids, "doc_id", spread="doc_id"
    )
    assert values(result) == [(5,), (70_000_000,), (70_000_009,)]
    assert (
        "Or(And(GreaterThanOrEqual(doc_id,5),LessThanOrEqual(doc_id,5)),"
        in get_physical_plan(result)
    )


def test_diff_detects_all_change_types_and_skips_unchanged_rows(spark, shop, out):
    responses = [{"hhmmss": 1, "message": None}]
    old = shop(
        doc_headers=[
            order(1),
            order(2, freight=5),
            order(3, responses=responses),
            order(4),
        ],
        doc_lines=[
            line(1, 1, 9),
            line(1, 2, 8, quantity=3),
            line(2, 1, 7),
            line(4, 1, 6),
        ],
    )
    new = shop(
        doc_headers=[
            order(1),
            order(2),
            order(3, responses=responses * 2),
            order(5, freight=1),
        ],
        doc_lines=[line(1, 1, 9), line(2, 1, None, quantity=2), line(5, 1, 9)],
    )
    assert values(diff_document_snapshots(spark, new, old, out)) == [
        ("doc_headers", 2, None, "update", None, 5, None),
        ("doc_headers", 3, None, "update", None, None, None),
        ("doc_headers", 4, None, "delete", None, None, None),
        ("doc_headers", 5, None, "insert", None, None, 1),
        ("doc_lines", 1, 2, "delete", 8, 3, None),
        ("doc_lines", 2, 1, "update", None, 1, 2),
        ("doc_lines", 4, 1, "delete", 6, 1, None),
        ("doc_lines", 5, 1, "insert", 9, None, 1),
    ]
    updates = Tables(spark, out)["doc_line_changes"].filter("action = 'update'")
    assert values(updates, "old.product_id", "new.product_id", "new.unit") == [
        (7, None, "UN")
    ]


def test_replaying_random_snapshot_diffs_reproduces_last_snapshot(
    spark, shop, tmp_path, as_if_large
):
    edge_case_dir = Path(write_edge_case_shop(tmp_path / "unruly", seed=6))
    rng = Random(6)

    def write_random_snapshot() -> str:
        return shop(
            **{
                table: [
                    row | {"discount": rng.choice([row["discount"]] * 8 + [None, 1])}
                    for row in pq.read_table(
                        edge_case_dir / f"{table}.parquet"
                    ).to_pylist()
                    if rng.random() < 0.9
                ]
                for table in DOCUMENT_KEYS
            }
        )

    (first, second, last), changes_dir, replica_dir = (
        [write_random_snapshot() for _ in "abc"],
        tmp_path / "c",
        tmp_path / "d",
    )
    with guarded_writes():
        diff_document_snapshots(spark, second, first, changes_dir)
        diff_document_snapshots(spark, last, second, changes_dir)
        assert (
            apply_change_sets(spark, first, changes_dir, replica_dir).count()
            == 2 * 2 * 3
        )
    assert_same_documents(spark, replica_dir, last)

    paths_before = Tables(spark, replica_dir).paths()
    assert apply_change_sets(spark, replica_dir, changes_dir, replica_dir).isEmpty()
    assert Tables(spark, replica_dir).paths() == paths_before


def test_lines_move_to_header_partition_without_rewriting_other_months(
    spark, shop, tmp_path
):
    lines = [line(n, 1, 9) for n in range(1, 7)]
    old = shop(
        doc_headers=[order(1, doc_date="2017-01-05"), *map(order, (2, 3, 4, 6))],
        doc_lines=lines,
    )
    new_headers = [
        order(2, doc_date="2017-04-01"),
        order(3, **CANCELLED),
        order(5),
        order(6),
    ]
    new = shop(
        doc_headers=[order(1, doc_date="2017-01-05"), *new_headers], doc_lines=lines
    )
    landing_dir = tmp_path / "landed"
    changes_dir = tmp_path / "changes"
    load_document_tables(spark, old, landing_dir)
    paths_before = Tables(spark, landing_dir).paths()
    diff_document_snapshots(spark, new, old, changes_dir)
    apply_change_sets(spark, landing_dir, changes_dir, landing_dir)

    tables = Tables(spark, landing_dir)
    assert tables.paths()["doc_lines"][0] == paths_before["doc_lines"][0]
    partition = F.regexp_extract(F.input_file_name(), "destination=(.*)-01/", 1)
    assert values(tables["doc_lines"].select("doc_id", partition)) == [
        (1, "live/month=2017-01"),
        (2, "live/month=2017-04"),
        (3, "archive/month=2017-03"),
        (5, "live/month=2017-03"),
        (6, "live/month=2017-03"),
    ]
    assert values(tables["quarantined_lines"], "doc_id") == [(4,)]
    scanned_files = diff_releases(spark, paths_before, tables.paths())[
        "doc_headers"
    ].inputFiles()
    assert scanned_files and not any("month=2017-01" in file for file in scanned_files)


def test_jobs_record_changes_only_after_capture_is_enabled(spark, shop, out):
    source = shop(
        doc_headers=[order(n, is_open=False) for n in (1, 2)],
        doc_lines=[line(2, 1, 9, delivered=1)],
    )
    reopen_orders(spark, source, spark.sql("SELECT 1L AS doc_id"), out)
    assert record_document_changes(spark, out, out).isEmpty()
    reopen_orders(spark, out, spark.sql("SELECT 2L AS doc_id"), out)
    flag_catalog_changes(spark, out, out)
    assert values(record_document_changes(spark, out, out)) == [
        (1, "reopen_orders", "doc_headers", "update", 1),
        (1, "reopen_orders", "doc_lines", "update", 1),
    ]
    line_changes = ChangeSets(Tables(spark, out)).rows("doc_lines")
    assert values(line_changes, "doc_id", "old.delivered", "new.delivered") == [
        (2, 1, 0)
    ]


def test_capture_enabled_directory_rejects_external_change_sets(spark, shop, out):
    record_document_changes(spark, shop(), out)
    with pytest.raises(ValueError, match="records the changes of its own jobs"):
        diff_document_snapshots(spark, shop(doc_headers=[order(1)]), shop(), out)


def test_second_change_set_cannot_silently_overwrite_first(spark, shop, out):
    source, first, second = (shop(doc_headers=[order(n)]) for n in (1, 2, 3))
    apply_document_changes(spark, source, first, out)
    apply_document_changes(spark, source, first, out)
    with pytest.raises(
        FileExistsError, match="would undo the changes by apply_document_changes"
    ):
        apply_document_changes(spark, source, second, out)
    assert values(apply_document_changes(spark, out, second, out), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.fixture
def changed_shop(spark, shop, tmp_path):
    """Return snapshot and change set paths for a document delete, line delete and backdated edit."""
    unchanged_lines = [line(2, 1, 2), line(4, 1, 6), line(2, 3, 7), line(2, 4, 8)]
    old = shop(
        doc_headers=[order(n, changed_at="2016-01-01") for n in (1, 2, 3, 4)],
        doc_lines=[*unchanged_lines, line(1, 1, 1), line(2, 2, 3), line(3, 1, 4)],
    )
    new = shop(
        doc_headers=[order(n, changed_at="2016-01-01") for n in (2, 3, 4)],
        doc_lines=[*unchanged_lines, line(3, 1, 5)],
        products=[
            *(product(n, **SYNCED) for n in range(1, 7)),
            product(7),
            product(8, may_go_negative=True, **SYNCED),
            product(20, unit="KT", **SYNCED),
        ],
        kit_components=[make_component(20, n, 2) for n in (1, 2, 3)],
        stock_levels=[stock(n, 10 * n) for n in (1, 2, 3)],
        product_history=[make_history_entry(1, "IMAGE", "2017-12-11")],
    )
    diff_document_snapshots(spark, new, old, tmp_path / "changes")
    return new, str(tmp_path / "changes")


def test_deletes_and_backdated_edits_refresh_affected_products_and_kits(
    spark, changed_shop, out
):
    assert values(propagate_change_set(spark, *changed_shop, out)) == [
        (1, 1, 1, 99, 10),
        (2, 1, 0, 99, 20),
        (3, 1, 1, 99, 30),
        (4, 1, 0, 99, 0),
        (5, 1, 0, 99, 0),
        (20, 2, 2, 99, 5),
    ]
    stored_products = Tables(spark, out)["products"].filter("product_id IN (6, 20)")
    assert values(stored_products, "sync.available", "sync.stock_dirty") == [
        (5, True),
        (99, None),
    ]
    assert values(flag_catalog_changes(spark, out, out), "product_id") == [(1,)]


def test_change_set_is_processed_exactly_once_and_rerun_reads_no_lines(
    spark, changed_shop, out, monkeypatch
):
    source, changes_dir = changed_shop

    def raise_os_error(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storefronts, "update_rows", raise_os_error)
        propagate_change_set(spark, source, changes_dir, out)
    assert Tables(spark, out).paths() == {}
    assert propagate_change_set(spark, source, changes_dir, out).count() == 6

    product_paths = Tables(spark, out).paths()["products"]
    # Deliberately corrupt the file so that any attempt to read the lines fails.
    next(Path(source).glob("doc_lines.parquet/*")).write_bytes(b"not parquet")
    change_dfs = {
        name: Tables(spark, changes_dir)[name]
        for name in Tables(spark, changes_dir).paths()
    }
    for change_source in (changes_dir, change_dfs):
        assert propagate_change_set(spark, out, change_source, out).isEmpty()
    assert Tables(spark, out).paths()["products"] == product_paths


def test_propagation_defaults_to_recorded_job_changes(spark, shop, out):
    source = shop(
        doc_headers=[order(1)],
        doc_lines=[line(1, 1, 1)],
        products=[product(n, **SYNCED) for n in (1, 2, 3)],
    )
    with pytest.raises(ValueError, match="record_document_changes"):
        propagate_change_set(spark, source)
    record_document_changes(spark, source, out)
    for doc_id, product_id, expected in ((1, 2, [(1,), (2,)]), (2, 3, [(3,)])):
        edit = shop(
            doc_headers=[order(doc_id)], doc_lines=[line(doc_id, 2, product_id)]
        )
        apply_document_changes(spark, out, edit, out)
        assert (
            values(propagate_change_set(spark, out, out_dir=out), "product_id")
            == expected
        )


def test_timestamp_propagation_reads_each_file_once_and_handles_late_data(
    spark, tmp_path, out
):
    source = write_shop(
        tmp_path / "a shop",
        {
            "doc_headers": [
                order(1, changed_at="2017-12-14"),
                order(3, changed_at="2017-12-12"),
            ],
            "doc_lines": [line(1, 1, 1), line(2, 1, 2)],
            "products": [product(n, **SYNCED) for n in (1, 2, 3, 20)],
        },
    )
    assert values(propagate_stock_changes(spark, source, out), "product_id") == [(1,)]

    # Append a late, backdated header for existing lines, a late line for an existing header
    # and a new kit.
    append_table_file(source, "doc_headers", [order(2, changed_at="2017-12-11")])
    append_table_file(source, "doc_lines", [line(3, 1, 3)])
    append_table_file(source, "kit_components", [make_component(20, 1, 1)])
    assert values(
        propagate_stock_changes(spark, out, out), "product_id", "touched_at"
    ) == [
        (2, "2017-12-11 00:00:00"),
        (3, "2017-12-12 00:00:00"),
        (20, "2017-12-14 00:00:00"),
    ]

    # Deliberately corrupt the files, preserving size and mtime, so that rereading them would fail.
    for file in Path(source).glob("doc_lines.parquet/*"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert propagate_stock_changes(spark, out, out).isEmpty()


def test_kit_counts_distinct_documents_across_components(spark, shop, out, as_if_large):
    rng = Random(7)
    kits = {kit: {1, *rng.sample(range(1, 21), 3)} for kit in range(12, 21)}
    lines = [
        line(doc_id, line_no, rng.choice([1, 1, None, rng.randint(1, 20)]))
        for doc_id in range(150)
        for line_no in range(4)
    ]
    deleted_lines = rng.sample(lines, 100)
    new = shop(
        doc_lines=[row for row in lines if row not in deleted_lines],
        products=[product(n, **SYNCED) for n in range(1, 21)],
        kit_components=[
            make_component(kit, n, 1)
            for kit, components in kits.items()
            for n in components
        ],
    )
    diff_document_snapshots(spark, new, shop(doc_lines=lines), out)

    def count_changed_documents(rows: list[dict], product_id: int) -> int:
        product_ids = kits.get(product_id, set()) | {product_id}
        changed_doc_ids = {row["doc_id"] for row in deleted_lines}
        return len(
            {row["doc_id"] for row in rows if row["product_id"] in product_ids}
            & changed_doc_ids
        )

    actual = values(
        propagate_change_set(spark, new, out), "product_id", "documents", "removals"
    )
    expected = [
        (
            n,
            count_changed_documents(lines, n),
            count_changed_documents(deleted_lines, n),
        )
        for n in range(1, 21)
    ]
    assert actual == [row for row in expected if row[1]]
