"""Tests for streaming updates and deletes from document revisions and published job changes."""

from __future__ import annotations

from random import Random

import pytest

from tests.shops import (
    CANCELLED,
    append_table_file,
    event,
    line,
    order,
    partner,
    product,
    have_same_rows,
    stock,
    values,
)
from tests.streams import crashing_after_publishing, running
from tillwork import Tables
from tillwork.maintenance.change_capture import (
    apply_change_sets,
    diff_document_snapshots,
    record_document_changes,
)
from tillwork.maintenance.datasets import load_document_tables
from tillwork.maintenance.document_changes import apply_document_changes
from tillwork.maintenance.nightly import nightly_maintenance
from tillwork.reports.sales.orders import daily_documents
from tillwork.sources import releases
from tillwork.streaming.job_changes import (
    HEADER_COPY,
    JOB_AUDIT_TRAIL,
    LINE_COPY,
    stream_job_changes,
    stream_published_sales,
    stream_published_stock,
)
from tillwork.streaming.revisions import stream_sales_revisions

pytestmark = pytest.mark.usefixtures("two_partitions")

SUMMARY_COLUMNS = ("doc_date", "op", "seller_code", "documents", "total")


def assert_copies_are_current(spark, source: str, out_dir: str) -> None:
    for table, replica in {"doc_headers": HEADER_COPY, "doc_lines": LINE_COPY}.items():
        assert have_same_rows(
            replica.read(spark, out_dir), Tables(spark, source).stored(table)
        ), table


def test_edit_replaces_sales_contribution_and_cancellation_retracts_it(
    spark, shop, out
):
    source = shop(
        doc_revisions=[order(1, revision=1, total=69.05), order(2, revision=1)]
    )
    steps = [
        (order(1, revision=2, total=70.05), [("2017-03-10", 2, 1, 70.05)]),
        (order(1, revision=4, total=70.05, **CANCELLED), [("2017-03-10", 1, 0, None)]),
        (order(1, revision=3, total=1), [("2017-03-10", 1, 0, None)]),
        (
            order(2, revision=2, total=5, doc_date="2017-03-11"),
            [("2017-03-11", 1, 1, 5)],
        ),
    ]
    for revision, expected in steps:
        append_table_file(source, "doc_revisions", [revision])
        sales = stream_sales_revisions(spark, source, out, files_per_batch=1)
        assert values(sales, "doc_date", "documents", "edited", "total") == expected


def test_out_of_order_revisions_match_batch_result_after_crash(spark, shop, out):
    rng = Random(8)
    revisions = [
        order(
            doc_id << 18,
            revision=revision_no,
            doc_date=rng.choice(["2017-03-10", "2017-03-11", "2016-01-01", None]),
            seller_code=rng.choice([7, 8, None]),
            total=rng.choice([None, 0, 1.25, -3]),
            cancelled_at=rng.choice([None, None, None, "2017-12-01"]),
        )
        for doc_id in range(40)
        for revision_no in range(1, rng.randint(2, 5))
    ]
    latest_tables = Tables(
        spark, shop(doc_revisions={row["doc_id"]: row for row in revisions}.values())
    )
    batch_source = {
        "doc_headers": latest_tables["doc_revisions"],
        "code_lists": latest_tables["code_lists"],
    }
    shuffled_revisions = rng.sample(revisions * 2, 2 * len(revisions))
    source = shop(doc_revisions=shuffled_revisions[0::3])
    stream_sales_revisions(spark, source, out)
    append_table_file(source, "doc_revisions", shuffled_revisions[1::3])
    append_table_file(source, "doc_revisions", shuffled_revisions[2::3])
    with crashing_after_publishing():
        stream_sales_revisions(spark, source, out, files_per_batch=1)

    stream_source = {"doc_revisions": Tables(spark, source).stream("doc_revisions", 1)}
    sales = stream_sales_revisions(spark, stream_source, out)
    assert values(sales, *SUMMARY_COLUMNS) == values(
        daily_documents(spark, batch_source), *SUMMARY_COLUMNS
    )


def test_running_stream_processes_job_once_and_ignores_failed_jobs(
    spark, shop, tmp_path, out, monkeypatch
):
    erp = str(tmp_path / "erp")
    source = shop(
        doc_headers=[order(1, total=10, partner_id=5), order(2, doc_date="2016-01-01")],
        doc_lines=[line(1, 1, 9), line(1, 2, 9), line(2, 1, 9)],
    )
    load_document_tables(spark, source, erp)
    with pytest.raises(ValueError, match="record_document_changes"):
        stream_job_changes(spark, erp, out)
    record_document_changes(spark, erp, erp)

    def raise_os_error(*args):
        raise OSError("stopped")

    edit = shop(
        doc_headers=[order(1, total=12, partner_id=6)], doc_lines=[line(1, 2, 8)]
    )
    with running(spark, stream_job_changes, erp, out) as catch_up:
        catch_up()
        # Fail the job after it writes its tables and changes, but before it commits the manifest.
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(releases, "write_manifest", raise_os_error)
            apply_document_changes(spark, erp, shop(doc_headers=[order(3)]), erp)
        for _ in range(2):
            apply_document_changes(spark, erp, edit, erp)
            catch_up()
    audit_trail = values(JOB_AUDIT_TRAIL.read(spark, out))
    assert audit_trail == [(1, "apply_document_changes", 1, "update", 5, 6, 2)]
    assert_copies_are_current(spark, erp, out)


def test_audit_trail_records_each_nightly_step_after_crash(spark, shop, out):
    erp = shop(
        signups=[{"subscription_id": 1, "name": "Bia", "quantity": 1, "total": 9}],
        partners=[
            partner(1, name="Ana", tax_id="1.1"),
            partner(2, name="Bia", tax_id="11"),
        ],
        doc_headers=[
            order(1, partner_id=2, is_open=False, total=3),
            order(2, op=550, total=15, freight=5, einvoice_status="R"),
            order(3, op=505, source_doc_id=1),
        ],
        doc_lines=[line(1, 1, 9), line(2, 1, 9, amount=10)],
        order_events=[event(1, "R")],
    )
    record_document_changes(spark, erp, erp)
    assert stream_job_changes(spark, erp, out).isEmpty()
    nightly_maintenance(spark, erp, out_dir=erp)
    with crashing_after_publishing():
        stream_job_changes(spark, erp, out)
    assert values(stream_job_changes(spark, erp, out)) == [
        ("import_subscriptions", 4, "insert", None, 2, None),
        ("merge_duplicate_partners", 1, "update", 2, 1, 0),
        ("merge_duplicate_partners", 4, "update", 2, 1, 0),
        ("reopen_orders", 1, "update", 1, 1, 0),
        ("repair_invoices_without_freight", 2, "update", None, None, -5),
    ]
    assert_copies_are_current(spark, erp, out)


def test_sales_and_stock_reflect_published_deletes_date_changes_and_cancellations(
    spark, shop, tmp_path
):
    erp = shop(
        doc_headers=[order(n, total=n) for n in (1, 2, 3, 4)],
        doc_lines=[line(n, 1, n) for n in (1, 2, 3, 4)],
        products=[product(n, sync={"available": 99}) for n in (1, 4)],
        stock_levels=[stock(1, 6)],
    )
    new_snapshot = shop(
        doc_headers=[
            order(2, total=2, doc_date="2017-04-01"),
            order(3),
            order(4, total=4),
        ],
        doc_lines=[line(n, 1, n) for n in (2, 3, 4)],
    )
    changes_dir = tmp_path / "changes"
    out_dir = tmp_path / "live"
    diff_document_snapshots(spark, new_snapshot, erp, changes_dir)
    record_document_changes(spark, erp, erp)
    assert values(
        stream_published_sales(spark, erp, out_dir), "documents", "total"
    ) == [(4, 10)]

    apply_change_sets(spark, erp, changes_dir, erp)
    apply_document_changes(spark, erp, shop(doc_headers=[order(3, **CANCELLED)]), erp)
    sales = values(stream_published_sales(spark, erp, out_dir, releases_per_batch=1))
    assert sales == [("2017-03-10", 500, 7, 1, 4), ("2017-04-01", 500, 7, 1, 2)]
    assert sales == values(daily_documents(spark, erp), *SUMMARY_COLUMNS)
    assert values(stream_published_stock(spark, erp, out_dir)) == [(1, 6)]
