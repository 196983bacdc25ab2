"""Tests for large-table optimizations: column pruning, predicate pushdown and shuffle avoidance."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest

from tests.comparison import assert_matches_sql, connect
from tests.shops import (
    append_table_file,
    code,
    line,
    order,
    get_physical_plan,
    have_same_rows,
    stock,
    values,
)
from tillwork import Period, Scope, Tables
from tillwork.maintenance import storefronts
from tillwork.maintenance.datasets import load_document_tables
from tillwork.maintenance.subscriptions import import_subscriptions
from tillwork.model import code_lists
from tillwork.model.stock import with_scoped_availability
from tillwork.operators.sizing import find_hot_key_hashes
from tillwork.plans.expected_sql import build_expected_sql
from tillwork.reports.finance.ledger import income_statement
from tillwork.reports.margins.merchandise import product_margin
from tillwork.reports.marketing.media import media_frequency
from tillwork.reports.payouts import royalties
from tillwork.reports.purchasing.suppliers import supplier_best_sellers
from tillwork.reports.sales.orders import sales_by_seller
from tillwork.reports.sales.products import sales_by_product
from tillwork.reports.tax.assessment import tax_debits_and_credits
from tillwork.sources.cursors import FileCursor
from tillwork.sources.databases import save_to_database

MARCH = Scope(Period(date(2017, 3, 1), date(2017, 3, 31)))


@pytest.fixture
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_scan_node(table: str, df) -> str:
    return next(
        node
        for node in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    )


def test_pushes_scope_filters_to_header_scan_and_prunes_columns(spark, sample):
    report = sales_by_product(spark, sample, MARCH)
    header_scan = get_scan_node("doc_headers", report)
    line_scan = get_scan_node("doc_lines", report)
    pushed_filters = (
        "GreaterThanOrEqual(doc_date,2017-03-01)",
        "LessThan(doc_date,2017-04-01)",
        "In(op,",
        "IsNull(cancelled_at)",
    )
    assert all(condition in header_scan for condition in pushed_filters)
    assert "Output [5]" in header_scan
    assert "Output [6]" in line_scan


def test_period_pushes_doc_id_range_to_line_scan_on_large_tables(
    spark, sample, configure
):
    expected = sales_by_product(spark, sample, MARCH)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    report = sales_by_product(spark, sample, MARCH)
    assert re.search(
        r"GreaterThanOrEqual\(doc_id,\d+\), LessThanOrEqual\(doc_id,\d+\)",
        get_scan_node("doc_lines", report),
    )
    assert have_same_rows(report, expected)


def test_prunes_unused_nested_fields(spark, sample):
    scan = get_scan_node("products", media_frequency(spark, sample))
    assert "tv_slots:array<struct<starts_at:timestamp_ntz,status:string>>" in scan


def test_applies_top_n_per_key_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(supplier_best_sellers(spark, sample)),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_broadcasts_code_lists_only_within_size_limit(spark, sample, monkeypatch):
    assert "BroadcastHashJoin" in get_physical_plan(sales_by_seller(spark, sample))
    monkeypatch.setattr(code_lists, "BROADCAST_LIMIT_BYTES", 100)
    assert "BroadcastHashJoin" not in get_physical_plan(sales_by_seller(spark, sample))


@pytest.mark.usefixtures("without_broadcasts")
def test_bucketed_headers_and_lines_join_without_shuffle(spark, sample, tmp_path):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    report = sales_by_product(
        spark, save_to_database(Tables(spark, sample), "bucketed", buckets=4)
    )
    assert "hashpartitioning(doc_id" in get_physical_plan(
        sales_by_product(spark, sample)
    )
    assert "hashpartitioning(doc_id" not in get_physical_plan(report)
    assert (
        assert_matches_sql(
            report, connect(sample), build_expected_sql(sales_by_product)
        )
        > 0
    )


def test_import_appends_to_loaded_tables_and_reports_read_all_files(spark, sample, out):
    load_document_tables(spark, sample, out)
    loaded_files = set(Tables(spark, out)["doc_lines"].inputFiles())
    imported_count = (
        import_subscriptions(spark, out, out_dir=out)
        .filter("doc_id IS NOT NULL")
        .count()
    )

    lines = Tables(spark, out)["doc_lines"]
    assert loaded_files < set(lines.inputFiles())
    quarantined_count = Tables(spark, out)["quarantined_lines"].count()
    assert (
        lines.count() + quarantined_count
        == Tables(spark, sample)["doc_lines"].count() + imported_count
    )
    assert (
        assert_matches_sql(
            income_statement(spark, out),
            connect(sample),
            build_expected_sql(income_statement),
        )
        > 0
    )


def test_single_month_report_reads_only_that_months_live_partitions(spark, sample, out):
    load_document_tables(spark, sample, out)
    report = sales_by_product(spark, out, MARCH)
    scanned_partitions = {
        match[0]
        for path in report.inputFiles()
        if (match := re.search("doc_.*/", path))
    }
    assert scanned_partitions == {
        f"{table}.parquet/destination=live/month=2017-03-01/"
        for table in ("doc_headers", "doc_lines")
    }
    assert have_same_rows(report, sales_by_product(spark, sample, MARCH))


def test_pushes_operation_filter_to_header_scan_despite_non_pushable_predicates(
    spark, sample
):
    royalty_documents = royalties._get_royalty_documents(Tables(spark, sample), Scope())
    for report in (
        product_margin(spark, sample),
        tax_debits_and_credits(spark, sample),
        royalty_documents,
    ):
        assert re.search(
            r"PushedFilters: .*[\[ ]In\(op,", get_scan_node("doc_headers", report)
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_broadcasts_small_code_kind_when_other_kinds_are_large(
    spark, shop, monkeypatch
):
    streets = [code("STREET", n, name=f"Rua {n}") for n in range(100)]
    source = shop(code_lists=[code("SELLER", 7, name="Ana"), *streets])
    monkeypatch.setattr(code_lists, "BROADCAST_LIMIT_BYTES", 1000)
    assert "BroadcastHashJoin" in get_physical_plan(sales_by_seller(spark, source))


@pytest.mark.usefixtures("as_if_large")
def test_caches_hot_key_profile(spark, sample):
    hot_key_hashes = find_hot_key_hashes(
        Tables(spark, sample)["doc_lines"], ["product_id"]
    )
    lines = Tables(spark, sample)["doc_lines"]
    with patch.object(
        type(lines), "take", side_effect=AssertionError("profiled again")
    ):
        assert find_hot_key_hashes(lines, ["product_id"]) == hot_key_hashes != []


@pytest.mark.usefixtures("without_broadcasts")
def test_reads_stock_changes_only_for_documents_in_new_files(spark, shop, out):
    source = shop(doc_headers=[order(1)], doc_lines=[line(1, 1, 3), line(8, 1, 3)])
    storefronts.propagate_stock_changes(spark, source, out)
    append_table_file(source, "doc_headers", [order(8, changed_at="2017-12-01")])
    tables = Tables(spark, out)
    cursor = FileCursor(
        tables, storefronts.PROPAGATED_FILES, "doc_headers", "doc_lines"
    )
    last_touches = storefronts._update_last_touches(tables, cursor)
    assert "GreaterThanOrEqual(doc_id,8)" in get_scan_node("doc_lines", last_touches)


@pytest.mark.usefixtures("without_broadcasts")
def test_limits_stock_scan_to_selected_products_and_their_components(spark, shop):
    source = shop(
        products=[{"product_id": 5, "unit": "KT"}],
        kit_components=[{"kit_id": 5, "component_id": 6, "quantity": 2}],
        stock_levels=[stock(n, 9) for n in range(10)],
    )
    tables = Tables(spark, source)
    availability = with_scoped_availability(tables, tables["products"])
    pushed_filters = "GreaterThanOrEqual(product_id,5), LessThanOrEqual(product_id,6)"
    assert pushed_filters in get_scan_node("stock_levels", availability)
    assert values(availability, "product_id", "available") == [(5, 4)]
