"""Test alerts and the additional tables that reports publish alongside their main result."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparison import assert_matches_sql, connect
from tests.shops import code, line, order, values
from tillwork import Tables
from tillwork.plans.catalog import jobs
from tillwork.plans.expected_sql import build_expected_sql
from tillwork.reports.fulfilment.alerts import (
    due_mailouts_alert,
    low_label_ranges_alert,
)

# Published tables that are also standalone reports with their own expected SQL.
DRILL_LEVELS = {
    "allocated_ledger": ["allocated_entries", "result_by_nature"],
    "backfill_order_customers": ["order_customer_candidates"],
    "barter_balance": ["barter_entries"],
    "brand_margin": ["product_margin"],
    "cancellation_summary": ["unpaid_cancellations_by_day"],
    "cash_movements": ["cash_movement_detail", "petty_cash"],
    "catalog_change_activity": ["last_catalog_changes"],
    "commission_on_orders": ["order_commission_statement"],
    "commission_on_receipts": ["receipt_commission_statement"],
    "discontinued_products": ["discontinued_kit_pairs"],
    "due_mailouts_alert": ["due_mailout_documents"],
    "media_readiness": ["media_schedule"],
    "order_margin": ["order_margin_lines"],
    "order_status": ["order_lines", "order_shipping"],
    "payables_calendar": ["payables_by_document"],
    "pending_demand": ["waiting_documents"],
    "pick_shortage": ["open_shipments"],
    "product_rate_card": ["product_rate_card"],
    "requisitions_and_discards": ["requisition_and_discard_lines"],
    "sponsor_exposure": ["sponsor_slots"],
    "stock_availability": ["stock_availability"],
    "stock_ledger": ["stock_flow"],
}

# Other published tables, paired with the job whose expected result their SQL reads from.
SUMMARIES = {
    "freight_audit": (
        "freight_audit",
        ["freight_totals", "freight_problems", "free_shipping"],
    ),
    "invoice_margin": ("invoice_margin", ["invoice_margin_lines"]),
    "invoice_tax_reconciliation": (
        "invoice_tax_reconciliation",
        ["invoice_tax_by_month"],
    ),
    "payables_calendar": ("payables_by_document", ["payables_by_day"]),
    "royalty_statement": ("royalty_statement", ["royalties_by_author"]),
    "stock_count_coverage": (
        "countable_products",
        ["uncounted_products", "stock_counts_by_day"],
    ),
    "stock_valuation": ("stock_valuation", ["stock_value_total"]),
    "validate_product_variants": ("validate_product_variants", ["variant_violations"]),
    "web_attribution": ("attributed_orders", ["campaign_products"]),
}


def assert_published(spark, out_dir, database, job, table_names):
    published = Tables(spark, out_dir)
    for name in table_names:
        assert (
            assert_matches_sql(published[name], database, build_expected_sql(job, name))
            > 0
        )


@pytest.mark.parametrize("report", SUMMARIES)
def test_summary_tables_match_expected_sql(spark, sample, out, report):
    job, (base_job_name, table_names) = jobs()[report], SUMMARIES[report]
    database = connect(sample)
    database.execute(
        f"CREATE TABLE result AS {build_expected_sql(jobs()[base_job_name])}"
    )
    job(spark, sample, out_dir=out)
    assert_published(spark, out, database, job, table_names)


def test_alerts_are_raised_once_per_day_and_only_when_due(spark, shop, out):
    source = shop(
        doc_headers=[order(1, op=508)],
        doc_lines=[line(1, n, 9, delivered=0) for n in (1, 2)],
        products=[
            {"product_id": 9, "category_code": 500000, "issue_date": "2017-12-16"}
        ],
        code_lists=[
            code("MODE", 3, name="Express "),
            code("LABEL_RANGE", 1, parent_code=3, tag="s", amount=40),
        ],
    )
    assert values(due_mailouts_alert(spark, source, out_dir=out), "due_now") == [
        (False,)
    ]
    assert Tables(spark, out)["alerts"].isEmpty()

    for day in (16, 16, 17):
        due_mailouts_alert(spark, source, as_of=date(2017, 12, day), out_dir=out)
        low_label_ranges_alert(spark, source, out_dir=out)
    assert values(Tables(spark, out)["alerts"], "day", "figure", "message") == [
        ("2017-12-15", 40, "Shipping mode 3 (Express) has 40 labels left"),
        ("2017-12-16", 2, "2 mail-out lines are due"),
        ("2017-12-17", 2, "2 mail-out lines are due"),
    ]
