"""Tests that a scoped report matches the unscoped report over tables filtered to that scope."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from tests.comparison import assert_matches_sql, connect
from tillwork import Period, Scope
from tillwork.plans.catalog import jobs
from tillwork.plans.expected_sql import build_expected_sql

SCOPE = Scope(Period(date(2017, 3, 1), date(2017, 11, 30)), payment=["E", None])
IN_PERIOD = "::DATE BETWEEN '2017-03-01' AND '2017-11-30'"
PAYMENT = "upper(rtrim(coalesce(payment_status, 'E'))) = 'E'"
IN_SCOPE = f"doc_date{IN_PERIOD} AND {PAYMENT}"


def keep(table: str, condition: str) -> str:
    return f"DELETE FROM {table} WHERE ({condition}) IS NOT TRUE;"


DOC_IN_SCOPE = f"doc_id IN (SELECT doc_id FROM doc_headers WHERE {IN_SCOPE})"
PAYMENT_FILTER_SQL = keep("doc_headers", PAYMENT)
SETTLED_DATE_FILTER_SQL = PAYMENT_FILTER_SQL + keep(
    "instalments", f"settled_at{IN_PERIOD}"
)
POSTED_DATE_FILTER_SQL = PAYMENT_FILTER_SQL + keep(
    "order_control",
    f"""order_number IN (
        SELECT order_number FROM order_events
        WHERE upper(rtrim(code)) = 'T' AND reshipment_no IS NULL
        GROUP BY ALL HAVING min(event_at){IN_PERIOD})""",
)
SCOPE_AND_SLOTS_FILTER_SQL = keep("doc_headers", IN_SCOPE) + (
    f"UPDATE products SET tv_slots = list_filter(tv_slots, lambda slot: slot.starts_at{IN_PERIOD})"
)
SALES_DATE_ONLY_FILTER_SQL = keep(
    "doc_headers", f"doc_date{IN_PERIOD} AND (op > 111 OR {PAYMENT})"
)

# These reports apply the period to a different date column or look up related documents outside
# the scope. Each maps to (SQL that filters the input tables, predicate that filters the result).
SCOPE_OVERRIDES = {
    "call_conversion": (SCOPE_AND_SLOTS_FILTER_SQL, "true"),
    "carrier_bill_statement": (POSTED_DATE_FILTER_SQL, "true"),
    "carrier_invoices": ("", DOC_IN_SCOPE),
    "commission_on_receipts": (SETTLED_DATE_FILTER_SQL, "true"),
    "expected_receipts": (PAYMENT_FILTER_SQL, f"expected_date{IN_PERIOD}"),
    "freight_audit": (POSTED_DATE_FILTER_SQL, "true"),
    "invoice_margin": ("", DOC_IN_SCOPE),
    "invoiced_pick_lists": (keep("doc_headers", f"op <> 505 OR {IN_SCOPE}"), "true"),
    "invoices_by_status": (keep("doc_headers", f"op <> 550 OR {IN_SCOPE}"), "true"),
    "order_shipping": ("", DOC_IN_SCOPE),
    "order_status": ("", DOC_IN_SCOPE),
    "pick_list_status": ("", DOC_IN_SCOPE),
    "receipt_commission_statement": (SETTLED_DATE_FILTER_SQL, "true"),
    "service_instalments": (
        PAYMENT_FILTER_SQL,
        f"entry_id IN (SELECT entry_id FROM instalments WHERE due_date{IN_PERIOD})",
    ),
    "supplier_best_sellers": (SALES_DATE_ONLY_FILTER_SQL, "true"),
    "underpayments": (SETTLED_DATE_FILTER_SQL, "true"),
}

SCOPED_JOBS = [
    name
    for name, job in jobs().items()
    if "scope" in inspect.signature(job).parameters and build_expected_sql(job)
]


@pytest.fixture(scope="module")
def narrowed_database(sample):
    database = connect(sample, "TABLE")
    database.execute(f"DELETE FROM doc_headers WHERE ({IN_SCOPE}) IS NOT TRUE")
    return database


@pytest.mark.parametrize("name", sorted(SCOPED_JOBS - SCOPE_OVERRIDES.keys()))
def test_scope_filters_documents(spark, sample, narrowed_database, name):
    job = jobs()[name]
    assert_matches_sql(
        job(spark, sample, scope=SCOPE), narrowed_database, build_expected_sql(job)
    )
