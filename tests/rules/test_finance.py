"""Tests for cash, ledger, payables, receivables and tax reports against hand-computed results."""

from __future__ import annotations

from tests.shops import (
    CANCELLED,
    FIRST_VERSION,
    code,
    cost,
    entry,
    line,
    order,
    make_parcel,
    partner,
    settled,
    values,
)
from tillwork.reports.finance import cash, ledger, payables, receivables
from tillwork.reports.tax import assessment, einvoices


def test_cash_detail_groups_by_memo_and_petty_cash_filters_by_account(spark, shop):
    petty_cash_fields = {"account_code": 8, "center_code": 3}
    source = shop(
        instalments=[
            settled(
                1,
                10,
                memo="stamps",
                direction=-1,
                amount_settled=9,
                **petty_cash_fields,
            ),
            settled(2, 4, memo="stamps", **petty_cash_fields),
            settled(3, 7, memo="sale"),
            settled(4, 99, direction=0, **petty_cash_fields),
            settled(5, 99, settled_at=None, **petty_cash_fields),
        ],
        code_lists=[code("CENTER", 3, name="Office ")],
    )
    detail_df = cash.cash_movement_detail(spark, source)
    assert values(
        detail_df, "memo", "center", "entries", "income", "expense", "settled"
    ) == [
        ("sale", None, 1, 7, 0, 7),
        ("stamps", "Office", 2, 4, 10, 13),
    ]
    assert values(cash.petty_cash(spark, source), "entry_id", "amount_cheque") == [
        (1, 10),
        (2, 4),
    ]


def test_bank_transfer_appears_on_both_accounts(spark, shop):
    source = shop(
        instalments=[
            settled(1, 50, op=803, direction=-1),
            settled(2, 50, op=803, account_code=5),
            settled(3, 50, op=803, account_code=8),
            settled(4, 50, op=500),
        ]
    )
    transfers_df = cash.bank_transfers(spark, source)
    assert values(transfers_df, "account_code", "side", "amount") == [
        (4, "debit", 50),
        (5, "credit", 50),
    ]


def test_balances_use_latest_per_day_and_include_unknown_accounts_only_in_totals(
    spark, shop
):
    source = shop(
        code_lists=[
            code("ACCOUNT", 1, name="Bank "),
            code("BALANCE", 1, "2017-12-01 09:00", amount=5),
            code("BALANCE", 1, "2017-12-01 18:00", amount=7),
            code("BALANCE", 2, "2017-12-01 09:00", amount=100),
            code("BALANCE", 1, "2017-12-03 09:00", amount=9),
            code("BALANCE", 1, "2017-12-03 10:00", amount=None),
        ]
    )
    assert values(cash.declared_balances(spark, source)) == [
        (1, "2017-12-01", "Bank", 7, 107, 107),
        (1, "2017-12-03", "Bank", None, None, 107),
    ]


def test_ledger_signs_amounts_and_uses_root_center_as_its_own_parent(spark, shop):
    defaults = {
        "settling_company": 1,
        "op": 500,
        "instrument_code": 1,
        "partner_id": 1,
        "center_code": 11,
    }
    excluded_cases = [
        {"op": 600},
        {"op": None},
        {"instrument_code": 12},
        {"partner_id": 2},
        {"center_code": 9},
    ]
    source = shop(
        instalments=[
            settled(1, 10, **defaults),
            settled(2, 4, **defaults | {"direction": -1, "center_code": 10}),
            *(
                settled(n, 99, **defaults | fields)
                for n, fields in enumerate(excluded_cases, 3)
            ),
        ],
        partners=[partner(1, name="Ana ")],
        code_lists=[
            code("CENTER", 10, parent_code=-1),
            code("CENTER", 11, parent_code=10),
        ],
    )
    entries_df = ledger.signed_ledger(spark, source)
    assert values(entries_df, "amount", "partner", "parent_center") == [
        (-4, "Ana", 10),
        (10, "Ana", 10),
    ]


def test_result_by_nature_excludes_forecasts(spark, shop):
    source = shop(
        instalments=[
            settled(1, 10, nature_code=21, direction=-1),
            settled(2, 5, nature_code=21, direction=-1),
            settled(3, 99, nature_code=21, is_forecast=True),
            settled(4, 3, nature_code=77),
        ],
        code_lists=[code("NATURE", 21, parent_code=20)],
    )
    assert values(ledger.result_by_nature(spark, source)) == [
        (None, 77, 1, 3),
        (20, 21, -1, -15),
    ]


def test_income_statement_includes_paid_revenue_and_cost_of_all_orders(spark, shop):
    payment = {"method": "slip ", "paid_at": "2017-04-30 23:59:59", "amount": 9}
    source = shop(
        doc_headers=[
            order(1, total=100),
            order(2, op=501, total=999, payment_status="P"),
            order(3, op=502, total=None),
            order(4, op=503, total=40, terms=1, payment_status=None),
            order(5, op=503, total=999, terms=49),
            order(6, total=999, **CANCELLED),
        ],
        doc_lines=[
            line(1, 1, 1),
            line(2, 1, 1),
            line(2, 2, 1, unit="KT"),
            line(6, 1, 1),
        ],
        product_history=[cost(1, 1.0025), cost(1, 50, "2016-01-01")],
        partners=[
            partner(1, access_payments=[payment, payment, payment | {"paid_at": None}])
        ],
        code_lists=[code("SELLER", 7, code_group="comercial")],
    )
    assert values(ledger.income_statement(spark, source)) == [
        ("2017-03-01", "call_center", 100),
        ("2017-03-01", "cost_of_goods", 2.01),
        ("2017-03-01", "web", 0),
        ("2017-03-01", "wholesale", 40),
        ("2017-04-01", "slip", 18),
    ]


def test_payment_weeks_run_from_saturday_to_friday(spark, shop):
    def make_payable(
        entry_id: int,
        day: int,
        amount: int,
        doc_id: int = 1,
        forecast: bool | None = False,
    ):
        columns = {
            "due_date": f"2017-12-{day}",
            "amount_due": amount,
            "is_forecast": forecast,
        }
        return entry(entry_id, doc_id, account_code=4, **columns)

    source = shop(
        doc_headers=[order(1, op=100, status="L"), order(2, op=105, status="L")],
        instalments=[
            make_payable(1, 29, 10),
            make_payable(2, 29, 5, forecast=True),
            make_payable(3, 30, 7),
            make_payable(4, 14, 99),
            make_payable(5, 29, 99, doc_id=2),
            make_payable(6, 29, 99, forecast=None),
        ],
    )
    assert values(payables.payables_calendar(spark, source)) == [
        ("2017-12-25", 2, 10, 5, 15),
        ("2018-01-01", 1, 7, 0, 7),
    ]
    detail_df = payables.payables_by_document(spark, source)
    assert values(detail_df, "due_date", "total") == [
        ("2017-12-29", 15),
        ("2017-12-30", 7),
    ]


def test_barter_sums_all_instalments_without_double_counting_document_totals(
    spark, shop
):
    source = shop(
        doc_headers=[
            order(1, op=507, partner_id=1, total=999),
            order(2, op=57, partner_id=1, total=30, is_open=True),
            order(3, op=113, partner_id=1, total=25),
            order(4, op=111, partner_id=2, total=None),
            order(5, op=111, partner_id=None, total=999),
        ],
        instalments=[
            entry(n, (n + 1) // 2, amount_due=due)
            for n, due in enumerate((50, 50, 10, 10), 1)
        ],
    )
    assert values(payables.barter_balance(spark, source)) == [
        (1, 100, 20, 25, 30, 80, 45),
        (2, 0, 0, 0, 0, 0, 0),
    ]
    entries_df = payables.barter_entries(spark, source).filter("doc_id = 2")
    assert values(entries_df, "kind", "amount") == [
        ("debit", -10),
        ("debit", -10),
        ("open_debit", -30),
    ]


def test_unpaid_slips_include_unsettled_slips_due_on_or_before_today(spark, shop):
    source = shop(
        doc_headers=[order(1, op=502, terms=33, partner_id=1)],
        instalments=[
            entry(1, 1, due_date="2017-12-15"),
            entry(2, 1, due_date="2017-12-16"),
            entry(3, 1, due_date="2017-12-01", settled_at="2017-12-05"),
        ],
        order_control=[
            make_parcel("b", 1, store_code=2),
            make_parcel("a", 1, store_code=1),
        ],
        partners=[partner(1, name="Ana  ")],
    )
    slips_df = receivables.unpaid_slips(spark, source)
    assert values(slips_df, "entry_id", "store_code", "customer") == [(1, 1, "Ana")]


def test_underpayments_use_order_terms_version_and_require_supervisor(spark, shop):
    slip_terms = {"terms": 4, "terms_version": FIRST_VERSION}
    source = shop(
        doc_headers=[
            order(1, **slip_terms),
            order(2, seller_code=8, **slip_terms),
            order(3, terms=4, terms_version="2017-01-01"),
        ],
        instalments=[
            *(settled(n, 10, doc_id=n, amount_settled=9.99) for n in (1, 2, 3)),
            settled(4, 10, doc_id=1),
        ],
        code_lists=[
            code("TERMS", 4, name="boleto 30"),
            code("TERMS", 4, "2017-01-01", name="card"),
            code("SELLER", 7, parent_code=8),
            code("SELLER", 8),
        ],
    )
    underpayments_df = receivables.underpayments(spark, source)
    assert values(underpayments_df, "entry_id", "shortfall", "supervisor_code") == [
        (1, 0.01, 8)
    ]


def test_multiple_matching_bank_references_do_not_duplicate_order_lines(spark, shop):
    references = [(1, "0770"), (1, "77"), (2, "177"), (3, "707"), (3, None)]
    source = shop(
        doc_headers=[order(1), order(2, **CANCELLED), order(3)],
        instalments=[
            entry(n, doc_id, bank_reference=ref)
            for n, (doc_id, ref) in enumerate(references)
        ],
        doc_lines=[
            line(1, 1, 1, amount=10, discount=1),
            line(1, 2, 2, amount=99, usage="D"),
        ],
    )
    matched_df = receivables.orders_by_bank_reference(spark, source)
    assert values(
        matched_df, "doc_id", "is_cancelled", "matches", "sold_lines", "net"
    ) == [
        (1, False, 2, 1, 9),
        (2, True, 1, 0, None),
    ]


def test_invoice_tax_is_reconciled_against_item_lines(spark, shop):
    invoice_fields = {"op": 550, "einvoice_status": "a ", "einvoice_env": 1, "icms": 18}
    source = shop(
        doc_headers=[
            order(1, **invoice_fields),
            order(2, **invoice_fields),
            order(3, **invoice_fields | {"einvoice_env": 2}),
        ],
        doc_lines=[
            line(1, 1, 1, icms=10),
            line(1, 2, 2, icms=7.99),
            line(1, 3, 3, icms=18, unit="KT"),
        ],
    )
    reconciled_df = assessment.invoice_tax_reconciliation(spark, source)
    assert values(reconciled_df, "doc_id", "line_icms", "gap") == [
        (1, 17.99, 0.01),
        (2, None, None),
    ]


def test_tax_is_debited_on_approved_invoices_and_credited_on_confirmed_purchases(
    spark, shop
):
    def make_taxed_document(doc_id: int, op: int, icms: int, **columns: object):
        return order(
            doc_id, op=op, icms=icms, **{"op_version": FIRST_VERSION} | columns
        )

    source = shop(
        doc_headers=[
            make_taxed_document(1, 550, 18, einvoice_status="A", partner_id=1),
            make_taxed_document(2, 550, 99, status="L"),
            make_taxed_document(
                3, 550, 99, einvoice_status="A", op_version="2015-01-01"
            ),
            make_taxed_document(4, 100, 7, status="L"),
            make_taxed_document(5, 600, 2, einvoice_status="A"),
            make_taxed_document(6, 600, 99, status="L"),
        ],
        partners=[partner(1, city_code=5)],
        code_lists=[
            code("CITY", 5, tag="sp"),
            *(code("OPERATION", op, code_group="G") for op in (100, 550, 600)),
        ],
    )
    tax_df = assessment.tax_debits_and_credits(spark, source)
    assert values(tax_df, "side", "state", "documents", "icms") == [
        ("credit", None, 2, 9),
        ("debit", "SP", 1, 18),
    ]


def test_invoice_is_counted_once_per_order_instrument_group(spark, shop):
    source = shop(
        doc_headers=[
            order(1),
            order(2, op=550, order_number=1, total=10, einvoice_status="A"),
            order(3, op=550, order_number=1, total=7),
            order(4, op=550, total=99),
        ],
        instalments=[entry(n, 1, instrument_code=n) for n in (1, 2, 3)],
        code_lists=[
            code("INSTRUMENT", n, code_group=group)
            for n, group in ((1, "card"), (2, "CARD"), (3, None))
        ],
    )
    assert values(einvoices.invoices_by_status(spark, source)) == [
        ("approved", "CARD", 1, 10),
        ("error", "CARD", 1, 7),
    ]


def test_rejected_invoices_use_last_response_on_timestamp_tie(spark, shop):
    def make_response(day: int, hhmmss: int | None, message: str):
        return {
            "response_date": f"2017-03-1{day}",
            "hhmmss": hhmmss,
            "message": message,
        }

    responses = [
        make_response(1, 235959, "old"),
        make_response(2, 1, "tied"),
        make_response(2, 1, "last "),
        make_response(3, None, "untimed"),
    ]
    source = shop(
        doc_headers=[
            order(1, op=550, einvoice_status="R", responses=responses),
            order(2, op=550, einvoice_status=None, responses=responses),
            order(3, op=550, einvoice_status="R", responses=responses[3:]),
        ]
    )
    assert values(einvoices.rejected_invoices(spark, source), "doc_id", "message") == [
        (1, "last ")
    ]
