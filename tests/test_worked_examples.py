"""Test business rules against small, hand-calculated examples. All personal data is fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.shops import (
    code,
    make_component,
    cost,
    event,
    line,
    order,
    settled,
    stock,
    values,
)
from tillwork import Period, Scope
from tillwork.reports.finance import cash, ledger, receivables
from tillwork.reports.fulfilment import after_sales, freight, picking, warehouse
from tillwork.reports.inventory import movements, position
from tillwork.reports.margins import documents, merchandise
from tillwork.reports.marketing import customers
from tillwork.reports.payouts import commissions, royalties
from tillwork.reports.purchasing import buying
from tillwork.reports.sales import cancellations, orders, payments
from tillwork.reports.service_desk import workload


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(payment=["E", "P"]), (2, 330, 300, 165)),
        (Scope(payment=[None]), (1, 50, 50, 50)),
        (Scope(ops=[502, 505]), (1, 220, 200, 220)),
        (Scope(sellers=[8], partners=[1]), (1, 50, 50, 50)),
        (Scope(Period(date(2017, 3, 11), date(2017, 3, 11))), (1, 110, 100, 110)),
        (Scope(sellers=[]), (0, None, None, None)),
    ],
)
def test_scope_applies_on_top_of_report_filters(spark, shop, scope, expected):
    source = shop(
        doc_headers=[
            order(1, total=110, freight=10, doc_date="2017-03-11"),
            order(2, total=220, freight=20, payment_status="p ", op=502, seller_code=8),
            order(
                3, total=50, freight=0, payment_status=None, seller_code=8, partner_id=1
            ),
            order(4, total=999, freight=0, op=505),
        ]
    )
    assert values(
        orders.sales_summary(spark, source, scope, by=()),
        "orders",
        "total",
        "goods",
        "avg_total",
    ) == [expected]


def test_sales_by_seller_filters_by_supervisor_and_ranks_ties_equally(spark, shop):
    sellers = {1: (9, 50), 2: (9, 50), 3: (9, 20), 4: (8, 99)}
    source = shop(
        doc_headers=[
            order(n, seller_code=n, total=total) for n, (_, total) in sellers.items()
        ],
        code_lists=[
            code("SELLER", n, name=f"s{n}", parent_code=supervisor)
            for n, (supervisor, _) in sellers.items()
        ],
    )
    ranking_df = orders.sales_by_seller(spark, source, supervisor=9)
    assert values(ranking_df, "nickname", "place") == [("S1", 1), ("S2", 1), ("S3", 3)]


def test_versioned_payment_terms_do_not_duplicate_orders(spark, shop):
    source = shop(
        doc_headers=[order(1, total=100, terms=7, terms_version="2014-01-01")],
        code_lists=[
            code("TERMS", 7, name="Card Visa/Amex  "),
            code("TERMS", 7, "2016-01-01", name="Renamed"),
        ],
    )
    assert values(payments.sales_by_payment_terms(spark, source)) == [
        ("instrument", None, 1, 100),
        ("terms", "CARD", 1, 100),
    ]


def test_cancellations_per_day_are_rounded_down(spark, shop):
    cancelled_orders = [
        order(n, total=10, doc_date=f"2017-03-0{1 + n % 2}", cancelled_at="2017-04-01")
        for n in range(7)
    ]
    summary_df = cancellations.cancellation_summary(
        spark, shop(doc_headers=cancelled_orders)
    )
    assert values(summary_df, "orders", "days", "orders_per_day", "total_per_day") == [
        (7, 2, 3, 35)
    ]


def test_commission_is_rounded_per_month_on_orders_and_per_instalment_on_receipts(
    spark, shop
):
    source = shop(
        doc_headers=[order(1, total=111, freight=10)],
        instalments=[settled(n, 55.5, doc_id=1) for n in (1, 2)],
    )
    may_scope = Scope(Period(date(2017, 5, 1), date(2017, 5, 31)))
    assert values(commissions.commission_on_orders(spark, source), "commission") == [
        (1.01,)
    ]
    assert values(
        commissions.commission_on_orders(spark, source, percent=Decimal("2.5")),
        "commission",
    ) == [(2.53,)]
    assert values(
        commissions.commission_on_receipts(spark, source, may_scope),
        "month",
        "commission",
    ) == [("2017-05-01", 1.02)]
    assert commissions.commission_on_receipts(
        spark, source, ordered_before=date(2017, 3, 10)
    ).isEmpty()


def test_receipt_commission_excludes_non_telesales_operations_by_default(spark, shop):
    source = shop(
        doc_headers=[order(1, op=506, total=100, freight=0)],
        instalments=[settled(1, 100, doc_id=1)],
    )
    assert commissions.receipt_commission_statement(spark, source).isEmpty()
    commission_df = commissions.commission_on_receipts(
        spark, source, any_operation=True
    )
    assert values(commission_df, "desk", "commission") == [("other", 1)]


def test_royalty_calculation_depends_on_royalty_type(spark, shop):
    royalty_types = {1: "01 percent", 2: "02", 3: None}
    source = shop(
        doc_headers=[order(1)],
        doc_lines=[
            line(1, n, n, amount=200, discount=50, quantity=4) for n in royalty_types
        ],
        products=[
            {
                "product_id": n,
                "pays_royalty": True,
                "author_id": 9,
                "royalty_type": royalty_type,
                "royalty_rate": 5,
            }
            for n, royalty_type in royalty_types.items()
        ],
        partners=[{"partner_id": 9}],
    )
    assert values(
        royalties.royalty_statement(spark, source), "product_id", "royalty"
    ) == [
        (1, 10),
        (2, 20),
        (3, 0),
    ]


def test_order_margin_uses_latest_component_costs_for_kits(spark, shop):
    source = shop(
        doc_headers=[order(1, total=110, freight=10)],
        doc_lines=[line(1, 1, 5, unit="KT"), line(1, 2, 6, usage="D", quantity=2)],
        product_history=[cost(5, 999), cost(6, 20, "2017-06-01"), cost(6, 35)],
        order_control=[
            {"order_ref": ref, "order_number": 1, "carrier_charge": charge}
            for ref, charge in (("b", 9), ("a", 15))
        ],
    )
    assert values(documents.order_margin(spark, source)) == [
        (1, 40, 15, 60, 2.5, 55, 2)
    ]


def test_invoice_margin_uses_wholesale_order_only_when_customer_matches(spark, shop):
    headers = [
        order(n, op=op, order_number=300000, partner_id=partner_id)
        for n, op, partner_id in ((1, 503, 8), (2, 550, 8), (3, 550, 9))
    ]
    assert values(
        documents.invoice_margin(spark, shop(doc_headers=headers)),
        "doc_id",
        "basis_doc_id",
    ) == [(2, 1), (3, 3)]


@pytest.mark.parametrize(
    ("times_quantity", "expected"), [(False, (30, 33.35)), (True, (60, 3.35))]
)
def test_kit_profit_is_net_of_taxes_overhead_and_cost(
    spark, shop, times_quantity, expected
):
    source = shop(
        kit_components=[make_component(1, 2, 2, price=100)],
        products=[{"product_id": 2}],
        product_history=[cost(2, 30)],
    )
    assert values(merchandise.kit_profitability(spark, source, times_quantity)) == [
        (1, 100, 18, 0.65, 3, 15, *expected)
    ]


@pytest.mark.parametrize(("may_go_negative", "kits"), [(False, -1), (True, 3)])
def test_kit_availability_is_limited_by_component_stock(
    spark, shop, may_go_negative, kits
):
    source = shop(
        products=[
            {"product_id": 1, "unit": "kt"},
            {"product_id": 3, "may_go_negative": may_go_negative},
        ],
        kit_components=[
            make_component(1, 2, 2),
            make_component(1, 3, 3),
            make_component(1, 4, 0),
        ],
        stock_levels=[stock(2, 5), stock(2, 4, 2, location_code=2), stock(3, None, 1)],
    )
    assert values(
        position.stock_availability(spark, source), "product_id", "available"
    ) == [
        (1, kits),
        (3, -1),
    ]


def test_kit_requirements_accepts_explicit_demand(spark, shop):
    source = shop(
        kit_components=[make_component(1, 2, 0.5)], stock_levels=[stock(2, 7)]
    )
    demand_df = spark.sql("VALUES (1, 4), (1, 6) AS wanted(kit_id, quantity)")
    assert values(buying.kit_requirements(spark, source, demand_df)) == [
        (1, 2, 10, 5, 7, 14, 14)
    ]


def test_receipt_intervals_aggregates_same_day_receipts(spark, shop):
    receipts = {1: ("2017-01-01", 5), 2: ("2017-01-11", 2), 3: ("2017-01-11", 3)}
    source = shop(
        doc_headers=[
            order(n, op=100, doc_date=day) for n, (day, _) in receipts.items()
        ],
        doc_lines=[
            line(n, 1, 9, quantity=quantity) for n, (_, quantity) in receipts.items()
        ],
    )
    intervals_df = buying.receipt_intervals(spark, source, as_of=date(2017, 1, 31))
    assert values(intervals_df) == [(9, "2017-01-01", 5, 0), (9, "2017-01-11", 5, 10)]


def test_seven_day_turnover_covers_as_of_date_and_previous_six_days(spark, shop):
    source = shop(
        products=[{"product_id": 9}],
        doc_headers=[
            order(1, doc_date="2017-01-25"),
            order(2, doc_date="2017-01-24"),
            order(3, doc_date="2017-02-01"),
        ],
        doc_lines=[
            line(n, 1, 9, quantity=12 + 2 * n, stock_sign=-1, reserves=False)
            for n in (1, 2, 3)
        ],
    )
    turnover_df = movements.stock_turnover(
        spark, source, as_of=date(2017, 1, 31), horizons=(7, 15)
    )
    assert values(turnover_df) == [(9, 7, 14, 2), (9, 15, 30, 2)]


def test_replenishment_list_filters_by_normalized_brand(spark, shop):
    source = shop(
        products=[
            {"product_id": n, "unit": "UN", "is_active": True, "brand": brand}
            for n, brand in ((1, "LÃ "), (2, "FIO"))
        ],
        stock_levels=[stock(1, -2), stock(2, -2)],
    )
    assert values(position.replenishment_list(spark, source, brands=["lã"])) == [
        (1, "negative", -2, None, None, None)
    ]


def test_shared_expense_is_allocated_to_root_cost_centres(spark, shop):
    allocations = [
        {"center_code": 10100, "share": 60},
        {"center_code": 20100, "share": 40},
    ]
    source = shop(
        instalments=[
            settled(
                1,
                200,
                direction=-1,
                center_code=90000,
                is_allocated=True,
                allocations=allocations,
            )
        ]
    )
    assert values(ledger.allocated_ledger(spark, source), "root_center", "amount") == [
        (10000, -120),
        (20000, -80),
    ]
    assert ledger.allocated_ledger(spark, source, company=2).isEmpty()
    assert ledger.allocated_entries(spark, source, center=90000).count() == 2
    assert ledger.allocated_entries(spark, source, center=10100).isEmpty()


def test_cash_movements_groups_by_cost_centre(spark, shop):
    entries = [
        settled(1, 30, center_code=1),
        settled(2, 10, center_code=1, direction=-1, account_code=5),
    ]
    assert values(
        cash.cash_movements(spark, shop(instalments=entries), by=["center_code"])
    ) == [(1, 2, 30, 10, 40)]


def test_daily_cash_position_supports_cheque_amount_column(spark, shop):
    source = shop(
        instalments=[settled(1, 30, amount_cheque=29), settled(2, 10, direction=-1)]
    )
    assert values(
        cash.daily_cash_position(spark, source, amount="amount_cheque"), "net"
    ) == [(19,)]


def test_slip_conversion_does_not_deduplicate_orders_with_equal_totals(spark, shop):
    states = [{}, {"payment_status": "P"}, {"cancelled_at": "2017-04-01"}]
    source = shop(
        doc_headers=[
            order(n, total=100, terms=4, **state) for n, state in enumerate(states)
        ]
    )
    assert values(receivables.slip_conversion(spark, source, by=())) == [
        (1, 2, 100, 200, 100 / 3)
    ]


def test_period_filter_preserves_service_instalment_share(spark, shop):
    source = shop(
        doc_headers=[order(1, op=506, status="L")],
        doc_lines=[line(1, 1, 9, amount=90)],
        instalments=[
            {"entry_id": n, "doc_id": 1, "due_date": f"2017-0{n}-01"} for n in (4, 5, 6)
        ],
    )
    instalments_df = receivables.service_instalments(
        spark, source, Scope(Period(date(2017, 6, 1)))
    )
    assert values(instalments_df, "entry_id", "line_share") == [(6, 30)]


def test_stalled_pick_lists_ignores_closing_events_with_null_order_number(spark, shop):
    source = shop(
        doc_headers=[order(n, op=505, doc_date="2017-12-01") for n in (1, 2)],
        order_events=[
            event(1, "I"),
            event(1, "E"),
            event(2, "I"),
            event(2, "T"),
            event(None, "T"),
            event(None, "C"),
        ],
    )
    assert values(picking.stalled_pick_lists(spark, source)) == [
        (1, 1, "2017-12-01", 1, 1)
    ]


def test_trailing_mean_skips_days_without_invoices(spark, shop):
    days = ["2017-12-01"] * 9 + ["2017-12-02"] + ["2017-12-05"] * 2 + ["2017-12-09"] * 3
    source = shop(
        doc_headers=[order(1, doc_date="2017-12-08")],
        order_events=[event(1, "V", day, doc_id=1) for day in days],
    )
    dashboard_df = warehouse.warehouse_dashboard(spark, source).filter(
        "day = '2017-12-09'"
    )
    assert values(dashboard_df, "invoice_events", "trailing_mean", "change_ratio") == [
        (3, 1, 1)
    ]


def test_order_status_ignores_free_goods_with_same_order_number(spark, shop):
    related_docs = [
        order(2, op=505, billed_at="2017-03-11"),
        order(3, op=550, billed_at="2017-03-12", is_free=True),
    ]
    source = shop(
        doc_headers=[
            order(1),
            *({**header, "order_number": 1} for header in related_docs),
        ]
    )
    assert values(after_sales.order_status(spark, source)) == [
        (1, None, 2, "picking", "paid")
    ]


@pytest.mark.parametrize(
    ("charge", "times_quantity", "problem"),
    [(12, False, "LLL"), (12, True, "HLL"), (10, False, None)],
)
def test_freight_audit_classifies_discrepancies_by_three_comparisons(
    spark, shop, charge, times_quantity, problem
):
    parcel = {
        "order_ref": "a",
        "order_number": 1,
        "carrier_charge": charge,
        "volumetric_weight": 2,
        "carrier_weight": 4,
    }
    source = shop(
        doc_headers=[order(1, freight=10)],
        doc_lines=[line(1, 1, 9, quantity=3)],
        products=[{"product_id": 9, "weight": 1}],
        order_control=[parcel],
        order_events=[event(1, "T"), event(1, "T")],
    )
    assert values(
        freight.freight_audit(spark, source, times_quantity=times_quantity), "problem"
    ) == [(problem,)]


def test_find_customers_matches_only_on_supplied_search_terms(spark, shop):
    source = shop(
        partners=[
            {"partner_id": 1, "name": "Ana", "tax_id": "432"},
            {"partner_id": 2, "phone2": "55 5123"},
        ]
    )
    matches_df = customers.find_customers(spark, source, phone="512")
    assert values(matches_df, "partner_id", "matched_on", "orders") == [(2, "phone", 0)]


def test_product_audience_includes_only_opted_in_buyers_with_valid_email(spark, shop):
    contacts = {
        1: ("A@shop.example ", True),
        2: ("None@shop.example", True),
        3: ("c@shop.example", None),
    }
    source = shop(
        partners=[
            {"partner_id": n, "email": email, "opted_in": opted_in}
            for n, (email, opted_in) in contacts.items()
        ],
        doc_headers=[order(n, partner_id=n) for n in contacts],
        doc_lines=[
            line(n, line_no, 9, usage="D") for n in contacts for line_no in (1, 2)
        ],
        products=[{"product_id": 9, "category_code": 510000}, {"product_id": 10}],
    )
    assert values(customers.product_audience(spark, source, product_id=9)) == [
        (1, None, "a@shop.example")
    ]
    assert customers.product_audience(spark, source, product_id=10).isEmpty()
    assert customers.product_audience(
        spark, source, product_id=9, loose_items_only=True
    ).isEmpty()


def test_ticket_counts_sum_to_grand_total_for_each_dimension(spark, shop):
    ticket_rows = [
        ("2017-01-31 23:00:00", "mail "),
        ("2017-01-02", "MAIL"),
        ("2017-01-02", None),
        ("2017-02-01", "PHONE"),
    ]
    source = shop(
        tickets=[
            {"opened_at": opened_at, "category": category}
            for opened_at, category in ticket_rows
        ]
    )
    assert values(
        workload.ticket_counts(
            spark, source, Period(end=date(2017, 1, 31)), by=("day", "category")
        )
    ) == [
        ("all", None, 3),
        ("category", None, 1),
        ("category", "MAIL", 2),
        ("day", "2017-01-02", 2),
        ("day", "2017-01-31", 1),
    ]


def test_tasks_are_counted_separately_by_creation_and_delivery_month(spark, shop):
    states = [("f ", "2017-02-03")] * 3 + [("O", None), (None, None)]
    tasks = [
        {
            "task_id": n,
            "owner": 1,
            "created_at": "2017-01-20",
            "status": status,
            "delivered_on": day,
        }
        for n, (status, day) in enumerate(states)
    ]
    source = shop(tasks=tasks)
    flow_df = workload.task_flow(spark, source, team_size=2)
    assert values(flow_df) == [
        (1, "2017-01-01", 5, 1, 0, 0),
        (1, "2017-02-01", 0, 0, 3, 1),
    ]
    assert values(workload.tasks_created(spark, source, by=["day"])) == [
        ("all", None, 5),
        ("day", "2017-01-20", 5),
    ]
    assert values(workload.tasks_delivered(spark, source, by=["owner"])) == [
        ("all", None, 3),
        ("owner", "1", 3),
    ]
    assert values(workload.task_backlog(spark, source), "task_id") == [(3,)]
