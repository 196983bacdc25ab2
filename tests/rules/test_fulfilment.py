"""Tests for picking, shipping, freight and after-sales reports against hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.shops import (
    CANCELLED,
    code,
    cost,
    event,
    line,
    order,
    make_parcel,
    product,
    settled,
    stock,
    values,
)
from tillwork import Period, Scope, Tables
from tillwork.reports.fulfilment import after_sales, alerts, freight, picking, warehouse

MARCH = Scope(Period(date(2017, 3, 1), date(2017, 3, 31)))


def test_order_reports_show_sold_lines_and_latest_pick_list_label(spark, shop):
    pick_lists = [
        order(n, op=505, source_doc_id=1, ship_label=label)
        for n, label in ((3, "A"), (4, "B"), (5, None))
    ]
    source = shop(
        doc_headers=[
            order(1, ship_label="own"),
            order(2, op=510, ship_label="own"),
            *pick_lists,
        ],
        doc_lines=[
            line(1, 1, 1, amount=10, discount=1),
            line(1, 2, 2, usage="D"),
            line(3, 1, 1),
        ],
    )
    assert values(
        after_sales.order_lines(spark, source), "doc_id", "line_no", "net"
    ) == [(1, 1, 9)]
    shipping_df = after_sales.order_shipping(spark, source)
    assert values(shipping_df, "doc_id", "ship_label") == [(1, "B"), (2, "own")]


def test_document_chains_are_ordered_by_depth_and_date_and_cycles_have_no_root(
    spark, shop
):
    parent_ids = {1: 99, 3: 1, 4: 2, 5: 5, 6: 7, 7: 6, 8: 7}
    headers = [order(n, source_doc_id=parent_id) for n, parent_id in parent_ids.items()]
    source = shop(
        doc_headers=[*headers, order(2, source_doc_id=1, doc_date=None, **CANCELLED)]
    )
    assert values(after_sales.document_chains(spark, source).drop("op")) == [
        (1, 1, 0, 1),
        (2, 1, 1, 3),
        (3, 1, 1, 2),
        (4, 1, 2, 4),
        (5, 5, 0, 1),
        *((n, None, None, None) for n in (6, 7, 8)),
    ]


def test_parcels_awaiting_pickup_use_first_notice_time_and_latest_branch(spark, shop):
    def make_scan(status: str, day: int | None, branch: str | None = None):
        return {
            "status": status,
            "seen_at": day and f"2017-12-0{day}",
            "branch": branch,
        }

    notices = [
        make_scan("w", 2, "tied"),
        make_scan("W", 2, "last"),
        make_scan("W", 1),
        make_scan("W", None, "undated"),
    ]
    source = shop(
        doc_headers=[order(1, partner_id=9)],
        order_control=[
            make_parcel("a", 1, tracking=notices),
            make_parcel("b", 1, tracking=[make_scan("K", None), *notices]),
            make_parcel("c", 1, tracking=notices[3:]),
        ],
    )
    assert values(after_sales.parcels_awaiting_pickup(spark, source)) == [
        ("a", 1, "2017-12-01 00:00:00", "last", 7, None, None)
    ]


def test_reshipment_costs_apply_to_goods_but_not_subscriptions_or_cancellations(
    spark, shop
):
    def make_event(reshipment_no: int, event_code: str = "P"):
        return event(
            1,
            event_code,
            order_ref="a",
            reshipment_no=reshipment_no,
            doc_id=reshipment_no,
        )

    charges = [{"reshipment_no": 1, "carrier_charge": charge} for charge in (5, 6)]
    source = shop(
        doc_headers=[order(n, op=510) for n in (1, 2, 3)],
        doc_lines=[line(1, 1, 1, quantity=3), line(2, 1, 1), line(2, 2, 2)],
        order_events=[
            make_event(1),
            make_event(1),
            make_event(2),
            make_event(3),
            make_event(3, "C"),
        ],
        order_control=[make_parcel("a", 1, reshipments=charges)],
        products=[product(1), product(2, category_code=599999)],
        product_history=[cost(1, 0.335)],
    )
    costs_df = after_sales.reshipment_costs(spark, source)
    assert values(costs_df, "reshipment_no", "kind", "carrier_charge", "cost") == [
        (1, "goods", 5, 1.01),
        (2, "subscription", None, None),
    ]


def test_returned_reshipment_has_own_carrier_charge_and_null_freight(spark, shop):
    return_event = event(1, "D", order_ref="a", doc_id=2)
    source = shop(
        doc_headers=[order(1, freight=12), order(2, op=600, note="é" * 300)],
        order_events=[
            return_event,
            return_event,
            return_event | {"reshipment_no": 1},
            return_event | {"order_ref": "x"},
        ],
        order_control=[
            make_parcel(
                "a",
                1,
                carrier_charge=9,
                reshipments=[{"reshipment_no": 1, "carrier_charge": 4}],
            )
        ],
    )
    returns_df = after_sales.returned_orders(spark, source)
    assert values(returns_df, "reshipment_no", "note", "carrier_charge", "freight") == [
        (None, "É" * 200, 9, 12),
        (1, "É" * 200, 4, None),
    ]


def test_mailouts_are_listed_through_month_end_and_flagged_due_through_today(
    spark, shop
):
    issues = {1: "2017-12-15", 2: "2017-12-31", 3: "2018-01-01"}
    source = shop(
        doc_headers=[order(1, op=508), order(2, op=508)],
        doc_lines=[
            *(
                line(1, n, issue, quantity=3, delivered=1)
                for n, issue in enumerate((1, 1, 2, 3))
            ),
            line(2, 1, 1, delivered=1),
        ],
        products=[
            product(n, category_code=500000, issue_date=day)
            for n, day in issues.items()
        ],
    )
    assert values(alerts.due_mailouts_alert(spark, source)) == [
        (1, "2017-12-15", 2, 1, 4, True),
        (2, "2017-12-31", 1, 1, 2, False),
    ]
    outstanding_df = alerts.due_mailout_documents(spark, source)
    assert values(outstanding_df, "product_id", "doc_id", "outstanding") == [
        (1, 1, 4),
        (2, 1, 2),
    ]


def test_label_range_alerts_only_when_below_threshold_with_no_next_range(spark, shop):
    ranges = [
        (1, 1, "S", 1199),
        (2, 2, "S", 1200),
        (3, 3, "S", 5),
        (4, 3, "N", 9000),
        (5, 9, "S", 5),
    ]
    source = shop(
        code_lists=[
            *(code("MODE", n, name="Post ") for n in (1, 2, 3)),
            *(
                code("LABEL_RANGE", n, parent_code=mode, tag=tag, amount=remaining)
                for n, mode, tag, remaining in ranges
            ),
        ]
    )
    assert values(alerts.low_label_ranges_alert(spark, source)) == [
        (1, 1, "Post", 1199)
    ]


def test_carrier_invoices_return_one_row_per_matching_order(spark, shop):
    source = shop(
        doc_headers=[
            order(1, freight=5),
            order(2, op=503, order_number=1),
            order(3, op=515, order_number=1),
            order(4, op=550, order_number=1, mode_code=11, einvoice_key="007"),
            order(5, op=550, order_number=1, mode_code=12),
        ]
    )
    invoices_df = freight.carrier_invoices(spark, source)
    assert values(invoices_df, "doc_id", "order_doc_id", "einvoice_key", "freight") == [
        (4, 1, "007", 5),
        (4, 2, "007", None),
    ]


def test_billed_and_paid_freight_are_joined_by_month(spark, shop):
    source = shop(
        doc_headers=[
            order(1, freight=9),
            order(2, freight=0),
            order(3),
            order(4, freight=99, payment_status="P"),
        ],
        instalments=[
            settled(n, 4, nature_code=220301, direction=sign)
            for n, sign in ((1, 1), (2, -1))
        ],
    )
    assert values(freight.freight_vs_ledger(spark, source)) == [
        ("2017-03-01", 2, 1, 9, 4.5, 0),
        ("2017-05-01", 0, 0, 0, None, 8),
    ]


def test_carrier_bill_filters_by_first_posting_date_not_order_date(spark, shop, out):
    postings = [
        (1, "2017-03-02"),
        (1, "2017-04-01"),
        (2, "2017-03-31 23:59"),
        (3, "2017-04-01"),
        (4, None),
    ]
    source = shop(
        doc_headers=[
            order(1, doc_date="2017-02-27", freight=10),
            *(order(n, freight=0) for n in (2, 3, 4)),
        ],
        doc_lines=[line(n, 1, 1) for n in (1, 2, 3, 4)],
        products=[product(1)],
        order_control=[make_parcel(str(n), n, carrier_charge=7) for n in (1, 2, 3, 4)],
        order_events=[event(n, "T", posted_at) for n, posted_at in postings],
    )
    assert values(freight.carrier_bill_statement(spark, source, MARCH, out)) == [
        ("day", "2017-03-02", 1, 10, 7, 3, 0, 0, 0),
        ("day", "2017-03-31", 1, 0, 7, -7, 1, 1, 7),
        ("month", "2017-03-01", 2, 10, 14, -4, 1, 1, 7),
    ]
    assert values(Tables(spark, out)["carrier_shipments"], "doc_id") == [(1,), (2,)]
    assert values(freight.freight_audit(spark, source, MARCH), "doc_id") == [(1,), (2,)]


def test_pick_lists_join_invoices_on_order_number_and_label(spark, shop):
    def make_document(
        doc_id: int, op: int, label: str | None, doc_date: str = "2017-03-10"
    ):
        return order(doc_id, op=op, order_number=1, ship_label=label, doc_date=doc_date)

    source = shop(
        doc_headers=[
            make_document(1, 505, "ab "),
            make_document(2, 505, "AB", "2017-02-28"),
            make_document(3, 505, None),
            *(make_document(n, 550, "Ab", "2017-04-01") for n in (4, 5, 6)),
            make_document(7, 550, "ab", "2017-04-02"),
            make_document(8, 550, None),
        ],
        doc_lines=[line(1, 1, 1, is_open=True), line(2, 1, 1)],
    )
    assert values(
        picking.pick_list_status(spark, source).drop("doc_date", "is_open")
    ) == [
        (1, True, True, 4, "2017-04-01"),
        (2, False, True, 4, "2017-04-01"),
        (3, False, True, 0, None),
    ]
    assert values(picking.invoiced_pick_lists(spark, source)) == [
        ("2017-04-01", 6, 2, 3),
        ("2017-04-02", 2, 2, 1),
    ]
    assert values(picking.invoiced_pick_lists(spark, source, MARCH), "pairs") == [
        (1,),
        (3,),
    ]


def test_pick_shortage_includes_only_open_shipments(spark, shop):
    source = shop(
        doc_headers=[
            order(1, op=505),
            order(2, op=505),
            order(3, op=505, doc_date="2016-03-15"),
        ],
        order_events=[
            *(event(n, "I") for n in (1, 1, 2, 3)),
            event(1, "T", reshipment_no=1),
            event(2, "V"),
        ],
        doc_lines=[
            line(1, 1, 1, quantity=2),
            line(1, 2, 1, quantity=3),
            line(1, 3, 2),
            line(2, 1, 1),
        ],
        products=[product(1, location_code=4), product(2)],
        stock_levels=[stock(1, 1), stock(2, 9)],
    )
    assert values(picking.open_shipments(spark, source), "doc_id") == [(1,)]
    assert values(picking.pick_shortage(spark, source)) == [
        (1, 4, 1, 2, 5, 1, 4),
        (2, None, 1, 1, 1, 9, 0),
    ]


def test_pending_demand_sums_open_lines_and_counts_all_open_documents(spark, shop):
    source = shop(
        doc_headers=[
            order(1, is_open=True),
            order(2, op=505, source_doc_id=1, is_open=False),
        ],
        doc_lines=[
            line(1, 1, 1, is_open=True),
            line(2, 1, 1, quantity=2, held=1, is_open=True),
            line(2, 2, 1, quantity=3, usage="D", is_open=True),
            line(2, 3, 1, quantity=99, is_open=False),
            line(2, 4, 9, unit="KT", is_open=True),
        ],
        stock_levels=[stock(1, 4, 6)],
    )
    assert values(picking.pending_demand(spark, source)) == [(1, 5, 1, 1, 1, 1, -2)]
    waiting_df = picking.waiting_documents(spark, source)
    assert values(
        waiting_df, "doc_id", "is_open", "is_pending", "is_held", "quantity"
    ) == [
        (1, True, False, False, 0),
        (2, False, True, True, 5),
    ]


def test_backlog_excludes_orders_with_any_non_reshipment_closing_event(spark, shop):
    source = shop(
        order_events=[
            *(event(n, "I") for n in (1, 2, None)),
            event(1, "V", "2017-12-03"),
            event(1, "T", "2017-12-09", reshipment_no=1),
            event(2, "C", "2001-01-01"),
            event(3, "P"),
        ]
    )
    assert values(warehouse.order_backlog(spark, source)) == [
        (1, "2017-12-01 00:00:00", "2017-12-03 00:00:00")
    ]
