"""Tests for sales, cancellation and payout reports against hand-calculated results."""

from __future__ import annotations

from tests.shops import (
    CANCELLED,
    FIRST_VERSION,
    code,
    entry,
    event,
    make_history_entry,
    line,
    order,
    partner,
    product,
    values,
)
from tillwork.reports.payouts import commissions, royalties
from tillwork.reports.sales import cancellations, orders, payments, products
from tillwork.streaming.dashboards import stream_daily_sales


def test_unpaid_cancellation_requires_reason_keywords_in_order(spark, shop):
    source = shop(
        doc_headers=[
            order(1, total=10),
            order(
                2, total=20, cancel_reason="PEDIDO antigo\nsem Pagamento", **CANCELLED
            ),
            order(3, total=40, cancel_reason="sem pagamento do pedido", **CANCELLED),
            order(4, total=None, **CANCELLED),
        ],
        doc_lines=[
            line(2, 1, 1, amount=5),
            line(2, 2, 1, amount=6),
            line(2, 3, 1, usage="D"),
            line(2, 4, 9),
            line(3, 1, 1),
        ],
        products=[product(1)],
    )
    assert values(cancellations.cancellations_by_seller(spark, source)) == [
        (7, 500, None, 1, 10, 3, 60, 1, 20, 75)
    ]
    assert values(cancellations.cancellations_by_product(spark, source)) == [
        (500, 1, 1, 2, 11)
    ]
    assert values(cancellations.unpaid_cancellations_by_day(spark, source)) == [
        (500, "2017-03-10", 1, 20)
    ]


def test_daily_sales_band_threshold_is_inclusive(spark, shop):
    source = shop(
        doc_headers=[
            order(1, total=4999.99),
            order(2, total=0.01, seller_code=8),
            order(3, total=None, doc_date="2017-03-12"),
            order(4, total=99, doc_date=None),
        ],
        code_lists=[
            code("SELLER", 7, parent_code=1),
            code("SELLER", 7, "2017-01-01", parent_code=2),
        ],
    )
    assert values(orders.sales_by_day(spark, source)) == [
        (500, "2017-03-10", 2, 5000, 5000, 1),
        (500, "2017-03-12", 1, 0, 5000, 0),
    ]
    supervisor_sales_df = orders.sales_by_supervisor(spark, source)
    assert values(supervisor_sales_df, "supervisor_code", "total", "band") == [
        (None, 0.01, 0),
        (2, 0, 0),
        (2, 4999.99, 0),
    ]
    for daily_df in (
        orders.daily_documents(spark, source),
        stream_daily_sales(spark, source),
    ):
        assert values(daily_df) == [
            ("2017-03-10", 500, 7, 2, 1, 4999.99),
            ("2017-03-10", 500, 8, None, 1, 0.01),
            ("2017-03-12", 500, 7, 2, 1, None),
        ]


def test_sales_by_hour_counts_order_once_at_first_placement(spark, shop):
    source = shop(
        doc_headers=[order(1, total=10), order(2, total=99)],
        order_events=[
            *(
                event(1, "P", timestamp, doc_id=1)
                for timestamp in ("2017-03-10 23:59", "2017-03-11 01:00", None)
            ),
            event(2, "P", doc_id=2, reshipment_no=1),
        ],
    )
    assert values(orders.sales_by_hour(spark, source)) == [(500, 23, 1, 10)]


def test_order_in_overlapping_periods_counts_in_both(spark, shop):
    days = ["2016-12-15", "2016-12-16", "2017-12-15", "2017-12-16", None]
    source = shop(
        doc_headers=[order(n, doc_date=day, total=2**n) for n, day in enumerate(days)]
    )
    assert values(orders.compare_sales_periods(spark, source)) == [
        (2, 3, 0, 1.5, 2, 6, 0, 3)
    ]


def test_customer_is_returning_only_if_registered_before_order_date(spark, shop):
    registration_times = ["2017-03-09 23:59:59", "2017-03-10 00:00:00", None]
    source = shop(
        doc_headers=[
            order(n, partner_id=n, total=10, referral_code=1) for n in range(4)
        ],
        partners=[
            partner(n, registered_at=ts) for n, ts in enumerate(registration_times)
        ],
        code_lists=[code("REFERRAL", 1, name="tv ")],
    )
    assert values(orders.new_vs_returning_by_referral(spark, source)) == [
        (500, "TV", "new", 2, 20),
        (500, "TV", "returning", 1, 10),
    ]


def test_order_book_includes_cancelled_orders_and_historical_terms(spark, shop):
    source = shop(
        doc_headers=[
            order(
                1, terms=4, terms_version=FIRST_VERSION, discount=1, line_discounts=2
            ),
            order(2, terms=4, discount=1, **CANCELLED),
            order(3, seller_code=None),
        ],
        code_lists=[
            code("TERMS", 4, name="Slip "),
            code("TERMS", 4, "2017-01-01", name="Card"),
        ],
    )
    order_book_df = orders.seller_order_book(spark, source)
    assert values(
        order_book_df, "doc_id", "terms_name", "discounts", "is_cancelled"
    ) == [
        (1, "Slip", 3, False),
        (2, None, None, True),
    ]


def test_full_order_total_counts_in_each_instrument_group(spark, shop):
    groups = {1: "card", 2: "CARD ", 3: "slip", 4: None}
    source = shop(
        doc_headers=[
            order(1, total=10, freight=2),
            order(2, total=99, payment_status="P"),
        ],
        instalments=[
            *(entry(n, 1, instrument_code=n) for n in groups),
            entry(5, 2, instrument_code=1),
        ],
        code_lists=[
            code("INSTRUMENT", n, code_group=group) for n, group in groups.items()
        ],
    )
    assert values(payments.sales_by_instrument_group(spark, source)) == [
        ("CARD", 1, 10, 8),
        ("SLIP", 1, 10, 8),
    ]


def test_kit_components_count_in_category_sales_but_not_product_sales(spark, shop):
    source = shop(
        doc_headers=[order(1), order(2, payment_status=None), order(3, op=505)],
        doc_lines=[
            line(1, 1, 1, amount=10, discount=1),
            line(1, 2, 1, amount=99, discount=None),
            line(1, 3, 2, amount=4, usage="D"),
            line(1, 4, 9, amount=99),
            line(2, 1, 1, amount=5),
            line(3, 1, 2, usage="D"),
            line(3, 2, 1, usage="D", quantity=2),
        ],
        products=[
            product(1, brand="acme", category_code=3),
            product(2, category_code=2),
        ],
        code_lists=[
            code("CATEGORY", n, parent_code=parent)
            for n, parent in ((1, 2), (2, 1), (3, 2), (4, -1))
        ],
    )
    assert values(products.sales_by_product(spark, source)) == [
        (1, None, "ACME", 1, 1, 5),
        (1, "E", "ACME", 2, 2, 9),
    ]
    assert values(products.sales_by_category_tree(spark, source)) == [
        (1, 0, 0, 4, 18),
        (2, 1, 4, 4, 18),
        (3, 3, 14, 3, 14),
        (4, 0, 0, 0, 0),
    ]
    assert values(products.top_kit_components(spark, source)) == [(1, 2, 1), (2, 2, 2)]


def test_marketplace_sales_aggregates_sellers_of_same_marketplace(spark, shop):
    source = shop(
        doc_headers=[order(n, op=502, seller_code=n, total=10) for n in (1, 2, 3)],
        doc_lines=[
            line(1, 1, 5, amount=4),
            line(1, 2, 5, amount=4, usage="D"),
            line(3, 1, 5),
        ],
        code_lists=[
            code("SELLER", 1, tag="mall"),
            code("SELLER", 2, tag="MALL "),
            code("SELLER", 3),
        ],
    )
    assert values(products.marketplace_sales(spark, source)) == [
        ("day", "MALL", "2017-03-10", None, 2, None, 20),
        ("product", "MALL", None, 5, 1, 2, 8),
    ]


def test_open_orders_and_pick_lists_are_listed_by_product(spark, shop):
    source = shop(
        doc_headers=[
            order(1, op=505, is_open=True),
            order(2),
            order(3, op=550, is_open=True),
        ],
        doc_lines=[
            line(1, 1, 5),
            line(1, 2, 5),
            line(1, 3, None),
            line(2, 1, 5),
            line(3, 1, 5),
        ],
    )
    open_orders_df = products.open_orders_by_product(spark, source)
    assert values(open_orders_df, "product_id", "doc_id", "quantity") == [(5, 1, 2)]


def test_commission_statement_has_one_row_per_paid_phone_order(spark, shop):
    source = shop(
        doc_headers=[
            order(1, op=515, total=110.5, freight=10),
            order(2, op=501, total=50),
            order(3, op=502, total=99),
            order(4, seller_code=0, total=99),
        ]
    )
    statement_df = commissions.order_commission_statement(spark, source)
    assert values(statement_df, "doc_id", "desk", "commission") == [
        (1, "outbound", 1.01),
        (2, "inbound", None),
    ]


def test_royalties_use_highest_price_list_and_sales_use_latest_price(spark, shop):
    royalty_fields = {"author_id": 1, "royalty_rate": 2.5}
    source = shop(
        products=[
            product(
                1,
                name="Bolo  ",
                complement="CURSO ",
                royalty_type="01 percent",
                **royalty_fields,
            ),
            product(2, name="cúrso", royalty_type="02", **royalty_fields),
            product(3, name="curso", royalty_type="02", **royalty_fields),
        ],
        product_history=[
            make_history_entry(1, "PRICE", "2016-01-01", list_no=9, amount=10.2),
            make_history_entry(1, "PRICE", "2017-01-01", list_no=1, amount=30),
            make_history_entry(2, "PRICE", "2017-01-01", list_no=1, amount=8),
        ],
        doc_headers=[order(1), order(2, op=503)],
        doc_lines=[
            *(line(1, n, n) for n in (1, 2, 3)),
            line(1, 4, 1, usage="D"),
            line(2, 1, 1),
        ],
    )
    assert values(royalties.product_rate_card(spark, source)) == [
        (1, "Bolo CURSO", None, 30, 10.2, 0.26),
        (2, "cúrso", None, 8, 8, 2.5),
        (3, "curso", None, None, None, None),
    ]
    assert values(royalties.instructor_sales(spark, source)) == [
        (1, 1, 30),
        (3, 1, None),
    ]
