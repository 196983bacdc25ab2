"""Tests for inventory, purchasing and margin reports against hand-computed results."""

from __future__ import annotations

from tests.shops import (
    CANCELLED,
    FIRST_VERSION,
    code,
    make_component,
    cost,
    make_history_entry,
    line,
    order,
    partner,
    product,
    stock,
    values,
)
from tillwork import Tables
from tillwork.reports.inventory import assortment, closing, counts, movements, position
from tillwork.reports.margins import documents, merchandise
from tillwork.reports.purchasing import buying, suppliers

STOCK_EFFECTS = [
    code("OPERATION", 100, tag="N"),
    code("OPERATION", 100, "2017-01-01", tag="E"),
    code("OPERATION", 550, tag="B"),
]


def listings(*store_flags: tuple[int | None, str | None]) -> list[dict[str, object]]:
    return [{"store_code": store, "listed": listed} for store, listed in store_flags]


def test_assortment_flags_low_stock_below_one_unit_per_store(spark, shop):
    store_listings = listings((0, "s"), (0, "SIM"), (1, "N"), (3, "S"), (7, "S"))
    source = shop(
        products=[
            *(
                product(n, category_code=199999, listings=store_listings)
                for n in (1, 2)
            ),
            product(3, category_code=200000),
            product(4, unit="KT"),
        ],
        stock_levels=[stock(1, 5, 3), stock(2, 3)],
        kit_components=[make_component(4, 2, 2)],
    )
    assert values(assortment.assortment_matrix(spark, source)) == [
        (1, 2, True, False, False, True, 3, True),
        (2, 3, True, False, False, True, 3, False),
        (4, 1, False, False, False, False, 0, False),
    ]


def test_unlisted_stock_includes_products_in_stock_or_purchased_in_last_30_days(
    spark, shop
):
    unlisted = listings((1, None), (2, "N"), (2, "S"), (None, "N"))
    source = shop(
        products=[
            product(n, name=name, listings=unlisted)
            for n, name in enumerate(("a", "b", "c", "d. x"), 1)
        ],
        stock_levels=[stock(1, 2), stock(4, 2)],
        doc_headers=[
            order(2, op=100, doc_date="2017-11-16"),
            order(3, op=100, doc_date="2017-11-15"),
        ],
        doc_lines=[line(2, 1, 2), line(3, 1, 3)],
    )
    assert values(assortment.unlisted_stock(spark, source)) == [
        (1, 1, 2, None, None),
        (2, 1, 0, "2017-11-16", None),
    ]


def test_discontinued_product_reservations_use_open_documents_not_stock_levels(
    spark, shop
):
    reservation_fields = {"op_version": FIRST_VERSION, "is_open": True}
    source = shop(
        products=[
            product(1, name="D. yarn", telesales=True),
            product(2, name="d.hook"),
            product(3, name="Dye"),
        ],
        kit_components=[make_component(8, 1, 1), make_component(9, 2, 1)],
        stock_levels=[stock(2, 4, reserved=4)],
        doc_headers=[
            order(1, doc_date="2017-09-17", **reservation_fields),
            order(2, doc_date="2017-09-16", **reservation_fields),
        ],
        doc_lines=[line(1, 1, 1, quantity=2), line(2, 1, 2)],
        code_lists=[code("OPERATION", 500, tag="R")],
    )
    assert values(assortment.discontinued_products(spark, source)) == [
        (1, True, 1, 0, 2, False),
        (2, False, 1, 4, 0, True),
    ]
    assert values(assortment.discontinued_kit_pairs(spark, source)) == [
        (8, 1, False, True)
    ]


def test_stock_count_coverage_includes_only_year_to_date_counts(spark, shop):
    count_times = [
        (1, "2017-01-01"),
        (1, "2017-12-15 23:59"),
        (2, "2016-12-31 23:59"),
        (3, "2017-12-16"),
    ]
    source = shop(
        products=[
            *(product(n, category_code=100000) for n in (1, 2, 3)),
            product(4, category_code=100000, usage="S"),
        ],
        product_history=[
            make_history_entry(n, "COUNT", timestamp) for n, timestamp in count_times
        ],
        stock_levels=[
            stock(4, 2, last_count="2015-01-01"),
            stock(1, 2),
            stock(9, 2, last_count="2015-01-01"),
        ],
    )
    assert values(counts.stock_count_coverage(spark, source)) == [
        (None, 3, 1, 33.33, "2017-12-15 23:59:00")
    ]
    uncounted_df = counts.countable_products(spark, source).filter("last_count IS NULL")
    assert values(uncounted_df, "product_id") == [(2,), (3,)]
    assert values(
        counts.counted_stock_rows(spark, source), "product_id", "on_hand"
    ) == [(4, 2)]


def test_stock_flow_uses_only_confirmed_movements_and_falls_back_to_min_location(
    spark, shop
):
    source = shop(
        doc_headers=[
            order(1, op=100, status="L", op_version=FIRST_VERSION),
            order(2, op=550, status="L"),
            order(3, op=550),
        ],
        doc_lines=[
            line(1, 1, 1, quantity=4),
            line(1, 2, 1, quantity=6),
            line(2, 1, 1, quantity=3),
            line(3, 1, 1),
            line(3, 2, 2),
        ],
        products=[product(1), product(2, location_code=9)],
        stock_levels=[
            stock(1, 2, location_code=5),
            stock(1, 5, location_code=3),
            stock(2, 1),
        ],
        code_lists=STOCK_EFFECTS,
    )
    ledger_df = movements.stock_ledger(spark, source).filter("product_id = 1")
    assert values(
        ledger_df, "effect", "confirmed", "documents", "quantity", "net_flow"
    ) == [
        ("B", False, 1, 1, 0),
        ("B", True, 1, 3, -3),
        ("E", True, 1, 10, 10),
    ]
    receipt_df = movements.stock_ledger_documents(spark, source).filter("doc_id = 1")
    assert values(receipt_df, "effect", "quantity") == [("E", 10)]
    assert values(movements.stock_flow(spark, source).drop("unit", "brand")) == [
        (1, 3, 10, 3, 7, 7),
        (2, 9, 0, 0, 0, 1),
    ]


def test_month_end_stock_is_back_calculated_from_current_stock_at_monthly_cost(
    spark, shop
):
    transactions = [
        (1, 100, "2017-11-30", 10),
        (2, 550, "2017-12-01", 3),
        (3, 550, "2019-05-01", 2),
    ]
    source = shop(
        products=[product(1), product(2, unit="KT")],
        stock_levels=[stock(1, 4)],
        doc_headers=[
            order(n, op=op, doc_date=day, status="L") for n, op, day, _ in transactions
        ],
        doc_lines=[
            line(n, 1, 1, quantity=quantity) for n, _, _, quantity in transactions
        ],
        product_history=[
            cost(1, 1.005, "2016-01-31 23:59"),
            cost(1, 2, "2017-12-01"),
            cost(1, 3, "2017-12-01"),
            cost(1, 9, "2018-01-01"),
        ],
        code_lists=STOCK_EFFECTS,
    )
    monthly_rows = values(closing.month_end_stock(spark, source).drop("product_id"))
    assert len(monthly_rows) == 25
    assert monthly_rows[0] == ("2015-12-01", 0, 0, -1, None, None)
    assert monthly_rows[-3:] == [
        ("2017-10-01", 0, 0, -1, 1.005, -1.01),
        ("2017-11-01", 10, 0, 9, 1.005, 9.05),
        ("2017-12-01", 0, 3, 6, 3, 18),
    ]


def test_requisitions_are_valued_at_outstanding_cost_and_discards_at_line_amount(
    spark, shop
):
    requisition_fields = {"quantity": 3, "delivered": 2, "unit_cost": 1.0025}
    source = shop(
        doc_headers=[order(1, op=250, status="L"), order(2, op=250), order(3, op=351)],
        doc_lines=[
            line(1, 1, 1, **requisition_fields),
            line(1, 2, 1, **requisition_fields),
            line(1, 3, 1, delivered=1),
            line(2, 1, 1, **requisition_fields),
            line(3, 1, 1, amount=7),
        ],
    )
    assert values(movements.requisitions_and_discards(spark, source)) == [
        ("discard", None, 1, 1, 1, 7),
        ("requisition", None, 1, 1, 2, 2.01),
    ]
    lines_df = movements.requisition_and_discard_lines(spark, source)
    assert values(lines_df, "doc_id", "worth") == [(1, 1.0025), (1, 1.0025), (3, 7)]


def test_valuation_rolls_up_three_category_levels_and_breaks_ties_by_product_id(
    spark, shop
):
    source = shop(
        products=[product(n, category_code=n) for n in range(1, 19)],
        stock_levels=[*(stock(n, 1) for n in range(1, 18)), stock(18, 0)],
        product_history=[cost(n, 0.125) for n in range(1, 17)],
        code_lists=[
            code("CATEGORY", n, parent_code=n + 1) for n in (1, 2, 3, 4, 5, 15)
        ],
    )
    valuation_df = position.stock_valuation(spark, source).filter(
        "product_id = 1 OR product_id >= 15"
    )
    assert values(valuation_df) == [
        (1, 1, 0.13, 4, True),
        (15, 1, 0.13, 15, True),
        (16, 1, 0.13, None, False),
        (17, 1, None, None, False),
    ]


def test_stock_below_one_is_stockout_but_only_zero_is_sold_out(spark, shop):
    source = shop(
        products=[
            product(1, listings=listings((0, "S"))),
            product(2),
            product(3, may_go_negative=True),
            product(4),
        ],
        stock_levels=[stock(2, 0.5), stock(4, 1)],
        doc_headers=[order(1), order(2, payment_status="P")],
        doc_lines=[
            line(1, 1, 1, amount=10, discount=1, usage="D"),
            line(2, 1, 1, amount=99),
        ],
    )
    assert values(position.stockouts_with_sales(spark, source)) == [
        (1, 0, True, True, 1, 9),
        (2, 0.5, False, False, 0, 0),
        (3, 0, False, False, 0, 0),
    ]


def test_nested_kit_is_included_in_cost_but_excluded_from_output_lines(
    spark, shop, out
):
    line_specs = [
        {"unit": "KT"},
        {"unit": "KT", "usage": "D"},
        {"usage": "D", "amount": 8},
    ]
    source = shop(
        doc_headers=[order(1), order(2, op=550)],
        doc_lines=[
            line(doc_id, n, n, **spec)
            for doc_id in (1, 2)
            for n, spec in enumerate(line_specs, 1)
        ],
        product_history=[cost(1, 100), cost(2, 20), cost(3, 3)],
    )
    assert values(documents.order_margin(spark, source, out_dir=out), "cost") == [(23,)]
    assert values(documents.invoice_margin(spark, source, out_dir=out), "cost") == [
        (23,)
    ]
    output_tables = Tables(spark, out)
    for lines_df in (
        output_tables["order_margin_lines"],
        output_tables["invoice_margin_lines"],
        documents.order_margin_lines(spark, source),
    ):
        assert values(lines_df, "line_no", "cost", "margin") == [(3, 3, 5)]


def test_listing_warnings_prioritize_no_price_over_no_stock(spark, shop):
    store_listings = [
        {"store_code": 1, "listed": "N", "price": 12, "stock_percent": 25}
    ]
    prices = [
        make_history_entry(1, "PRICE", "2017-01-01", list_no=n, amount=amount)
        for n, amount in ((1, 99), (2, 10))
    ]
    source = shop(
        products=[
            product(1, listings=store_listings),
            product(2, listings=store_listings),
        ],
        product_history=[cost(1, 4), cost(2, 0), *prices],
        stock_levels=[stock(1, 7, 1)],
    )
    assert values(merchandise.listing_margin(spark, source)) == [
        (1, 1, 1, 4, 10, 6, 2.5, 8, 3, 1.5, None),
        (2, 1, 1, 0, None, 0, 0, 12, 0, 0, "no_price"),
    ]


def test_component_profit_terms_are_rounded_individually(spark, shop):
    source = shop(
        kit_components=[make_component(9, n, 2, price=10.25) for n in (1, 2)],
        products=[
            product(1),
            product(2, icms_group=2, pis_group="isento", cofins_group="ISENTO"),
        ],
        product_history=[cost(1, 1.005)],
    )
    assert values(merchandise.kit_component_profitability(spark, source)) == [
        (9, 1, 10.25, 1.85, 0.07, 0.31, 1.54, 1.01, 5.47),
        (9, 2, 10.25, 0, 0, 0, 1.54, 0, 8.71),
    ]


def test_brand_cost_is_rounded_after_aggregation_and_division_by_zero_returns_zero(
    spark, shop
):
    source = shop(
        doc_headers=[
            order(1),
            order(2, op=100, status="L"),
            order(3, payment_status="P"),
            order(4, op=100),
        ],
        doc_lines=[
            line(1, 1, 1, amount=6, discount=1),
            line(1, 2, 2, amount=5),
            line(1, 3, 1, amount=99, unit="KT"),
            line(2, 1, 1, quantity=3, amount=16),
            line(2, 2, 3, amount=4),
            *(line(n, 1, 1, amount=99) for n in (3, 4)),
        ],
        products=[product(1, brand="acme "), product(2, brand="ACME"), product(3)],
        product_history=[cost(1, 1.005), cost(2, 1.005)],
    )
    assert values(merchandise.brand_margin(spark, source)) == [
        (None, "UN", 0, 0, 4, 1, 0, 0, -4, 0, 0, 0),
        ("ACME", "UN", 10, 2, 16, 3, 2.01, 7.99, -6, 4.98, 0.63, 79.9),
    ]
    margin_df = merchandise.product_margin(spark, source).filter("product_id = 1")
    assert values(margin_df, "average_purchase_price", "cost", "margin_pct") == [
        (5.33, 1.01, 79.8)
    ]


def test_last_receipt_is_latest_line_within_180_days(spark, shop):
    taxed_fields = {"amount": 10, "ipi": 1, "substitution_tax": 2}
    source = shop(
        doc_headers=[
            order(1, op=100, doc_date="2017-06-18"),
            order(2, op=120, doc_date="2017-06-19"),
            order(3, op=120, doc_date="2017-12-16"),
        ],
        doc_lines=[
            line(1, 1, 1, **taxed_fields),
            line(1, 2, 1, amount=5),
            line(1, 3, 2),
            line(2, 1, 1, unit_price=3),
            line(2, 2, 1, unit_price=4),
            line(3, 1, 1),
        ],
    )
    landed_cost_df = buying.landed_cost_and_last_purchase(spark, source)
    assert values(
        landed_cost_df,
        "product_id",
        "amount",
        "landed_cost",
        "last_date",
        "last_unit_price",
    ) == [
        (1, 15, 13, "2017-06-19", 4),
        (2, None, None, None, None),
    ]
    assert values(buying.last_receipts(spark, source), "doc_id", "line_no") == [(2, 2)]


def test_buying_dashboard_excludes_reservations_and_future_dates(spark, shop):
    dates = {1: "2017-11-16", 2: "2017-11-15", 3: "2017-12-16"}
    source = shop(
        products=[
            product(
                1,
                tv_slots=[
                    {"starts_at": day, "status": "realizado"} for day in dates.values()
                ],
            )
        ],
        doc_headers=[order(n, op=550, doc_date=day) for n, day in dates.items()],
        doc_lines=[
            *(line(n, 1, 1, quantity=n, stock_sign=-1, reserves=False) for n in dates),
            line(1, 2, 1, quantity=99, stock_sign=-1, reserves=True),
        ],
        product_history=[
            cost(1, 4),
            make_history_entry(1, "PRICE", "2017-01-01", amount=10),
        ],
    )
    assert values(buying.product_buying_dashboard(spark, source)) == [
        (1, 1, 3, 0, None, 2.5, 1)
    ]


def test_purchases_roll_up_by_month_supplier_and_grand_total(spark, shop):
    source = shop(
        doc_headers=[
            order(1, op=100, partner_id=1, total=10),
            order(2, op=57, partner_id=1, total=4, doc_date="2017-04-01"),
            order(3, op=56, partner_id=1, total=99),
            order(4, op=100, partner_id=2, total=99),
        ],
        partners=[partner(1, name="Acme", legal_name="Acme Ltd ")],
    )
    assert values(suppliers.purchases_by_supplier(spark, source)) == [
        ("all", None, None, None, 10, 4),
        ("month", 1, "2017-03-01", "Acme Ltd", 10, 0),
        ("month", 1, "2017-04-01", "Acme Ltd", 0, 4),
        ("supplier", 1, None, "Acme Ltd", 10, 4),
    ]


def test_best_sellers_attribute_full_quantity_to_each_supplier(spark, shop):
    source = shop(
        doc_headers=[
            order(1, op=100, partner_id=1),
            order(2, op=111, partner_id=2),
            order(3, op=504),
        ],
        doc_lines=[
            *(line(1, n, n) for n in range(1, 13)),
            *(line(2, n, product_id) for n, product_id in enumerate((11, 11, 12))),
            *(line(3, n, n, quantity=1 + (n == 11)) for n in range(1, 12)),
        ],
    )
    assert values(suppliers.supplier_best_sellers(spark, source)) == [
        *((1, n, 1, n + 1) for n in range(1, 10)),
        (1, 11, 2, 1),
        (2, 11, 2, 1),
    ]


def test_expected_receipts_use_ordered_quantity_regardless_of_deliveries(spark, shop):
    purchase_fields = {"op": 50, "partner_id": 1, "expected_date": "2018-01-05"}
    source = shop(
        doc_headers=[
            order(1, **purchase_fields),
            order(2, **purchase_fields, **CANCELLED),
            order(3, op=50, partner_id=1),
        ],
        doc_lines=[
            line(1, 1, 1, quantity=5, delivered=5),
            line(1, 2, None),
            line(2, 1, 1),
            line(3, 1, 1),
        ],
        partners=[partner(1, name="Acme ")],
    )
    assert values(suppliers.expected_receipts(spark, source)) == [
        ("2018-01-05", 1, "UN", "Acme", 1, 6)
    ]
