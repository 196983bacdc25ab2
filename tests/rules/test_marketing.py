"""Hand-computed attribution, audience, catalog and TV exposure tests. Personal data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.shops import (
    CANCELLED,
    code,
    make_component,
    event,
    make_history_entry,
    line,
    order,
    make_parcel,
    partner,
    product,
    stock,
    values,
)
from tillwork import Period, Scope
from tillwork.reports.marketing import attribution, catalog, customers, media


def slot(starts_at: str | None, status: str, **columns: object) -> dict[str, object]:
    return {"starts_at": starts_at, "status": status, **columns}


def test_web_attribution_uses_only_first_control_row_per_order(spark, shop):
    source = shop(
        doc_headers=[order(n, op=502, total=10 * n, freight=1) for n in (1, 2, 3)],
        order_control=[
            make_parcel("a", 1, source="ads", campaign="x"),
            make_parcel("b", 2, source="ADS "),
            make_parcel("c", 3),
            make_parcel("d", 3, source="ads"),
        ],
    )
    assert values(attribution.attributed_orders(spark, source), "doc_id") == [
        (1,),
        (2,),
    ]
    assert values(attribution.web_attribution(spark, source)) == [
        ("campaign", "ADS", None, None, 1, 19, 1, 20, 20),
        ("campaign", "ADS", None, "X", 1, 9, 1, 10, 10),
        ("source", "ADS", None, None, 2, 28, 2, 30, 15),
    ]


def test_call_conversion_deduplicates_orders_and_keeps_numbers_without_calls(
    spark, shop
):
    slots = [
        slot(None, "C", phone_number="1", channel="b", calls=3),
        slot(None, "R", phone_number="1 ", channel="a", calls=5),
        slot(None, "R", phone_number="2"),
    ]
    source = shop(
        products=[product(1, tv_slots=slots)],
        doc_headers=[order(1, total=10, payment_status="P")],
        order_events=[event(1, "P", doc_id=1, order_ref=ref) for ref in "aab"],
        order_control=[make_parcel(ref, 1, source="1") for ref in "ab"],
    )
    assert values(attribution.call_conversion(spark, source)) == [
        ("1", "A", 8, 1, 10, 12.5),
        ("2", None, 0, 0, 0, None),
    ]


def test_catalog_changes_count_distinct_products_and_include_store_listings(
    spark, shop
):
    flags = [(10, "sim"), (2, "S"), (2, "S"), (3, "não"), (4, None)]
    source = shop(
        product_history=[
            make_history_entry(1, "IMAGE", "2017-12-01 08:00"),
            make_history_entry(1, "IMAGE", "2017-12-01 09:00"),
            make_history_entry(2, "cost", "2017-12-01 10:00"),
            make_history_entry(3, "COST", "2017-12-01"),
            make_history_entry(None, "IMAGE", "2017-12-01"),
        ],
        products=[
            product(
                1, listings=[{"store_code": n, "listed": flag} for n, flag in flags]
            )
        ],
    )
    assert values(catalog.last_catalog_changes(spark, source)) == [
        (1, "IMAGE", "2017-12-01 09:00:00", "2,10", "3"),
        (2, "cost", "2017-12-01 10:00:00", "", ""),
    ]
    assert values(
        catalog.catalog_change_activity(spark, source), "grain", "kind", "products"
    ) == [
        ("day", None, 2),
        *(
            (grain, kind, 1)
            for grain in ("day_kind", "kind")
            for kind in ("IMAGE", "cost")
        ),
    ]


def test_code_label_does_not_fall_back_to_older_version(spark, shop):
    source = shop(
        code_lists=[
            code("SELLER", 1, name="Ana", parent_code=3),
            code("SELLER", 1, "2017-01-01", parent_code=2),
            code("SELLER", 2, name="Bia "),
            code("SELLER", 3),
            code("MODE", 2),
            code("BALANCE", 2),
        ]
    )
    assert values(catalog.current_code_labels(spark, source).drop("version")) == [
        ("MODE", 2, 1, None, False),
        ("SELLER", 1, 2, None, False),
        ("SELLER", 2, 1, "Bia", True),
        ("SELLER", 3, 1, None, False),
    ]


def test_mailing_list_requires_complete_address_but_customer_lookup_does_not(
    spark, shop
):
    source = shop(
        doc_headers=[
            order(1, op=550, partner_id=1),
            order(2, op=550, partner_id=2),
            order(3, partner_id=2, **CANCELLED),
        ],
        doc_lines=[line(1, 1, 5, usage="D"), line(1, 2, None), line(2, 1, 5)],
        partners=[
            partner(n, name="Ana ", street_code=n, district_code=1, city_code=1)
            for n in (1, 2)
        ],
        code_lists=[
            code("STREET", 1, name="Rua A "),
            code("DISTRICT", 1),
            code("CITY", 1, tag="sp"),
        ],
    )
    columns = ("doc_id", "name", "street", "state")
    assert values(customers.product_mailing_list(spark, source), *columns) == [
        (1, "Ana", "Rua A", "SP")
    ]
    assert values(customers.document_customers(spark, source), *columns) == [
        (3, "Ana", None, "SP")
    ]


@pytest.fixture
def buyers(shop) -> str:
    """Build a dataset where partner 1 passes all campaign filters and the others each fail one."""
    defaults = {"opted_in": True, "email": "a@shop.example"}
    order_overrides = {
        2: {"payment_status": None},
        3: {"op": 503},
        7: {"payment_status": "X"},
    }
    partner_overrides = {4: {"opted_in": None}, 5: {"email": "NONE@shop.example "}}
    return shop(
        doc_headers=[
            *(
                order(n, partner_id=n, **order_overrides.get(n, {}))
                for n in range(1, 8)
            ),
            order(8, partner_id=1, doc_date="2017-05-01"),
        ],
        doc_lines=[
            line(n, 1, 9, usage="D" if n in (6, 8) else "R") for n in range(1, 9)
        ],
        partners=[
            partner(n, **defaults | partner_overrides.get(n, {})) for n in range(1, 8)
        ],
        products=[product(9, name="Yarn")],
    )


def test_audience_base_includes_non_contactable_buyers(spark, buyers):
    assert values(customers.audience_base(spark, buyers).drop("product_id")) == [
        (1, 500, True, "2017-05-01", True, True, True),
        (2, 500, False, "2017-03-10", True, True, True),
        (3, 503, True, "2017-03-10", True, True, True),
        (4, 500, True, "2017-03-10", True, False, True),
        (5, 500, True, "2017-03-10", True, True, False),
        (6, 500, True, "2017-03-10", False, True, True),
    ]


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({"search": "yarn", "unpaid": True}, [1, 2, 6]),
        ({"paid": False, "unpaid": True}, [2]),
        ({"operations": [503]}, [3]),
        ({"opted_in_only": False, "loose_items_only": True}, [1, 4]),
        ({"with_email_only": False}, [1, 5, 6]),
        ({"scope": Scope(Period(date(2017, 4, 1)))}, [1]),
        ({"product_id": 8}, []),
    ],
)
def test_campaign_audience_filters_apply_independently(spark, buyers, choice, expected):
    audience_df = customers.campaign_audience(spark, buyers, **choice)
    assert values(audience_df, "partner_id") == [(n,) for n in expected]


def test_cancelled_subscriber_state_does_not_mask_other_current_states(spark, shop):
    states = [
        {"state": 6},
        {"state": 2},
        {"state": 2},
        {"state": None},
        {"state": 3, "ended_at": "2017-01-01"},
    ]
    account = {"access_level": 3, "access_states": states}
    source = shop(
        partners=[
            partner(1, access_expires_at="2030-01-01", **account),
            partner(2, **account),
        ]
    )
    assert values(
        customers.subscriber_anomalies(spark, source), "partner_id", "state"
    ) == [(1, 2)]


def test_upcoming_slot_warnings_prioritize_no_stock_over_not_listed(spark, shop):
    slots = [
        slot("2017-12-20", "planejado", campaign_type="sale"),
        slot("2017-12-20", "cancelado", campaign_type="sale"),
        slot("2017-12-21", "P", campaign_type="merchan"),
    ]
    source = shop(
        products=[
            product(
                n, tv_slots=slots, listings=[{"store_code": store, "listed": "não"}]
            )
            for n, store in ((1, 0), (2, 1), (3, 2))
        ],
        stock_levels=[stock(2, 1), stock(3, 1)],
    )
    readiness_df = media.media_readiness(spark, source)
    assert values(readiness_df, "product_id", "slot_no", "warning") == [
        (1, 1, "no_stock"),
        (2, 1, "not_listed"),
        (3, 1, None),
    ]
    schedule_df = media.media_schedule(spark, source).filter("product_id = 1")
    assert values(schedule_df, "day", "slot_no", "status") == [
        ("2017-12-20", 1, "P"),
        ("2017-12-21", 3, "P"),
    ]


def test_duplicate_sponsor_entries_count_slot_once_and_sum_metrics(spark, shop):
    sponsors = [
        {"brand": "acme", "mentions": 2, "sold": 1},
        {"brand": "ACME ", "mentions": 3},
    ]
    slots = [
        slot(day, "C", channel="tv", sponsors=sponsors) for day in ("2017-11-30", None)
    ]
    source = shop(products=[product(1, tv_slots=slots)])
    assert values(media.sponsor_exposure(spark, source)) == [
        ("2017-11-01", "TV", "ACME", 1, 5, 1, 0, 0)
    ]
    assert values(media.sponsor_slots(spark, source), "slot_no", "mentions") == [(1, 5)]


def test_media_frequency_propagates_kit_slots_to_components(spark, shop):
    slots = [
        slot("2017-12-09", "R"),
        slot("2017-12-08", "R"),
        slot("2017-12-14", "P"),
        slot("2017-12-13", "P"),
        slot("2017-12-23", "P"),
    ]
    source = shop(
        products=[product(1, tv_slots=slots), product(2)],
        kit_components=[make_component(1, n, 1) for n in (1, 2, 3)],
    )
    actual = values(media.media_frequency(spark, source).filter("days <= 15"))
    expected_counts = [
        ("aired", 7, 1),
        ("aired", 15, 2),
        ("planned", 7, 1),
        ("planned", 15, 2),
    ]
    assert actual == [(n, *row) for n in (1, 2) for row in expected_counts]
