"""Tests for storefront feeds, product change validation, entity labels and unit conversion."""

from __future__ import annotations

from random import Random

import pytest

from tests.shops import (
    append_table_file,
    cost,
    event,
    make_history_entry,
    line,
    order,
    partner,
    product,
    stock,
    values,
)
from tillwork import Tables
from tillwork.maintenance import storefront_feeds
from tillwork.maintenance.storefront_feeds import (
    publish_storefront_feeds,
    read_store_feed,
)
from tillwork.maintenance.validation import (
    RuleViolation,
    screen_product_changes,
    validate_product_variants,
)
from tillwork.reports.finance.ledger import income_statement
from tillwork.reports.fulfilment.alerts import due_mailouts_alert
from tillwork.reports.margins.documents import order_margin
from tillwork.reports.margins.merchandise import product_margin
from tillwork.reports.marketing.catalog import entity_labels


def listing(
    store_code: int | None, listed: str = "S", percent: float | None = 50
) -> dict:
    return {
        "store_code": store_code,
        "listed": listed,
        "price": 9.9,
        "stock_percent": percent,
    }


def make_variant(
    product_id: int, parent_id: int | None, name: str | None = "Fio", **overrides
) -> dict:
    return (
        product(product_id, parent_id=parent_id, name=name, is_variant=True) | overrides
    )


def test_publishes_each_change_exactly_once_per_store(spark, shop, out, monkeypatch):
    sync_state = {"modified_at": "2017-12-01"}
    source = shop(
        products=[
            product(
                1,
                sync=sync_state,
                listings=[*map(listing, (1, 2, None)), listing(2, "N")],
            ),
            product(2, sync={}, listings=[listing(1, "sim ", None)]),
            product(
                3, sync={"stock_dirty": True}, listings=[listing(1)], is_active=False
            ),
            product(4, sync={"product_dirty": True}),
            product(5, sync=sync_state, listings=[listing(1)]),
        ],
        doc_headers=[order(1, changed_at="2017-12-05")],
        doc_lines=[line(1, 1, 1)],
        stock_levels=[stock(1, 7.9), stock(2, 5)],
        product_history=[
            make_history_entry(2, "IMAGE", "2017-12-02"),
            make_history_entry(5, "IMAGE", "2017-11-01"),
        ],
    )

    def simulate_failure(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storefront_feeds, "renewed_sync_times", simulate_failure)
        publish_storefront_feeds(spark, source, out)
    assert Tables(spark, out).paths() == {}

    assert values(publish_storefront_feeds(spark, source, out)) == [
        (1, 1, "stock", 3, 9.9),
        (1, 2, "product", 0, 9.9),
        (1, 3, "withdraw", 0, None),
        (2, 1, "withdraw", 0, None),
    ]
    assert values(Tables(spark, out)["products"], "product_id", "sync.*") == [
        (1, 7.9, False, False, "2017-12-05 00:00:00"),
        *((n, None, False, False, None) for n in (2, 3, 4)),
        (5, None, None, None, "2017-12-01 00:00:00"),
    ]
    assert publish_storefront_feeds(spark, out, out).isEmpty()

    # This late-arriving edit predates the published stock change but must still be published.
    append_table_file(
        source, "product_history", [make_history_entry(1, "CROSS_SELL", "2017-12-03")]
    )
    publish_storefront_feeds(spark, out, out)
    tables = Tables(spark, out)
    assert values(read_store_feed(tables, 2), "feed_no", "product_id") == [
        (1, 1),
        (2, 1),
    ]
    assert values(read_store_feed(tables, 1, after=1)) == [(2, 1, 1, "product", 3, 9.9)]


def test_rejects_change_that_invalidates_related_variant_and_persists_fix(spark, shop):
    source = shop(
        products=[
            make_variant(1, 1),
            make_variant(2, 1),
            make_variant(8, 7),
            make_variant(9, None),
        ]
    )

    def create_products_df(*products: dict):
        return Tables(spark, shop(products=products))["products"]

    renamed_df = create_products_df(
        make_variant(1, 1, "Lã"), make_variant(9, None, "Lã")
    )
    parent_df = create_products_df(make_variant(7, 7))
    violations_df = screen_product_changes(spark, source, renamed_df)
    assert values(violations_df) == [(2, "name_differs", "new", False)]
    original_path = Tables(spark, source).paths()["products"]
    with pytest.raises(RuleViolation, match="2 breaks name_differs"):
        screen_product_changes(spark, source, renamed_df, store=True, out_dir=source)
    assert Tables(spark, source).paths()["products"] == original_path
    assert values(Tables(spark, source)["new_variant_violations"]) == [
        (2, "name_differs", False)
    ]

    violations_df = screen_product_changes(
        spark, source, parent_df, store=True, out_dir=source
    )
    assert values(violations_df) == [(8, "parent_not_self_linked", "mended", False)]
    assert Tables(spark, source)["products"].count() == 5
    with pytest.raises(ValueError, match="different rows for product 1"):
        screen_product_changes(
            spark, source, create_products_df(make_variant(1, 1), make_variant(1, 2))
        )


def test_incremental_validation_matches_full_validation_diff(spark, shop, as_if_large):
    rng = Random(4)

    def make_random_variant(product_id: int) -> dict:
        return make_variant(
            product_id,
            rng.choice([None, product_id, rng.randint(1, 320), product_id // 5 * 5]),
            rng.choice(["Fio", "fio ", "Lã", None]),
            is_variant=rng.choice([True, True, False, None]),
        )

    before = {n: make_random_variant(n) for n in range(1, 300)} | {
        n: make_variant(n, 400) for n in range(400, 450)
    }
    upserts = {n: make_random_variant(n) for n in rng.sample(range(1, 320), 40)} | {
        450: make_variant(450, 400)
    }
    after = before | upserts
    before_source, after_source, upsert_source = (
        shop(products=rows.values()) for rows in (before, after, upserts)
    )
    violations_before, violations_after = (
        set(values(validate_product_variants(spark, source)))
        for source in (before_source, after_source)
    )

    actual = values(
        screen_product_changes(
            spark, before_source, Tables(spark, upsert_source)["products"]
        )
    )
    assert actual == sorted(
        (
            *violation,
            "new" if violation in violations_after else "mended",
            violation[0] in upserts,
        )
        for violation in violations_before ^ violations_after
    )
    assert len({rule for _, rule, *_ in actual}) == 8


def test_builds_labels_for_partners_products_and_events(spark, shop):
    source = shop(
        partners=[partner(1, name=" Ana  "), partner(2)],
        products=[
            product(1, name="Fio ", complement="azul ", brand="lux "),
            product(2, name="Fio ", brand="Lux"),
            product(3, complement="azul", brand="Lux"),
            product(4, name="Fio"),
        ],
        order_events=[event(1, "x "), event(2, "X"), event(3, "i"), event(4, None)],
    )
    assert values(
        entity_labels(spark, source, event_labels={"I": "printed", "t": "posted"})
    ) == [
        ("event", "I", "printed"),
        ("event", "T", "posted"),
        ("event", "X", None),
        ("partner", "1", " Ana"),
        ("partner", "2", None),
        ("product", "1", "Fio azul [LUX]"),
        ("product", "2", "Fio [LUX]"),
        ("product", "3", None),
        ("product", "4", None),
    ]
    assert values(entity_labels(spark, source, "product", ["2", "i"]), "label") == [
        ("Fio [LUX]",)
    ]
    assert values(entity_labels(spark, source, keys=["n"]), "label") == [
        ("not shipped",)
    ]
    with pytest.raises(ValueError, match="no labels for seller"):
        entity_labels(spark, source, "seller")


def test_cost_applies_unit_conversion_factor(spark, shop):
    source = shop(
        doc_headers=[order(1, total=100, freight=0)],
        doc_lines=[
            line(1, 1, 9, unit="CX", quantity=2),
            line(1, 2, 9),
            line(1, 3, 8, unit="CX"),
        ],
        products=[product(8), product(9)],
        product_history=[cost(8, 5), cost(9, 1.5)],
        unit_factors=[{"product_id": 9, "unit": "cx ", "factor": 12}],
    )
    assert values(order_margin(spark, source), "cost") == [(42.5,)]
    assert values(product_margin(spark, source), "product_id", "unit", "cost") == [
        (8, "CX", 5),
        (9, "CX", 36),
        (9, "UN", 1.5),
    ]
    cost_of_goods_df = income_statement(spark, source).filter("line = 'cost_of_goods'")
    assert values(cost_of_goods_df, "amount") == [(42.5,)]


def test_due_mailouts_alert_ignores_excluded_partners(spark, shop):
    source = shop(
        doc_headers=[
            order(n, op=508, partner_id=partner_id)
            for n, partner_id in enumerate((5, 6, None))
        ],
        doc_lines=[line(n, 1, 9, delivered=0) for n in range(3)],
        products=[product(9, category_code=500001, issue_date="2017-12-01")],
    )
    assert values(
        due_mailouts_alert(spark, source, excluded_partners=[5]), "documents"
    ) == [(2,)]
