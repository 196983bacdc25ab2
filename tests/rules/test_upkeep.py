"""Tests for maintenance jobs against hand-calculated results. All personal data is fictional."""

from __future__ import annotations

from datetime import date

import pytest

from tests.shops import (
    CANCELLED,
    FIRST_VERSION,
    code,
    make_component,
    event,
    line,
    order,
    make_parcel,
    partner,
    product,
    stock,
    values,
)
from tillwork import Period, Scope, Tables
from tillwork.maintenance import (
    addresses,
    datasets,
    nightly,
    partners,
    statistics,
    storefronts,
)
from tillwork.maintenance.document_changes import apply_document_changes
from tillwork.maintenance.partners import consolidate_subscriber_accounts
from tillwork.maintenance.references import audit_references
from tillwork.maintenance.validation import validate_stores
from tillwork.reports.finance.ledger import income_statement
from tillwork.reports.fulfilment.after_sales import order_lines


def test_postcode_takes_precedence_over_city_name_and_new_locations_get_codes(
    spark, shop
):
    raw_addresses = [
        {"postcode": "01000", "city": "Santos", "state": "SP", "street": "rua b"},
        {"city": "santos ", "state": "sp", "street": "Rua A"},
        {"city": "Santos", "state": "RJ", "street": "RUA B "},
        {"city": "Santos", "street": " "},
        {"street": "Rua C", "is_pending": False},
    ]
    source = shop(
        signups=[
            {"subscription_id": n, **address}
            for n, address in enumerate(raw_addresses, 1)
        ],
        code_lists=[
            code("POSTCODE", 1, name="01000", parent_code=3),
            code("CITY", 5, name="SANTOS", tag="SP"),
        ],
    )
    assert values(addresses.conform_signup_addresses(spark, source)) == [
        (1, 3, None, 1),
        (2, 5, None, 2),
        (3, 6, None, 1),
        (4, None, None, None),
    ]


def test_duplicate_partners_match_transitively_on_non_blank_tax_id_or_name(spark, shop):
    people = [
        ("Ana", "1.2"),
        ("Bia", "12"),
        ("BIA ", "3"),
        ("Bía", "-"),
        (" ", "-"),
        ("", None),
    ]
    source = shop(
        partners=[
            partner(n, name=name, tax_id=tax_id)
            for n, (name, tax_id) in enumerate(people, 1)
        ]
    )
    assert values(partners.find_duplicate_partner_groups(spark, source)) == [
        (n, 1, 3) for n in (1, 2, 3)
    ]


def test_customer_backfill_prefers_live_over_cancelled_documents(spark, shop, out):
    source = shop(
        order_control=[
            make_parcel("a", 1),
            make_parcel("b", 2),
            make_parcel("c", 1, partner_id=9),
        ],
        doc_headers=[
            order(1, partner_id=5),
            order(2, partner_id=77),
            order(3, partner_id=4, **CANCELLED),
        ],
        order_events=[event(1, "P", doc_id=3)] * 2,
        partners=[partner(4), partner(5)],
    )
    assert values(partners.order_customer_candidates(spark, source)) == [
        (1, 4, "cancelled"),
        (1, 5, "live"),
    ]
    assert values(partners.backfill_order_customers(spark, source, out_dir=out)) == [
        ("a", 1, 5, "live", 2),
        ("b", 2, None, None, 0),
    ]
    assert values(Tables(spark, out)["order_control"], "partner_id") == [
        (None,),
        (5,),
        (9,),
    ]


def test_missing_days_are_forward_filled_from_previous_snapshot_even_if_null(
    spark, shop
):
    snapshots = [(1, "01 08:00", 4), (1, "01 20:00", 5), (1, "03", None), (2, "04", 9)]
    source = shop(
        code_lists=[
            code("STATISTIC", n, f"2017-12-{ts}", amount=value)
            for n, ts, value in snapshots
        ]
    )
    assert values(statistics.carry_forward_statistics(spark, source)) == [
        (1, "2017-12-01", 5, "2017-12-01"),
        (1, "2017-12-02", 5, "2017-12-01"),
        (1, "2017-12-03", None, "2017-12-03"),
        (1, "2017-12-04", None, "2017-12-03"),
        (2, "2017-12-04", 9, "2017-12-04"),
    ]


def test_access_state_end_date_is_exclusive(spark, shop):
    def make_account(partner_id: int, day: int, *states: tuple[int | None, str | None]):
        history = [
            {"state": state, "ended_at": end and f"2017-12-{end}"}
            for state, end in states
        ]
        return partner(
            partner_id, registered_at=f"2017-12-{day} 18:00", access_states=history
        )

    source = shop(
        partners=[
            make_account(
                1,
                12,
                (7, None),
                (None, None),
                (1, "14 08:00"),
                (9, "14 09:00"),
                (8, "01"),
            ),
            make_account(2, 13, (1, "15")),
            make_account(3, 16, (1, None)),
        ]
    )
    assert values(
        statistics.rebuild_subscriber_statistics(spark, source).drop("access_level")
    ) == [
        ("2017-12-12", 1, 1),
        ("2017-12-13", 1, 2),
        ("2017-12-14", None, 1),
        ("2017-12-14", 1, 1),
        ("2017-12-15", None, 1),
    ]


def test_duplicate_prefix_check_ignores_deleted_stores(spark, shop):
    prefixes = ["ab", "AB ", "cd", "", None, "çé"]
    stores = [code("STORE", n, tag=prefix) for n, prefix in enumerate(prefixes, 1)]
    source = shop(
        code_lists=[*stores, code("STORE", 7, tag="cd", code_group="deleted")]
    )
    assert values(validate_stores(spark, source)) == [
        (1, "prefix_shared", "AB"),
        (2, "prefix_shared", "AB"),
        (4, "prefix_length", ""),
        (7, "deleted", "CD"),
    ]


def test_stock_change_propagates_to_kits_and_never_synced_products(spark, shop, out):
    sync_state = {"available": 99, "modified_at": "2017-12-01"}
    source = shop(
        products=[
            product(1, sync=sync_state),
            product(2, sync=sync_state),
            product(3, sync=sync_state, may_go_negative=True),
            product(4),
            product(5, unit="KT", sync={"available": 99}),
        ],
        kit_components=[make_component(5, 2, 2)],
        stock_levels=[stock(1, 5, 1), stock(2, 0, 3)],
        doc_headers=[
            order(1, changed_at="2017-12-02", **CANCELLED),
            order(2, changed_at="2017-12-01"),
        ],
        doc_lines=[line(1, 1, 1), line(1, 2, 3), line(1, 3, 4), line(2, 1, 2)],
    )
    assert values(storefronts.propagate_stock_changes(spark, source, out)) == [
        (1, "2017-12-02 00:00:00", 99, 4),
        (5, "2017-12-01 00:00:00", 99, -2),
    ]
    assert storefronts.propagate_stock_changes(spark, out, out).isEmpty()


def test_audit_distinguishes_null_from_orphaned_references(spark, shop, out):
    source = shop(
        doc_headers=[
            order(1, op_version=FIRST_VERSION),
            order(2, op_version="2015-01-01"),
            order(3),
        ],
        doc_lines=[line(1, 1, 5), line(1, 2, 6), line(1, 3, 6), line(1, 4, None)],
        products=[product(5)],
        code_lists=[code("OPERATION", 500)],
    )
    audit = {
        ref: counts for ref, *counts in values(audit_references(spark, source, out))
    }
    assert len(audit) == 17
    assert audit["doc_lines.product_id"] == [4, 1, 2, 1]
    assert audit["doc_headers.op_version"] == [3, 1, 1, 1]
    assert audit["order_events.order_ref"] == [0, 0, 0, 0]
    assert values(Tables(spark, out)["missing_references"]) == [
        ("doc_headers.op_version", "{500, 2015-01-01 00:00:00}", 1),
        ("doc_lines.product_id", "6", 2),
    ]


def test_change_set_replaces_whole_documents_and_moves_them_between_partitions(
    spark, shop, out
):
    source = shop(
        doc_headers=[
            order(1, total=1, doc_date="2017-01-05"),
            order(2, total=2),
            order(3, total=3),
        ],
        doc_lines=[
            line(n, line_no, 9, amount=1) for n in (1, 2, 3, 4) for line_no in (1, 2)
        ],
    )
    changes = shop(
        doc_headers=[
            order(2, total=20, doc_date="2017-04-01"),
            order(3, total=3, **CANCELLED),
            order(4),
        ],
        doc_lines=[
            line(2, 1, 9, amount=20, usage="r "),
            line(3, 1, 9, amount=3),
            line(5, 1, 9),
        ],
    )
    datasets.load_document_tables(spark, source, out)
    january_path = Tables(spark, out).paths()["doc_lines"][0]
    first_run = values(apply_document_changes(spark, out, changes, out))
    assert first_run == [
        (1, "keep", "live", 1, 2, 2),
        (2, "update", "live", 20, 1, 20),
        (3, "archive", "archive", 3, 1, 3),
        (4, "insert", "live", None, 0, 0),
    ]
    unchanged_path, *new_paths = Tables(spark, out).paths()["doc_lines"]
    assert unchanged_path == january_path
    assert [path.rpartition("destination=")[2] for path in new_paths] == [
        "archive/month=2017-03-01",
        "live/month=2017-04-01",
    ]
    assert values(
        order_lines(spark, out, Scope(Period(date(2017, 3, 1)))), "doc_id"
    ) == [(2,)]
    assert Tables(spark, out)["quarantined_lines"].isEmpty()

    published_paths = Tables(spark, out).paths()
    second_run = values(apply_document_changes(spark, out, changes, out))
    assert second_run == [(doc_id, "keep", *rest) for doc_id, _, *rest in first_run]
    assert Tables(spark, out).paths() == published_paths


def test_account_consolidation_preserves_all_states_and_payments(spark, shop, out):
    def make_access_history(*amounts: float) -> dict:
        return {
            "access_states": [{"state": int(amount)} for amount in amounts],
            "access_payments": [
                {
                    "method": "SLIP",
                    "paid_at": "2017-05-01" if amount < 9 else None,
                    "amount": amount,
                }
                for amount in amounts
            ],
        }

    expiring_access = {"access_level": 3, "access_expires_at": "2019-01-01"}
    source = shop(
        partners=[
            partner(4, tax_id="1-1", **expiring_access, **make_access_history(1, 9)),
            partner(1, tax_id="11", access_expires_at="2018-01-01"),
            partner(3, tax_id="1.1", access_level=2, **make_access_history(2, 1)),
            partner(
                5, tax_id="22", access_expires_at="2018-01-01", **make_access_history(5)
            ),
            partner(6, tax_id="22"),
            partner(7),
        ],
        doc_headers=[order(1, partner_id=4)],
    )
    assert values(consolidate_subscriber_accounts(spark, source, out_dir=out)) == [
        (1, 3, 2, None, 4, 4, 4),
        (5, 2, None, "2018-01-01 00:00:00", 1, 1, 5),
        (7, 1, None, None, 0, 0, 0),
    ]
    merged_tables = Tables(spark, out)
    survivor_df = merged_tables["partners"].filter("partner_id = 1")
    assert values(survivor_df, "access_states.state") == [([2, 1, 1, 9],)]
    assert values(merged_tables["doc_headers"], "partner_id") == [(1,)]
    assert values(income_statement(spark, out)) == values(
        income_statement(spark, source)
    )

    consolidate_subscriber_accounts(spark, out, out_dir=out)
    assert Tables(spark, out).paths() == merged_tables.paths()

    pairs_df = spark.sql("VALUES (3, 4), (5, 3) AS pairs(partner_id, survivor_id)")
    merged_df = consolidate_subscriber_accounts(spark, source, pairs_df).filter(
        "members > 1"
    )
    assert values(merged_df) == [(4, 3, 3, "2019-01-01 00:00:00", 5, 5, 9)]


def test_nightly_steps_are_chained_and_published_atomically(
    spark, shop, out, monkeypatch
):
    closed_fields = {
        "is_open": False,
        "doc_date": "2017-12-01",
        "op_version": FIRST_VERSION,
    }
    source = shop(
        signups=[
            {"subscription_id": 1, "name": "Caio", "quantity": 1, "is_pending": False}
        ],
        partners=[
            partner(1, name="Ana", tax_id="1.1"),
            partner(2, name="Bia", tax_id="11"),
        ],
        doc_headers=[
            order(1, partner_id=2, **closed_fields),
            order(2, op=550, freight=5, einvoice_status="R"),
        ],
        doc_lines=[line(1, 1, 9, quantity=2)],
        order_events=[event(1, "R")],
        order_control=[make_parcel("a", 1), make_parcel("b", 7, partner_id=2)],
        products=[product(9, author_id=2)],
        stock_levels=[stock(9, 5, reserved=1)],
        code_lists=[code("OPERATION", 500, tag="R")],
    )

    def fail_import(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(nightly, "import_subscriptions", fail_import)
        nightly.nightly_maintenance(spark, source, out_dir=out)
    assert Tables(spark, out).paths() == {}

    log_df = nightly.nightly_maintenance(spark, source, out_dir=out)
    assert values(log_df, "step_no", "changed") == [(n, 1) for n in range(1, 8)]
    published_tables = Tables(spark, out)
    assert values(published_tables["order_control"], "partner_id") == [(1,), (1,)]
    assert values(published_tables["products"], "author_id") == [(1,)]
    assert values(published_tables["stock_levels"], "on_hand", "reserved") == [(7, 2)]
    assert (
        values(nightly.nightly_maintenance(spark, out, out_dir=out), "changed")
        == [(0,)] * 7
    )
    for name in nightly.NIGHTLY_TABLES:
        assert Tables(spark, out).paths()[name] == published_tables.paths()[name], name
