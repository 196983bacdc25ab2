"""Tests the subscription import against a sequential reference. All personal data is fictional."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from unittest.mock import patch

import pytest

from tests.plan_guard import guarded_writes
from tests.shops import code, order, have_same_rows, values
from tests.unruly_shop import write_edge_case_shop
from tillwork import Tables
from tillwork.maintenance import customer_matching
from tillwork.maintenance.signups import normalize_signups
from tillwork.maintenance.subscriptions import import_subscriptions

CHANGED_TABLES = ("signups", "partners", "doc_headers", "doc_lines", "code_lists")


def make_signup(
    subscription_id: int, name: str | None, tax_id: str | None, **columns: object
) -> dict[str, object]:
    return {
        "subscription_id": subscription_id,
        "name": name,
        "tax_id": tax_id,
        "quantity": 1,
        **columns,
    }


def import_sequentially(tables: Tables) -> list[tuple]:
    partners = (
        tables["partners"]
        .select("partner_id", "tax_id", "name")
        .orderBy("partner_id")
        .collect()
    )
    headers = (
        tables["doc_headers"]
        .select("doc_id", "subscription_id", "cancelled_at")
        .collect()
    )
    imported_ids = {
        header.subscription_id for header in headers if header.cancelled_at is None
    }
    doc_id = max((header.doc_id for header in headers), default=0)

    def keys_match(left: str | None, right: str | None) -> bool:
        left, right = ((text or "").upper().rstrip(" ") for text in (left, right))
        return left == right != ""

    outcomes = []
    pending = tables["signups"].filter("is_pending IS NOT FALSE")
    for row in pending.orderBy("subscription_id").collect():
        if row.subscription_id in imported_ids or row.quantity is None:
            outcomes.append(
                (
                    row.subscription_id,
                    "skipped" if row.subscription_id in imported_ids else "rejected",
                    *[None] * 3,
                )
            )
            continue
        tax_id, name = (
            re.sub("[./-]", "", row.tax_id or ""),
            (row.name or "").upper()[:39],
        )
        matches = [p for p in partners if keys_match(p[1], tax_id)] or [
            p for p in partners if keys_match(p[2], name)
        ]
        if not matches:
            partners.append((partners[-1][0] + 1 if partners else 1, tax_id, name))
        doc_id += 1
        amount = (
            None
            if row.unit_price is None
            else (row.unit_price * row.quantity).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        outcome, partner = (
            ("matched", matches[0]) if matches else ("created", partners[-1])
        )
        outcomes.append((row.subscription_id, outcome, partner[0], doc_id, amount))
    return outcomes


def assert_matches_sequential_import(spark, source) -> set[str]:
    outcomes = sorted(map(tuple, import_subscriptions(spark, source).collect()))
    assert outcomes == import_sequentially(Tables(spark, source))
    return {outcome[1] for outcome in outcomes}


def test_matches_sequential_import_on_sample_tables(spark, sample):
    assert assert_matches_sequential_import(spark, sample) == {
        "skipped",
        "rejected",
        "matched",
        "created",
    }


@pytest.mark.usefixtures("as_if_large")
def test_matches_sequential_import_on_edge_cases_without_broadcasts(spark, tmp_path):
    assert (
        len(
            assert_matches_sequential_import(
                spark, write_edge_case_shop(tmp_path, seed=2)
            )
        )
        == 4
    )


def chain(first_id: int, length: int) -> list[dict[str, object]]:
    """Build sign-ups that alternately share a name or a tax ID with the previous sign-up."""
    ids = range(first_id, first_id + length)
    return [make_signup(n, f"Pessoa {n // 2}", f"{(n + 1) // 2}") for n in ids]


def test_resolves_long_and_disjoint_chains_and_skewed_name_in_one_parallel_pass(
    spark, shop
):
    signups = [
        *chain(0, 300),
        make_signup(300, None, "150"),
        make_signup(301, None, None),
        make_signup(302, " ", ""),
        *(row for n in range(30) for row in chain(1000 + 20 * n, 3 + n % 12)),
        *(make_signup(n, "Maria", str(n % 50 + 9000)) for n in range(2000, 2300)),
    ]
    mark_along_chains = customer_matching._mark_along_chains
    with (
        guarded_writes(),
        patch.object(
            customer_matching, "_mark_along_chains", wraps=mark_along_chains
        ) as mark_spy,
    ):
        assert_matches_sequential_import(spark, shop(signups=signups))
    assert mark_spy.call_count == 1


def test_resolves_signups_sharing_keys_with_multiple_earlier_rows(spark, shop):
    rng = Random(3)
    key_pairs = [
        (f"Pessoa {rng.randrange(40)}", str(rng.randrange(40))) for _ in range(120)
    ]
    assert_matches_sequential_import(
        spark, shop(signups=[make_signup(n, *pair) for n, pair in enumerate(key_pairs)])
    )


def test_signup_matched_by_name_does_not_propagate_its_tax_id(spark, shop):
    signups = [
        make_signup(1, "Ana", "1"),
        make_signup(2, "Bia", "1"),
        make_signup(3, "Ana", "1"),
        make_signup(4, "Caio", "9"),
    ]
    source = shop(
        signups=signups, partners=[{"partner_id": 50, "name": "ANA ", "tax_id": "9"}]
    )
    outcomes = values(
        import_subscriptions(spark, source), "subscription_id", "outcome", "partner_id"
    )
    assert outcomes == [
        (1, "matched", 50),
        (2, "created", 51),
        (3, "matched", 51),
        (4, "matched", 50),
    ]


def test_import_publishes_expected_rows_and_is_idempotent(spark, shop):
    address = {
        "street": "Rua Nova",
        "district": "centro",
        "city": "Vila Sã",
        "state": "xa",
        "phone": "(11)32345678",
    }
    source = shop(
        signups=[
            make_signup(
                1, "Ana", "123.4-5", quantity=3, unit_price=0.335, total=1.5, **address
            ),
            make_signup(2, "Ana Maria", "12345", street="Rua Outra", unit_price=10),
            make_signup(3, "Bia", "777"),
            make_signup(4, "Caio", "888", quantity=None, is_pending=True),
        ],
        doc_headers=[order(10, subscription_id=3)],
        partners=[{"partner_id": 50}],
        code_lists=[
            code("DISTRICT", 4, name="Centro "),
            code("STREET", 8, name="Rua Velha"),
            code("TERMS", 80),
            code("OPERATION", 574),
            code("OPERATION", 574, "2016-01-01"),
        ],
    )
    import_subscriptions(spark, source, out_dir=source)
    first_snapshot = Tables(spark, source)

    partner_columns = (
        "name",
        "tax_id",
        "person_type",
        "opted_in",
        "phone",
        "house_number",
        "city_code",
        "district_code",
        "street_code",
    )
    assert values(
        first_snapshot["partners"].filter("partner_id = 51"), *partner_columns
    ) == [("ANA", "12345", "F", True, "11  32345678", "S/N", 1, 4, 9)]
    new_codes = first_snapshot["code_lists"].filter("version = '2017-12-15'")
    assert values(new_codes, "kind", "code", "name", "tag") == [
        ("CITY", 1, "VILA SÃ", "XA"),
        ("STREET", 9, "RUA NOVA", None),
    ]
    new_headers = first_snapshot["doc_headers"].filter("op = 574")
    assert values(new_headers, "doc_id", "subscription_id", "partner_id", "total") == [
        (11, 1, 51, 1.5),
        (12, 2, 51, 10),
    ]
    shared_header_values = new_headers.select(
        "doc_date",
        "payment_status",
        "terms",
        "seller_code",
        "op_version",
        "terms_version",
    ).distinct()
    assert values(shared_header_values) == [
        ("2017-12-15", "E", 80, 371, "2016-01-01 00:00:00", "2014-01-01 00:00:00")
    ]
    assert values(
        first_snapshot["doc_lines"], "doc_id", "product_id", "quantity", "amount"
    ) == [
        (11, 19192, 3, 1.01),
        (12, 19192, 1, 10),
    ]
    assert values(first_snapshot["signups"], "subscription_id", "is_pending") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert values(first_snapshot["rejected_signups"], "name", "reason") == [
        ("Caio", "quantity is missing")
    ]

    assert values(
        import_subscriptions(spark, source, out_dir=source),
        "subscription_id",
        "outcome",
    ) == [(4, "rejected")]
    second_snapshot = Tables(spark, source)
    assert all(
        have_same_rows(first_snapshot.stored(name), second_snapshot.stored(name))
        for name in CHANGED_TABLES
    )


def test_normalization_truncates_text_and_formats_phones(spark, shop):
    raw_signup = make_signup(
        1, "é" * 45, "1.2/3-4 x", phone="(11)912345678 ", house_number="0 "
    )
    normalized_rows = values(
        normalize_signups(spark, shop(signups=[raw_signup])),
        "name",
        "tax_id",
        "phone",
        "house_number",
    )
    assert normalized_rows == [("É" * 39, "1234 x", "11  912345678", "S/N")]
