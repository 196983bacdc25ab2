"""Test that jobs avoid redundant scans of large tables and still handle edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.large_tables import BROADCAST_THRESHOLD
from tests.plan_guard import guarded_writes
from tests.scans import counted_scans
from tests.shops import CANCELLED, line, order, have_same_rows, values
from tillwork import Tables, ops
from tillwork.maintenance.change_capture import record_document_changes
from tillwork.maintenance.datasets import load_document_tables
from tillwork.maintenance.invoices import repair_invoices_without_freight
from tillwork.maintenance.partners import (
    merge_duplicate_partners,
    order_customer_candidates,
)
from tillwork.maintenance.reservations import reopen_orders
from tillwork.operators import diffs
from tillwork.operators.bitmaps import filter_by_bitmaps
from tillwork.operators.checkpoints import materialize
from tillwork.sources.change_sets import ChangeSets, diff_releases
from tillwork.sources.schemas import DOCUMENT_KEYS

pytestmark = pytest.mark.usefixtures("two_partitions")

REJECTED_INVOICE = {"op": ops.INVOICE, "freight": 5, "einvoice_status": "E"}
FREIGHT_TAX = [
    {"tax": 1, "incidence": 3, "base": 5, "rate": 18},
    {"incidence": 1, "rate": 10},
]


@pytest.fixture
def large_documents(configure):
    """Lower the broadcast threshold so a few ids can be broadcast but a document file cannot."""
    configure(BROADCAST_THRESHOLD, 4000)


@pytest.fixture
def ailing_shop(shop):
    """Dataset with duplicate partner 2, reversed orders 1 and 2, and rejected invoices 4 and 5."""
    # The tax ids are synthetic.
    return shop(
        partners=[
            {"partner_id": n, "tax_id": "111" if n < 3 else None} for n in (1, 2, 3)
        ],
        doc_headers=[
            order(1, is_open=False, partner_id=2),
            order(2, is_open=False, source_doc_id=1),
            order(3, source_doc_id=2, partner_id=2, doc_date=None),
            order(4, **REJECTED_INVOICE),
            order(5, **REJECTED_INVOICE),
            order(6, partner_id=3, doc_date="2017-01-05"),
        ],
        doc_lines=[
            line(1, 1, 9, delivered=1),
            line(1, 2, None, delivered=0, is_open=True),
            line(4, 1, 9, icms_base=10, taxes=FREIGHT_TAX),
            line(4, 2, 8, unit="kt ", icms=2),
            line(6, 1, 9),
        ],
        order_events=[{"order_number": n, "code": "R"} for n in (1, 1, 2, None)],
    )


@pytest.mark.usefixtures("large_documents")
@pytest.mark.parametrize("is_landed", [False, True])
def test_change_capture_reuses_updated_rows_without_rescanning(
    spark, ailing_shop, out, is_landed
):
    if is_landed:
        load_document_tables(spark, ailing_shop, out)
    record_document_changes(spark, out if is_landed else ailing_shop, out)
    changed_ids_by_job = {
        merge_duplicate_partners: [(1,), (3,)],
        repair_invoices_without_freight: [(4,), (5,)],
        reopen_orders: [(1,), (2,), (3,)],
    }
    for job, doc_ids in changed_ids_by_job.items():
        previous_tables = Tables(spark, out)
        before = previous_tables.paths()
        with counted_scans() as scans, guarded_writes():
            job(spark, out, out_dir=out)
        tables = Tables(spark, out)
        recorded = ChangeSets(tables)[-1:]
        expected = diff_releases(spark, before, tables.paths())
        assert values(recorded.rows("doc_headers"), "doc_id") == doc_ids
        for table in DOCUMENT_KEYS:
            assert have_same_rows(recorded.net(table), expected[table]), (job, table)
            if not is_landed and before[table] != tables.paths()[table]:
                assert scans.of(tables, table) == 0
        # One scan to find the updated lines, and one to rewrite their partitions.
        assert scans.of(previous_tables, "doc_lines") <= 2


def test_small_table_changes_match_full_diff_with_duplicate_and_null_keys(
    spark, shop, out
):
    source = shop(
        doc_headers=[
            order(1, is_open=False),
            order(1, is_open=False),
            order(2),
            order(2, total=1),
        ],
        doc_lines=[line(1, 1, 9), line(1, None, 9), line(2, None, 9), line(None, 1, 9)],
    )
    record_document_changes(spark, source, out)
    before = Tables(spark, out).paths()
    reopen_orders(spark, out, spark.sql("SELECT 1L AS doc_id"), out)
    tables = Tables(spark, out)
    for table, diff in diff_releases(spark, before, tables.paths()).items():
        assert have_same_rows(ChangeSets(tables).net(table), diff), table


@pytest.mark.usefixtures("large_documents")
def test_order_customer_candidates_scans_events_once(spark, shop):
    orders = [(1, None), (1, None), (2, None), (3, None), (4, 7), (None, None)]
    events = [(2, 12), (2, 12), (2, 13), (2, None), (3, 14), (4, 12), (None, 12)]
    source = shop(
        partners=[{"partner_id": n} for n in (7, 8, 8)],
        order_control=[
            {
                "order_ref": str(n),
                "order_number": order_number,
                "partner_id": partner_id,
            }
            for n, (order_number, partner_id) in enumerate(orders)
        ],
        doc_headers=[
            *(order(10, order_number=1, partner_id=n) for n in (7, 7, None, 9)),
            order(11, order_number=None, partner_id=7),
            order(12, partner_id=8, **CANCELLED),
            order(13, partner_id=7, **CANCELLED),
            order(14, partner_id=7),
            order(15, order_number=2, partner_id=7),
        ],
        order_events=[
            {"order_number": n, "doc_id": doc_id, "code": "p "} for n, doc_id in events
        ],
    )
    with counted_scans() as scans:
        actual = values(order_customer_candidates(spark, source))
    assert actual == [
        (1, 7, "live"),
        (2, 7, "live"),
        (2, 8, "cancelled"),
        (2, 8, "cancelled"),
    ]
    tables = Tables(spark, source)
    assert scans.of(tables, "order_events") == scans.of(tables, "order_control") == 1
    assert scans.of(tables, "doc_headers") <= 3


@pytest.mark.parametrize(
    "limit", [-1, 1000, 20_000], ids=["shuffle", "bitmaps", "broadcast"]
)
def test_diff_rows_sizes_changed_ids_once_for_both_snapshots(
    spark, configure, monkeypatch, limit
):
    def make_snapshot(value, edge_case_rows):
        df = spark.range(10, 20_000).selectExpr(
            "id", "1 AS no", f"IF(id < 110, {value}, 0) AS v"
        )
        return materialize(df.union(spark.sql(f"VALUES {edge_case_rows}")))

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    old = make_snapshot(
        1,
        "(NULL, 1, 1), (1, 1, 1), (1, 1, 1), (2, NULL, 1), (3, 1, NULL), (4, 1, NULL)",
    )
    new = make_snapshot(
        2, "(NULL, 1, 2), (1, 1, 2), (2, NULL, 2), (3, 1, NULL), (4, 1, 4)"
    )
    materialized = []
    monkeypatch.setattr(diffs, "materialize", materialize_spy)
    configure(BROADCAST_THRESHOLD, limit)
    with counted_scans() as scans:
        diff = materialize(diffs.diff_rows(old, new, ["id", "no"]))
    edge_cases = [
        (1, "update"),
        (1, "update"),
        (2, "delete"),
        (2, "insert"),
        (4, "update"),
    ]
    assert values(diff, "id", "action") == [
        *edge_cases,
        *((n, "update") for n in range(10, 110)),
    ]
    assert scans.of_frame(materialized[0]) <= 5
    # One scan for row hashes and one for full rows; a shuffle join adds one to detect hot keys.
    assert scans.of_frame(old) == scans.of_frame(new) == (3 if limit < 0 else 2)
    assert diffs.diff_rows(old, old, ["id", "no"]).isEmpty()


def test_bitmap_filter_is_pushed_down_below_joins_and_projections(spark):
    lines = materialize(spark.sql("VALUES (1), (1), (2), (-70), (NULL) AS lines(id)"))
    headers = materialize(
        spark.sql("VALUES (1, 5), (2, 6), (-70, NULL) AS headers(id, rate)")
    )
    facts = lines.join(headers.hint("merge"), "id", "left").withColumn(
        "rate", F.col("rate") * 2
    )
    ids = spark.sql("VALUES (1L), (1L), (-70L), (NULL) AS ids(id)")
    filtered = filter_by_bitmaps(facts, ids, "id", "left_semi")
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Join LeftSemi")
    assert all(
        "strategy=broadcast" in node for node in plan.splitlines() if "LeftSemi" in node
    )
    assert values(filtered) == [(-70, None), (1, 10), (1, 10)]
