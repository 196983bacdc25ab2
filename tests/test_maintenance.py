"""Compare maintenance job output with the equivalent SQL updates run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import connect, build_from_clause
from tests.large_tables import treated_as_large
from tests.shops import append_table_file, code, line, order, stock, values
from tests.unruly_shop import write_edge_case_shop
from tillwork import Tables
from tillwork.maintenance import (
    datasets,
    invoices,
    partners,
    reservations,
    signups,
    statistics,
    storefronts,
)
from tillwork.maintenance.validation import (
    RuleViolation,
    require_valid_products,
    require_valid_stores,
    validate_product_variants,
)
from tillwork.plans.catalog import jobs
from tillwork.plans.expected_sql import build_expected_sql, read_job_sql
from tillwork.sources.schemas import BACK_OFFICE_SCHEMAS, SchemaError

CHANGE_SQL_BY_JOB = {
    job: statement
    for name, job in jobs().items()
    if (statement := read_job_sql(job, f"{name}_changes"))
}


@pytest.fixture(scope="module")
def unruly(spark, tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("unruly"), seed=3)


def diff_tables(database, tables: Tables) -> dict[str, list]:
    """Return a sample of the rows that differ between the snapshot and the database, by table."""
    mismatches = {}
    for name in BACK_OFFICE_SCHEMAS:
        columns = ", ".join(database.table(name).columns)
        published = f"SELECT {columns} {build_from_clause(tables.paths()[name])}"
        diff_sql = f"({published} EXCEPT ALL FROM {name}) UNION ALL (FROM {name} EXCEPT ALL {published})"
        if rows := database.sql(f"{diff_sql} ORDER BY 1, 2 LIMIT 2").fetchall():
            mismatches[name] = rows
    return mismatches


@pytest.mark.parametrize("job", CHANGE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_updates_and_is_idempotent(spark, unruly, tmp_path, job):
    database = connect(unruly, "TABLE")
    database.execute(f"CREATE TABLE result AS {build_expected_sql(job)}")
    database.execute(CHANGE_SQL_BY_JOB[job])

    job(spark, unruly, out_dir=tmp_path / "first")
    job(spark, tmp_path / "first", out_dir=tmp_path / "second")
    with treated_as_large(spark):
        job(spark, unruly, out_dir=tmp_path / "as_large")
    for run in ("first", "second", "as_large"):
        assert diff_tables(database, Tables(spark, tmp_path / run)) == {}, run
    changed_tables = diff_tables(database, Tables(spark, unruly))
    assert changed_tables
    Tables(spark, tmp_path / "second").check(*changed_tables)


def test_requeue_accepts_explicit_subscription_ids(spark, shop):
    source = shop(
        signups=[{"subscription_id": n, "is_pending": False} for n in (1, 2)],
        doc_headers=[order(9, subscription_id=1)],
    )
    subscription_ids = spark.sql("VALUES 1, 1, 7 AS chosen(subscription_id)")
    assert values(signups.requeue_lost_imports(spark, source, subscription_ids)) == [
        (1, True, True),
        (2, False, False),
    ]


def test_reopening_selected_order_twice_updates_stock_once(spark, shop):
    source = shop(
        doc_headers=[order(1, is_open=False)],
        doc_lines=[line(1, 1, 9, quantity=2), line(1, 2, 9, quantity=3)],
    )
    doc_ids = spark.sql("VALUES 1, 1 AS chosen(doc_id)")
    assert values(reservations.reopen_orders(spark, source, doc_ids, source)) == [
        (9, 1, 0, 5, 5, 5, "insert", False)
    ]
    assert reservations.reopen_orders(spark, source, doc_ids, source).isEmpty()
    assert values(Tables(spark, source)["stock_levels"], "on_hand", "reserved") == [
        (5, 5)
    ]


def test_invoice_repair_accepts_explicit_doc_ids(spark, shop):
    taxes = [
        {"tax": 1, "incidence": incidence, "base": 999, "rate": 12}
        for incidence in (0, 1, 3)
    ]
    source = shop(
        doc_headers=[order(1, op=550), order(2)],
        doc_lines=[
            line(1, n, 9, unit=unit, amount=100, icms_base=100, taxes=taxes)
            for n, unit in enumerate(("KT", "UN"))
        ],
    )
    repaired = invoices.repair_invoices_without_freight(
        spark, source, spark.sql("VALUES 1, 2 AS chosen(doc_id)")
    )
    assert values(repaired) == [(1, 100, 100, 18, 2, 12)]


def test_explicit_merge_pairs_resolve_transitively(spark, shop, out):
    source = shop(
        partners=[{"partner_id": n} for n in (1, 2, 3)],
        doc_headers=[order(7, partner_id=1)],
    )
    pairs = spark.sql("VALUES (1, 2), (2, 3), (3, 3) AS pairs(partner_id, survivor_id)")
    assert values(partners.merge_duplicate_partners(spark, source, pairs, out)) == [
        (1, 3, 1, 0),
        (2, 3, 0, 0),
    ]
    merged = Tables(spark, out)
    assert (
        values(merged["partners"], "partner_id")
        == values(merged["doc_headers"], "partner_id")
        == [(3,)]
    )


@pytest.mark.parametrize(
    ("pairs", "complaint"),
    [
        ("(1, 2), (1, 3)", "more than one survivor"),
        ("(1, 2), (2, 1)", "in a circle"),
        ("(1, 9)", "does not exist"),
    ],
)
def test_rejects_invalid_merge_pairs(spark, shop, pairs, complaint):
    source = shop(partners=[{"partner_id": n} for n in (1, 2, 3)])
    with pytest.raises(ValueError, match=complaint):
        partners.merge_duplicate_partners(
            spark,
            source,
            spark.sql(f"VALUES {pairs} AS pairs(partner_id, survivor_id)"),
        )


def test_document_load_partitions_by_destination_and_month_across_reruns(
    spark, shop, out
):
    headers = [order(1), order(2, cancelled_at="2017-04-01", doc_date=None)]
    source = shop(doc_headers=headers, doc_lines=[line(n, 1, 9) for n in (1, 2, 3)])

    def list_partition_dirs(table: str) -> list[str]:
        files = Tables(spark, out)[table].inputFiles()
        return sorted("/".join(path.split("/")[-3:-1]) for path in files)

    for input_dir in (source, source, out):
        datasets.load_document_tables(spark, input_dir, out)
        assert list_partition_dirs("doc_lines") == [
            "destination=archive/month=__HIVE_DEFAULT_PARTITION__",
            "destination=live/month=2017-03-01",
        ]
        assert list_partition_dirs("quarantined_lines") == [
            "destination=quarantine/month=__HIVE_DEFAULT_PARTITION__"
        ]
        assert values(Tables(spark, out)["quarantined_lines"], "doc_id") == [(3,)]


def test_document_load_writes_empty_tables_for_empty_input(spark, shop, out):
    assert datasets.load_document_tables(spark, shop(), out).isEmpty()
    assert Tables(spark, out).stored("doc_lines").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        invoices.repair_invoices_without_freight,
        reservations.reopen_orders,
        partners.merge_duplicate_partners,
    ],
)
def test_job_matches_sql_updates_on_partitioned_tables(spark, unruly, tmp_path, job):
    database = connect(unruly, "TABLE")
    database.execute(CHANGE_SQL_BY_JOB[datasets.load_document_tables])
    database.execute(f"CREATE TABLE result AS {build_expected_sql(job)}")
    database.execute(CHANGE_SQL_BY_JOB[job])

    partitioned_dir = tmp_path / "lã & 100% landed"
    datasets.load_document_tables(spark, unruly, partitioned_dir)
    job(spark, partitioned_dir, out_dir=partitioned_dir)
    assert diff_tables(database, Tables(spark, partitioned_dir)) == {}


def test_repair_rewrites_only_affected_partitions_and_preserves_extra_columns(
    spark, shop, out
):
    rejected_invoice = order(
        2, op=550, freight=5, einvoice_status="R", doc_date="2017-12-01"
    )
    raw = Tables(spark, shop(doc_headers=[order(1, freight=5), rejected_invoice]))
    headers = raw.stored("doc_headers").withColumn("batch", F.lit("b1"))
    datasets.load_document_tables(
        spark, {"doc_headers": headers, "doc_lines": raw["doc_lines"]}, out
    )
    march_path, december_path = Tables(spark, out).paths()["doc_headers"]

    invoices.repair_invoices_without_freight(spark, out, out_dir=out)
    repaired = Tables(spark, out)
    assert march_path in repaired.paths()["doc_headers"]
    assert december_path not in repaired.paths()["doc_headers"]
    assert values(repaired.stored("doc_headers"), "freight", "batch") == [
        (0, "b1"),
        (5, "b1"),
    ]

    invoices.repair_invoices_without_freight(spark, out, out_dir=out)
    assert Tables(spark, out).paths()["doc_headers"] == repaired.paths()["doc_headers"]


def test_consecutive_repairs_preserve_month_partitioning(spark, shop, out):
    rejected = {"op": 550, "freight": 5, "einvoice_status": "R"}
    headers = [
        order(n, doc_date=f"2017-0{(n + 1) // 2}-10", **rejected) for n in (1, 2, 3, 5)
    ]
    datasets.load_document_tables(spark, shop(doc_headers=headers), out)

    def repair(*doc_ids: int) -> list[bool]:
        before = Tables(spark, out).paths()["doc_headers"]
        doc_ids_df = spark.createDataFrame([(n,) for n in doc_ids], "doc_id bigint")
        invoices.repair_invoices_without_freight(spark, out, doc_ids_df, out)
        after = Tables(spark, out).paths()["doc_headers"]
        assert [path[-10:] for path in after] == [
            "2017-01-01",
            "2017-02-01",
            "2017-03-01",
        ]
        return [old != new for old, new in zip(before, after)]

    assert repair(1, 3) == [True, True, False]
    assert repair(2) == [True, False, False]
    assert values(
        Tables(spark, out)["doc_headers"].filter("freight > 0"), "doc_id"
    ) == [(5,)]


def test_job_can_overwrite_own_output_but_not_changes_from_other_jobs(spark, shop, out):
    source = shop(products=[{"product_id": 1}])
    for _ in range(2):
        storefronts.flag_catalog_changes(spark, source, out)
    with pytest.raises(
        FileExistsError, match="would undo the changes by flag_catalog_changes"
    ):
        statistics.refresh_slot_conversion(spark, source, out_dir=out)

    statistics.refresh_slot_conversion(spark, out, out_dir=out)
    with pytest.raises(FileExistsError, match="changes by refresh_slot_conversion"):
        storefronts.flag_catalog_changes(spark, source, out)


def test_stock_changes_do_not_mask_existing_or_late_arriving_catalog_edits(
    spark, shop, out
):
    def make_edit(product_id: int, day: int) -> dict[str, object]:
        return {
            "product_id": product_id,
            "kind": "IMAGE",
            "logged_at": f"2017-12-0{day}",
        }

    source = shop(
        products=[
            {"product_id": n, "sync": {"modified_at": "2017-12-02"}} for n in (1, 2, 3)
        ],
        doc_headers=[order(1, changed_at="2017-12-05")],
        doc_lines=[line(1, n, n) for n in (1, 2, 3)] + [line(2, 1, 2)],
        product_history=[make_edit(1, 3), make_edit(3, 1)],
    )
    assert values(storefronts.flag_catalog_changes(spark, source), "product_id") == [
        (1,)
    ]

    assert storefronts.propagate_stock_changes(spark, source, out).count() == 3
    append_table_file(source, "doc_headers", [order(2, changed_at="2017-12-08")])
    assert storefronts.propagate_stock_changes(spark, out, out).count() == 1
    append_table_file(source, "product_history", [make_edit(2, 4)])
    assert values(storefronts.flag_catalog_changes(spark, out, out), "product_id") == [
        (1,),
        (2,),
    ]


def test_partner_merge_can_remap_all_foreign_keys(spark, shop, out):
    source = shop(
        partners=[{"partner_id": n, "tax_id": "1"} for n in (1, 2)],
        order_control=[
            {"order_ref": "a", "partner_id": 2},
            {"order_ref": "b", "partner_id": 3},
        ],
        products=[{"product_id": 9, "author_id": 2}],
    )
    partners.merge_duplicate_partners(spark, source, out_dir=out, all_references=True)
    assert values(Tables(spark, out)["order_control"], "partner_id") == [(1,), (3,)]
    assert values(Tables(spark, out)["products"], "author_id") == [(1,)]


def test_document_load_rejects_schema_mismatch(spark, shop, out):
    tables = Tables(spark, shop(doc_headers=[order(1)]))
    invalid_tables = {
        "doc_headers": tables["doc_headers"],
        "doc_lines": tables["doc_lines"].withColumn("amount", F.lit("1")),
    }
    with pytest.raises(SchemaError, match="doc_lines: column amount is string"):
        datasets.load_document_tables(spark, invalid_tables, out)
    assert Tables(spark, out).paths() == {}


def test_staging_copy_uses_supplied_configuration(spark, shop, out):
    source = shop(
        code_lists=[code("STORE", 1, name="live shop"), code("MODE", 1, name="post")]
    )
    configuration = Tables(
        spark, shop(code_lists=[code("STORE", 7, name="test shop")])
    )["code_lists"]
    datasets.create_sanitized_staging_copy(spark, source, configuration, out_dir=out)
    assert values(Tables(spark, out)["code_lists"], "name") == [
        ("post",),
        ("test shop",),
    ]


def test_recompute_can_flag_only_products_with_changed_reservations(spark, shop, out):
    source = shop(
        products=[{"product_id": n, "sync": {"stock_dirty": False}} for n in (1, 2, 3)],
        stock_levels=[stock(1, 5, reserved=0), stock(2, 5, reserved=4)],
        kit_components=[{"kit_id": 3, "component_id": 2}],
    )
    reservations.recompute_reserved_stock(
        spark, source, flag_unchanged=False, out_dir=out
    )
    flags = values(Tables(spark, out)["products"], "product_id", "sync.stock_dirty")
    assert flags == [(1, False), (2, True), (3, True)]


def test_staging_copy_cannot_overwrite_source(spark, shop):
    source = shop()
    with pytest.raises(ValueError, match="cannot replace"):
        datasets.create_sanitized_staging_copy(spark, source, out_dir=f"{source}/")


def make_variant(
    product_id: int, parent_id: int, name: str = "Linha"
) -> dict[str, object]:
    return {
        "product_id": product_id,
        "parent_id": parent_id,
        "name": name,
        "is_variant": True,
        "is_active": True,
    }


def test_product_family_is_limited_to_fifty_active_variants(spark, shop):
    source = shop(
        products=[make_variant(n, 0) for n in range(50)]
        + [make_variant(n, 100) for n in range(100, 151)]
    )
    assert values(validate_product_variants(spark, source)) == [
        (n, "too_many_variants") for n in range(100, 151)
    ]


def test_product_validation_rejects_only_new_violations(spark, shop):
    tables = Tables(
        spark,
        shop(products=[make_variant(1, 1), make_variant(2, 1), make_variant(8, 7)]),
    )
    require_valid_products(
        tables, Tables(spark, shop(products=[make_variant(3, 1)]))["products"]
    )
    with pytest.raises(RuleViolation, match="2 breaks name_differs") as exc_info:
        require_valid_products(
            tables,
            Tables(spark, shop(products=[make_variant(1, 1, "Fio")]))["products"],
        )
    assert values(exc_info.value.violations) == [(2, "name_differs")]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"tag": "ab "}, "prefix_shared"),
        ({"tag": "X"}, "prefix_length"),
        ({"code_group": "DELETED"}, "deleted"),
    ],
)
def test_store_validation_rejects_invalid_changes(spark, shop, change, complaint):
    def make_store_update(**columns):
        return Tables(
            spark, shop(code_lists=[code("STORE", 2, "2017-01-01", **columns)])
        ).stored("code_lists")

    tables = Tables(
        spark, shop(code_lists=[code("STORE", 1, tag="AB"), code("STORE", 2, tag="CD")])
    )
    require_valid_stores(tables, make_store_update(tag="EF"))
    with pytest.raises(RuleViolation, match=f"2 breaks {complaint}"):
        require_valid_stores(tables, make_store_update(**change))
