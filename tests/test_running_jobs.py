"""Test running jobs by name from Python and from the CLI."""

from __future__ import annotations

import inspect
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shops import order, values
from tillwork import Period, Scope, Tables
from tillwork.plans.catalog import find_job, jobs
from tillwork.plans.cli import main
from tillwork.plans.options import parse_options
from tillwork.plans.runner import run_named_report


@pytest.fixture
def source(shop):
    return shop(
        doc_headers=[
            order(1, total=10),
            order(2, total=20, payment_status=None),
            order(3, total=40, seller_code=8),
        ]
    )


def test_every_job_has_a_docstring():
    assert [name for name, job in jobs().items() if not inspect.getdoc(job)] == []


def test_every_job_is_in_the_documentation():
    documentation = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        "utf-8"
    )
    assert [name for name in jobs() if f"| `{name}` |" not in documentation] == []


def test_report_is_published_with_its_detail_table(spark, source, out):
    result = run_named_report(
        spark, source, "commission_on_orders", where="seller_code = 8", out_dir=out
    )
    published = Tables(spark, out)
    selection = "commission_on_orders_selection"
    assert published.paths().keys() == {selection, "order_commission_statement"}
    assert (
        values(result, "seller_code")
        == values(published[selection], "seller_code")
        == [(8,)]
    )


def test_shared_table_is_written_once_and_unaffected_by_where_filter(spark, shop, out):
    source = shop(products=[{"product_id": n, "unit": "UN"} for n in (1, 2)])
    run_named_report(spark, source, "stock_availability", out_dir=out)
    assert len(list(Path(out).glob("*/stock_availability.parquet"))) == 1

    run_named_report(
        spark, source, "stock_availability", where="product_id = 2", out_dir=out
    )
    published = Tables(spark, out)
    assert values(published["stock_availability"], "product_id") == [(1,), (2,)]
    assert values(published["stock_availability_selection"], "product_id") == [(2,)]


def test_scope_filters_order_book_by_seller(spark, source):
    assert values(
        run_named_report(spark, source, "seller_order_book", Scope(sellers=[8])),
        "doc_id",
    ) == [(3,)]


def test_scope_period_is_passed_to_period_only_report(spark, shop):
    entries = [
        {
            "entry_id": n,
            "settled_at": f"2017-0{n}-01",
            "account_code": 8,
            "direction": 1,
        }
        for n in (1, 2)
    ]
    result = run_named_report(
        spark, shop(instalments=entries), "petty_cash", Scope(Period(date(2017, 2, 1)))
    )
    assert values(result, "entry_id") == [(2,)]


@pytest.mark.parametrize(
    ("report", "arguments", "complaint"),
    [
        ("sales_sumary", {}, "try sales_summary"),
        ("petty_cash", {"scope": Scope(sellers=[1])}, "cannot be narrowed"),
        (
            "kit_profitability",
            {"scope": Scope(Period(date(2017, 1, 1)))},
            "unexpected keyword argument 'period'",
        ),
        ("sales_summary", {"colour": "red"}, "unexpected keyword argument 'colour'"),
    ],
)
def test_rejects_invalid_arguments(spark, source, report, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_named_report(spark, source, report, **arguments)


@pytest.mark.parametrize(
    ("job", "option", "text", "expected"),
    [
        ("commission_on_receipts", "percent", "1.5", Decimal("1.5")),
        ("commission_on_receipts", "ordered_before", "none", None),
        ("payables_calendar", "until", "2017-01-31", date(2017, 1, 31)),
        ("stock_turnover", "horizons", "7,14", (7, 14)),
        (
            "compare_sales_periods",
            "first",
            "..2016-12-31",
            Period(end=date(2016, 12, 31)),
        ),
        ("kit_profitability", "times_quantity", "true", True),
        ("sales_summary", "by", "", ()),
    ],
)
def test_options_are_parsed_by_declared_type(spark, job, option, text, expected):
    assert parse_options(spark, find_job(job), {option: text}) == {option: expected}


def test_cli_run_show_and_export(source, out, tmp_path, capsys):
    filter_args = [
        "--from",
        "2017-03-10",
        "--payment",
        "paid",
        "unknown",
        "--sellers",
        "7",
    ]
    main(
        [
            "run",
            "sales_summary",
            "--data",
            source,
            "--out",
            out,
            *filter_args,
            "--set",
            "by=seller_code",
        ]
    )
    capsys.readouterr()
    main(["show", out])
    assert capsys.readouterr().out == "sales_summary\n"

    main(["export", out, "sales_summary", str(tmp_path / "csv")])
    (csv_path,) = Path(tmp_path / "csv").glob("*.csv")
    assert [row.split(",")[:3] for row in csv_path.read_text().split()] == [
        ["seller_code", "orders", "total"],
        ["7", "2", "30.00"],
    ]


def test_cli_reads_from_database_and_passes_as_of_date(spark, source, out):
    spark.sql("CREATE DATABASE erp")
    Tables(spark, source).stored("doc_headers").write.saveAsTable("erp.doc_headers")
    main(
        [
            "run",
            "compare_sales_periods",
            "--database",
            "erp",
            "--out",
            out,
            "--as-of",
            "2018-06-01",
        ]
    )
    assert values(
        Tables(spark, out)["compare_sales_periods"], "orders_1", "orders_2"
    ) == [(3, 0)]


def test_cli_shows_streaming_table(source, out, capsys):
    main(["run", "stream_daily_sales", "--data", source, "--out", out, "--rows", "0"])
    main(["show", out, "live_daily_sales"])
    assert capsys.readouterr().out.count("2017-03-10") == 2


def test_cli_lists_and_describes_jobs(capsys):
    main(["list"])
    main(["describe", "stock_turnover"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in jobs())
    assert "--set horizons=" in stdout


def test_cli_reports_invalid_option_in_one_line(source, out, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "payables_calendar",
                "--data",
                source,
                "--out",
                out,
                "--set",
                "until=tomorrow",
            ]
        )
    assert (
        capsys.readouterr().err
        == "tillwork: 'tomorrow' is not a valid value for until\n"
    )
