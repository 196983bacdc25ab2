"""Cash flow reports for bank accounts. Periods filter on the settlement date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.dates import day_of, month_of
from tillwork.functions.money import amount_sums, sum_amount, to_amount
from tillwork.model.code_lists import get_current_codes, get_daily_values
from tillwork.model.documents import has_op
from tillwork.model.instalments import is_expense, is_income, get_settled_entries
from tillwork.scope import ALL_TIME, Period
from tillwork.sources.releases import OutDir, publish_tables
from tillwork.sources.tables import Source, Tables, open_tables

PETTY_CASH_ACCOUNT = 8
CASH_ACCOUNTS = (4, 5, 6, 7, 8, 11, 14, 16)
BANK_ACCOUNTS = (4, 5, 6, 7, 11)


def cash_movement_detail(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = CASH_ACCOUNTS,
) -> DataFrame:
    """Aggregate income and expense by day, account, cost centre, instrument and memo."""
    return (
        _get_cash_entries(open_tables(spark, source), period, accounts)
        .groupBy(
            day_of("settled_at"),
            "account_code",
            "center_code",
            "center",
            "instrument_code",
            "memo",
        )
        .agg(
            F.count("*").alias("entries"),
            sum_amount("amount_cheque", where=is_income(), empty=0).alias("income"),
            sum_amount("amount_cheque", where=is_expense(), empty=0).alias("expense"),
            sum_amount("amount_settled", empty=0).alias("settled"),
        )
    )


def petty_cash(
    spark: SparkSession, source: Source, period: Period = ALL_TIME
) -> DataFrame:
    """Return one row per settled petty cash entry."""
    return _get_cash_entries(
        open_tables(spark, source), period, [PETTY_CASH_ACCOUNT]
    ).select(
        "entry_id",
        "settled_at",
        "direction",
        "center_code",
        "center",
        "instrument_code",
        "memo",
        "amount_cheque",
    )


def cash_movements(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = CASH_ACCOUNTS,
    by: Sequence[str] = ("day", "account_code", "center_code", "center"),
    out_dir: OutDir = None,
) -> DataFrame:
    """Aggregate income and expense by day, account and cost centre, or the subset given in ``by``.

    Publishes ``cash_movement_detail`` and ``petty_cash``.
    """
    tables = open_tables(spark, source)
    detail_tables = {
        "cash_movement_detail": cash_movement_detail(spark, tables, period, accounts),
        "petty_cash": petty_cash(spark, tables, period),
    }
    movements = publish_tables(spark, detail_tables, out_dir)["cash_movement_detail"]
    return movements.groupBy(*by).agg(
        F.sum("entries").alias("entries"), *amount_sums("income", "expense", "settled")
    )


def bank_transfers(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = BANK_ACCOUNTS,
) -> DataFrame:
    """Return the credit and debit entries of transfers between the company's own accounts."""
    tables = open_tables(spark, source)
    return (
        get_settled_entries(tables, period, accounts)
        .filter(has_op(ops.BANK_TRANSFER))
        .join(
            get_current_codes(tables, "ACCOUNT", account=F.rtrim("name")),
            "account_code",
            "left",
        )
        .select(
            "entry_id",
            day_of("settled_at"),
            "account_code",
            "account",
            first_label({"credit": is_income(), "debit": is_expense()}).alias("side"),
            F.col("amount_settled").alias("amount"),
        )
    )


def declared_balances(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest bank balance entered manually by the treasury for each account and day.

    Each row includes the daily total and the grand total. Accounts missing from the account code
    list are excluded from the output but still count towards both totals.
    """
    tables = open_tables(spark, source)
    balances = _get_declared_balances(tables, period, accounts)
    account_names = get_current_codes(tables, "ACCOUNT", account=F.rtrim("name"))
    return (
        balances.withColumn(
            "day_total", to_amount(F.sum("balance").over(Window.partitionBy("day")))
        )
        .withColumn("grand_total", balances.agg(sum_amount("balance")).scalar())
        .join(account_names, "account_code")
        .select("account_code", "day", "account", "balance", "day_total", "grand_total")
    )


def daily_cash_position(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    accounts: Sequence[int] = BANK_ACCOUNTS,
    amount: str = "amount_settled",
) -> DataFrame:
    """Return daily net cash flow with its monthly total, transfers and manually entered balances.

    Set ``amount`` to ``amount_cheque`` to use the same amounts as :func:`cash_movements`.
    """
    tables = open_tables(spark, source)

    def sum_where(condition: Column) -> Column:
        return sum_amount(amount, where=condition, empty=0)

    is_transfer = has_op(ops.BANK_TRANSFER)
    flows = (
        get_settled_entries(tables, period, accounts)
        .groupBy(day_of("settled_at"))
        .agg(
            to_amount(sum_where(is_income()) - sum_where(is_expense())).alias("net"),
            sum_where(is_transfer & is_income()).alias("transfers_in"),
            sum_where(is_transfer & is_expense()).alias("transfers_out"),
        )
    )
    balances = (
        _get_declared_balances(tables, period, accounts)
        .groupBy("day")
        .agg(sum_amount("balance").alias("declared"))
    )
    month_net = F.sum("net").over(Window.partitionBy(month_of("day")))
    return flows.join(balances, "day", "full").select(
        "day",
        or_zero("net"),
        to_amount(or_zero(month_net)).alias("month_net"),
        or_zero("transfers_in"),
        or_zero("transfers_out"),
        F.col("declared").alias("declared_balance"),
    )


def _get_cash_entries(
    tables: Tables, period: Period, accounts: Sequence[int]
) -> DataFrame:
    entries = get_settled_entries(tables, period, accounts).filter(
        is_income() | is_expense()
    )
    return entries.join(
        get_current_codes(tables, "CENTER", center=F.rtrim("name")),
        "center_code",
        "left",
    )


def _get_declared_balances(
    tables: Tables, period: Period, accounts: Sequence[int] | None
) -> DataFrame:
    balances = get_daily_values(tables["code_lists"], "BALANCE").filter(
        period.holds("day")
    )
    if accounts is not None:
        balances = balances.filter(F.col("code").isin(*accounts))
    return balances.select("code", "day", "amount").toDF(
        "account_code", "day", "balance"
    )
