"""Instalments: receivables, payables and bank entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName
from tillwork.model.code_lists import get_current_codes
from tillwork.operators.joins import join_selection
from tillwork.scope import ALL_TIME, Period
from tillwork.sources.tables import Tables

INCOME, EXPENSE = 1, -1


def is_income() -> Column:
    return F.col("direction") == INCOME


def is_expense() -> Column:
    return F.col("direction") == EXPENSE


def signed_amount(amount_column: str) -> Column:
    """Return the amount as positive for income and negative for expenses."""
    return (F.col(amount_column) * F.col("direction")).cast("decimal(19,2)")


def get_settled_entries(
    tables: Tables, period: Period = ALL_TIME, accounts: Sequence[int] | None = None
) -> DataFrame:
    """Return instalments settled in the period, optionally filtered by account."""
    entries = tables["instalments"].filter(
        F.col("settled_at").isNotNull() & period.holds("settled_at")
    )
    return (
        entries
        if accounts is None
        else entries.filter(F.col("account_code").isin(*accounts))
    )


def get_open_entries(tables: Tables, due_period: Period) -> DataFrame:
    """Return unsettled instalments due in the period."""
    return tables["instalments"].filter(
        F.col("settled_at").isNull() & due_period.holds("due_date")
    )


def get_document_entries(
    entries: DataFrame, headers: DataFrame, *header_columns: ColumnOrName
) -> DataFrame:
    """Return the documents' instalments. Selected header columns replace those of the same name."""
    selected_headers = headers.select("doc_id", *header_columns)
    return join_selection(
        entries.drop(*selected_headers.columns[1:]),
        selected_headers,
        "doc_id",
        spread="entry_id",
    )


def get_document_instrument_groups(tables: Tables) -> DataFrame:
    """Return the distinct ``doc_id`` and ``instrument_group`` pairs across all instalments."""
    return (
        tables["instalments"]
        .join(
            get_current_codes(tables, "INSTRUMENT", instrument_group="code_group"),
            "instrument_code",
        )
        .filter(F.col("instrument_group").isNotNull())
        .select("doc_id", "instrument_group")
        .distinct()
    )
