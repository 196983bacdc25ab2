"""Helpers for building small test tables and collecting results as plain Python values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwork.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS, declared_schema

Rows = Sequence[Mapping[str, object]]

FIRST_VERSION = "2014-01-01"
CANCELLED = {"cancelled_at": "2017-12-02"}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(declared_schema(table))


def write_shop(base_dir: Path, tables: Mapping[str, Rows]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS.keys() - OPTIONAL_SCHEMAS.keys() | tables.keys():
        append_table_file(base_dir, name, tables.get(name, []))
    return str(base_dir)


def append_table_file(base_dir: str | Path, table: str, rows: Rows) -> None:
    """Append a Parquet file to a table.

    Dates and timestamps may be ISO strings, and decimals may be any numeric type.
    """
    table_dir = Path(base_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = arrow_schema(table)
    typed_rows = [_cast_value(row, pa.struct(schema)) for row in rows]
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def order(doc_id: int, **columns: object) -> dict[str, object]:
    """Build a document header row, defaulting to a paid outbound phone order."""
    defaults = {
        "op": 500,
        "order_number": doc_id,
        "doc_date": "2017-03-10",
        "payment_status": "E",
        "seller_code": 7,
    }
    return {"doc_id": doc_id, **defaults, **columns}


def line(
    doc_id: int, line_no: int, product_id: int | None, **columns: object
) -> dict[str, object]:
    """Build a document line row, defaulting to one unit sold."""
    defaults = {"unit": "UN", "usage": "R", "quantity": 1, "discount": 0}
    return {
        "doc_id": doc_id,
        "line_no": line_no,
        "product_id": product_id,
        **defaults,
        **columns,
    }


def event(
    order_number: int | None,
    event_code: str,
    event_at: str | None = "2017-12-01",
    **columns: object,
) -> dict[str, object]:
    return {
        "order_number": order_number,
        "code": event_code,
        "event_at": event_at,
        **columns,
    }


def code(
    kind: str, code_value: int, version: str = FIRST_VERSION, **columns: object
) -> dict[str, object]:
    return {"kind": kind, "code": code_value, "version": version, **columns}


def stock(
    product_id: int,
    on_hand: float | None,
    reserved: float | None = 0,
    **columns: object,
) -> dict[str, object]:
    return {
        "product_id": product_id,
        "company": 1,
        "location_code": 1,
        "on_hand": on_hand,
        "reserved": reserved,
        **columns,
    }


def cost(
    product_id: int, amount: float | None, logged_at: str = "2017-01-01"
) -> dict[str, object]:
    return {
        "product_id": product_id,
        "kind": "COST",
        "logged_at": logged_at,
        "amount": amount,
    }


def make_component(
    kit_id: int, component_id: int, quantity: float, **columns: object
) -> dict[str, object]:
    return {
        "kit_id": kit_id,
        "component_id": component_id,
        "quantity": quantity,
        **columns,
    }


def settled(entry_id: int, amount: float, **columns: object) -> dict[str, object]:
    defaults = {
        "settled_at": "2017-05-31 23:59:59",
        "account_code": 4,
        "direction": 1,
        "is_forecast": False,
    }
    amounts = dict.fromkeys(("amount_due", "amount_settled", "amount_cheque"), amount)
    return {"entry_id": entry_id, **defaults, **amounts, **columns}


def entry(entry_id: int, doc_id: int | None, **columns: object) -> dict[str, object]:
    """Build an open instalment row for a document."""
    return {"entry_id": entry_id, "doc_id": doc_id, **columns}


def make_history_entry(
    product_id: int | None, kind: str, logged_at: str | None, **columns: object
) -> dict[str, object]:
    return {"product_id": product_id, "kind": kind, "logged_at": logged_at, **columns}


def product(product_id: int, **columns: object) -> dict[str, object]:
    """Build a product row, defaulting to an active item for resale."""
    return {
        "product_id": product_id,
        "unit": "UN",
        "usage": "R",
        "is_active": True,
        **columns,
    }


def partner(partner_id: int, **columns: object) -> dict[str, object]:
    return {"partner_id": partner_id, **columns}


def make_parcel(
    order_ref: str, order_number: int | None, **columns: object
) -> dict[str, object]:
    return {"order_ref": order_ref, "order_number": order_number, **columns}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first.

    Decimals are converted to floats, and dates and timestamps to ISO strings.
    """
    rows = (df.select(*columns) if columns else df).collect()
    serialized_rows = [tuple(map(_serialize_value, row)) for row in rows]
    return sorted(
        serialized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return left_df.dtypes == right_df.dtypes and sorted(
        map(repr, left_df.collect())
    ) == sorted(map(repr, right_df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _serialize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def _cast_value(value: object, kind: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            name: _cast_value(child, kind.field(name).type)
            for name, child in value.items()
        }
    if pa.types.is_list(kind):
        return [_cast_value(element, kind.value_type) for element in value]
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_timestamp(kind):
        return datetime.fromisoformat(str(value))
    return date.fromisoformat(str(value)) if pa.types.is_date(kind) else value
