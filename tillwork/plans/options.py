"""Parse job options from strings using the type hints in the job's signature."""

from __future__ import annotations

import typing
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tillwork.plans.catalog import Job
from tillwork.scope import Period

# Parameters that have dedicated command-line flags.
COMMON_PARAMETERS = ("spark", "source", "scope", "period", "as_of", "out_dir")

_BOOLEAN_VALUES = {"true": True, "false": False}


def get_option_types(job: Job) -> dict[str, object]:
    """Return the type hint of each job-specific parameter."""
    hints = typing.get_type_hints(job)
    return {
        name: hint
        for name, hint in hints.items()
        if name not in (*COMMON_PARAMETERS, "return")
    }


def parse_options(
    spark: SparkSession, job: Job, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Parse option strings into the types the job expects.

    Lists are comma-separated, a mapping is a list of ``key:value``, a period is ``start..end``,
    a DataFrame is the path of a Parquet table, and ``none`` sets an optional argument to None.
    """
    types = get_option_types(job)
    options = {}
    for name, text in raw_options.items():
        if name not in types:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(types) or 'none'}"
            )
        try:
            options[name] = _read(spark, types[name], text)
        except (ValueError, KeyError, InvalidOperation):
            raise ValueError(f"{text!r} is not a valid value for {name}") from None
    return options


def _read(spark: SparkSession, hint: object, text: str) -> object:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin in (UnionType, typing.Union):
        return (
            None
            if NoneType in type_args and text == "none"
            else _read(spark, type_args[0], text)
        )
    if origin is Sequence:
        return tuple(
            _read(spark, type_args[0], part) for part in text.split(",") if part
        )
    if origin is Mapping:
        return dict(pair.split(":", 1) for pair in text.split(",") if pair)
    if hint is Period:
        start, end = (
            date.fromisoformat(day) if day else None for day in text.split("..")
        )
        return Period(start, end)
    parsers = {
        str: str,
        int: int,
        Decimal: Decimal,
        bool: _BOOLEAN_VALUES.__getitem__,
        date: date.fromisoformat,
        DataFrame: spark.read.parquet,
    }
    return parsers[hint](text)
