"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so the result is safe to negate or return."""
    return as_column(condition).eqNullSafe(True)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0. A column passed by name keeps that name."""
    filled = F.coalesce(value, F.lit(0))
    return filled.alias(value) if isinstance(value, str) else filled


def first_label(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )
