"""Date range and document filters for reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column

# Jobs never read the system clock, so reruns are deterministic. This is the reference date unless
# the caller passes ``as_of``.
DEFAULT_AS_OF = date(2017, 12, 15)


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole days. A ``None`` start or end leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"period starts on {self.start}, after its end {self.end}")

    @classmethod
    def last_days(cls, days: int, as_of: date) -> Period:
        """Return the period of ``days`` days ending on ``as_of``, inclusive."""
        return cls(as_of - timedelta(days=days - 1), as_of)

    @classmethod
    def since_days_ago(cls, days: int, as_of: date) -> Period:
        """Return a period covering the ``days`` days ending on ``as_of`` and all later dates."""
        return cls(cls.last_days(days, as_of).start)

    def holds(self, column: ColumnOrName) -> Column:
        """Return a predicate that checks whether a date or timestamp is within the period.

        The column is compared without a cast to allow predicate pushdown to the Parquet scan.
        """
        condition = F.lit(True)
        if self.start:
            condition &= as_column(column) >= self.start
        if self.end:
            condition &= as_column(column) < self.end + timedelta(days=1)
        return condition


ALL_TIME = Period()


@dataclass(frozen=True)
class Scope:
    """Document filters that apply in addition to a report's own filters and never override them.

    ``payment`` lists payment statuses: ``"E"`` paid, ``"P"`` pending and ``None`` unknown.
    ``sellers`` is also used to restrict a caller to their own rows.
    """

    period: Period = ALL_TIME
    ops: Sequence[int] | None = None
    payment: Sequence[str | None] | None = None
    sellers: Sequence[int] | None = None
    partners: Sequence[int] | None = None

    def select(self, headers: DataFrame) -> DataFrame:
        """Filter headers to this scope, applying the period to the document date."""
        if self.period != ALL_TIME:
            headers = headers.filter(self.period.holds("doc_date"))
        filters = {
            "op": self.ops,
            "payment_status": self.payment,
            "seller_code": self.sellers,
            "partner_id": self.partners,
        }
        for column, values in filters.items():
            if values is not None:
                headers = headers.filter(_isin_null_safe(column, values))
        return headers

    def at_any_date(self) -> Scope:
        """Return a copy without the period, for reports that apply it to another date column."""
        return replace(self, period=ALL_TIME)


UNFILTERED_SCOPE = Scope()


def _isin_null_safe(column: str, values: Sequence[object]) -> Column:
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values
