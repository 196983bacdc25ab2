"""Reject unscalable physical plans: Cartesian or nested-loop joins, Python UDFs, unbounded arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.shops import get_physical_plan

# collect_list is allowed only for merged partners' accounts, which are stored in a single row.
UNSCALABLE_OPERATORS = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|collect_list(?!\(account#)|collect_set"
)


def assert_plan_scales(df: DataFrame) -> None:
    assert re.findall(UNSCALABLE_OPERATORS, get_physical_plan(df)) == []


@contextmanager
def guarded_writes() -> Iterator[None]:
    """Check the physical plan of every DataFrame written to Parquet within the context."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_plan_scales(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield
