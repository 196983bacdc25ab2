"""Text matching by back-office rules: ignore case and trailing spaces, but not accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Convert text to uppercase and trim trailing spaces."""
    return F.upper(F.rtrim(text))


def match_key(text: ColumnOrName) -> Column:
    """Normalize free text into a join key. Blank text becomes null, so it never matches."""
    return F.nullif(normalize_text(text), F.lit(""))


def digits_key(text: ColumnOrName) -> Column:
    """Build a join key from the digits 0-9, keeping leading zeros. Null if there are no digits."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains a literal substring, ignoring case."""
    return F.contains(F.upper(text), F.upper(F.lit(substring)))


def rtrim_columns(*names: str) -> list[Column]:
    """Trim trailing spaces from each column, preserving its name."""
    return [F.rtrim(name).alias(name) for name in names]
