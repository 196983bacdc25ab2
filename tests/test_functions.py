"""Tests comparing column expressions with exact arithmetic and plain Python results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.shops import values
from tillwork.functions.arrays import latest_element
from tillwork.functions.dates import month_of, payment_week_of, seconds_between
from tillwork.functions.money import (
    extended_amount,
    floor_ratio,
    percent_of,
    rounded_ratio,
)
from tillwork.functions.text import contains_text, digits_key, match_key
from tillwork.scope import Period


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    scaled = abs(value) * 10**places
    return Fraction(math.floor(scaled + Fraction(1, 2)), 10**places) * (
        1 if value >= 0 else -1
    )


@pytest.fixture(scope="module")
def operands(spark):
    """Return random amounts and rates, plus pairs where double rounding causes a one-cent error."""
    randint = Random(0).randint
    pairs = [
        (
            Decimal(randint(-(10**13), 10**13)) / 100,
            Decimal(randint(-(10**7), 10**7)) / 10**4,
        )
        for _ in range(500)
    ]
    edge_cases = [
        ("4999.99", "999998.0001"),
        ("0.01", "49.9999"),
        ("-0.05", "10"),
        ("1", "0"),
        ("-0.01", "9000000000"),
    ]
    pairs += [(Decimal(a), Decimal(b)) for a, b in edge_cases]
    return spark.createDataFrame(pairs, "a decimal(28,2), b decimal(18,4)")


def test_rounded_ratio_is_exact(operands):
    for a, b, result in operands.withColumn(
        "result", rounded_ratio("a", "b")
    ).collect():
        assert result == (
            round_half_away_from_zero(Fraction(a) / Fraction(b), 2) if b else None
        )


def test_percent_of_is_exact(operands):
    for a, b, result in operands.withColumn(
        "result", percent_of("a", F.col("b"))
    ).collect():
        assert result == round_half_away_from_zero(Fraction(a) * Fraction(b) / 100, 2)


def test_floor_ratio_rounds_toward_minus_infinity(operands):
    results = operands.filter("b >= 0").withColumn("result", floor_ratio("a", "b"))
    for a, b, result in results.collect():
        assert result == (math.floor(Fraction(a) / Fraction(b)) if b else None)


def test_extended_amount_keeps_eight_decimals_for_summed_quantity(spark):
    df = spark.sql(
        "SELECT CAST(0.0001 AS decimal(28,4)) AS quantity, CAST(49.9999 AS decimal(18,4)) AS cost"
    )
    assert df.select(extended_amount("quantity", "cost")).first()[0] == Decimal(
        "0.00499999"
    )


def test_keys_ignore_case_and_padding_but_not_accents_tabs_or_leading_zeros(spark):
    texts = spark.createDataFrame(
        [("são  ",), (" a\t",), ("  ",), ("0.12-x",), (None,)], "text string"
    )
    keys = texts.select(match_key("text"), digits_key("text"))
    assert values(keys) == [
        (None, None),
        (None, None),
        (" A\t", None),
        ("0.12-X", "012"),
        ("SÃO", None),
    ]


def test_search_fragments_are_literal(spark):
    texts = spark.createDataFrame(
        [("100% LÃ",), ("100 de lã",), ("100% la",)], "text string"
    )
    assert values(texts.filter(contains_text("text", "0% lã"))) == [("100% LÃ",)]


def test_payment_weeks_run_saturday_to_friday_across_year_boundary(spark):
    days = spark.sql(
        "SELECT explode(array(DATE '2017-12-29', DATE '2017-12-30', DATE '2018-01-01')) AS day"
    )
    assert values(days.select(payment_week_of("day"))) == [
        ("2017-12-25",),
        ("2018-01-01",),
        ("2018-01-01",),
    ]


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    # DST started in this zone on 2017-10-15, so clocks jumped from 00:00 to 01:00.
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    timestamps = spark.sql(
        "SELECT TIMESTAMP_NTZ '2017-10-14 23:30:00.5' AS one, "
        "TIMESTAMP_NTZ '2017-10-15 00:30:00' AS other"
    )
    dst_start_day = Period(date(2017, 10, 15), date(2017, 10, 15))
    exprs = [
        seconds_between("one", "other"),
        seconds_between("other", "one"),
        month_of("one"),
    ]
    exprs += [dst_start_day.holds("one"), dst_start_day.holds("other")]
    assert values(timestamps.select(*exprs)) == [
        (3599, None, "2017-10-01", False, True)
    ]


def test_latest_element_skips_null_sort_keys_and_breaks_ties_by_position(spark):
    rows = [
        ([(2, "a"), (None, "b"), (2, "c"), (1, "d")],),
        ([(None, "e")],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "items array<struct<at: int, text: string>>")
    assert values(df.select(latest_element("items", "at")["text"])) == [
        (None,),
        (None,),
        (None,),
        ("c",),
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2017, 2, 1), date(2017, 1, 1))
