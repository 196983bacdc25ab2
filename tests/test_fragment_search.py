"""Tests comparing fragment search with a brute-force substring search. All names are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.plan_guard import assert_plan_scales, guarded_writes
from tests.shops import entry, partner, values
from tillwork.operators.checkpoints import materialize
from tillwork.operators.fragments import candidates, build_postings, with_index_entry
from tillwork.reports.marketing.search import (
    SEARCH_FIELDS,
    index_search_texts,
    list_search_matches,
    match_search_fragments,
)


def create_fragments_df(spark, fragments):
    schema = pa.schema({"field": pa.string(), "fragment": pa.string()})
    return spark.createDataFrame(pa.table(list(zip(*fragments)) or [[], []], schema))


@pytest.fixture
def searches(shop):
    """Return a source path, fragments of varying length and matching IDs per distinct fragment."""
    rng = Random(3)

    def generate_text() -> str | None:
        text = "".join(rng.choices("aAbç%_. 1🙂", k=rng.randint(0, 30)))
        return rng.choice([text, text, text, "Ana Conceição", None])

    rows_by_table = {
        "partners": [
            partner(
                n,
                name=generate_text(),
                tax_id=generate_text(),
                phone=generate_text(),
                phone2=generate_text(),
            )
            for n in range(80)
        ],
        "instalments": [
            entry(n, None, bank_reference=generate_text()) for n in range(80)
        ],
    }
    fragments = [("name", None), ("name", ""), ("name", "conceicao")]
    expected = {}
    for field, (table, _, columns) in SEARCH_FIELDS.items():
        for row in rows_by_table[table]:
            start = rng.randint(0, 4)
            substring = (row[columns[-1]] or "?")[start : start + rng.randint(1, 26)]
            fragments += [(field, substring), (field, substring[::-1])]
    for field, fragment in filter(all, fragments):
        table, key, columns = SEARCH_FIELDS[field]
        expected[field, fragment.upper()] = [
            row[key]
            for row in rows_by_table[table]
            if any(
                fragment.upper() in (row[column] or "").upper() for column in columns
            )
        ]
    return shop(**rows_by_table), fragments, dict(sorted(expected.items()))


def test_match_counts_equal_brute_force_without_nested_loop_join(
    spark, searches, as_if_large
):
    source, fragments, expected = searches
    with guarded_writes():
        result = match_search_fragments(
            spark, source, create_fragments_df(spark, fragments)
        )
    assert_plan_scales(result)
    assert values(result) == [
        (*key, len(ids), min(ids, default=None), max(ids, default=None))
        for key, ids in expected.items()
    ]


def test_stored_index_lists_all_matches_without_source_tables(spark, searches, out):
    source, fragments, expected = searches
    index_search_texts(spark, source, out)
    result = list_search_matches(
        spark, {}, create_fragments_df(spark, fragments), index=out
    )
    assert values(result) == [
        (*key, record_id) for key, ids in expected.items() for record_id in ids
    ]


def test_common_prefix_does_not_produce_false_candidates(spark):
    phone_numbers = spark.range(3000).select(
        F.lit("phone").alias("field"),
        F.format_string("555-0100-%06d", "id").alias("fragment"),
    )
    postings = materialize(
        build_postings(
            with_index_entry(phone_numbers.withColumn("texts", F.array("fragment")))
        )
    )
    assert candidates(postings, phone_numbers).count() == 3000


def test_search_accepts_empty_input_and_rejects_unknown_field(spark, shop):
    assert match_search_fragments(
        spark, shop(), create_fragments_df(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="email cannot be searched"):
        match_search_fragments(
            spark, shop(), create_fragments_df(spark, [("email", "a")])
        )
