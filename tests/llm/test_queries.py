"""Tests that audit tables match their reference SQL and pipeline stages apply in order."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_matches_sql, connect
from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork.llm import queries
from tillwork.operators.checkpoints import materialize
from tillwork.plans.expected_sql import read_job_sql

QUERIES_WITH_SQL = [
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.benchmark_contamination,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_sample_data(spark, sample, query):
    reference_sql = read_job_sql(query, query.__name__)
    assert assert_matches_sql(query(spark, sample), connect(sample), reference_sql) > 0


def tables(spark, rows, toxicity_labels, benchmark_rows) -> dict:
    documents_df = create_documents_df(
        spark, [(*row, "web") for row in rows], source=pa.string()
    )
    return {
        "documents": add_conflicting_columns(
            documents_df.withColumn("n_chars", F.length("text").cast("bigint"))
        ),
        "labels": spark.createDataFrame(toxicity_labels, "doc_id bigint, toxic int"),
        "benchmark": create_documents_df(spark, benchmark_rows).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }


def test_each_stage_removes_only_expected_documents(spark):
    # "grok" and "snarf" are placeholders for toxic words.
    rows = [
        (n, generate_text(n, 100) + " grok snarf" * (n % 5 == 0)) for n in range(100)
    ]
    rows += [
        (200, f"{generate_text(200, 100)} snarf grok"),
        (201, f"{rows[1][1]}!"),
        (202, f"{rows[2][1]} and a few more words"),
        (203, f"{generate_text(203, 100)} {generate_text(77_000, 20)}"),
        (204, f"{rows[3][1]}\n{generate_text(204, 50)}"),
    ]
    toxicity_labels = [(n, int(n % 5 == 0)) for n in range(100)]
    source = tables(
        spark,
        rows + make_edge_case_rows(),
        toxicity_labels,
        [(1, generate_text(77_000, 20))],
    )
    removed_ids_by_stage = [
        {*range(0, 100, 5), 200},
        {201},
        {202, 9004},
        {203},
        {9000, 9001, 9002},
    ]

    documents_df = source["documents"]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert documents_df.dtypes == source["documents"].dtypes
        previous_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, source)
        )
        assert {
            n
            for (n,) in set(values(previous_df, "doc_id"))
            - set(values(documents_df, "doc_id"))
        } == expected
    trimmed_df = documents_df.filter("doc_id = 204 AND epoch = 0")
    assert values(trimmed_df, "text", "n_chars") == [
        (generate_text(204, 50), len(generate_text(204, 50)))
    ]


def test_pipeline_returns_retained_documents_in_training_order(spark):
    rows = [(n, generate_text(n, 40)) for n in range(10)]
    rows += [
        (10, rows[0][1]),
        (11, f"{rows[1][1]} and so on"),
        (12, generate_text(77_000, 20)),
    ]
    source = tables(spark, rows, [(0, 0)], [(1, generate_text(77_000, 20))])
    mix_rows = corpus_pipeline.run(spark, source).collect()
    assert {(row.doc_id, row.text) for row in mix_rows} == set(rows[:10]) and len(
        mix_rows
    ) == 15
    assert [row.position for row in mix_rows] == sorted(
        row.position for row in mix_rows
    )


def test_pipeline_handles_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [], [])).isEmpty()
