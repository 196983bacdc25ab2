"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Intermediate results are checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor requires recomputing at most one stage.

Every stage processes texts of any length without truncation, passes through extra columns
regardless of name, accepts nulls in any column, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.decontamination import drop_contaminated
from tillwork.llm.line_dedup import drop_repeated_lines
from tillwork.llm.mixing import assign_cyclic_schedules, build_training_order
from tillwork.llm.near_duplicates import drop_near_duplicates
from tillwork.llm.queries import MIX_BUDGET, SCHEDULE_CYCLE
from tillwork.llm.toxicity import drop_toxic, fit_toxicity_model
from tillwork.llm.training import get_training_labels
from tillwork.operators.checkpoints import ScratchTables
from tillwork.sources.tables import Source, open_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus.

    Documents scoring 0.5 or higher are dropped. Null and empty texts are scored like any text with
    no indicative terms, and duplicate rows are kept or dropped together.
    """
    tables = open_tables(spark, sf_dir)
    model = fit_toxicity_model(
        tables["documents"], get_training_labels(tables["labels"], "toxic")
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left with none.

    A shared line is kept in the document with the lowest id. Null and blank texts are unchanged.
    Duplicate rows are treated as one document, so they all retain the same lines.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Keep one document per cluster, using a 0.8 similarity threshold on five-word shingles.

    The lowest id is kept, and duplicate rows are reduced to one. Null and blank texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, open_tables(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Sample and repeat documents by source weight, and sort them into training order.

    Null and blank texts have no words and are excluded. Duplicate rows are sampled separately, and
    position ties are broken by source. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    return build_training_order(
        docs, assign_cyclic_schedules(docs, SCHEDULE_CYCLE), MIX_BUDGET
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Return the ordered training mix: ``documents`` columns plus ``epoch`` and ``position``."""
    *cleaning_stages, (_, final_stage) = STAGES
    scratch = ScratchTables()
    docs = raw_df = open_tables(spark, sf_dir)["documents"]
    for _, stage in cleaning_stages:
        cleaned_df = stage(spark, docs, sf_dir)
        docs = (
            scratch.keep(cleaned_df)
            if docs is raw_df
            else scratch.replace(docs, cleaned_df)
        )
    return final_stage(spark, docs, sf_dir)
