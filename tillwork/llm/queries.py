"""Table-level queries that run the operators with their production settings.

Each function takes a source with the tables ``documents``, ``labels``, ``benchmark`` and
``embeddings``, and returns a compact audit table: long outputs such as texts are reduced to
digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.decontamination import compute_benchmark_overlap
from tillwork.llm.licences import fit_licence_model, scan_licences
from tillwork.llm.line_dedup import deduplicate_lines
from tillwork.llm.merkle import build_manifest, proof_digest
from tillwork.llm.mixing import Budget, assign_cyclic_schedules, plan_mix
from tillwork.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillwork.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_tagger
from tillwork.llm.piece_encoding import encode_documents
from tillwork.llm.quality import fit_quality_model, score_quality
from tillwork.llm.substring_dedup import remove_repeated_passages
from tillwork.llm.token_alignment import compute_link_statistics
from tillwork.llm.top_k_search import quantize_embeddings, top_k_search
from tillwork.llm.toxicity import TOXIC_SCORE, fit_toxicity_model, score_toxicity
from tillwork.llm.training import is_held_out, get_training_labels
from tillwork.llm.vocabularies import ByteLevelModel, PieceModel, get_tokenizer_path
from tillwork.sources.tables import Source, open_tables

# Weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight sources
# decay and low-weight sources ramp up late.
SCHEDULE_CYCLE = ((7, 5, 3), (2, 2, 2), (0.25, 0.75, 2.25))
MIX_BUDGET = Budget(share=1.5, max_epochs=2)

QUALITY_THRESHOLD = 0.3

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    documents = open_tables(spark, source)["documents"]
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def personal_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, and all spans as text."""
    documents = open_tables(spark, source)["documents"]
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(documents, fit_tagger(documents)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def declared_licences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's declared licence families and the paragraphs that declare them."""
    documents = open_tables(spark, source)["documents"]
    return scan_licences(documents, fit_licence_model(documents))


def nearest_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top five other vectors by inner product for each vector id divisible by 50."""
    vectors = quantize_embeddings(open_tables(spark, source)["embeddings"], scale=256)
    return top_k_search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's probability of being high quality, with a 20% label holdout."""
    tables = open_tables(spark, source)
    model = fit_quality_model(
        tables["documents"], get_training_labels(tables["labels"], "quality")
    )
    return score_quality(tables["documents"], model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return deduplicate_lines(open_tables(spark, source)["documents"])


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    tables = open_tables(spark, source)
    return compute_benchmark_overlap(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Remove duplicate passages of at least 35 words and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(
        open_tables(spark, source)["documents"], min_words=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's word allocation for a curriculum 1.5 times the corpus size."""
    documents = open_tables(spark, source)["documents"]
    return plan_mix(
        documents, assign_cyclic_schedules(documents, SCHEDULE_CYCLE), MIX_BUDGET
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's probability of being toxic, with a 20% label holdout."""
    tables = open_tables(spark, source)
    model = fit_toxicity_model(
        tables["documents"], get_training_labels(tables["labels"], "toxic")
    )
    return score_toxicity(tables["documents"], model).select(
        *_prediction_columns(TOXIC_SCORE), "evidence"
    )


def tokenizer_alignment(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report link frequencies."""
    byte_level_model = ByteLevelModel(
        get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)
    )
    piece_model = PieceModel(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    return compute_link_statistics(
        open_tables(spark, source)["documents"], byte_level_model, piece_model
    )


def manifest_audit(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each row of ``replica`` against the documents' manifest using its inclusion proof."""
    return (
        build_manifest(documents)
        .verify(replica)
        .withColumn("proof_sha256", proof_digest("proof"))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def piece_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = PieceModel(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    serialized_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(
        open_tables(spark, source)["documents"], model, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]
