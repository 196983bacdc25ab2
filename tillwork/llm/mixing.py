"""Mix data sources according to target weights that change during training.

A source's schedule lists its weight at evenly spaced points from the start to the end of training,
with linear interpolation between them. The schedule's integral determines how many words the source
contributes. Its documents are shuffled, and each is scheduled where the source's cumulative demand
reaches the document's midpoint. Sorting by that position gives the training order.

Only DataFrame operations are used. Running totals are computed per range, so neither a skewed
source with a third of the documents nor millions of sources end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.llm.corpus import hint_hash_join
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import with_running_count, with_running_totals

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Budget:
    """A word budget of ``share`` times the corpus size, with up to ``max_epochs`` uses per document.

    A source's shortfall is redistributed to the others by weight. ``seed`` controls document order.
    """

    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def assign_cyclic_schedules(
    documents: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, in code point order with nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    sources = with_running_count(sources, "number", [F.asc_nulls_last("source")])
    schedules = F.lit([[float(weight) for weight in schedule] for schedule in cycle])
    schedule_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return sources.select("source", F.get(schedules, schedule_index).alias("schedule"))


def plan_mix(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Build a per-document sampling plan, given a ``schedule`` of weights per ``source``.

    Returns one row per input row, sorted by first position: ``doc_id``, its ``size`` in words
    split on ASCII whitespace, its source's ``source_size`` and ``target``, the words ``taken``
    including repeats, and its training ``positions`` from 0 to 1. Documents are sampled whole, so
    a source deviates from its target by at most half a document.

    A null source is treated like any other. Sources without a schedule or positive weights
    contribute nothing, and if a source has several schedules, the maximum is used. Null and empty
    texts are never sampled. Duplicate rows are separate documents, ids may be null, and other
    columns are ignored. The result is independent of input partitioning and order, and empty input
    returns no rows.
    """
    doc_sizes = _measure_documents(
        documents, budget, F.col("doc_id").cast("bigint").alias("doc_id")
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return (
        _plan_positions(doc_sizes, schedules, budget)
        .orderBy(F.get("positions", 0).asc_nulls_last(), "draw")
        .select("doc_id", "size", "source_size", "target", sampled_words, "positions")
    )


def build_training_order(
    documents: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`: one row per use of a document, sorted by position.

    Returns the input columns plus ``epoch`` (zero-based) and ``position``, which replace existing
    columns with those names. Planning uses only document sizes, and the texts are joined once.
    """
    node_id = F.monotonically_increasing_id().alias("node")
    sized_docs = _measure_documents(
        documents, budget, node_id, F.struct("*").alias("document")
    )
    plan = _plan_positions(sized_docs.drop("document"), schedules, budget).select(
        "node", "positions"
    )
    samples = sized_docs.join(hint_hash_join(materialize(plan)), "node").select(
        "document", "source", F.posexplode("positions").alias("epoch", "position")
    )
    passthrough_columns = [
        F.col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("epoch", "position")
    ]
    return samples.orderBy("position", "source").select(
        *passthrough_columns, "epoch", "position"
    )


def _measure_documents(
    documents: DataFrame, budget: Budget, *passthrough_columns: Column
) -> DataFrame:
    """Materialize ``passthrough_columns``, ``source``, ``size`` and the random sort key ``draw``."""
    text = F.col("text").cast("string")
    doc_sizes = documents.select(
        *passthrough_columns,
        _source_key().alias("source"),
        or_zero(F.regexp_count(text, F.lit(_WORD))).cast("bigint").alias("size"),
        F.xxhash64(F.lit(budget.seed), F.col("doc_id").cast("bigint"), text).alias(
            "draw"
        ),
    )
    return materialize(doc_sizes)


def _plan_positions(
    doc_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Join each document to its source's plan and compute its training ``positions``."""
    sources = materialize(_compute_source_targets(doc_sizes, schedules, budget))
    cumulative_sizes = with_running_totals(
        doc_sizes, {"through": F.col("size")}, ["draw", "size"], ["source"]
    )
    doc_sizes = join_dimension(
        cumulative_sizes,
        sources,
        "source",
        "inner",
        spread="through",
        profile=doc_sizes,
    )

    midpoint = F.col("through") - F.col("size") / 2
    word_offsets = F.transform(
        F.sequence(F.lit(0), F.lit(budget.max_epochs - 1)),
        lambda epoch: midpoint + epoch * F.col("source_size"),
    )
    word_offsets = F.filter(
        word_offsets, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    positions = F.transform(
        word_offsets, lambda offset: _training_position(offset / F.col("target"))
    )
    return doc_sizes.withColumn("positions", positions)


def _source_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Return ``source_size``, ``target``, ``schedule`` and cumulative ``demand`` per source."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "source", "left")
    )
    weight = or_zero("weight")
    capacity = F.col("source_size") * budget.max_epochs
    total_words, total_weight = sources.agg(
        or_zero(F.sum("source_size")), or_zero(F.sum(weight))
    ).first()

    # Sources are exhausted in order of capacity / weight. Assuming all earlier sources are exhausted
    # gives a lower bound on words per unit of weight, and the bound is exact for one source.
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        {"supplied": capacity, "weighed": weight},
        [capacity / weight, "source"],
    )
    lower_bound = F.try_divide(
        F.lit(budget.share * total_words) - (F.col("supplied") - capacity),
        F.greatest(F.lit(total_weight) - (F.col("weighed") - weight), weight),
    )
    (words_per_weight,) = running_totals.agg(or_zero(F.max(lower_bound))).first()
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * words_per_weight)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Pad schedules to at least two points; add cumulative integral ``demand`` and mean ``weight``."""
    points = F.transform(
        F.col("schedule").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    points = F.when(F.size(points) == 1, F.concat(points, points)).otherwise(points)
    schedules = (
        schedules.filter(F.size("schedule") > 0)
        .groupBy(_source_key().alias("source"))
        .agg(F.max(points).alias("schedule"))
    )
    n_segments = F.size("schedule") - 1
    demand = F.aggregate(
        F.sequence(F.lit(1), n_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc,
            F.get(acc, i - 1) + (F.get("schedule", i - 1) + F.get("schedule", i)) / 2,
        ),
    )
    return schedules.withColumn("demand", demand).withColumn(
        "weight", F.element_at("demand", -1) / n_segments
    )


def _training_position(fraction: Column) -> Column:
    """Return the training position (0 to 1) at which a source reaches ``fraction`` of its target."""
    target_demand = fraction * F.element_at("demand", -1)
    segment = F.size(F.filter("demand", lambda demand: demand < target_demand)) - 1
    remaining = target_demand - F.get("demand", segment)
    start = F.get("schedule", segment)
    end = F.get("schedule", segment + 1)
    # Solve start * x + (end - start) * x^2 / 2 = remaining, in a form that also works for zero slope.
    sqrt_discriminant = F.sqrt(
        F.greatest(start * start + 2 * (end - start) * remaining, F.lit(0.0))
    )
    return (segment + 2 * remaining / (start + sqrt_discriminant)) / (
        F.size("schedule") - 1
    )
