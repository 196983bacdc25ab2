"""Test distributed operators against plain joins and brute force, and check their skew handling."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.shops import get_physical_plan, have_same_rows, values
from tillwork.operators import graphs
from tillwork.operators.joins import join_many_to_many, join_selection, join_dimension
from tillwork.operators.levels import aggregate_drill_levels
from tillwork.operators.ranking import with_row_number, with_running_count
from tillwork.operators.sizing import find_hot_key_hashes
from tillwork.operators.updates import update_rows, update_rows_in_range


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 7 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 5000)
    return spark.range(60_000).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Aggregated dimension that covers a subset of the fact keys and has a narrower key type."""
    return (
        spark.range(8000)
        .groupBy((F.col("id") % 4000).cast("int").alias("key"))
        .agg(F.max("id").alias("value"))
    )


def largest_share(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert len(find_hot_key_hashes(facts, ["key"])) == 2
    assert have_same_rows(
        join_dimension(facts, dimension, "key", how, spread="id"),
        facts.join(dimension, "key", how),
    )


def test_salted_join_reduces_partition_skew(facts, dimension, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert largest_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_share(join_dimension(facts, dimension, "key", spread="id")) < 1 / 5


def test_many_to_many_join_preserves_matches_with_skew_on_either_or_both_sides(
    spark, as_if_large
):
    def make_skewed_df(id_column: str, hot_key: int):
        key = (
            F.when(F.col("id") % 3 == 0, hot_key)
            .when(F.col("id") % 5 == 0, 0)
            .otherwise(F.col("id") % 100)
        )
        return spark.range(300).select(
            F.col("id").alias(id_column), F.nullif(key, F.lit(50)).alias("key")
        )

    left = make_skewed_df("left_id", 1)
    right = make_skewed_df("right_id", 2)
    joined = join_many_to_many(left, right, "key", spread=("left_id", "right_id"))
    assert get_physical_plan(joined).count("explode(sequence(") == 2
    assert have_same_rows(joined, left.join(right, "key"))


def test_join_dimension_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, "key", "full", spread="id")


@pytest.mark.parametrize(
    ("wanted", "is_broadcast"), [(0, True), (50, True), (4000, False)]
)
def test_join_selection_broadcasts_only_below_threshold(
    spark, facts, configure, wanted, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", 2000)
    selection = (
        spark.range(5000)
        .select(F.col("id").alias("key"), F.lit("text").alias("label"))
        .filter(f"key < {wanted}")
    )
    joined = join_selection(facts, selection, "key", spread="id")
    assert ("SortMergeJoin" not in get_physical_plan(joined)) == is_broadcast
    assert have_same_rows(joined, facts.join(selection, "key"))


def test_running_count_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = Random(1).sample(range(10**12), 500)
    df = spark.createDataFrame([(value,) for value in ids], "id bigint")
    counted = with_running_count(df, "every", ["id"])
    counted = with_running_count(counted, "even", ["id"], where=F.col("id") % 2 == 0)
    assert values(counted) == [
        (value, position, sum(other % 2 == 0 for other in ids if other <= value))
        for position, value in enumerate(sorted(ids), 1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_row_number_splits_skewed_group_across_partitions(facts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    numbered = with_row_number(facts.dropna(), "number", [F.desc("id")], within=["key"])
    assert largest_share(numbered) < 1 / 4
    counts_by_key = Counter()
    for _, key, row_number in reversed(values(numbered)):
        counts_by_key[key] += 1
        assert row_number == counts_by_key[key]


def generate_random_parents(seed: int) -> dict[int, int | None]:
    """Generate a parent map with skew, self-loops, orphans, cycles with tails and a long chain."""
    rng = Random(seed)
    parents = {
        node: rng.choice([None, node, 5, 5, -1, *rng.sample(range(200), 10)])
        for node in range(200)
    }
    parents |= {node: node + 1 for node in range(1000, 1070)}
    return parents | {300: 301, 301: 302, 302: 300, 303: 302, 304: 305, 305: 304}


def get_ancestor_path(node: int, parents: dict[int, int | None]) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.fixture
def writes(monkeypatch):
    """Spy on `materialize` to count the tables that a graph operator writes."""
    spy = Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", spy)
    return spy


def test_trace_to_roots_matches_naive_traversal(spark, writes):
    parents = generate_random_parents(2)
    expected = []
    for node in sorted(parents):
        *path, last = get_ancestor_path(node, parents)
        expected.append(
            (node, None, None) if parents[last] in path else (node, last, len(path))
        )
    assert (
        values(
            graphs.trace_to_roots(
                spark.createDataFrame(parents.items(), "node int, parent int")
            )
        )
        == expected
    )
    assert writes.call_count <= 9


def test_find_ancestors_matches_naive_traversal(spark, writes):
    parents = generate_random_parents(3)
    expected = sorted(
        (node, ancestor)
        for node in parents
        for ancestor in get_ancestor_path(node, parents)
    )
    assert (
        values(
            graphs.find_ancestors(
                spark.createDataFrame(parents.items(), "node int, parent int")
            )
        )
        == expected
    )
    assert writes.call_count <= 7


def test_connected_components_match_label_propagation(spark, writes):
    rng = Random(4)
    chain = rng.sample(range(1000, 2000), 250)
    edges = [*zip(chain, chain[1:]), *((999, spoke) for spoke in range(500, 600))]
    edges += [rng.sample(range(300), 2) for _ in range(200)]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    assert values(graphs.connected_components(df)) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )
    iterations = writes.call_count - 1
    assert iterations <= 10


def test_drill_levels_distinguish_null_keys_from_subtotals(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 1, 2), (None, 1, 4)], "outer string, inner int, n int"
    )
    levels = {"both": ["outer", "inner"], "outer": ["outer"], "all": []}
    assert values(aggregate_drill_levels(df, levels, [F.sum("n").alias("n")])) == [
        ("all", None, None, 7),
        ("both", None, 1, 4),
        ("both", "a", None, 1),
        ("both", "a", 1, 2),
        ("outer", None, None, 4),
        ("outer", "a", None, 3),
    ]
    assert values(
        aggregate_drill_levels(df.limit(0), levels, [F.count("*").alias("n")])
    ) == [("all", None, None, 0)]


def test_update_rows_changes_only_matched_rows_and_preserves_schema(spark):
    table = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "value int, key int")
    changes = spark.createDataFrame(
        [(10, None), (99, 5), (None, 6)], "key int, value bigint"
    )
    updated = update_rows(table, changes, "key", {"value": F.col("change.value")})
    assert updated.dtypes == table.dtypes
    assert values(updated) == [(None, 10), (2, 20), (3, None)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("changed", [range(0), range(40, 60, 3)])
def test_range_update_preserves_rows_outside_key_range(spark, changed):
    table = spark.range(100).withColumn("is_changed", F.lit(False))
    changes = spark.range(changed.start, changed.stop, changed.step)
    updated = update_rows_in_range(table, changes, "id", {"is_changed": F.lit(True)})
    assert values(updated) == [(key, key in changed) for key in range(100)]
