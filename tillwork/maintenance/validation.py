"""Validation rules for variant families and stores, used for table audits and pre-write checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.columns import all_labels, is_true
from tillwork.functions.text import normalize_text
from tillwork.model.code_lists import entries, get_latest_entries
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_clustered_selection, join_dimension
from tillwork.sources.releases import OutDir, next_snapshot, publish_table
from tillwork.sources.schemas import check_schema
from tillwork.sources.tables import Source, Tables, open_tables

# Maximum number of active variants that a storefront accepts per family.
MAX_VARIANTS = 50

PREFIX_LENGTH = 2
DELETED_STORE = "DELETED"

_FAMILY_COLUMNS = ("product_id", "parent_id", "is_variant", "is_active", "name")
_MAX_EXAMPLES_IN_MESSAGE = 10


class RuleViolation(ValueError):
    """Raised when a proposed change fails validation. ``violations`` holds every failure."""

    def __init__(self, message: str, violations: DataFrame) -> None:
        super().__init__(message)
        self.violations = violations


def validate_product_variants(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Return one row per product and violated variant family rule.

    A family is one level deep. Its parent has the lowest id and references itself, and all its
    members are marked as variants and share one name. Publishes ``variant_violations``.
    """
    violations = _find_variant_violations(open_tables(spark, source)["products"])
    return publish_table("variant_violations", violations, out_dir)


def validate_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Return stores that were deleted, or whose prefix is duplicated or not two characters long."""
    return _find_store_violations(open_tables(spark, source))


def screen_product_changes(
    spark: SparkSession,
    source: Source,
    changes: DataFrame,
    store: bool = False,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return the variant violations that upserting these products would introduce or resolve.

    The ``verdict`` is ``new`` (introduced) or ``mended`` (resolved); unchanged violations are
    excluded. Related products are also checked, and ``in_change`` distinguishes changed products
    from them. Only affected families are validated, which is equivalent to validating all products
    before and after the change. Publishes ``new_variant_violations``.

    If ``store`` is set, publishes the change as the next products snapshot, or raises
    :class:`RuleViolation` if it introduces a violation.
    """
    tables = open_tables(spark, source)
    check_schema("products", changes.schema)
    changes = materialize(changes.distinct())
    if (
        duplicate := changes.groupBy("product_id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"the change has different rows for product {duplicate.product_id}"
        )

    changed_ids = changes.select("product_id")
    affected = _get_affected_families(tables, changes)
    before, after = (
        _find_variant_violations(df).withColumn("verdict", F.lit(status))
        for status, df in {
            "mended": affected,
            "new": _upsert_rows(affected, changes),
        }.items()
    )
    violation_diff = materialize(
        before.union(after)
        .groupBy("product_id", "rule")
        .agg(F.when(F.count("*") == 1, F.min("verdict")).alias("verdict"))
        .dropna()
        .join(changed_ids.withColumn("in_change", F.lit(True)), "product_id", "left")
        .fillna({"in_change": False})
    )
    new_violations = violation_diff.filter(F.col("verdict") == "new").drop("verdict")
    new_violations = publish_table("new_variant_violations", new_violations, out_dir)
    if store:
        _raise_on_violations("products", new_violations)
        with next_snapshot(
            tables, out_dir, "screen_product_changes", changes
        ) as release:
            products = _upsert_rows(tables.stored("products"), changes)
            release.write_all(
                {"products": products, "new_variant_violations": new_violations}
            )
    return violation_diff


def require_valid_products(tables: Tables, changes: DataFrame) -> None:
    """Raise :class:`RuleViolation` if the new or updated product rows fail validation.

    They must be valid themselves and must not make another product invalid.
    """
    check_schema("products", changes.schema)
    affected = _get_affected_families(tables, changes)
    preexisting = _find_variant_violations(affected).join(
        changes, "product_id", "left_anti"
    )
    _raise_on_violations(
        "products",
        _find_variant_violations(_upsert_rows(affected, changes)).subtract(preexisting),
    )


def require_valid_stores(tables: Tables, changes: DataFrame) -> None:
    """Raise :class:`RuleViolation` if the new store versions fail validation."""
    check_schema("code_lists", changes.schema)
    changed_stores = changes.filter(F.col("kind") == "STORE").select(
        F.col("code").alias("store_code")
    )
    proposed = _upsert_rows(
        entries(tables, "STORE"), changes, ["kind", "code", "version"]
    )
    violations = _find_store_violations(Tables(tables.spark, {"code_lists": proposed}))
    preexisting = _find_store_violations(tables).join(
        changed_stores, "store_code", "left_anti"
    )
    _raise_on_violations("code_lists", violations.subtract(preexisting))


def _get_affected_families(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return the stored parents and members of every family affected by the changes.

    A family is affected if a changed product is its parent, leaves it or joins it. A product's
    violations depend only on its own row, its parent's row and its sibling count, so the result
    holds every affected product and all rows needed to validate it. A parent whose own family is
    not included may produce a false positive, but it is the same before and after the change.
    """
    products = tables["products"].select(*_FAMILY_COLUMNS)
    key = "product_id"
    existing = join_clustered_selection(
        products, changes.select(key).distinct(), key, spread=key
    )
    old_and_new = existing.unionByName(changes.select(*_FAMILY_COLUMNS))
    family_ids = (
        old_and_new.select(F.explode(F.array(key, "parent_id")).alias(key))
        .dropna()
        .distinct()
    )
    family_ids = materialize(family_ids)
    parents = join_clustered_selection(products, family_ids, key, spread=key)
    members = join_clustered_selection(
        products, family_ids.toDF("parent_id"), "parent_id", spread=key
    )
    return materialize(parents.unionByName(members).distinct())


def _upsert_rows(
    existing: DataFrame, changes: DataFrame, key: Sequence[str] = ("product_id",)
) -> DataFrame:
    unchanged = existing.join(changes, list(key), "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True)


def _raise_on_violations(table: str, violations: DataFrame) -> None:
    if examples := violations.take(_MAX_EXAMPLES_IN_MESSAGE):
        summary = ", ".join(
            f"{example[0]} breaks {example.rule}" for example in examples
        )
        raise RuleViolation(f"change to {table} refused: {summary}", violations)


def _find_variant_violations(products: DataFrame) -> DataFrame:
    products = products.select(*_FAMILY_COLUMNS).withColumn(
        "name", normalize_text("name")
    )
    product_id = F.col("product_id")
    parent_id = F.col("parent_id")
    members = products.filter(parent_id.isNotNull())
    parents = products.select(
        product_id, F.struct("parent_id", "is_variant", "name")
    ).toDF("parent_id", "parent")
    active_counts = members.groupBy("parent_id").agg(
        F.count_if("is_active").alias("active_members")
    )
    families = join_dimension(members, parents, "parent_id", spread="product_id")
    families = join_dimension(
        families, active_counts, "parent_id", spread="product_id", profile=members
    )

    violated_rules = all_labels(
        {
            "id_below_parent": product_id < parent_id,
            "not_variant": ~F.col("is_variant"),
            "parent_not_variant": (parent_id != product_id)
            & ~F.col("parent.is_variant"),
            "parent_has_parent": F.col("parent.parent_id") != parent_id,
            "parent_not_self_linked": F.col("parent.parent_id").isNull(),
            "name_differs": F.col("name") != F.col("parent.name"),
            "too_many_variants": F.col("active_members") > MAX_VARIANTS,
        }
    )
    orphan_variants = products.filter(parent_id.isNull() & F.col("is_variant"))
    return families.select(
        "product_id", F.explode(violated_rules).alias("rule")
    ).unionByName(
        orphan_variants.select("product_id", F.lit("missing_parent").alias("rule"))
    )


def _find_store_violations(tables: Tables) -> DataFrame:
    is_active = ~is_true(F.col("code_group") == DELETED_STORE)
    prefix = F.col("tag")
    stores = get_latest_entries(tables, "STORE").withColumn(
        "holders", F.count_if(is_active).over(Window.partitionBy(prefix))
    )
    violated_rules = all_labels(
        {
            "deleted": ~is_active,
            "prefix_length": is_active & (F.length(prefix) != PREFIX_LENGTH),
            "prefix_shared": is_active & prefix.isNotNull() & (F.col("holders") > 1),
        }
    )
    return stores.select(
        F.col("code").alias("store_code"),
        F.explode(violated_rules).alias("rule"),
        prefix.alias("prefix"),
    )
