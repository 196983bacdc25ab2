"""Deduplicate partners and backfill missing customers on orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.text import digits_key, match_key
from tillwork.maintenance.accounts import account_summary_columns, with_merged_accounts
from tillwork.maintenance.parts import edit_rows
from tillwork.model.documents import documents, is_live, get_live_documents
from tillwork.model.order_flow import PLACED, get_main_flow_events
from tillwork.operators.checkpoints import materialize
from tillwork.operators.graphs import connected_components, trace_to_roots
from tillwork.operators.joins import join_selection, join_dimension
from tillwork.operators.updates import update_rows
from tillwork.sources.locations import resolve_output_folder
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.tables import Source, Tables, open_tables

# Tables whose rows are reassigned to the surviving partner, mapped to their row count column names.
REPOINTED_TABLES = {"doc_headers": "documents", "instalments": "entries"}

# Every table that references a partner, mapped to its (foreign key, primary key).
PARTNER_REFERENCES = {
    "doc_headers": ("partner_id", "doc_id"),
    "instalments": ("partner_id", "entry_id"),
    "order_control": ("partner_id", "order_ref"),
    "products": ("author_id", "product_id"),
}


def find_duplicate_partner_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of partners transitively linked by a matching tax id or name.

    The import cannot distinguish them, so they are candidates for a merge. Each group is identified
    by its lowest partner id.
    """
    partners = open_tables(spark, source)["partners"].select(
        "partner_id",
        digits_key("tax_id").alias("tax_id"),
        match_key("name").alias("name"),
    )
    # Represent each shared tax id or name by its lowest partner id. Only partners with both keys
    # shared add an edge, so the graph stays small no matter how many partners share one name.
    linked = partners
    for key in ("tax_id", "name"):
        min_ids = _get_min_id_per_duplicate_key(partners, key, f"first_by_{key}")
        linked = join_dimension(
            linked, min_ids, key, spread="partner_id", profile=partners
        )
    first_by_tax_id = F.col("first_by_tax_id")
    first_by_name = F.col("first_by_name")
    linked = linked.select(
        "partner_id",
        F.greatest(first_by_tax_id, first_by_name).alias("high"),
        F.least(first_by_tax_id, first_by_name).alias("low"),
    )
    linked = materialize(linked.dropna())
    components = connected_components(
        linked.filter(F.col("high") != F.col("low"))
    ).toDF("low", "root")

    members = join_dimension(linked, components, "low", spread="partner_id")
    members = materialize(
        members.select("partner_id", F.coalesce("root", "low").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = join_dimension(
        members, group_sizes, "group_id", "inner", spread="partner_id"
    )
    return members_with_size.select("partner_id", "group_id", "group_size")


def merge_duplicate_partners(
    spark: SparkSession,
    source: Source,
    pairs: DataFrame | None = None,
    out_dir: OutDir = None,
    all_references: bool = False,
    keep_accounts: bool = False,
) -> DataFrame:
    """Remove duplicate partners and reassign their documents and instalments to the survivors.

    By default, partners are duplicates when the digits of their tax ids match, and the lowest id
    survives. Pass ``pairs`` of ``partner_id`` and ``survivor_id`` to merge those instead. Set
    ``all_references`` to also reassign shipping records and authored products, which otherwise
    still reference the removed partner. Subscription accounts, including payments, are deleted with
    the partner unless ``keep_accounts`` is set, as in :func:`consolidate_subscriber_accounts`.
    Returns each removed partner with its reassigned row counts. A non-empty result is also
    published as ``merged_partners``.
    """
    tables = open_tables(spark, source)
    partners = tables.stored("partners")
    merges = (
        _find_tax_id_duplicates(partners)
        if pairs is None
        else _resolve_final_survivors(partners, pairs)
    )
    for table, count_col in REPOINTED_TABLES.items():
        counts = tables[table].groupBy("partner_id").agg(F.count("*").alias(count_col))
        merges = merges.join(counts, "partner_id", "left").withColumn(
            count_col, or_zero(count_col)
        )

    with next_snapshot(tables, out_dir, "merge_duplicate_partners", pairs) as release:
        merges = release.write("merged_partners", merges)
        if merges.isEmpty():
            release.keep_previous("merged_partners")
            return merges
        if keep_accounts:
            partners = with_merged_accounts(
                partners, merges.select("partner_id", "survivor_id")
            )
        updated_tables = {"partners": partners.join(merges, "partner_id", "left_anti")}
        removed_ids = merges.select("partner_id")
        for table in PARTNER_REFERENCES if all_references else REPOINTED_TABLES:
            column, key = PARTNER_REFERENCES[table]
            repoint = partial(
                _repoint_references, merges=merges, column=column, key=key
            )
            updated_tables[table] = edit_rows(
                tables, release, table, removed_ids, repoint, [column]
            )
        release.write_all(updated_tables)
    return merges


def consolidate_subscriber_accounts(
    spark: SparkSession,
    source: Source,
    pairs: DataFrame | None = None,
    out_dir: OutDir = None,
    all_references: bool = False,
) -> DataFrame:
    """Merge duplicate partners, preserving all access, state history and subscription payments.

    See :func:`merge_duplicate_partners` for the merge rules. Returns every remaining partner read
    back from the output, with the number of ``members`` it represents, its access, its counts of
    ``states`` and ``payments``, and the total ``paid``.
    """
    output_uri = resolve_output_folder(spark, out_dir).uri
    merges = merge_duplicate_partners(
        spark, source, pairs, output_uri, all_references, keep_accounts=True
    )
    merge_counts = merges.groupBy(F.col("survivor_id").alias("partner_id")).count()
    return (
        Tables(spark, output_uri)["partners"]
        .join(merge_counts, "partner_id", "left")
        .select(
            "partner_id",
            (or_zero("count") + 1).alias("members"),
            *account_summary_columns(),
        )
    )


def order_customer_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the candidate partners for each order whose control row has no customer.

    Candidates come from live documents with the same order number, or from the cancelled document
    on which the order was placed. ``found_in`` records which, with live taking precedence.
    """
    tables = open_tables(spark, source)
    orphaned_orders = materialize(
        _find_orphaned_orders(tables).select("order_number").distinct()
    )

    def filter_to_orphaned_orders(rows: DataFrame) -> DataFrame:
        return join_selection(
            rows, orphaned_orders, "order_number", "left_semi", spread="doc_id"
        )

    # Materialize the small filtered results so that hot key detection avoids full table scans.
    live_docs = filter_to_orphaned_orders(get_live_documents(tables))
    events = get_main_flow_events(tables, PLACED).select("order_number", "doc_id")
    placed_events = materialize(filter_to_orphaned_orders(events).distinct())
    archived_docs = (
        documents(tables)
        .filter(~is_live())
        .select("doc_id", "partner_id", "cancelled_at")
    )
    cancelled_docs = join_dimension(
        placed_events,
        archived_docs,
        "doc_id",
        "inner",
        spread="order_number",
        measure=True,
    )

    candidate_columns = ("order_number", "partner_id", "cancelled_at")
    candidates = materialize(
        live_docs.select(*candidate_columns)
        .unionByName(cancelled_docs.select(*candidate_columns))
        .groupBy("order_number", "partner_id")
        .agg(first_label({"live": F.bool_or(is_live())}, "cancelled").alias("found_in"))
    )
    existing_ids = tables["partners"].select("partner_id")
    valid_candidates = join_dimension(
        candidates,
        existing_ids,
        "partner_id",
        "inner",
        spread="order_number",
        measure=True,
    )
    return valid_candidates.select(*candidates.columns)


def backfill_order_customers(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Backfill missing customers on control rows, preferring live candidates, then the lowest id.

    Returns the rows that had no customer, with the selected partner if any. All candidates are
    written to ``order_customer_candidates``.
    """
    tables = open_tables(spark, source)
    order_control = tables.stored("order_control")
    with next_snapshot(tables, out_dir, "backfill_order_customers") as release:
        candidates = release.write(
            "order_customer_candidates", order_customer_candidates(spark, tables)
        )
        min_live_id = F.min(F.when(F.col("found_in") == "live", F.col("partner_id")))
        best_matches = candidates.groupBy("order_number").agg(
            F.coalesce(min_live_id, F.min("partner_id")).alias("partner_id"),
            first_label({"live": min_live_id.isNotNull()}, "cancelled").alias(
                "found_in"
            ),
            F.count("*").alias("candidates"),
        )
        updates = {"partner_id": F.coalesce("partner_id", "change.partner_id")}
        if not candidates.isEmpty():
            release.write(
                "order_control",
                update_rows(
                    order_control,
                    best_matches,
                    "order_number",
                    updates,
                    spread="order_ref",
                ),
            )
    return join_dimension(
        _find_orphaned_orders(tables), best_matches, "order_number", spread="order_ref"
    ).select(
        "order_ref", "order_number", "partner_id", "found_in", or_zero("candidates")
    )


def _repoint_references(
    rows: DataFrame, merges: DataFrame, column: str, key: str
) -> DataFrame:
    id_mapping = merges.withColumnRenamed("partner_id", column)
    return update_rows(
        rows, id_mapping, column, {column: F.col("change.survivor_id")}, spread=key
    )


def _find_orphaned_orders(tables: Tables) -> DataFrame:
    return (
        tables["order_control"]
        .filter(F.col("partner_id").isNull())
        .select("order_ref", "order_number")
    )


def _get_min_id_per_duplicate_key(
    partners: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return the lowest partner id for each ``key`` value shared by more than one partner."""
    return (
        partners.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("partner_id").alias(output_col), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .drop("holders")
    )


def _find_tax_id_duplicates(partners: DataFrame) -> DataFrame:
    keyed = partners.select("partner_id", digits_key("tax_id").alias("tax_id"))
    survivors = _get_min_id_per_duplicate_key(keyed, "tax_id", "survivor_id")
    pairs = join_dimension(
        keyed, survivors, "tax_id", "inner", spread="partner_id"
    ).drop("tax_id")
    return pairs.filter(F.col("partner_id") != F.col("survivor_id"))


def _resolve_final_survivors(partners: DataFrame, pairs: DataFrame) -> DataFrame:
    """Validate the merge pairs and resolve them transitively, so that no survivor is removed."""
    pairs = (
        pairs.select("partner_id", "survivor_id")
        .filter(F.col("partner_id") != F.col("survivor_id"))
        .distinct()
    )
    _raise_if_any(
        pairs.groupBy("partner_id").count().filter(F.col("count") > 1),
        "has more than one survivor",
    )
    referenced_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("partner_id")
    ).distinct()
    existing_ids = partners.select("partner_id")
    resolved = trace_to_roots(
        referenced_ids.join(pairs, "partner_id", "left").toDF("node", "parent")
    )
    resolved = resolved.select(
        F.col("node").alias("partner_id"), F.col("root").alias("survivor_id"), "depth"
    )
    _raise_if_any(
        resolved.filter(F.col("survivor_id").isNull()), "is merged in a circle"
    )
    _raise_if_any(
        resolved.filter(F.col("depth") == 0).join(
            existing_ids, "partner_id", "left_anti"
        ),
        "cannot survive: it does not exist",
    )
    return (
        resolved.filter(F.col("depth") > 0)
        .drop("depth")
        .join(existing_ids, "partner_id")
    )


def _raise_if_any(invalid_rows: DataFrame, message: str) -> None:
    if (invalid_row := invalid_rows.first()) is not None:
        raise ValueError(f"partner {invalid_row.partner_id} {message}")
