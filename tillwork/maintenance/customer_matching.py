"""Match sign-ups to customers, with the same result as processing them sequentially.

A sign-up is matched by tax id first, then by name. If neither matches, it creates a customer that
later sign-ups can match, so whether a row creates a customer depends on which earlier rows did.
Connected components would over-merge: a row matched by name does not make its own tax id available
for later matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.functions.text import match_key
from tillwork.operators.checkpoints import materialize
from tillwork.operators.graphs import trace_to_roots
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import with_running_count
from tillwork.operators.sizing import is_small

# Columns that identify a customer, in order of precedence.
MATCH_KEYS = ("tax_id", "name")

_SIGNUP_ID_COLUMN = "subscription_id"


def match_customers(signups: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each cleaned sign-up's ``partner_id`` and whether it ``creates`` that partner.

    New partners get consecutive ids after the highest existing one, in sign-up order.
    """
    key_columns = [match_key(key).alias(key) for key in MATCH_KEYS]
    existing = partners.select(F.col("partner_id").alias("stored"), *key_columns)
    keyed = signups.select(_SIGNUP_ID_COLUMN, *key_columns)
    keyed = materialize(
        _with_min_by_match_key(keyed, existing, "stored", few_rows=is_small(keyed))
    )
    unmatched = keyed.filter(_has_no_match("stored")).select(
        _SIGNUP_ID_COLUMN, *MATCH_KEYS
    )
    new_partners = materialize(
        _assign_partner_ids(_find_new_customer_signups(unmatched), partners)
    )

    candidates = []
    for key in MATCH_KEYS:
        new_match = F.col(f"new_by_{key}")
        candidates += [
            F.col(f"stored_by_{key}"),
            F.when(
                new_match[_SIGNUP_ID_COLUMN] < F.col(_SIGNUP_ID_COLUMN),
                new_match["partner_id"],
            ),
        ]
    partner_id = F.coalesce(*candidates, "new.partner_id")
    return (
        _with_min_by_match_key(keyed, new_partners, "new")
        .join(new_partners.select(_SIGNUP_ID_COLUMN, "new"), _SIGNUP_ID_COLUMN, "left")
        .select(
            _SIGNUP_ID_COLUMN,
            partner_id.alias("partner_id"),
            F.col("new").isNotNull().alias("creates"),
        )
    )


def _with_min_by_match_key(
    rows: DataFrame, lookup: DataFrame, value: str, few_rows: bool = False
) -> DataFrame:
    """Add ``<value>_by_<key>`` for each match key: the minimum ``value`` in ``lookup`` for that key.

    Set ``few_rows`` if the keys of ``rows`` are small enough to broadcast, so that only matching
    ``lookup`` rows are shuffled.
    """
    result = rows
    for key in MATCH_KEYS:
        candidates = lookup
        if few_rows and not is_small(lookup):
            candidates = lookup.join(rows.select(key), key, "left_semi")
        min_by_key = candidates.groupBy(key).agg(
            F.min(value).alias(f"{value}_by_{key}")
        )
        result = join_dimension(
            result, min_by_key, key, spread=_SIGNUP_ID_COLUMN, profile=rows
        )
    return result


def _has_no_match(value: str) -> Column:
    """Return true where :func:`_with_min_by_match_key` found no match on either key."""
    return F.coalesce(*(f"{value}_by_{key}" for key in MATCH_KEYS)).isNull()


def _assign_partner_ids(new_customers: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``new``, a struct of the sign-up id and the id of the partner it creates."""
    numbered = with_running_count(new_customers, "number", [_SIGNUP_ID_COLUMN])
    max_partner_id = or_zero(partners.agg(F.max("partner_id")).scalar())
    new_partner = F.struct(
        _SIGNUP_ID_COLUMN, (max_partner_id + F.col("number")).alias("partner_id")
    )
    return numbered.select(*new_customers.columns, new_partner.alias("new"))


def _find_new_customer_signups(undecided: DataFrame) -> DataFrame:
    """Return the sign-ups that share no key with an earlier sign-up that creates a customer.

    Each iteration flags rows that are certain to create a customer, which rules out any rows that
    share a key with them. Both sets are removed before the next iteration. The first iteration uses
    a cheaper check, because it usually resolves every row.
    """
    batches: list[DataFrame] = []
    while True:
        flagged = materialize(
            _mark_along_chains(undecided)
            if batches
            else _flag_first_occurrences(undecided)
        )
        new_customers = flagged.filter("creates").drop("creates")
        remaining = flagged.filter(~F.col("creates"))
        batches.append(new_customers)
        if remaining.isEmpty():
            break
        remaining = _with_min_by_match_key(
            remaining,
            new_customers.withColumnRenamed(_SIGNUP_ID_COLUMN, "creator"),
            "creator",
        )
        # Deduplicate on both keys: a later duplicate always matches, however the first is resolved.
        remaining = (
            remaining.filter(_has_no_match("creator"))
            .groupBy(*MATCH_KEYS)
            .agg(F.min(_SIGNUP_ID_COLUMN).alias(_SIGNUP_ID_COLUMN))
        )
        undecided = materialize(remaining.select(*new_customers.columns))
        if undecided.isEmpty():
            break
    return reduce(DataFrame.unionByName, batches)


def _flag_first_occurrences(undecided: DataFrame) -> DataFrame:
    """Set ``creates`` on rows that are the first occurrence of both keys, and so have no match."""
    with_first_ids = _with_min_by_match_key(
        undecided, undecided.withColumnRenamed(_SIGNUP_ID_COLUMN, "first"), "first"
    )
    creates_customer = F.col(_SIGNUP_ID_COLUMN) == F.least(
        _SIGNUP_ID_COLUMN, *(f"first_by_{key}" for key in MATCH_KEYS)
    )
    return with_first_ids.select(*undecided.columns, creates_customer.alias("creates"))


def _mark_along_chains(undecided: DataFrame) -> DataFrame:
    """Extend :func:`_flag_first_occurrences` to even-depth rows in chains rooted at its results.

    A row that shares keys with exactly one earlier row creates a customer if and only if that row
    does not. The parity of its depth therefore determines the outcome, and the depth is computed in
    a logarithmic number of steps.
    """
    with_first_ids = materialize(
        _with_min_by_match_key(
            undecided, undecided.withColumnRenamed(_SIGNUP_ID_COLUMN, "first"), "first"
        )
    )
    later_occurrences = with_first_ids.select(
        F.col(_SIGNUP_ID_COLUMN).alias("second"),
        *(
            F.when(
                F.col(f"first_by_{key}") < F.col(_SIGNUP_ID_COLUMN), F.col(key)
            ).alias(key)
            for key in MATCH_KEYS
        ),
    )
    candidate_columns = (
        f"{rank}_by_{key}" for rank in ("first", "second") for key in MATCH_KEYS
    )
    earlier_ids = F.array_distinct(
        F.filter(
            F.array(*candidate_columns),
            lambda other_id: other_id < F.col(_SIGNUP_ID_COLUMN),
        )
    )
    edges = _with_min_by_match_key(with_first_ids, later_occurrences, "second").select(
        F.col(_SIGNUP_ID_COLUMN).alias("node"),
        *MATCH_KEYS,
        F.when(F.size(earlier_ids) == 1, F.get(earlier_ids, 0)).alias("parent"),
        (F.size(earlier_ids) == 0).alias("is_first"),
    )
    edges = materialize(edges)
    roots = edges.filter("is_first").select(F.col("node").alias("root"), "is_first")
    traced = join_dimension(
        trace_to_roots(edges.drop("is_first")), roots, "root", spread="node"
    )
    creates_customer = F.col("is_first").isNotNull() & (F.col("depth") % 2 == 0)
    return traced.select(
        F.col("node").alias(_SIGNUP_ID_COLUMN),
        *MATCH_KEYS,
        creates_customer.alias("creates"),
    )
