"""Bulk substring search using an n-gram inverted index instead of a cross join.

The index maps each character n-gram to the texts that contain it. A text can contain a fragment
only if it is in the posting list of every n-gram in that fragment, so the shortest posting list
supplies the candidates, which are then verified with an exact substring match.

Trigrams alone are not selective enough: there are only 1,000 digit trigrams, so every phone number
would match a fixed fraction of all the others. Several n-gram lengths are indexed, and a fragment
uses the longest that fits, which also supports fragments of one or two characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.joins import (
    join_many_to_many,
    join_clustered_selection,
    join_dimension,
)

GRAM_LENGTHS = [1, 2, 3, 5, 8, 12, 20]


def with_index_entry(records: DataFrame) -> DataFrame:
    """Add an ``entry`` id, computed as the hash of ``field`` and the ``texts`` array."""
    return records.withColumn("entry", F.xxhash64("field", "texts"))


def gram_length() -> Column:
    """Return the longest indexed n-gram length that fits in ``fragment``."""
    return F.array_max(
        F.filter(F.lit(GRAM_LENGTHS), lambda size: size <= F.length("fragment"))
    )


def build_postings(records: DataFrame, lengths: Column | None = None) -> DataFrame:
    """Build ``(gram, entry)`` postings for the given n-gram lengths (all lengths by default).

    Records with the same index entry are deduplicated first.
    """

    def ngrams(size: Column) -> Column:
        return F.flatten(F.transform("texts", lambda text: _grams(text, size)))

    grams = F.flatten(
        F.transform(F.lit(GRAM_LENGTHS) if lengths is None else lengths, ngrams)
    )
    entries = records.select("entry", "field", "texts").distinct()
    return entries.select(F.explode(F.array_distinct(grams)).alias("gram"), "entry")


def candidates(postings: DataFrame, fragments: DataFrame) -> DataFrame:
    """Pair each distinct ``(field, fragment)`` with every ``entry`` containing its rarest n-gram.

    Both inputs are scanned several times, so they should be materialized.
    """
    scratch = ScratchTables()
    grams = F.explode(F.array_distinct(_grams(F.col("fragment"), gram_length())))
    terms = scratch.keep(fragments.select("field", "fragment", grams.alias("gram")))
    hits = join_clustered_selection(
        postings, terms.select("gram").distinct(), "gram", spread="entry"
    )
    gram_counts = hits.groupBy("gram").agg(F.count("*").alias("entries"))
    rarest_grams = scratch.keep(
        join_dimension(terms, gram_counts, "gram", spread="fragment")
        .groupBy("field", "fragment")
        .agg(F.min(F.struct(or_zero("entries"), "gram"))["gram"].alias("gram"))
    )
    pairs = join_many_to_many(
        hits,
        rarest_grams,
        "gram",
        spread=("entry", "fragment"),
        profile=(postings, rarest_grams),
    )
    pairs = scratch.keep(pairs.drop("gram"))
    scratch.discard(terms, rarest_grams)
    return pairs


def verified(pairs: DataFrame, records: DataFrame, spread: str) -> DataFrame:
    """Join :func:`candidates` to their records, keeping only exact substring matches.

    ``spread`` is the column used for salting and should distinguish the rows of an entry.
    """
    joined = join_many_to_many(
        pairs, records.drop("field"), "entry", spread=("fragment", spread)
    )
    return joined.filter(
        F.exists("texts", lambda text: F.contains(text, F.col("fragment")))
    )


def _grams(text: Column, size: Column) -> Column:
    """Return the hash of each n-gram of length ``size``, namespaced by ``field``."""
    last_start = F.length(text) - size + 1
    starts = F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(
        F.array()
    )
    return F.transform(
        starts, lambda start: F.xxhash64("field", F.substr(text, start, size))
    )
