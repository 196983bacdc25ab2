"""Find near-duplicate lines with a partition-based edit distance join.

If a line is split into ``max_edits + 1`` segments, at least one appears unchanged in any line within
that distance. Segments are therefore indexed by line length and segment number, and each line probes
the indexes of compatible lengths with the few substrings where such a segment can occur. See Li,
Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

The join carries no text, only signatures that give a lower bound on the distance. Millions of
templated lines can share a segment, and these must not be expanded into pairs: the index stores such
a hot segment as a single entry, and a line that probes it is just added to that segment's bucket.
The candidates in a bucket are verified in tiles of bounded size, closest first. One match is enough
to mark a line as a duplicate, so only unmatched lines probe further tiles.

If most lines in a large bucket have no match, this probing would be quadratic in the bucket size.
The pigeonhole argument holds for any segmentation, so such a bucket is first re-segmented to spread
the positions where its lines differ across all segments, and then joined again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import from_lists, sizes_to_offsets
from tillwork.llm.corpus import Columns, hint_hash_join, map_chunks
from tillwork.llm.edit_distance import bounded_edit_distance
from tillwork.llm.words import GOLDEN_RATIO_64
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.joins import join_dimension

# (probe line length minus indexed line length, segment number, shift of the segment's position)
Substring = tuple[int, int, int]

# A segment shared by more lines than this is a hot key.
_HOT_KEY_THRESHOLD = 16

# A tile holds about this many lines or bytes, whichever is reached first.
_TILE_LINES = 2048
_TILE_BYTES = 2**21
_TILE_GROWTH = 16

# The join uses one signature per line. More are affordable within a tile and improve ranking.
_TILE_SIGNATURES = 8

# Computing keys takes eight bytes per character, so chunks must be small to fit in CPU cache.
_KEY_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates.

    Equal lines always match. Lines that both have at least ``min_chars`` characters also match at a
    Levenshtein distance of up to ``max_edits``. In shorter lines, that many edits change the meaning.
    """

    max_edits: int = 2
    min_chars: int = 12

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and less than min_chars")

    @property
    def max_flips(self) -> int:
        """Maximum signature Hamming distance for a match: an edit replaces up to two bigrams."""
        return 4 * self.max_edits

    def segments(self) -> list[Substring]:
        return [(0, segment_num, 0) for segment_num in range(self.max_edits + 1)]

    def probes(self) -> list[Substring]:
        """Return the substrings to probe for segments of matching lines of equal or shorter length.

        At least one unchanged segment is preceded by no more edits than segments, and followed by
        no more edits than segments. This bounds its shift from both ends.
        """
        max_edits = self.max_edits
        return [
            (length_diff, segment_num, shift)
            for length_diff in range(max_edits + 1)
            for segment_num in range(max_edits + 1)
            for shift in range(-segment_num, segment_num + 1)
            if abs(length_diff - shift) <= max_edits - segment_num
        ]


def find_duplicate_lines(
    lines: DataFrame, match: LineMatchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the ``node`` id of every line that matches an earlier line.

    ``lines`` must be a materialized table of distinct lines with the columns ``node``, ``text`` and
    ``place`` (the sort key).
    """
    return _find_matches(lines, lines.select("node", "text"), match, scratch)


def _find_matches(
    lines: DataFrame,
    join_input: DataFrame,
    match: LineMatchConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find matches within ``join_input``, segmenting evenly unless it has a ``cuts`` column."""
    candidates = lines.join(
        hint_hash_join(_find_candidate_segments(join_input, match, scratch)), "node"
    )
    bucket_lines = scratch.keep(
        candidates.select(F.explode("segments").alias("segment"), *lines.columns)
    )
    tile_counts = bucket_lines.groupBy("segment").agg(
        F.ceil(F.sum(_tile_fraction())).alias("tiles")
    )
    large_buckets = scratch.keep(tile_counts.filter("tiles > 1"))
    bucket_lines = join_dimension(
        bucket_lines, large_buckets, "segment", spread="node"
    ).fillna({"tiles": 1})
    bucket_lines = bucket_lines.withColumn("tile", F.pmod(F.hash("node"), "tiles"))

    initial_probes = bucket_lines.withColumns({"copy": F.lit(0), "seeks": F.lit(True)})
    results = [scratch.keep(_match_within_tiles(initial_probes, match))]
    (max_tiles,) = large_buckets.agg(F.coalesce(F.max("tiles"), F.lit(1))).first()
    probes, tiles_probed = bucket_lines, 1
    while tiles_probed < max_tiles:
        probes = probes.filter(F.col("tiles") > tiles_probed).join(
            results[-1], "node", "left_anti"
        )
        probes = scratch.keep(probes)
        steps = range(tiles_probed, tiles_probed * _TILE_GROWTH)
        if tiles_probed == 1 and "cuts" not in join_input.columns:
            unmatched_sizes = probes.groupBy("segment").agg(
                F.sum(_tile_fraction()).alias("tiles")
            )
            hot_keys = scratch.keep(
                unmatched_sizes.filter("tiles > 1").select("segment")
            )
            if not hot_keys.isEmpty():
                hot_buckets = join_dimension(
                    bucket_lines, hot_keys, "segment", "left_semi", spread="node"
                )
                results.append(
                    _find_matches(
                        lines,
                        _resegment_hot_buckets(hot_buckets, match, scratch),
                        match,
                        scratch,
                    )
                )
                probes = join_dimension(
                    probes, hot_keys, "segment", "left_anti", spread="node"
                )
        if probes.isEmpty():
            break
        results.append(
            scratch.keep(
                _match_within_tiles(
                    _assign_probes_to_tiles(probes, bucket_lines, steps, scratch), match
                )
            )
        )
        tiles_probed = steps.stop
    return reduce(DataFrame.union, results)


def _resegment_hot_buckets(
    hot_buckets: DataFrame, match: LineMatchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each line's ``node`` and ``text``, with ``cuts`` chosen from its bucket's first tile.

    These segment boundaries affect only the cost of the join, never its result.
    """
    sampled_text = F.when(F.col("tile") == 0, F.col("text").cast("binary"))
    samples = hot_buckets.groupBy("segment").agg(
        F.collect_list(sampled_text).alias("texts")
    )

    def compute_boundaries(chunk: pa.RecordBatch) -> Columns:
        boundaries = [
            _choose_segment_boundaries(_decode_texts(texts.values), match)
            for texts in chunk["texts"]
        ]
        return {"segment": chunk["segment"], "cuts": boundaries}

    boundaries = scratch.keep(
        map_chunks(samples, compute_boundaries, "segment bigint, cuts array<int>")
    )
    resegmented = join_dimension(
        hot_buckets, boundaries, "segment", "inner", spread="node"
    )
    return scratch.keep(resegmented.select("node", "text", "cuts").distinct())


def _choose_segment_boundaries(lines: list[str], match: LineMatchConfig) -> list[int]:
    """Choose boundaries that balance these lines' collision probability across segments."""
    # Line lengths in a bucket differ by at most ``max_edits``, and no segment may be empty.
    length = max(min(map(len, lines), default=0) - match.max_edits, match.min_chars)
    columns = zip(*lines) if lines else [" "] * length
    collisions = [
        sum(count**2 for count in Counter(column).values()) for column in columns
    ]
    cumulative_entropy = np.cumsum(
        np.log(max(len(lines), 1) ** 2 / np.array(collisions))
    )
    boundaries = [0]
    for segment_num in range(1, match.max_edits + 1):
        target_entropy = cumulative_entropy[-1] * segment_num / (match.max_edits + 1)
        ideal_boundary = int(np.abs(cumulative_entropy - target_entropy).argmin()) + 1
        boundaries.append(
            min(
                max(ideal_boundary, boundaries[-1] + 1),
                length - 1 - match.max_edits + segment_num,
            )
        )
    return boundaries[1:]


def _find_candidate_segments(
    lines: DataFrame, match: LineMatchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each ``node``'s ``segments`` that are hot or shared with a line of similar signature."""

    def build_keys(substrings: list[Substring]) -> DataFrame:
        compute_keys = partial(_compute_segment_keys, match, substrings)
        schema = "segment bigint, node bigint, signature bigint"
        return map_chunks(lines, compute_keys, schema, _KEY_CHUNK_BYTES)

    entries = scratch.keep(build_keys(match.segments()))
    hot_keys = (
        entries.groupBy("segment")
        .count()
        .filter(F.col("count") > _HOT_KEY_THRESHOLD)
        .select("segment")
    )
    hot_keys = scratch.keep(hot_keys)
    regular_entries = join_dimension(
        entries, hot_keys, "segment", "left_anti", spread="node"
    )
    index = regular_entries.unionByName(hot_keys, allowMissingColumns=True).hint(
        "shuffle_hash"
    )

    hamming_distance = F.expr("bit_count(a.signature ^ b.signature)")
    is_similar = F.expr("a.node != b.node") & (hamming_distance <= match.max_flips)
    join_condition = F.expr("a.segment = b.segment") & (
        F.col("b.node").isNull() | is_similar
    )
    pair_nodes = F.explode(F.array_compact(F.array("a.node", "b.node")))
    candidate_segments = (
        build_keys(match.probes())
        .alias("a")
        .join(index.alias("b"), join_condition)
        .select("a.segment", pair_nodes.alias("node"))
        .groupBy("node")
        .agg(F.collect_set("segment").alias("segments"))
    )
    return scratch.replace(entries, candidate_segments)


def _tile_fraction() -> Column:
    byte_fraction = F.least(F.octet_length("text") / _TILE_BYTES, F.lit(1.0))
    return F.greatest(byte_fraction, F.lit(1 / _TILE_LINES))


def _assign_probes_to_tiles(
    probes: DataFrame, bucket_lines: DataFrame, steps: range, scratch: ScratchTables
) -> DataFrame:
    """Assign each probe to the tiles at offsets ``steps`` from its own, along with their lines.

    Tiles are replicated so that each replica receives at most about one tile's worth of probes.
    """
    last_step = F.least(F.lit(steps.stop), "tiles") - 1
    load_per_tile = _tile_fraction() * (last_step - steps.start + 1) / F.col("tiles")
    replica_counts = scratch.keep(
        probes.groupBy("segment").agg(F.ceil(F.sum(load_per_tile)).alias("copies"))
    )
    assigned_probes = (
        join_dimension(probes, replica_counts, "segment", "inner", spread="node")
        .withColumn("step", F.explode(F.sequence(F.lit(steps.start), last_step)))
        .withColumn("tile", (F.col("tile") + F.col("step")) % F.col("tiles"))
        .withColumns(
            {"copy": F.pmod(F.xxhash64("node"), "copies"), "seeks": F.lit(True)}
        )
    )
    replicated_lines = (
        join_dimension(bucket_lines, replica_counts, "segment", "inner", spread="node")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("seeks", F.lit(False))
    )
    return assigned_probes.drop("step").unionByName(replicated_lines)


def _match_within_tiles(tiled_lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the ``node`` of each probe (``seeks`` is true) with an earlier match in its tile."""
    line = F.struct(
        "place", "node", "seeks", F.col("text").cast("binary").alias("text")
    )
    sorted_lines = F.sort_array(F.collect_list(line)).alias("lines")
    tiles = (
        tiled_lines.groupBy("segment", "tile", "copy").agg(sorted_lines).select("lines")
    )
    return map_chunks(tiles, partial(_verify_tiles, match), "node bigint").distinct()


def _verify_tiles(match: LineMatchConfig, chunk: pa.RecordBatch) -> Columns:
    lines, tile_ids = from_lists(chunk["lines"])
    texts = _decode_texts(lines.field("text"))
    tile_starts = np.searchsorted(tile_ids, tile_ids)
    signatures = _CharacterBigrams(texts).signatures(_TILE_SIGNATURES).view(np.uint64)
    limit = match.max_edits

    def has_match(line: int) -> bool:
        differing_bits = (
            signatures[:, tile_starts[line] : line] ^ signatures[:, line, None]
        )
        hamming_distances = np.bitwise_count(differing_bits).max(axis=0)
        candidates = np.flatnonzero(hamming_distances <= match.max_flips)
        return any(
            bounded_edit_distance(texts[candidate], texts[line], limit) <= limit
            for candidate in tile_starts[line]
            + candidates[np.argsort(hamming_distances[candidates])]
        )

    probes = np.flatnonzero(lines.field("seeks").to_numpy(zero_copy_only=False))
    return {
        "node": lines.field("node").to_numpy()[
            [line for line in probes if has_match(line)]
        ]
    }


def _compute_segment_keys(
    match: LineMatchConfig, substrings: list[Substring], chunk: pa.RecordBatch
) -> Columns:
    """Hash each substring's characters, line length and segment number into a join key, per line."""
    bigrams = _CharacterBigrams(_decode_texts(chunk["text"]))
    length_diff, segment_num, shift = np.array(substrings).T
    boundaries, min_length = None, match.min_chars
    if "cuts" in chunk.schema.names:
        boundaries = (
            chunk["cuts"].flatten().to_numpy().reshape(len(chunk), match.max_edits)
        )
        min_length = 1 + boundaries.max(axis=1, keepdims=True, initial=min_length - 1)
    rows, substring_ids = np.nonzero(
        bigrams.lengths[:, None] - length_diff >= min_length
    )
    length, segment_num = (
        bigrams.lengths[rows] - length_diff[substring_ids],
        segment_num[substring_ids],
    )
    n_segments = match.max_edits + 1
    start = length * segment_num // n_segments
    end = length * (segment_num + 1) // n_segments
    if boundaries is not None:
        offsets = np.column_stack((np.zeros_like(length), boundaries[rows], length))
        start, end = (
            offsets[np.arange(len(rows)), i] for i in (segment_num, segment_num + 1)
        )
    first = bigrams.starts[rows] + shift[substring_ids] + start
    last = first + end - start - 1
    seed = (
        (length * n_segments + segment_num) << 21 | bigrams.characters[first + 1]
    ).view(np.uint64)
    prefix_sums = np.cumsum(bigrams.hashes)
    return {
        "segment": (
            prefix_sums[last] - prefix_sums[first] + seed * GOLDEN_RATIO_64
        ).view(np.int64),
        "node": chunk["node"].take(rows),
        "signature": bigrams.signatures(1)[0, rows],
    }


class _CharacterBigrams:
    """Code points and bigram hashes for a batch of lines, with a newline before and after each.

    ``hashes[n]`` is the hash of characters n and n + 1. ``starts`` holds the offset of the newline
    before each line.
    """

    def __init__(self, lines: list[str]) -> None:
        self.lengths = np.array([len(line) for line in lines])
        self.starts = sizes_to_offsets(self.lengths + 1)[:-1]
        encoded = "\n".join(["", *lines, ""]).encode("utf-32-le")
        self.characters = np.frombuffer(encoded, np.uint32)
        # This runs for every character, so hash mixing is minimal and done in place.
        self.hashes = (
            np.ndarray(len(self.characters) - 1, "<u8", encoded, strides=(4,))
            * GOLDEN_RATIO_64
        )
        halves = self.hashes.view(np.uint32)
        halves[::2] ^= halves[1::2]
        self.hashes *= GOLDEN_RATIO_64

    def signatures(self, count: int) -> np.ndarray:
        """Return ``count`` rows of 64-bit line signatures. Every bigram flips one bit in each."""
        octets = self.hashes.view(np.uint8).reshape(-1, 8)
        bits = (
            np.left_shift(1, octets[:, 7 - row] & 63, dtype=np.int64)
            for row in range(count)
        )
        return np.array([np.bitwise_xor.reduceat(row, self.starts) for row in bits])


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_numpy(False)]
