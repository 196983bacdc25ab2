"""SentencePiece encoding, using a lookup table of the corpus's distinct words, and decoding.

Pieces never cross a whitespace marker, so each distinct marked word is tokenized once and its ids
are joined back to every occurrence. The lookup table is split by frequency. Frequent words account
for nearly all occurrences and would be hot keys in a shuffle, so they are broadcast, up to a size
limit. Occurrences of the remaining words are shuffled by word and tokenized within each partition.
The texts themselves are never shuffled: for the join with its rare words, a document is represented
as a list of varint word indices, most of which take a single byte.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column
from tillwork.llm.arrays import get_binary_buffers, from_varints, to_varints
from tillwork.llm.corpus import (
    KEY,
    Columns,
    join_findings,
    select_keyed_text,
    map_chunks,
    build_frequency_filter,
)
from tillwork.llm.vocabularies import PieceModel
from tillwork.llm.words import hash_spans
from tillwork.operators.checkpoints import ScratchTables

BROADCAST_BYTES = 32 * 2**20

_IDS_TYPE = pa.list_(pa.int32())
_RARE_WORD_ID = -1


def count_words(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct whitespace-marked ``word``, as bytes, with its ``occurrences``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, _ = model.words(batch["text"].to_pylist())
        return {
            "word": words.dictionary,
            "occurrences": np.bincount(words.indices.to_numpy()),
        }

    partial_counts = map_chunks(
        documents.select("text"), count_batch, "word binary, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def with_token_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each row's ``word``, tokenizing each distinct word once per batch."""
    column_names = words.columns

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        dict_encoded = batch["word"].dictionary_encode()
        ids = pa.array(
            model.segment(dict_encoded.dictionary.to_numpy(False).tolist()), _IDS_TYPE
        )
        return {name: batch[name] for name in column_names} | {
            "ids": ids.take(dict_encoded.indices)
        }

    return map_chunks(words, tokenize_batch, f"{words.schema.toDDL()}, ids array<int>")


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching SentencePiece on the full text.

    No BOS or EOS ids are added. With ``round_trip``, the same step also adds the ``decoded`` text.
    ``broadcast_bytes`` limits how much of the word table is sent to every task; it affects the
    query plan but never the ids.

    Null and empty texts have no ids, and word length is unlimited. Duplicate rows are preserved,
    ``doc_id`` may be null or non-unique, and other columns are ignored. Empty input returns
    no rows.
    """
    with ScratchTables() as scratch:
        # A word that occurs only once is cheaper to shuffle than to broadcast.
        word_counts = scratch.keep(
            count_words(documents, model).filter(F.col("occurrences") > 1)
        )
        # Each byte of a word produces at most one 4-byte token id.
        entry_bytes = 5 * F.octet_length("word") + 16
        frequent_words = word_counts.filter(
            build_frequency_filter(
                word_counts, "occurrences", entry_bytes, broadcast_bytes
            )
        )
        frequent_words = (
            with_token_ids(frequent_words, model)
            .toArrow()
            .sort_by([("occurrences", "descending")])
        )
    word_index = _FrequentWordIndex(
        model, frequent_words["word"].combine_chunks().cast(pa.large_binary())
    )

    texts = select_keyed_text(documents)
    rare_words = map_chunks(
        texts.drop("doc_id"),
        word_index.rare_words,
        "id_key bigint, text_key bigint, position int, word binary",
    )
    rare_words = with_token_ids(
        rare_words.hint("rebalance", "word").sortWithinPartitions("word"), model
    )
    # Use collect_set because duplicate rows emit the same positions under the same key.
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_words = scratch.keep(rare_words.drop("word"))
    rare_words = scratch.replace(
        rare_words, rare_words.groupBy(*KEY).agg(ordered_ids.alias("rare_ids"))
    )

    indexed_docs = map_chunks(
        texts,
        word_index.word_numbers,
        "id_key bigint, text_key bigint, doc_id bigint, numbers binary",
    )
    frequent_ids = frequent_words["ids"].combine_chunks().cast(_IDS_TYPE)

    def assemble_batch(batch: pa.RecordBatch) -> Columns:
        columns = {
            "doc_id": batch["doc_id"],
            "ids": _merge_token_ids(frequent_ids, batch),
        }
        return (
            columns | {"decoded": _decode(model, columns["ids"])}
            if round_trip
            else columns
        )

    return map_chunks(
        join_findings(indexed_docs, rare_words.hint("shuffle_hash"), "left").drop(*KEY),
        assemble_batch,
        "doc_id bigint, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decoded(ids: ColumnOrName, model: PieceModel) -> Column:
    """Return a column expression that decodes an array of SentencePiece token ids to text.

    An empty array decodes to an empty string. The result is null if the array is null or contains
    a null or out-of-vocabulary id.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model, id_lists)

    return decode(as_column(ids).cast("array<int>"))


def _decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    def decode_row(ids: np.ndarray) -> str | None:
        return (
            model.decode(ids.tolist())
            if ((ids >= 0) & (ids < model.size)).all()
            else None
        )

    flat_ids = id_lists.values.fill_null(-1).to_numpy()
    rows = zip(id_lists.is_valid().to_pylist(), pairwise(id_lists.offsets.to_pylist()))
    texts = (
        decode_row(flat_ids[start:end]) if is_valid else None
        for is_valid, (start, end) in rows
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


class _FrequentWordIndex:
    """Maps frequent words to integer indices, so tasks can distinguish them from rare words."""

    def __init__(self, model: PieceModel, frequent_words: pa.LargeBinaryArray) -> None:
        self._model = model
        self._frequent = frequent_words
        self._hashes, self._numbers = np.unique(
            _hashes(frequent_words), return_index=True
        )

    def word_numbers(self, batch: pa.RecordBatch) -> Columns:
        _, offsets, word_indices = self._look_up(batch)
        varints = to_varints(word_indices - _RARE_WORD_ID, offsets)
        return {name: batch[name] for name in (*KEY, "doc_id")} | {"numbers": varints}

    def rare_words(self, batch: pa.RecordBatch) -> Columns:
        words, offsets, word_indices = self._look_up(batch)
        positions = np.flatnonzero(word_indices == _RARE_WORD_ID)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        columns = {
            "position": positions - offsets[doc_indices],
            "word": words.take(positions).dictionary_decode(),
        }
        return {name: batch[name].take(doc_indices) for name in KEY} | columns

    def _look_up(
        self, batch: pa.RecordBatch
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Look up words by hash for speed, then compare bytes to confirm each match."""
        words, offsets = self._model.words(batch["text"].to_pylist())
        word_indices = np.full(len(words.dictionary), _RARE_WORD_ID, np.int32)
        if len(self._frequent):
            hashes = _hashes(words.dictionary)
            order = np.argsort(hashes)
            positions = np.searchsorted(self._hashes, hashes[order])
            word_indices[order] = self._numbers.take(positions, mode="clip")
            is_mismatch = pc.not_equal(
                self._frequent.take(word_indices), words.dictionary
            )
            word_indices[is_mismatch.to_numpy(False)] = _RARE_WORD_ID
        return words, offsets, word_indices[words.indices.to_numpy()]


def _hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    offsets, data = get_binary_buffers(words)
    return hash_spans(data.to_pybytes(), offsets[:-1], offsets[1:])


def _merge_token_ids(frequent_ids: pa.ListArray, batch: pa.RecordBatch) -> pa.ListArray:
    """Merge the token ids of each document's frequent and rare words in the original word order."""
    word_indices, offsets = from_varints(batch["numbers"])
    word_indices += _RARE_WORD_ID
    is_rare = word_indices == _RARE_WORD_ID
    matched_ids = frequent_ids.take(word_indices[~is_rare])
    positions = (
        np.where(is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
        - 1
    )
    ids_by_word = pa.concat_arrays(
        [matched_ids, batch["rare_ids"].flatten().cast(_IDS_TYPE)]
    ).take(positions)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(offsets), ids_by_word.values
    )
