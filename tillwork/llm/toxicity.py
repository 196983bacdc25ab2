"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors, and a text's neighbours are the labelled examples with the
highest exact cosine similarity. Their similarity-weighted votes are calibrated into a probability,
and the neighbours are returned as evidence.

Terms are words and word prefixes, which serve as language-independent stems, with square-root
scaled term frequencies. Over the full vocabulary, a few insults barely affect the vector of a long
text, so its nearest examples would just share its language and topic. The vectors are therefore
restricted to terms associated with toxicity in the examples.

With that vocabulary, a single insult has the same direction as a page of them. Votes are therefore
scaled by the density of the selected terms in their context windows, so an isolated word has little
effect, while an abusive passage keeps its full weight regardless of document length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Vocabulary,
    count_pairs,
    from_lists,
    merge_spans,
    to_list_array,
)
from tillwork.llm.block_max import BlockMaxIndex
from tillwork.llm.corpus import Columns, describe, map_chunks, make_score_column
from tillwork.llm.training import Calibration, SampleLimits, sample_labelled_documents
from tillwork.llm.words import ALPHANUMERIC, Words
from tillwork.operators.checkpoints import ScratchTables

STEM_BYTES = range(4, 9)
TOXIC_SCORE = 0.5

# A term is selected if, at the lower confidence bound for this z-score, the odds of toxicity among
# examples containing it are at least _MIN_ODDS_RATIO times the odds among all examples.
_CONFIDENCE_Z_SCORE = 2.0
_MIN_ODDS_RATIO = 5.0
# It must also occur in this fraction of toxic examples, or many rare words would pass by chance.
_MIN_SUPPORT = 0.005

# When computing density, each word within CONTEXT_WORDS of a selected term adds CONTEXT_WEIGHT to
# the vector's squared norm in the denominator.
CONTEXT_WORDS = 150
CONTEXT_WEIGHT = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: the selected terms, their IDF, and an index of the examples containing them."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration

    def judge(self, texts: list[bytes]) -> Columns:
        """Return each text's toxicity probability as ``score`` and neighbours as ``evidence``."""
        *vectors, densities = _build_unit_vectors(
            *_count_terms(self.vocabulary, texts), self.idf
        )
        text_idx, example_idx, cosines = self.nearest(*vectors)
        evidence = {
            "doc_id": self.doc_ids[example_idx],
            "label": self.labels[example_idx],
            "cosine": cosines,
        }
        return {
            "score": self.calibration(
                self.votes(text_idx, example_idx, cosines, densities)
            ),
            "evidence": to_list_array(evidence, text_idx, len(texts)),
        }

    def nearest(
        self,
        text_idx: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        skip_own: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, example index and cosine similarity of every neighbour.

        Set ``skip_own`` to exclude self-matches when scoring the training examples.
        """
        results = [(text_idx[:0], text_idx[:0], weights[:0])]
        query_ids, starts = np.unique(text_idx, return_index=True)
        for query_id, start, end in zip(
            query_ids, starts, [*starts[1:], len(text_idx)]
        ):
            example_idx, cosines = self.index.nearest(
                terms[start:end], weights[start:end], self.neighbours + skip_own
            )
            top_k = np.flatnonzero((example_idx != query_id) | (not skip_own))[
                : self.neighbours
            ]
            results.append(
                (np.full(len(top_k), query_id), example_idx[top_k], cosines[top_k])
            )
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def votes(
        self,
        text_idx: np.ndarray,
        example_idx: np.ndarray,
        cosines: np.ndarray,
        densities: np.ndarray,
    ) -> np.ndarray:
        """Compute the clean and toxic votes per text, weighting neighbours by cosine similarity.

        The square root keeps extreme examples from raising the threshold too high for milder ones.
        """
        totals = np.bincount(
            2 * text_idx + self.labels[example_idx], cosines, 2 * len(densities)
        )
        return np.sqrt(totals.reshape(-1, 2) * densities[:, None] / self.neighbours)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a k-NN model on a sample of labelled documents, limited by ``bound``.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean). Document frequencies are computed
    over all documents. Probabilities are calibrated on leave-one-out votes. Null labels are
    ignored. If there are no toxic examples, every text scores 0.
    """
    with ScratchTables() as scratch:
        sample = scratch.keep(sample_labelled_documents(documents, labels, bound))
        vocabulary = _select_toxic_terms(sample)
        schema = "terms array<struct<term: int, count: int>>, context bigint"
        sample = describe(
            sample, partial(_build_term_count_columns, vocabulary), schema
        )
        # Sorting clusters examples with the same terms into blocks, tightening the block bounds.
        sample = (
            sample.orderBy("terms", "doc_id", "text_key").limit(bound.rows).toArrow()
        )
    idf = _compute_idf(documents, vocabulary)
    entries, example_idx = from_lists(sample["terms"].combine_chunks())
    terms = entries.field("term").to_numpy()
    counts = entries.field("count").to_numpy()
    *vectors, densities = _build_unit_vectors(
        example_idx, terms, counts, sample["context"].to_numpy(), idf
    )

    doc_ids = sample["doc_id"].to_numpy()
    is_toxic = sample["label"].to_numpy()
    zero_calibration = Calibration(np.array([0, 0, -np.inf]))
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(*vectors),
        doc_ids,
        is_toxic,
        neighbours,
        zero_calibration,
    )
    if not is_toxic.any():
        return model
    votes = model.votes(*model.nearest(*vectors, skip_own=True), densities)
    return replace(model, calibration=Calibration.fit(votes, is_toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and ``evidence`` for each input row.

    The evidence lists the nearest examples (``doc_id``, ``label``, ``cosine``) by descending
    similarity, with deterministic tie-breaking. The score depends only on the full text. Texts with
    no selected term, including null and empty ones, have no neighbours, and their score reflects
    the labels of such training examples. Duplicate rows get the same score, ids may be null, and
    other columns are ignored. Empty input returns no rows.
    """
    return describe(
        documents.select(F.col("doc_id").cast("bigint"), "text"),
        model.judge,
        "score double, evidence array<struct<doc_id: bigint, label: int, cosine: double>>",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle.

    Each row is scored on its full text only, as in :func:`score_toxicity`, so duplicates are kept
    or dropped together. Rows scoring exactly the threshold are dropped. Empty input returns no rows.
    """
    return documents.filter(
        make_score_column(lambda texts: model.judge(texts)["score"]) < threshold
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their prefix stems, with the word index of each hash."""
    stem_word_idx, stem_hashes = zip(*map(words.stems, STEM_BYTES))
    return np.concatenate([words.hashes, *stem_hashes]), np.concatenate(
        [np.arange(len(words)), *stem_word_idx]
    )


def _count_terms(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return text index, term id and count for vocabulary terms, and each text's context size."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    hashes, word_idx = _hash_terms(words)
    matches, terms = vocabulary.find(hashes)
    matched_idx = word_idx[matches]
    return *count_pairs(words.owners[matched_idx], terms), _count_context_words(
        words, matched_idx
    )


def _count_context_words(words: Words, matched_idx: np.ndarray) -> np.ndarray:
    """Count the words in each text that are within ``CONTEXT_WORDS`` of a matched word."""
    text_idx = words.owners[matched_idx]
    positions = words.places(matched_idx)
    ends = np.minimum(positions + CONTEXT_WORDS + 1, words.counts[text_idx])
    text_idx, starts, ends = merge_spans(
        text_idx, np.maximum(positions - CONTEXT_WORDS, 0), ends
    )
    return np.bincount(text_idx, ends - starts, len(words.counts)).astype(np.int64)


def _build_term_count_columns(vocabulary: Vocabulary, texts: list[bytes]) -> Columns:
    text_idx, terms, counts, context_sizes = _count_terms(vocabulary, texts)
    terms = to_list_array({"term": terms, "count": counts}, text_idx, len(texts))
    return {"terms": terms, "context": context_sizes}


def _build_unit_vectors(
    text_idx: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    context_sizes: np.ndarray,
    idf: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised vectors as (text index, term, weight), and each text's term density."""
    weights = np.sqrt(counts) * idf[terms]
    sq_norms = np.bincount(text_idx, weights**2, len(context_sizes))
    densities = np.sqrt(
        sq_norms / np.maximum(sq_norms + CONTEXT_WEIGHT * context_sizes, 1)
    )
    return text_idx, terms, weights / np.sqrt(sq_norms)[text_idx], densities


def _select_toxic_terms(sample: DataFrame) -> Vocabulary:
    """Select terms by minimum support and the Wilson lower bound on their toxicity rate."""

    def count_examples_per_term(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist(), ALPHANUMERIC, lower=True)
        hashes, word_idx = _hash_terms(words)
        terms, term_idx = np.unique(hashes.view(np.int64), return_inverse=True)
        text_idx, term_idx, _ = count_pairs(words.owners[word_idx], term_idx)
        toxic_counts = np.bincount(term_idx, batch["label"].to_numpy()[text_idx])
        return {"term": terms, "seen": np.bincount(term_idx), "toxic": toxic_counts}

    num_examples, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = num_toxic / max(num_examples, 1)
    min_rate = (
        _MIN_ODDS_RATIO * base_rate / (_MIN_ODDS_RATIO * base_rate + 1 - base_rate)
    )
    doc_freq = F.sum("seen")
    toxic_freq = F.sum("toxic")
    z_squared = _CONFIDENCE_Z_SCORE**2
    margin = F.sqrt(
        z_squared * (toxic_freq * (doc_freq - toxic_freq) / doc_freq + z_squared / 4)
    )
    selected_terms = (
        map_chunks(
            sample, count_examples_per_term, "term bigint, seen bigint, toxic double"
        )
        .groupBy("term")
        .agg(
            ((toxic_freq + z_squared / 2 - margin) / (doc_freq + z_squared)).alias(
                "share"
            ),
            toxic_freq.alias("toxic"),
        )
        .filter(
            (F.col("share") > min_rate + 1e-9)
            & (F.col("toxic") >= _MIN_SUPPORT * num_toxic)
        )
    )
    return Vocabulary(selected_terms.toArrow()["term"].to_numpy())


def _compute_idf(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def count_docs_per_term(batch: pa.RecordBatch) -> Columns:
        _, terms, *_ = _count_terms(vocabulary, batch["text"].to_pylist())
        return dict(zip(("term", "holders"), np.unique(terms, return_counts=True)))

    doc_freq_table = (
        map_chunks(
            documents.select("text"), count_docs_per_term, "term int, holders bigint"
        )
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freq = np.zeros(len(vocabulary))
    doc_freq[doc_freq_table["term"].to_numpy()] = doc_freq_table["holders"].to_numpy()
    return 1 + np.log((1 + documents.count()) / (1 + doc_freq))
