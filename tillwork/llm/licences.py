"""Paragraph-level detection of the licences declared in documents.

One-vs-rest logistic regressions over sparse word n-grams predict each licence family and "unknown",
so a paragraph can have several labels. Words that appear in no notice map to a single
out-of-vocabulary (OOV) token. This lets the model detect an unfamiliar name in place of a known
one, and near misses with synthetic names train the "unknown" class. Probabilities are calibrated on
entire held-out families, which simulates a real unseen licence.

A prediction is confirmed if the paragraph contains the distinguishing words of one of that family's
notices and most of its bigrams.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Vocabulary,
    count_pairs,
    expand_list_indices,
    mark_run_starts,
    to_list_array,
)
from tillwork.llm.corpus import Columns, describe
from tillwork.llm.licence_notices import (
    NOTICE_SUFFIXES,
    UNKNOWN_LICENCE_NOTICES,
    HARD_NEGATIVES,
    NOTICES,
    NOTICE_PREFIXES,
    SPELLING_REPLACEMENTS,
)
from tillwork.llm.training import Calibration, minimize, sample_lines
from tillwork.llm.words import ALPHANUMERIC, GOLDEN_RATIO_64, Words, hash_ngrams

NGRAM_SIZES = (1, 2, 3)
UNKNOWN = "unknown"

Notices = Mapping[str, Sequence[str]]
Example = tuple[str, set[str]]

# A newline ends a paragraph after a full sentence or before a blank line. Others are line wraps.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")

# Lines with these keywords may be notices, so they are excluded from the negative examples.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|proprietary"
)

_VARIANTS_PER_NOTICE = 30
_CALIBRATION_FOLDS = 3
_MIN_OCCURRENCES = 5
_BATCH_ROWS = 256
_L2_PENALTY = 0.005


class NGramClassifier:
    """One-vs-rest logistic regression over n-grams of vocabulary words and the OOV token."""

    def __init__(self, notices: Notices, examples: Sequence[Example]) -> None:
        self.classes = (UNKNOWN, *notices)
        vocab_texts = (
            *(text for texts in notices.values() for text in texts),
            *NOTICE_PREFIXES,
            *NOTICE_SUFFIXES,
        )
        self._words = Vocabulary(_words([text.encode() for text in vocab_texts]).hashes)
        paragraphs = [text.encode() for text, _ in examples]
        ngrams, counts = np.unique(self._gram_hashes(paragraphs)[0], return_counts=True)
        self._grams = Vocabulary(ngrams[counts >= _MIN_OCCURRENCES])

        features = np.zeros((len(examples), len(self._grams) + 1), bool)
        features[self.indicators(paragraphs)] = features[:, -1] = True
        labels = self.truth(examples)
        rng = np.random.default_rng(0)

        def gradient(weights: np.ndarray) -> np.ndarray:
            batch_indices = rng.integers(len(examples), size=_BATCH_ROWS)
            batch = features[batch_indices].astype(np.float32)
            errors = (1 + np.tanh(weights @ batch.T / 2)) / 2 - labels[batch_indices].T
            return errors @ batch + _L2_PENALTY * weights

        initial_weights = np.zeros((len(self.classes), features.shape[1]), np.float32)
        weights = minimize(gradient, initial_weights, steps=400, rate=0.2).astype(float)
        self.weights = weights[:, :-1]
        self.bias = weights[:, -1]

    def scores(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return the log-odds of every class for each paragraph."""
        paragraph_ids, ngram_ids = self.indicators(paragraphs)
        scores = [
            np.bincount(paragraph_ids, row[ngram_ids], len(paragraphs))
            for row in self.weights
        ]
        return np.column_stack(scores) + self.bias

    def indicators(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (paragraph, n-gram) index pairs for n-grams in the vocabulary."""
        hashes, paragraph_ids = self._gram_hashes(paragraphs)
        match_indices, ngram_ids = self._grams.find(hashes)
        return count_pairs(paragraph_ids[match_indices], ngram_ids)[:2]

    def truth(self, examples: Sequence[Example]) -> np.ndarray:
        """Return multi-hot labels. Families not in this classifier's classes map to "unknown"."""
        return np.array(
            [
                [
                    bool(labels - {*self.classes[1:]}),
                    *(c in labels for c in self.classes[1:]),
                ]
                for _, labels in examples
            ]
        )

    def _gram_hashes(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's hash and paragraph index, collapsing consecutive OOV tokens."""
        words = _words(paragraphs)
        hashes = np.full(len(words), GOLDEN_RATIO_64, np.uint64)
        in_vocab, _ = self._words.find(words.hashes)
        hashes[in_vocab] = words.hashes[in_vocab]
        keep_mask = mark_run_starts(hashes, words.owners) | (hashes != GOLDEN_RATIO_64)
        hashes, paragraph_ids = hashes[keep_mask], words.owners[keep_mask]
        starts = [
            np.flatnonzero(
                paragraph_ids[n - 1 :] == paragraph_ids[: len(paragraph_ids[n - 1 :])]
            )
            for n in NGRAM_SIZES
        ]
        ngrams = [
            hash_ngrams(hashes, length)[indices]
            for length, indices in zip(NGRAM_SIZES, starts)
        ]
        return np.concatenate(ngrams), paragraph_ids[np.concatenate(starts)]


class NoticeTemplates:
    """Each family's notices, represented by their distinguishing words and bigrams."""

    def __init__(self, notices: Notices) -> None:
        self._notices = {
            family: [
                (
                    _normalize_paragraph(
                        "".join(re.findall(r"\[(.*)\]", text)).encode()
                    ),
                    _extract_bigrams(text.encode()),
                )
                for text in texts
            ]
            for family, texts in notices.items()
        }
        # Match the longest name first so that "CC BY-NC" does not also match "CC BY".
        names = {name for templates in self._notices.values() for name, _ in templates}
        self._names = re.compile(
            b" (%s)(?= )" % b"|".join(sorted(names, key=len, reverse=True))
        )

    def resemblance(self, paragraph: bytes, family: str) -> float:
        """Return the highest fraction of a notice's bigrams found in a paragraph that names it."""
        matched_names = {
            b"",
            *self._names.findall(b" %s " % _normalize_paragraph(paragraph)),
        }
        bigrams = _extract_bigrams(paragraph)
        candidates = (
            notice
            for name, notice in self._notices.get(family, [])
            if name in matched_names
        )
        return max(
            (len(bigrams & notice) / max(len(notice), 1) for notice in candidates),
            default=0.0,
        )


@dataclass(frozen=True)
class LicenceModel:
    """A classifier, its calibrations for "unknown" and known families, and the notice templates."""

    classifier: NGramClassifier
    of_unknown: Calibration
    of_families: Calibration
    templates: NoticeTemplates

    def probabilities(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return the calibrated probability of every class for each paragraph."""
        scores = self.classifier.scores(paragraphs)[..., None]
        return np.hstack(
            (self.of_unknown(scores[:, :1]), self.of_families(scores[:, 1:]))
        )


def fit_licence_model(
    documents: DataFrame,
    notices: Notices = NOTICES,
    max_paragraphs: int = 1000,
    max_chars: int = 1000,
    seed: int = 0,
) -> LicenceModel:
    """Train a model on each family's ``notices``, using document lines as negative examples.

    Samples at most ``max_paragraphs`` lines of up to ``max_chars`` characters. Each notice should
    mark its distinguishing words with square brackets.
    """
    negatives = sample_lines(
        documents, max_paragraphs, _LEGAL_KEYWORD_PATTERN, max_chars
    ) or [""]
    rng = random.Random(seed)
    unknown_samples, family_samples = [], []
    for fold in range(_CALIBRATION_FOLDS):
        held_out = list(notices)[fold::_CALIBRATION_FOLDS]
        train_notices = {
            family: texts for family, texts in notices.items() if family not in held_out
        }
        classifier = NGramClassifier(
            train_notices, _generate_examples(train_notices, negatives, rng)
        )
        # A notice from an unseen family can only be detected if it mentions a licence.
        held_out_notices = {
            name: [t for t in notices[name] if "licens" in t.lower()]
            for name in held_out
        }
        validation_examples = _generate_examples(
            train_notices | held_out_notices, negatives, rng
        )
        scores = classifier.scores([text.encode() for text, _ in validation_examples])
        labelled_scores = np.stack(
            (scores, classifier.truth(validation_examples)), axis=-1
        )
        unknown_samples.append(labelled_scores[:, 0])
        family_samples.append(labelled_scores[:, 1:].reshape(-1, 2))
    pooled = map(np.vstack, (unknown_samples, family_samples))
    calibrations = (
        Calibration.fit(samples[:, :1], samples[:, 1]) for samples in pooled
    )
    classifier = NGramClassifier(notices, _generate_examples(notices, negatives, rng))
    return LicenceModel(classifier, *calibrations, NoticeTemplates(notices))


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_resemblance: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, confirmed ``licences``, ``needs_review`` and ``findings`` per input row.

    A finding is a ``paragraph`` (zero-based index) and a ``family`` predicted for it with at least
    ``min_probability``. It is ``confirmed`` if its ``resemblance`` is at least ``min_resemblance``;
    "unknown" is never confirmed. Documents with an unconfirmed finding are flagged ``needs_review``
    and should be excluded when filtering for permissive licences.

    ``licences`` is sorted, and empty for null or empty text. Texts are never truncated. Duplicate
    rows get the same result, ids may be null, other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """

    def scan_batch(texts: list[bytes]) -> Columns:
        split_texts = [_PARAGRAPH_BREAK.split(text) for text in texts]
        paragraphs = [paragraph for parts in split_texts for paragraph in parts]
        doc_indices, paragraph_numbers = expand_list_indices(
            [len(parts) for parts in split_texts]
        )
        probabilities = model.probabilities(paragraphs)
        match_indices, class_indices = np.nonzero(probabilities >= min_probability)
        families = np.array(model.classifier.classes)[class_indices]
        resemblances = np.array(
            list(
                map(
                    model.templates.resemblance,
                    (paragraphs[i] for i in match_indices),
                    families,
                )
            )
        )
        findings = {
            "paragraph": paragraph_numbers[match_indices],
            "family": families,
            "probability": probabilities[match_indices, class_indices],
            "resemblance": resemblances,
            "confirmed": (resemblances >= min_resemblance) & (resemblances > 0),
        }
        return {
            "findings": to_list_array(findings, doc_indices[match_indices], len(texts))
        }

    scanned = describe(
        documents.select(F.col("doc_id").cast("bigint"), "text"),
        scan_batch,
        "findings array<struct<paragraph: int, family: string, probability: double,"
        " resemblance: double, confirmed: boolean>>",
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)["family"]
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed)).alias("licences"),
        F.exists("findings", lambda finding: ~finding.confirmed).alias("needs_review"),
        "findings",
    )


def _generate_examples(
    notices: Notices, negatives: list[str], rng: random.Random
) -> list[Example]:
    """Generate labelled paragraphs declaring up to two licences, with optional surrounding text."""
    templates = [
        (text, {family}) for family, texts in notices.items() for text in texts
    ]
    # All OOV words map to one token, but a licence name may also consist of common words.
    common_words = sorted(
        {word for text, _ in templates for word in re.findall(r" [a-z]{3,}\b", text)}
    )
    name_tokens = [*common_words, *[" Vantorel"] * (len(common_words) + 1)]
    templates += [(text, {UNKNOWN}) for text in UNKNOWN_LICENCE_NOTICES] * 2
    examples, hard_negatives = (
        [(text, set()) for text in texts] for texts in (negatives, HARD_NEGATIVES)
    )
    for template, labels in (templates + hard_negatives) * _VARIANTS_PER_NOTICE:
        text = _augment_notice(template, rng)
        if rng.random() < 0.4:
            second_template, second_labels = rng.choice(templates)
            # Notices with a common prefix can be merged: "under the A License or B License".
            prefix, _, name = second_template.partition("[")
            shares_prefix = name and template.startswith(f"{prefix}[")
            text += (
                f" or {name}"
                if shares_prefix
                else f". {_augment_notice(second_template, rng)}"
            )
            labels = labels | second_labels
        text = text.replace(
            "{}", "".join(rng.choices(name_tokens, k=rng.randint(1, 3)))
        )
        before, after = (
            rng.choice(negatives) if rng.random() < 0.3 else "" for _ in range(2)
        )
        examples.append((f"{before} {text}. {after}", labels))
        if rng.random() < 0.25:
            noise_word = rng.choice(re.findall(r"\w+", template))
            examples.append((f"{rng.choice(negatives)} {noise_word} {after}", set()))
    return examples


def _augment_notice(notice: str, rng: random.Random) -> str:
    """Simulate real-world variation by randomly changing the prefix or suffix or dropping a word."""
    words = notice.split()
    if words[0] == "Licensed" and rng.random() < 0.6:
        words[0] = rng.choice(NOTICE_PREFIXES)
    if len(words) > 12 and rng.random() < 0.5:
        del words[
            rng.choice([i for i, word in enumerate(words) if word.islower()] or [0])
        ]
    return " ".join(words) + (rng.choice(NOTICE_SUFFIXES) if rng.random() < 0.3 else "")


def _normalize_spelling(paragraph: bytes) -> bytes:
    paragraph = paragraph.lower()
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        paragraph = paragraph.replace(variant.encode(), canonical.encode())
    return paragraph


def _words(paragraphs: list[bytes]) -> Words:
    return Words(list(map(_normalize_spelling, paragraphs)), ALPHANUMERIC)


def _normalize_paragraph(paragraph: bytes) -> bytes:
    return b" ".join(_WORD.findall(_normalize_spelling(paragraph)))


def _extract_bigrams(paragraph: bytes) -> set[tuple[bytes, bytes]]:
    return set(pairwise(_normalize_paragraph(paragraph).split()))
