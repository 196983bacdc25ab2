"""A skip-chain conditional random field over the words that can be part of a name, key or number.

Candidates are words with an uppercase letter or a digit, plus their lowercase repeats; all other
words are outside any entity and serve as context. Chain edges connect adjacent words, and skip
edges connect a word to its next case-insensitive occurrence in the document, at any distance.
Loopy belief propagation then passes evidence from one mention ("Dr. Okafor") to mentions with no
local evidence. See Sutton and McCallum, "Collective Segmentation and Labeling of Distant
Entities in Information Extraction" (2004).

Messages are not guaranteed to converge on a graph with cycles, so propagation stops after
``MAX_SWEEPS`` sweeps and returns the current beliefs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwork.llm.arrays import (
    Vocabulary,
    sizes_to_offsets,
    mark_run_starts,
    sort_unique_by_group,
)
from tillwork.llm.name_lists import GIVEN_NAMES, INSTITUTIONS, ROLES, TITLES
from tillwork.llm.training import minimize, softmax
from tillwork.llm.words import ALPHANUMERIC, GOLDEN_RATIO_64, Words, mix64, hash_spans

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

# All edges of the same kind share one table of potentials.
EDGE_KINDS = ("joined", "parted", "same_word", "similar_word")

MAX_SWEEPS = 40

_LENGTH_STEPS = (2, 3, 4, 5, 8, 12, 16, 24)
_MIN_EXAMPLES = 12
_TOLERANCE = 0.02

# Minimum length for matching lowercase repeats. Shorter names are too often ordinary words as well.
_MIN_REPEAT_BYTES = 4
_AFFIX_BYTES = 3

_GAZETTEERS = [
    Vocabulary(Words([" ".join(words).encode()], ALPHANUMERIC, lower=True).hashes)
    for words in (GIVEN_NAMES, ROLES, INSTITUTIONS, TITLES)
]

# Lookup table for two-byte UTF-8 uppercase letters, indexed by a word's first two bytes.
_IS_NON_ASCII_UPPERCASE = np.zeros(1 << 16, bool)
_IS_NON_ASCII_UPPERCASE[
    [
        int.from_bytes(chr(code).encode())
        for code in range(0x80, 0x800)
        if chr(code).isupper()
    ]
] = True


class Graph:
    """The CRF nodes and edges for a batch of texts. Edges never cross text boundaries."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.words = words = Words(texts, ALPHANUMERIC, lower=True)
        data = np.frombuffer(words.data, np.uint8)
        first_bytes = data[words.starts].astype(np.int64)
        is_capitalized = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
        is_capitalized |= _IS_NON_ASCII_UPPERCASE[
            first_bytes << 8 | data[words.starts + 1]
        ]
        # These words contain no punctuation, so reuse that bit to flag an initial capital.
        self._shapes = words.shapes() | is_capitalized.view(np.uint8) * 0b1010
        mention_keys = words.hashes + words.owners.view(np.uint64) * GOLDEN_RATIO_64
        is_node = self._shapes > 1
        is_long = words.ends - words.starts >= _MIN_REPEAT_BYTES
        is_node[
            Vocabulary(mention_keys[is_capitalized & is_long]).find(mention_keys)[0]
        ] = True
        self.nodes = nodes = np.flatnonzero(is_node)
        self.owners = words.owners[nodes]
        self.starts = words.starts[nodes]
        self.ends = words.ends[nodes]

        chain = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(self.owners) == 0))
        self.is_repeat = self._shapes[nodes] <= 1
        chain = chain[~self.is_repeat[chain] & ~self.is_repeat[chain + 1]]
        is_joined = self.starts[chain + 1] - self.ends[chain] == 1
        is_joined &= np.isin(data[self.ends[chain]], list(b" -_'./"))
        is_joined &= ~is_capitalized[nodes[chain]] | (
            np.diff(mention_keys[nodes])[chain] != 0
        )
        is_initial = (self.ends - self.starts == 1) & (data[self.ends] == ord("."))
        is_joined |= is_initial[chain] & (
            self.starts[chain + 1] - self.ends[chain] == 2
        )
        self.joined = chain[is_joined]

        mention_keys = mention_keys[nodes]
        order = np.lexsort((self.is_repeat, mention_keys))
        duplicate_indices = np.flatnonzero(~mark_run_starts(mention_keys[order]))
        skip_edges = np.array([order[duplicate_indices - 1], order[duplicate_indices]])
        skip_edges = skip_edges[:, nodes[skip_edges[1]] - nodes[skip_edges[0]] > 1]
        same_shape = (
            self._shapes[nodes[skip_edges[0]]] == self._shapes[nodes[skip_edges[1]]]
        )
        same_shape &= ~self.is_repeat[skip_edges[0]]

        chain_edges = np.array([chain, chain + 1])
        edges_by_kind = (
            chain_edges[:, is_joined],
            chain_edges[:, ~is_joined],
            skip_edges[:, same_shape],
            skip_edges[:, ~same_shape],
        )
        self.edges = np.hstack(edges_by_kind)
        self.kinds = np.repeat(
            np.arange(len(edges_by_kind)), [edges.shape[1] for edges in edges_by_kind]
        )

    def features(self) -> np.ndarray:
        """Return hashed features of each node's word form and surrounding words and punctuation."""
        words, nodes = self.words, self.nodes

        def get_context(
            values: np.ndarray, offset: int, default: np.ndarray | int = 0
        ) -> np.ndarray:
            positions = nodes + offset
            in_bounds = (positions >= words.offsets[self.owners]) & (
                positions < words.offsets[self.owners + 1]
            )
            return np.where(in_bounds, values.take(positions, mode="clip"), default)

        gap_starts = np.maximum(
            get_context(words.ends, -1, words.text_starts[self.owners]), self.starts - 4
        )
        gap_ends = get_context(words.starts, 1, words.text_starts[self.owners + 1] - 1)
        gap_before = hash_spans(words.data, gap_starts, self.starts)
        gap_after = hash_spans(
            words.data, self.ends, np.minimum(gap_ends, self.ends + 1)
        )
        length_bucket = np.searchsorted(_LENGTH_STEPS, self.ends - self.starts, "right")
        shape = (16 * length_bucket + self._shapes[nodes]).view(np.uint64)
        prev_word = get_context(words.hashes, -1)
        second_prev_word = get_context(words.hashes, -2)
        gazetteer_ids = np.zeros(len(words), np.uint64)
        for gazetteer_id, gazetteer in enumerate(_GAZETTEERS, 1):
            gazetteer_ids[nodes[gazetteer.find(words.hashes[nodes])[0]]] = gazetteer_id
        forms = 16 * gazetteer_ids + self._shapes
        affix_length = np.minimum(self.ends - self.starts, _AFFIX_BYTES)
        templates = (
            hash_spans(words.data, self.starts, self.starts + affix_length),
            hash_spans(words.data, self.ends - affix_length, self.ends),
            forms[nodes],
            (get_context(forms, -1) * GOLDEN_RATIO_64 + gap_before) * GOLDEN_RATIO_64
            + forms[nodes],
            (get_context(forms, 1) * GOLDEN_RATIO_64 + gap_after) * GOLDEN_RATIO_64
            + forms[nodes],
            get_context(gazetteer_ids, 2) * GOLDEN_RATIO_64 + get_context(forms, 1),
            shape,
            shape % 16,
            words.hashes[nodes],
            prev_word,
            second_prev_word,
            get_context(words.hashes, 1),
            gap_before,
            gap_after,
            prev_word * GOLDEN_RATIO_64 + second_prev_word,
            prev_word * GOLDEN_RATIO_64 + gap_before,
            prev_word * GOLDEN_RATIO_64 + forms[nodes],
            (prev_word * GOLDEN_RATIO_64 + gap_before) * GOLDEN_RATIO_64 + forms[nodes],
        )
        return np.column_stack(
            [
                mix64(hashes * GOLDEN_RATIO_64 + n)
                for n, hashes in enumerate(templates, 1)
            ]
        )


@dataclass(frozen=True)
class SkipChainTagger:
    """A CRF tagger with weights per (label, feature) and per (edge kind, label pair).

    Label 0 is "outside".
    """

    kinds: tuple[str, ...]
    features: Vocabulary
    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int = 80, l2_penalty: float = 0.3
    ) -> SkipChainTagger:
        """Maximise the likelihood of the annotated spans, with loopy beliefs as the marginals."""
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        graph = Graph([text.encode() for text, _ in examples])
        hashes = graph.features()
        unique_hashes, _ = sort_unique_by_group(
            hashes.ravel(), np.repeat(graph.owners, hashes.shape[1])
        )
        unique_hashes, doc_frequencies = np.unique(unique_hashes, return_counts=True)
        features = Vocabulary(unique_hashes[doc_frequencies >= _MIN_EXAMPLES])
        nodes, feature_ids = _get_active_features(graph, features)

        n_labels = len(kinds) + 1
        targets = np.eye(n_labels)[:, _get_annotated_labels(graph, examples, kinds)]
        kind_masks = [graph.kinds == kind for kind in range(len(EDGE_KINDS))]
        src_targets = targets[:, graph.edges[0]]
        dst_targets = targets[:, graph.edges[1]]
        observed_counts = np.array(
            [src_targets[:, mask] @ dst_targets[:, mask].T for mask in kind_masks]
        )

        def build_tagger(weights: np.ndarray) -> SkipChainTagger:
            node_weights, edge_weights = np.split(weights, [n_labels * len(features)])
            node_weights = node_weights.reshape(n_labels, len(features))
            return cls(
                kinds,
                features,
                node_weights,
                edge_weights.reshape(observed_counts.shape),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            model = build_tagger(weights)
            beliefs, messages = model.propagate(graph, nodes, feature_ids)
            residuals = softmax(beliefs, 0) - targets
            node_gradient = [
                np.bincount(feature_ids, row[nodes], len(features)) for row in residuals
            ]
            src_probs, dst_probs = (
                softmax(beliefs[:, graph.edges[end]] - messages[end], 0)
                for end in (0, 1)
            )
            expected_counts = []
            for mask, potentials in zip(kind_masks, np.exp(model.edge_weights)):
                left = src_probs[:, mask]
                right = dst_probs[:, mask]
                expected_counts.append(
                    left / (left * (potentials @ right)).sum(0) @ right.T * potentials
                )
            edge_gradient = expected_counts - observed_counts
            # Tie the skip-edge agreement weight across labels. Otherwise any common word would be
            # tagged as an entity just because it recurs.
            for kind in map(EDGE_KINDS.index, ("same_word", "similar_word")):
                edge_gradient[kind] = np.trace(edge_gradient[kind]) * np.eye(n_labels)
            return (
                np.concatenate((*node_gradient, edge_gradient.ravel()))
                + l2_penalty * weights
            )

        initial_weights = np.zeros(n_labels * len(features) + observed_counts.size)
        return build_tagger(
            minimize(compute_gradient, initial_weights, steps, rate=0.3)
        )

    def tag(
        self, texts: Sequence[bytes], min_confidence: float = 0.85
    ) -> list[list[Span]]:
        """Return each text's entities as (kind, start, end), with offsets in code points.

        An entity is returned only if at least one of its words reaches ``min_confidence``.
        """
        graph = Graph(texts)
        beliefs, _ = self.propagate(graph, *_get_active_features(graph, self.features))
        labels = beliefs.argmax(axis=0)
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[graph.joined + 1] = (
            labels[graph.joined] == labels[graph.joined + 1]
        )
        first_nodes = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_nodes = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        confident_cumsum = sizes_to_offsets(
            softmax(beliefs, 0).max(axis=0) >= min_confidence
        )
        is_confident = confident_cumsum[last_nodes + 1] > confident_cumsum[first_nodes]
        first_nodes = first_nodes[is_confident]
        last_nodes = last_nodes[is_confident]

        text_indices = graph.owners[first_nodes]
        byte_offsets = np.array(
            [
                graph.words.text_starts[text_indices],
                graph.starts[first_nodes],
                graph.ends[last_nodes],
            ]
        )
        text_starts, starts, ends = graph.words.code_points(byte_offsets)
        spans: list[list[Span]] = [[] for _ in texts]
        for text_index, label, start, end in zip(
            text_indices, labels[first_nodes], starts - text_starts, ends - text_starts
        ):
            spans[text_index].append((self.kinds[label - 1], int(start), int(end)))
        return spans

    def propagate(
        self, graph: Graph, nodes: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :func:`propagate_beliefs` on the graph, given each active feature's node and id."""
        scores = [
            np.bincount(nodes, row[feature_ids], len(graph.nodes))
            for row in self.node_weights
        ]
        return propagate_beliefs(
            np.array(scores, float), graph.edges, graph.kinds, self.edge_weights
        )


def propagate_beliefs(
    scores: np.ndarray, edges: np.ndarray, kinds: np.ndarray, edge_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy sum-product belief propagation in log space. Edges must be sorted by kind.

    Returns the unnormalised beliefs indexed by (label, node) and the messages indexed by (receiving
    endpoint, label, edge). After the first sweep, an edge is updated only if a message to one of
    its endpoints changed by more than the tolerance.
    """
    beliefs = scores.copy()
    messages = np.zeros((2, len(scores), edges.shape[1]))
    potentials = np.exp(edge_weights)
    active = np.arange(edges.shape[1])
    for _ in range(MAX_SWEEPS):
        is_updated = np.zeros(scores.shape[1], bool)
        kind_offsets = sizes_to_offsets(
            np.bincount(kinds[active], minlength=len(potentials))
        )
        for end, tables in ((1, potentials.transpose(0, 2, 1)), (0, potentials)):
            senders = edges[1 - end, active]
            receivers = edges[end, active]
            incoming = softmax(
                beliefs.take(senders, 1) - messages[1 - end].take(active, 1), 0
            )
            outgoing = np.hstack(
                [
                    table @ incoming[:, a:b]
                    for table, (a, b) in zip(tables, pairwise(kind_offsets))
                ]
            )
            delta = np.log(outgoing / outgoing[0]) - messages[end].take(active, 1)
            for label in range(1, len(scores)):
                messages[end, label, active] += delta[label]
                np.add.at(beliefs[label], receivers, delta[label])
            is_updated[receivers[np.abs(delta).max(0) > _TOLERANCE]] = True
        active = np.flatnonzero(is_updated[edges[0]] | is_updated[edges[1]])
        if not len(active):
            break
    return beliefs, messages


def _get_active_features(
    graph: Graph, features: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and id of each active feature.

    Lowercase repeats have no features, so their labels depend on the mentions they are linked to.
    """
    hashes = graph.features()
    positions, feature_ids = features.find(hashes.ravel())
    nodes = positions // hashes.shape[1]
    return nodes[~graph.is_repeat[nodes]], feature_ids[~graph.is_repeat[nodes]]


def _get_annotated_labels(
    graph: Graph, examples: Sequence[Example], kinds: tuple[str, ...]
) -> np.ndarray:
    text_starts = graph.words.code_points(graph.words.text_starts)
    starts = graph.words.code_points(graph.starts)
    labels = np.zeros(len(starts), np.int64)
    for text_start, (_, spans) in zip(text_starts, examples):
        for kind, start, end in spans:
            start_node, end_node = np.searchsorted(
                starts, [text_start + start, text_start + end]
            )
            labels[start_node:end_node] = kinds.index(kind) + 1
    return labels
