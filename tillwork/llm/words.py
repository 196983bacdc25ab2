"""Vectorised word splitting and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tillwork.llm.arrays import expand_list_indices, sizes_to_offsets

# A class table maps each byte to a class. A word is a maximal run of a single nonzero class.
_IS_SPACE = [bytes([byte]).isspace() for byte in range(256)]
_IS_ALPHANUMERIC = [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
NON_WHITESPACE = bytes(not is_space for is_space in _IS_SPACE)
ALPHANUMERIC = bytes(_IS_ALPHANUMERIC)
WITH_PUNCTUATION = bytes(
    0 if is_space else 2 - is_alnum
    for is_space, is_alnum in zip(_IS_SPACE, _IS_ALPHANUMERIC)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the newline-delimited texts.
    ``owners`` maps each word to its text index, and ``offsets`` maps each text to its first word.
    """

    def __init__(
        self, texts: Sequence[bytes], class_table: bytes, lower: bool = False
    ) -> None:
        self.data = b"\n".join([b"", *texts, b""])
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_idx = np.flatnonzero(classes[boundaries] != 0)
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._compared = self.data.lower() if lower else self.data

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, after ASCII lowercasing if ``lower`` was set."""
        return hash_spans(self._compared, self.starts, self.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` bytes and their prefix hashes.

        Prefixes are ``length`` bytes long, and their hashes are salted to differ from ``hashes``.
        """
        word_idx = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_idx]
        return word_idx, mix64(
            hash_spans(self._compared, starts, starts + length) + length
        )

    def runs(self, n: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        end_text_idx = self.owners[n - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def places(self, word_idx: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to 0-based positions within each word's text."""
        return word_idx - self.offsets[self.owners[word_idx]]

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def shapes(self) -> np.ndarray:
        """Return each word's character class mask: a-z (1), A-Z (2), digit (4), punctuation (8)."""
        predicates = (bytes.islower, bytes.isupper, bytes.isdigit, _is_punctuation)
        flag_table = bytes(
            sum(fn(bytes([byte])) << bit for bit, fn in enumerate(predicates))
            for byte in range(256)
        )
        byte_flags = np.frombuffer(self.data.translate(flag_table), np.uint8)
        boundaries = np.column_stack((self.starts, self.ends)).ravel()
        return np.bitwise_or.reduceat(byte_flags, boundaries)[::2]


def _is_punctuation(byte: bytes) -> bool:
    return WITH_PUNCTUATION[byte[0]] == 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    lengths = ends - starts
    hashes = mix64(
        read_block(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_list_indices(num_extra_blocks)
    block_offsets = 8 * block_idx + 8
    remaining = lengths[long_spans][span_idx] - block_offsets
    block_hashes = mix64(
        read_block(starts[long_spans][span_idx] + block_offsets, remaining)
        - remaining.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(block_hashes, sizes_to_offsets(num_extra_blocks)[:-1])
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive hashes by repeatedly doubling shorter n-grams."""
    if len(hashes) < n:
        return hashes[:0]
    ngrams, size = hashes, 1
    for bit in f"{n:b}"[1:]:
        ngrams = ngrams[:-size] * pow(GOLDEN_RATIO_64, size, 2**64) + ngrams[size:]
        size = 2 * size
        if bit == "1":
            ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + hashes[size:]
            size = size + 1
    return mix64(ngrams)
