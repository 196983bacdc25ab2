"""Wrappers that apply pretrained tokenizers word by word.

Neither tokenizer type allows a token to cross a word boundary. A text's token ids are therefore the
concatenation of its words' ids, and each distinct word only needs to be tokenized once. Texts are
also split at line breaks and punctuation wherever no token can span the split, which greatly
reduces the number of distinct words.

The tokenizer file is read on the driver and serialised with the tasks, so executors do not need a
local copy.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwork.llm.arrays import sizes_to_offsets

# The symbol that SentencePiece uses to represent a space.
MARKER = "▁"

# The last UTF-8 byte of every whitespace character; U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]

# A word starts at one of these delimiters or at the beginning of a text.
_SPACE, _LINE_BREAK, *_PUNCTUATION = _OPENERS = b" \n,.;:!?"
_IS_WORD_START = bytes(byte in _OPENERS for byte in range(256))


def get_tokenizer_path(
    filename: str, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory) / filename


class PieceModel:
    """A SentencePiece BPE model. Words are stored with plain spaces instead of ``MARKER``."""

    def __init__(self, path: str | os.PathLike) -> None:
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        self._whole = Path(path).read_bytes()
        model = ModelProto.FromString(self._whole)
        pieces = [entry.piece for entry in model.pieces]
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != TrainerSpec.BPE:
            raise ValueError(f"{path} is not a BPE model")
        if (
            MARKER not in pieces
            or not spec.escape_whitespaces
            or model.trainer_spec.treat_whitespace_as_suffix
            or any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)
        ):
            raise ValueError(
                f"the pieces of {path} can cross from one word into the next"
            )

        # Without byte fallback, a run of unknown characters also forms a single token.
        self._may_cut = np.full((256, 256), model.trainer_spec.byte_fallback)
        for piece in pieces:
            piece_bytes = list(piece.replace(MARKER, " ").encode())
            self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._may_cut[:, _SPACE] = np.arange(256) != _SPACE
        self._rewrites_text = (
            bool(spec.precompiled_charsmap) or spec.remove_extra_whitespaces
        )
        self.adds_space = spec.add_dummy_prefix
        self.size = len(pieces)

        # Words come from already normalised text, so disable normalisation in the per-word model.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self._for_words = model.SerializeToString()

    def words(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning all words in order and each text's word offset."""
        return _split_words(list(map(self._normalized, texts)), self._may_cut)

    def segment(self, words: list[bytes]) -> list[list[int]]:
        return self._segmenter.encode(words, num_threads=1)

    def decode(self, ids: list[int]) -> str:
        return self._processor.decode(ids)

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The bytes of each token, indexed by token id."""

        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece[len("<0x") : -len(">")])
            return piece.replace(MARKER, " ").encode()

        return pa.array(list(map(id_to_bytes, range(self.size))), pa.large_binary())

    def _normalized(self, text: bytes) -> bytes:
        if self._rewrites_text:
            text = self._processor.normalize(text)
        elif text and self.adds_space:
            text = b" " + text
        return text.replace(MARKER.encode(), b" ")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._whole)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._for_words)


class ByteLevelModel:
    """A byte-level BPE tokenizer loaded from JSON. Special tokens are treated as plain text."""

    adds_space = False

    def __init__(self, path: str | os.PathLike) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or spec["normalizer"]
            or spec["model"].get("dropout")
            or not all(token["special"] for token in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        pre_tokenizer["add_prefix_space"] = False
        self.size = len(spec["model"]["vocab"])
        self._spec = json.dumps(
            spec | {"added_tokens": [], "truncation": None, "padding": None}
        )

        # Never split inside a whitespace run, since its tokenization depends on what follows it.
        self._may_cut = np.zeros((256, 256), bool)
        for byte in range(256):
            self._may_cut[byte, [_SPACE, _LINE_BREAK]] = (
                byte not in _WHITESPACE_LAST_BYTES
            )
            self._may_cut[byte, _PUNCTUATION] = bytes([byte]).isalnum()

    def words(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, including their leading whitespace, and each text's word offset."""
        return _split_words(texts, self._may_cut)

    def segment(self, words: list[bytes]) -> list[list[int]]:
        texts = [word.decode(errors="replace") for word in words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The bytes of each token, indexed by token id.

        Vocabulary entries store visible Latin-1 characters unchanged and map the remaining bytes,
        in order, to code points starting at U+0100.
        """
        escaped = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(escaped, 0x100))
        tokens = map(self._tokenizer.id_to_token, range(self.size))
        raw_tokens = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(raw_tokens, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._spec)


def _split_words(
    texts: Sequence[bytes], can_split: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each delimiter where ``can_split[previous_byte, delimiter]`` is true."""
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    delim_idx = np.flatnonzero(np.frombuffer(data.translate(_IS_WORD_START), bool))
    is_boundary[delim_idx] = can_split[
        byte_values[delim_idx - 1], byte_values[delim_idx]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
