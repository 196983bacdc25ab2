"""Tests that encoding via a distinct-word lookup table matches SentencePiece token IDs exactly."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpora import (
    generate_edge_case_texts,
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    sha256_hex,
    values,
)
from tillwork.llm.piece_encoding import (
    decoded,
    encode_documents,
    with_token_ids,
    count_words,
)
from tillwork.llm.queries import PIECE_FILE, piece_round_trip
from tillwork.llm.vocabularies import PieceModel, get_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture
def altered(path, tmp_path):
    """Return a function that saves a modified copy of the model and returns its path."""

    def save_modified_model(modify) -> str:
        model = ModelProto.FromString(path.read_bytes())
        modify(model)
        (tmp_path / "altered.model").write_bytes(model.SerializeToString())
        return str(tmp_path / "altered.model")

    return save_modified_model


def make_tokenizer_test_rows() -> list[tuple]:
    space_marker_texts = ["a▁b", "▁", "a ▁ ▁▁b▁"]
    return [
        *enumerate([*generate_edge_case_texts(1, 400), *space_marker_texts]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3000, 2**24], ids=["none", "some", "all"]
)
def test_token_ids_match_sentencepiece_regardless_of_broadcast_size(
    spark, path, library, broadcast_bytes
):
    rows = make_tokenizer_test_rows()
    encoded_df = encode_documents(
        add_conflicting_columns(create_documents_df(spark, rows)),
        PieceModel(path),
        broadcast_bytes,
    )
    assert values(encoded_df) == sort_rows(
        (n, library.encode(text or "")) for n, text in rows
    )


def test_encoding_applies_model_normalization(spark, altered):
    def enable_normalization(model: ModelProto) -> None:
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        spec = model.normalizer_spec
        nfkc_spec = ModelProto.FromString(rules).normalizer_spec
        spec.precompiled_charsmap = nfkc_spec.precompiled_charsmap
        spec.remove_extra_whitespaces = True

    path = altered(enable_normalization)
    rows = make_tokenizer_test_rows()[:403]
    processor = SentencePieceProcessor(model_file=path)
    assert processor.encode("ﬁ  Ａ") == processor.encode("fi A")
    encoded_df = encode_documents(
        create_documents_df(spark, rows), PieceModel(path), 2000
    )
    assert values(encoded_df) == sort_rows(
        (n, processor.encode(text)) for n, text in rows
    )


def test_invalid_utf8_encoding_matches_sentencepiece(spark, path, library):
    # Synthetic input with deliberately malformed UTF-8 sequences.
    invalid_utf8 = b"a\xff b\xe2 \xe2\xe2\x96\x81c\xf0\x9f\nd"
    documents_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(invalid_utf8).alias("text")
    )
    assert values(encode_documents(documents_df, PieceModel(path))) == [
        (0, library.encode(invalid_utf8))
    ]


def test_each_distinct_word_is_tokenized_once(spark, path, library):
    model = PieceModel(path)
    documents_df = create_documents_df(
        spark, [(1, "to be or not to be"), (2, "to  be")]
    )
    counts = {b" to": 3, b" be": 2, b"  be": 1, b" or": 1, b" not": 1}
    assert values(with_token_ids(count_words(documents_df, model), model)) == sort_rows(
        (word, count, library.encode(word[1:])) for word, count in counts.items()
    )


def test_rejects_cross_word_pieces_and_non_bpe_models(altered):
    with pytest.raises(ValueError, match="can cross"):
        PieceModel(altered(lambda model: model.pieces.add(piece="of▁the")))
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel(altered(lambda model: model.trainer_spec.ClearField("model_type")))


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, path, library
):
    rng = Random(2)
    id_lists = [
        rng.choices(range(rng.choice([300, 32000])), k=n % 12) for n in range(200)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, None, [5, None], [32000], [-1]]), "n int, ids array<int>"
    )
    expected = [*map(library.decode, id_lists), None, None, None, None]
    decoded_df = add_conflicting_columns(ids_df).select(
        "n", decoded("ids", PieceModel(path))
    )
    assert values(decoded_df) == sort_rows(enumerate(expected))


def test_handles_empty_input_and_documents_without_words(spark, path):
    assert encode_documents(create_documents_df(spark, []), PieceModel(path)).isEmpty()
    blank_df = create_documents_df(spark, [(1, None), (2, "")])
    assert values(encode_documents(blank_df, PieceModel(path))) == [(1, []), (2, [])]


def test_audit_table_matches_sentencepiece_on_sample_data(spark, sample, library):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = library.encode(text or "")
        return (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )

    rows = values(spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text")
    assert values(piece_round_trip(spark, sample)) == sort_rows(
        build_expected_row(*row) for row in rows
    )
