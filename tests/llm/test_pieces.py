"""Test transducer-based encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from closebook.llm.pieces import PieceModel, decode, encode, encode_documents
from closebook.llm.recipes import PIECE_MODEL
from closebook.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def texts(library):
    """Generate texts with competing merges, repeated characters and out-of-vocabulary characters."""
    rng = random.Random(4)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    edge_cases = [" ", "\n", "\t", "▁", "\x00", "𝔘", "🦩🦩", "ﬁ", "<s>", "<0x41>"] * 400
    random_texts = (
        "".join(rng.choices(pieces + edge_cases, k=rng.randrange(12)))
        for _ in range(3000)
    )
    char_runs = (f"a{char * length}b" for char in " -=*a0" for length in range(50))
    return [*random_texts, *char_runs, *(" " * length for length in range(40))]


def build_modified_models(tmp_path, modify_proto):
    proto = ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    modify_proto(proto)
    (tmp_path / "changed.model").write_bytes(proto.SerializeToString())
    return PieceModel(tmp_path / "changed.model"), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


def test_shortest_path_matches_bpe_encoding(model, library, texts):
    ids = model.encoder()(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_shortest_path_matches_unigram_encoding(tmp_path, texts):
    def convert_to_unigram(proto):
        rng = random.Random(5)
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece in proto.pieces:
            piece.score = -rng.randrange(64, 1024) / 64

    unigram_model, library = build_modified_models(tmp_path, convert_to_unigram)
    assert unigram_model.encoder()(pa.array(texts)).to_pylist() == library.encode(texts)


def test_normalizing_model_without_byte_fallback_matches_sentencepiece(tmp_path, texts):
    def configure_nfkc_without_byte_fallback(proto):
        nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = ModelProto.FromString(
            nfkc
        ).normalizer_spec.precompiled_charsmap
        spec.remove_extra_whitespaces, proto.trainer_spec.byte_fallback = True, False
        del proto.pieces[3:259]

    nfkc_model, library = build_modified_models(
        tmp_path, configure_nfkc_without_byte_fallback
    )
    assert nfkc_model.encoder()(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(6)
    id_lists = [rng.choices(range(400), k=rng.randrange(6)) for _ in range(3000)]
    assert model.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]
    unk_text = library.decode([0])
    assert model.decode(pa.array([None, [None], [99_999]])).to_pylist() == [
        "",
        unk_text,
        unk_text,
    ]


def test_encode_decode_round_trip_on_edge_case_documents(spark, model, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 200_000)),
        (2, "ab" * 10_000),
        (3, "a literal ▁ mark"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows), "ids"), model
    )
    encoded_rows = to_sorted_tuples(
        encoded_df, "doc_id", "text", "ids", "n_tokens", "round_trip"
    )
    assert len(encoded_rows) == len(rows)
    for doc_id, text, ids, n_tokens, round_trip in encoded_rows:
        assert (ids, n_tokens, round_trip) == (
            library.encode(text or ""),
            len(ids),
            doc_id != 3,
        )
    assert_columns_preserved(encoded_df)

    round_trip_expr = decode(encode(col("text"), model), model)
    decoded_rows = to_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS), "text", round_trip_expr
    )
    assert all(decoded == (text or "") for text, decoded in decoded_rows)
