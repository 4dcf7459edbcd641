"""Tests for word-by-word tokenization and harmonic sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from closebook.llm.packing import (
    ID_TYPE,
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from closebook.llm.recipes import PACKING_TOKENIZER
from closebook.llm.tokenizing import build_text_encoder, resolve_tokenizer_path
from closebook.llm.words import WordwiseEncoder
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1f",
        "\u1680",
    ],
    *[
        "the",
        "It",
        "'s",
        "'",
        ".",
        ",",
        "...",
        "3",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "梦",
    ],
    *["🙂", "<|endoftext|>", "!", "\x00"],
]


def get_packed_lengths(packer, lengths):
    input_pieces = (
        Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
    )
    return [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in packer.pack(input_pieces)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_wordwise_encoding_matches_full_text_encoding(name):
    rng = random.Random(7)
    path = resolve_tokenizer_path(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    encode = build_text_encoder(path.read_text(encoding="utf-8"))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert isinstance(encode, WordwiseEncoder)
    for _ in range(2):
        assert encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_whitespace_split_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids = build_text_encoder(tokenizer.to_str())(pa.array(["well, yes."]))
    assert ids.to_pylist() == [tokenizer.encode("well, yes.").ids]


def test_word_cache_eviction_preserves_token_ids():
    def encode_as_lengths(words):
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encode = WordwiseEncoder(
        lambda data: np.flatnonzero(data == ord(" ")), encode_as_lengths, capacity=4
    )
    for seed in range(5):
        text = " " + generate_text(seed, 20)
        assert encode(pa.array([text])).to_pylist() == [
            [len(word) + 1 for word in text.split()]
        ]


def test_size_class_determines_documents_per_sequence():
    classic_packer = HarmonicPacker(capacity=12, classes=4, max_padding=1)
    assert get_packed_lengths(classic_packer, [7, 5, 4, 3, 6, 4, 29, 4, 2]) == [
        (1, [7]),
        (2, [5, 6]),
        (1, [12]),
        (1, [12]),
        (3, [4, 4, 4]),
        (4, [3, 2, 5]),
    ]


def test_only_last_sequence_may_exceed_max_padding():
    lengths = np.random.default_rng(1).lognormal(6.5, 1.2, 5000).astype(int) + 1
    *full, last = packed = get_packed_lengths(HarmonicPacker(), lengths)
    assert sum(sum(pieces) for _, pieces in packed) == lengths.sum()
    assert (
        all(0.99 * 4096 <= sum(pieces) <= 4096 for _, pieces in full)
        and sum(last[1]) <= 4096
    )
    assert all(
        len(pieces) == size_class for size_class, pieces in packed if size_class < 12
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(0, 60_000)),
        *((n, generate_text(n, 3 * n)) for n in range(2, 90)),
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs_df = with_conflicting_columns(documents(spark, rows), "partition", "ids")
    pieces_df = pack_documents(docs_df, path, 2, HarmonicPacker(capacity=256))

    sequences = defaultdict(list)
    by_document = defaultdict(list)
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        ids = np.frombuffer(piece.ids, ID_TYPE).tolist()
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
        by_document[piece.doc_id, piece.doc_tokens] += enumerate(ids, piece.start)

    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, len(ids)] += enumerate(ids)
    assert by_document.keys() == expected.keys()
    assert all(sorted(by_document[key]) == sorted(expected[key]) for key in expected)

    padded = to_sorted_tuples(
        assemble_sequences(pieces_df, 256, pad_id=70_000), "sequence_id", "ids"
    )
    assert {
        sequence_id: np.frombuffer(ids, ID_TYPE).tolist() for sequence_id, ids in padded
    } == {
        sequence_id: ids + [70_000] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert max(map(len, sequences.values())) == 256
