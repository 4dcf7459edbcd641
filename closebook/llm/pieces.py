"""Encoding and decoding with a SentencePiece model, compiled to transducers."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from closebook.llm.arrays import (
    lengths_to_bounds,
    strings_to_bytes,
    iter_slices,
    bytes_to_strings,
)
from closebook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from closebook.llm.transducer import Transducer
from closebook.llm.words import WordwiseEncoder

_SPACE_MARK = "▁"
_TEXT_SLICE_BYTES = 4 << 20
_WORD_SLICE_BYTES = 1 << 18
_IDS_PER_CHUNK = 1 << 20


class PieceModel:
    """A compiled unigram or BPE model, with its normalizer, vocabulary and fallback tokens.

    The whitespace marker is represented internally as a regular space. Models that have
    user-defined or unused pieces, or that treat whitespace as a suffix, are rejected.
    """

    def __init__(self, path: Path | str) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        types = model.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or not normalizer.escape_whitespaces
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        self._adds_space = normalizer.add_dummy_prefix
        self._squeezes_spaces = normalizer.remove_extra_whitespaces
        self._character_map = _build_charmap_model(normalizer.precompiled_charsmap)

        vocab = {}
        byte_ids = {}
        unknown_ids = []
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == types.NORMAL:
                surface = piece.piece.replace(_SPACE_MARK, " ").encode()
                vocab[surface.decode()] = piece_id
            elif piece.type == types.BYTE:
                surface = bytes.fromhex(piece.piece[3:5])
                byte_ids[surface] = piece_id
            elif piece.type == types.UNKNOWN:
                surface = trainer.unk_surface.encode()
                unknown_ids = [piece_id]
            surfaces.append(surface)
        (self._unknown_id,) = unknown_ids
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = np.array(
            [piece.piece[0] == _SPACE_MARK for piece in model.pieces]
        )
        self._spans_words = " " not in vocab or any(
            " " in piece.lstrip(" ") for piece in vocab
        )
        self._transducer = Transducer(
            vocab,
            [piece.score for piece in model.pieces],
            [byte_ids[byte] for byte in sorted(byte_ids)] or unknown_ids,
            is_bpe=trainer.model_type == trainer.BPE,
        )

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes non-null texts to token ids, caching results per word."""
        word_encoder = WordwiseEncoder(self._word_starts, self._encode_words)
        return lambda texts: pa.concat_arrays(
            [
                word_encoder(self._normalised(part))
                for part in iter_slices(texts, _TEXT_SLICE_BYTES)
            ]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text.

        A null list decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown
        token.
        """
        starts = lengths_to_bounds(pc.list_value_length(ids).fill_null(0).to_numpy())[
            :-1
        ]
        splits = [0, *(np.flatnonzero(np.diff(starts // _IDS_PER_CHUNK)) + 1), len(ids)]
        parts = (ids[start:end] for start, end in zip(splits, splits[1:], strict=False))
        return pa.concat_arrays([self._decode_some(part) for part in parts])

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._character_map:
            normalizer = SentencePieceNormalizer(model_proto=self._character_map)
            texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(texts, " {2,}", " ")
            texts = pc.utf8_ltrim(pc.utf8_rtrim(texts, " " + _SPACE_MARK), " ")
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self._adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return texts

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = (data == ord(" ")) & (not self._spans_words)
        return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = iter_slices(words, _WORD_SLICE_BYTES)
        return pa.concat_arrays([self._transducer.encode(part) for part in parts])

    def _decode_some(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, id_bounds = strings_to_bytes(self._surfaces.take(ids))
        bounds = id_bounds[
            lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        # Control ids decode to nothing, but the bytes around one must not merge into a character.
        data = data.copy()
        after_control = id_bounds[:-1][np.diff(id_bounds) == 0]
        after_control = after_control[after_control < len(data)]
        data[after_control[data[after_control] & 0xC0 == 0x80]] = 0xFF
        if self._adds_space:
            starts = bounds[:-1][np.diff(bounds) > 0]
            prefixes = starts[
                self._opens_word[ids[np.searchsorted(id_bounds, starts, "right") - 1]]
            ]
            data = np.delete(data, prefixes)
            bounds = bounds - np.searchsorted(prefixes, bounds)
        texts = bytes_to_strings(data, bounds)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array(
                map(_decode_with_replacement, texts.view(pa.binary()).to_pylist()),
                pa.string(),
            )
        return texts


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text to SentencePiece ids, without BOS or EOS. Null encodes to an empty array."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.encoder(), batches)

    return arrow_udf(encode_batches, "array<int>")(coalesce(text, lit("")))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Control ids are dropped; each invalid UTF-8 byte becomes U+FFFD."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    return arrow_udf(decode_batches, "string")(ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    A text round-trips unless normalization changes it, as happens with a literal whitespace
    marker. Null and empty texts produce no ids and count as round-tripping. Each row is encoded
    independently, including duplicates.
    """

    def encode_and_verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = model.encoder()
        for texts in batches:
            ids = encoder(texts)
            round_trips = pc.equal(model.decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, round_trips], ["ids", "same"])

    encode_udf = arrow_udf(
        encode_and_verify, "ids array<int>, same boolean"
    ).asNondeterministic()
    return unwrap_rows(
        wrap_rows(docs, coded=encode_udf(text_or_empty())),
        ids=col("coded.ids"),
        n_tokens=size("coded.ids").cast("long"),
        round_trip=col("coded.same"),
    )


def _build_charmap_model(character_map: bytes) -> bytes | None:
    """Build a model that applies the compiled character map, if any, and preserves whitespace."""
    if not character_map:
        return None
    model = sentencepiece_model_pb2.ModelProto()
    spec = model.normalizer_spec
    spec.precompiled_charsmap = character_map
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        False
    )
    return model.SerializeToString()


def _decode_with_replacement(data: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape"))
