"""Tokenization with a ``tokenizers`` file, caching ids per word to avoid encoding full texts."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebook.llm.arrays import iter_slices
from closebook.llm.words import WordwiseEncoder

Encoder = Callable[[pa.Array], pa.Array]

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_PROBE_TEXT = "It's  one line, isn't it?\n\tTwo: 3.14, e.g. café.\nNaïve words... end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer file's path on the driver. ``directory`` defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that maps non-null texts to token ids, without adding special tokens.

    Most tokenizers never merge across word or punctuation boundaries, so each distinct word is
    encoded only once. Falls back to full-text encoding if the two methods disagree on a probe text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_encoder = partial(_encode, tokenizer)
    word_encoder = WordwiseEncoder(_word_starts, full_encoder)
    probe = pa.array([_PROBE_TEXT])
    return (
        word_encoder
        if word_encoder(probe).equals(full_encoder(probe))
        else full_encoder
    )


def build_worker_encoder_factory(
    spark: SparkSession, path: Path | str
) -> Callable[[], Encoder]:
    """Return a factory that builds one encoder per worker, so tasks reuse its word cache."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build_text_encoder(
                broadcast.value["definition"]
            )
        return broadcast.value["encoder"]

    return get_encoder


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    def encode_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return pa.concat_arrays(
        [encode_batch(batch) for batch in iter_slices(strings, 2048)]
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Find offsets of spaces or newlines after non-whitespace, and ``.`` or ``,`` after letters."""
    offsets = np.flatnonzero(data <= ord("."))
    offsets = offsets[offsets >= 2]
    current = data[offsets]
    prev = data[offsets - 1]
    prev2 = data[offsets - 2]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_space = (prev >= 0x80) & np.isin(prev2, [0x80, 0x81, 0x9A, 0xC2])
    ends_word = np.isin(current, list(b" \n")) & (prev > ord(" ")) & ~may_be_space
    follows_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    return offsets[ends_word | (np.isin(current, list(b".,")) & follows_letter)]
