"""Harmonic bin packing of tokenized documents into training sequences.

Based on Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece longer than
``1 / (k + 1)`` and at most ``1 / k`` of the capacity belongs to size class ``k``, and a sequence
of that class holds exactly ``k`` pieces. Each task keeps one open sequence per class and runs
independently of other tasks, so no text or tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.llm.arrays import iter_slices
from closebook.llm.documents import text_or_empty
from closebook.llm.tokenizing import Encoder, build_worker_encoder_factory

ID_TYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("size_class", pa.int32()),
    ]
)
_PIECES_PER_BATCH = 2000
_TEXT_SLICE_BYTES = 4 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of ``capacity`` tokens using ``classes`` size classes.

    An unsplit piece can waste up to half of its slot in a sequence. A piece that would waste more
    than ``max_padding`` is split to fit the next class exactly, and the remainder is reclassified.
    With ``max_padding=1``, only pieces that exceed the capacity are split. The last class holds
    all short pieces and is filled sequentially.
    """

    capacity: int = 4096
    classes: int = 12
    max_padding: float = 0.01

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes) < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "capacity and classes must be positive, and max_padding a share"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` per sequence. Only the last may exceed ``max_padding``."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        short_pieces: list[Piece] = []
        for piece in chain.from_iterable(map(self._fitted, documents)):
            size_class = self.capacity // len(piece.ids)
            if size_class >= self.classes:
                yield from self._append(short_pieces, piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from self._append(short_pieces, piece)
        if short_pieces:
            yield self.classes, short_pieces

    def _is_full(self, n_tokens: int) -> bool:
        return (
            n_tokens > 0
            and self.capacity - n_tokens <= self.max_padding * self.capacity
        )

    def _fitted(self, piece: Piece) -> Iterator[Piece]:
        while True:
            size_class = self.capacity // len(piece.ids)
            if size_class >= self.classes or self._is_full(size_class * len(piece.ids)):
                break
            head, piece = piece.cut(self.capacity // (size_class + 1))
            yield head
        yield piece

    def _append(
        self, sequence: list[Piece], piece: Piece
    ) -> Iterator[tuple[int, list[Piece]]]:
        """Append a piece to the last class's open sequence, flushing it first on overflow."""
        used_tokens = sum(len(packed.ids) for packed in sequence)
        if used_tokens + len(piece.ids) > self.capacity:
            if not self._is_full(used_tokens):
                head, piece = piece.cut(self.capacity - used_tokens)
                sequence.append(head)
            yield self.classes, sequence.copy()
            sequence.clear()
        sequence.append(piece)


def pack_documents(
    docs: DataFrame,
    tokenizer: Path | str,
    end_id: int,
    packer: HarmonicPacker | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``, so a null
    or empty text produces only that id. Duplicate rows are packed once per occurrence. A piece
    covers ``length`` of the document's ``doc_tokens`` tokens from offset ``start``, stored in
    ``ids`` as little-endian unsigned 32-bit integers. It is placed at ``offset`` in sequence
    ``sequence_id``. Sequence ids are unique but not consecutive.

    Packing depends only on the rows in each input partition, not on their order, so task retries
    are deterministic.
    """
    packer = packer or HarmonicPacker()
    get_encoder = build_worker_encoder_factory(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        sequences = packer.pack(
            _tokenize_batches(chain([first], batches), get_encoder(), end_id)
        )
        rows = _iter_placements(sequences, first_id=first["partition"][0].as_py() << 32)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=_PLACEMENT_SCHEMA
            )

    return (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return the ``tokens`` count and the ``ids`` padded to ``capacity`` per ``sequence_id``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate("ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), ordered_ids.alias("ids"))
        .withColumn("ids", rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding))
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in map(encode, iter_slices(batch["text"], _TEXT_SLICE_BYTES)):
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), ends, end_id)
            for doc_token_ids in np.split(ids, ends[:-1] + np.arange(1, len(ends))):
                yield Piece(next(doc_ids), len(doc_token_ids), 0, doc_token_ids.copy())


def _iter_placements(
    sequences: Iterable[tuple[int, list[Piece]]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in enumerate(sequences, first_id):
        offset = 0
        for doc_id, n_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), ids.tobytes(), n_tokens, sequence_id, offset, size_class
            offset += len(ids)
