"""Hash-based deduplication of lines, paragraphs and passages.

Each text is split into units, and each unit is normalized and hashed. Digests are grouped across
the corpus. The first-ranked occurrence of each (the winner) is kept and the rest are removed.

Only the winners are joined back to their documents. They are selected with partial aggregation, so
even a line shared by a third of the corpus shuffles only one row per task. A second pass
deduplicates the passages around repeated windows in the same way, which finds the exact boundaries
of a duplicate within a line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    lit,
    posexplode,
    struct,
    when,
)

from closebook.llm.arrays import (
    strings_to_bytes,
    iter_slices,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    mix_bits,
    bytes_to_strings,
    text_udf,
)
from closebook.llm.documents import (
    choose_document_key,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from closebook.llm.words import Words

# Odd multipliers of the two polynomial hashes that make up a unit's 128-bit digest.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class _ExtractedUnits(NamedTuple):
    """The units in a batch: each unit's word range and the offsets of each text's units.

    ``passages`` holds the first word index of every passage, and ``windows`` holds the first word
    index of the window selected for that passage.
    """

    firsts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    passages: np.ndarray
    windows: np.ndarray
    digest: "_RangeDigests"


@dataclass(frozen=True)
class UnitConfig:
    """Defines the deduplication unit: a line or paragraph with at least ``min_words`` words.

    Paragraphs end at blank lines. Units match if their words are equal after NFKC normalization
    and lowercasing. The full text is also a unit regardless of length, so a duplicate text is
    always removed entirely.

    Line matching misses passages embedded within a line. To detect any duplicate of
    ``passage_words`` words, windows of four fifths of that length are also treated as units. They
    are selected by content (winnowing: Schleimer et al., SIGMOD 2003), so the same window is
    selected wherever the passage occurs. Passages with a repeated window are then compared in
    full, so the removed span covers the entire duplicate. ``None`` disables passage matching.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in ("line", "paragraph"):
            raise ValueError(f"a unit is a line or a paragraph, not a {self.kind}")

    @property
    def window_words(self) -> int:
        """The window length in words, or 0 if passage matching is disabled."""
        return self.passage_words - self.passage_words // 5 if self.passage_words else 0

    def find(self, data: np.ndarray, words: Words) -> _ExtractedUnits:
        """Extract units from a batch's bytes and words, ordered by start position."""
        digest = _RangeDigests(
            words.hashes(lambda w: pc.utf8_lower(pc.utf8_normalize(w, "NFKC")))
        )
        next_words = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        newline_counts = np.bincount(next_words, minlength=len(words.starts) + 1)
        is_unit_start = newline_counts >= (1 if self.kind == "line" else 2)
        is_unit_start[words.bounds] = True
        splits = np.flatnonzero(is_unit_start)
        has_min_words = np.diff(splits) >= self.min_words
        text_bounds = np.unique(words.bounds)
        starts = np.append(splits[:-1][has_min_words], text_bounds[:-1])
        ends = np.append(splits[1:][has_min_words], text_bounds[1:])
        passages = selected = np.zeros(0, np.int64)
        if self.passage_words:
            length = self.window_words
            passages, selected = _winnow_passages(
                digest, words.bounds, length, self.passage_words
            )
            has_passage = np.diff(text_bounds) >= self.passage_words
            edge_windows = [
                text_bounds[:-1][has_passage],
                text_bounds[1:][has_passage] - length,
            ]
            windows = np.concatenate(
                [selected[np.diff(selected, prepend=-1) > 0], *edge_windows]
            )
            starts = np.append(starts, windows)
            ends = np.append(ends, windows + length)
        range_keys = np.sort(starts << 32 | ends)
        starts, ends = np.divmod(
            range_keys[np.diff(range_keys, prepend=-1) > 0], 1 << 32
        )
        return _ExtractedUnits(
            starts,
            ends,
            np.searchsorted(starts, words.bounds),
            passages,
            selected,
            digest,
        )


def remove_repeated_units(
    docs: DataFrame, config: UnitConfig | None = None, rank_by: Sequence[Column] = ()
) -> DataFrame:
    """Remove duplicate units within and across documents, keeping the first occurrence.

    Occurrences are ordered by ``rank_by`` (ascending, nulls first), then id, then position in the
    text. ``removed_spans`` holds the ``start`` and exclusive ``end`` of each removed span in code
    points of the original text, and ``removed_chars`` is their total length. Spans include
    trailing whitespace. Null texts and texts with nothing to remove are unchanged; a fully
    duplicated text may become empty.
    """
    config = config or UnitConfig()
    doc_key = choose_document_key(docs)

    def hash_units(texts: pa.Array) -> pa.Array:
        units = config.find(strings_to_bytes(texts)[0], Words.of(texts))
        halves = list(units.digest(units.firsts, units.ends))
        return to_list_array(
            pa.StructArray.from_arrays(halves, ["high", "low"]), units.bounds
        )

    def map_resolved(
        func: Callable[..., pa.Array], result_type: str, *extra_cols: str
    ) -> Column:
        def process_batch(*columns: pa.Array) -> pa.Array:
            results, offset = [], 0
            for part in iter_slices(columns[0]):
                winners, *args = (
                    column[offset : offset + len(part)] for column in columns[1:]
                )
                results.append(func(_ResolvedBatch(part, winners, config), *args))
                offset += len(part)
            return pa.concat_arrays(results)

        batch_udf = arrow_udf(process_batch, result_type).asNondeterministic()
        return batch_udf(text_or_empty("row.text"), "winners", *extra_cols)

    digests = text_udf(hash_units, "array<struct<high: long, low: long>>")(
        text_or_empty()
    )
    rank_cols = {f"rank_{i}": rank for i, rank in enumerate(rank_by)}
    sort_keys = [*rank_cols, "document"]
    # Encode each winner as twice its unit index, with the low bit set if the unit has duplicates.
    encoded_winner = 2 * col("first.unit") + (col("occurrences") > 1).cast("int")
    winners_by_doc = (
        wrap_rows(docs, doc_key, **rank_cols, digests=digests)
        .select(*sort_keys, posexplode("digests").alias("unit", "digest"))
        .groupBy("digest.high", "digest.low")
        .agg(
            F.min(struct(*sort_keys, "unit")).alias("first"),
            count("*").alias("occurrences"),
        )
        .groupBy("first.document")
        .agg(collect_list(encoded_winner).alias("winners"))
    )
    # The array prevents column pruning, so both uses of the join share one shuffle of the texts.
    docs_with_winners = (
        wrap_rows(docs, doc_key, **rank_cols)
        .join(winners_by_doc, "document", "left")
        .withColumn("whole", element_at(array(struct("row", "winners", *rank_cols)), 1))
        .select("document", "whole.*")
    )
    passage_digests = map_resolved(
        _ResolvedBatch.passage_digests, "array<struct<high: long, low: long>>"
    )
    first_passages = (
        docs_with_winners.select(*sort_keys, passage_digests.alias("digests"))
        .select(*sort_keys, posexplode("digests").alias("passage", "digest"))
        .groupBy("digest.high", "digest.low")
        .agg(F.min(struct(*sort_keys, "passage")).alias("first"))
        .groupBy("first.document")
        .agg(collect_list("first.passage").alias("first_passages"))
    )
    result_schema = "text string, spans array<struct<start: long, end: long>>"
    deduplicated = docs_with_winners.join(
        first_passages, "document", "left"
    ).withColumn(
        "cut",
        map_resolved(_ResolvedBatch.without_losers, result_schema, "first_passages"),
    )
    return unwrap_rows(
        deduplicated,
        text=when(col("row.text").isNotNull(), col("cut.text")),
        removed_chars=aggregate(
            "cut.spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_spans=col("cut.spans"),
    )


class _RangeDigests:
    """Hashes any range of words in constant time, using prefix sums of polynomial hashes."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        def compute_powers(bases: Sequence[int]) -> np.ndarray:
            column = np.array(bases, np.uint64)[:, None]
            return np.cumprod(
                np.broadcast_to(column, (2, len(word_hashes) + 1)), axis=1
            )

        terms = np.pad([word_hashes, mix_bits(word_hashes)], ((0, 0), (1, 0)))
        self._sums = np.cumsum(terms * compute_powers(_HASH_MULTIPLIERS), axis=1)
        self._unshift = compute_powers(
            [pow(base, -1, 1 << 64) for base in _HASH_MULTIPLIERS]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self._sums.take(ends, axis=1) - self._sums.take(starts, axis=1)
        return (sums * self._unshift.take(starts, axis=1)).view(np.int64)

    def of_windows(self, length: int) -> np.ndarray:
        """Return the high 64 bits of the digest of every full window of ``length`` words."""
        return (self._sums[0, length:] - self._sums[0, :-length]) * self._unshift[
            0, :-length
        ]


def _winnow_passages(
    digest: _RangeDigests, bounds: np.ndarray, window_words: int, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of every passage and of its minimum-hash window."""
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - passage_words + 1, 0)
    )
    if not len(starts):
        return starts, starts
    window_hashes = np.lib.stride_tricks.sliding_window_view(
        digest.of_windows(window_words), passage_words - window_words + 1
    )
    return starts, starts + window_hashes.argmin(axis=1)[starts]


class _ResolvedBatch:
    """A batch with each unit marked as a winner or duplicate, plus its candidate passages.

    A passage can be repeated only if its window is. A passage contained in a duplicate unit is
    removed with that unit and cannot be a first occurrence, so it is not a candidate.
    """

    def __init__(self, texts: pa.Array, winners: pa.Array, config: UnitConfig) -> None:
        self._texts, self._words = texts, Words.of(texts)
        self._found = units = config.find(strings_to_bytes(texts)[0], self._words)
        winner_indices, has_duplicates = np.divmod(
            _to_batch_indices(winners, 2 * units.bounds), 2
        )
        self._wins = np.zeros(len(units.firsts), bool)
        self._wins[winner_indices] = True
        is_repeated = ~self._wins
        is_repeated[winner_indices] = has_duplicates

        n_words = len(self._words.starts)
        is_window = units.ends - units.firsts == config.window_words
        is_repeat_start = (
            np.bincount(units.firsts[is_repeated & is_window], minlength=n_words) > 0
        )
        starts = units.passages[is_repeat_start[units.windows]]
        ends = starts + (config.passage_words or 0)
        max_ends = np.maximum.accumulate(np.append(0, units.ends[~self._wins]))
        is_candidate = (
            ends > max_ends[np.searchsorted(units.firsts[~self._wins], starts, "right")]
        )
        self._firsts = starts[is_candidate]
        self._ends = ends[is_candidate]
        self._bounds = np.searchsorted(self._firsts, self._words.bounds)

    def passage_digests(self) -> pa.Array:
        """Return the digests of each text's candidate passages."""
        halves = list(self._found.digest(self._firsts, self._ends))
        return to_list_array(
            pa.StructArray.from_arrays(halves, ["high", "low"]), self._bounds
        )

    def without_losers(self, first_passages: pa.Array) -> pa.Array:
        """Remove duplicate units and passages, returning each text and its removed spans."""
        units = self._found
        is_winner = np.zeros(len(self._firsts), bool)
        is_winner[_to_batch_indices(first_passages, self._bounds)] = True
        in_duplicate_unit = self._lost_words(
            units.firsts, units.ends, units.bounds, self._wins
        )
        in_duplicate_passage = self._lost_words(
            self._firsts, self._ends, self._bounds, is_winner
        )
        return _remove_words(
            self._texts, self._words, in_duplicate_unit | in_duplicate_passage
        )

    def _lost_words(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        bounds: np.ndarray,
        is_winner: np.ndarray,
    ) -> np.ndarray:
        # In periodic text a duplicate can overlap its winner, so start removal after the winner.
        keys = self._found.digest(starts, ends)[0] + bounds_to_row_indices(bounds)
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        starts = np.maximum(
            starts, np.where(is_winner[first_idx], ends[first_idx], 0)[inverse]
        )
        size = len(self._words.starts) + 1
        start_counts = np.bincount(starts[~is_winner], minlength=size)
        return (
            np.cumsum(start_counts - np.bincount(ends[~is_winner], minlength=size))[:-1]
            > 0
        )


def _to_batch_indices(local_indices: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Convert per-text index lists to flat batch indices by adding each text's start offset."""
    counts = pc.list_value_length(local_indices).fill_null(0).to_numpy()
    return np.repeat(bounds[:-1], counts) + local_indices.flatten().to_numpy()


def _remove_words(texts: pa.Array, words: Words, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words, returning each cleaned text and its removed spans."""
    data, bounds = strings_to_bytes(texts)
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_removed & ~continues_span[:-1])
    next_words = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_bounds = np.searchsorted(first_words, words.bounds)
    starts = words.starts[first_words]
    text_ends = bounds[1:][bounds_to_row_indices(span_bounds)]
    ends = np.minimum(np.append(words.starts, len(data))[next_words], text_ends)

    removed = concat_ranges(starts, ends - starts)
    cleaned = bytes_to_strings(
        np.delete(data, removed), bounds - np.searchsorted(removed, bounds)
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    offsets = np.array([bounds[:-1][bounds_to_row_indices(span_bounds)], starts, ends])
    text_starts, starts, ends = offsets - np.searchsorted(continuation_bytes, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [cleaned, to_list_array(spans, span_bounds)], ["text", "spans"]
    )
