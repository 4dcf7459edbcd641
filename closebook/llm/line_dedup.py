"""Corpus-wide removal of near-duplicate lines.

Identical lines are deduplicated first, so a frequent line costs no more than any other. Each
distinct line gets a MinHash signature of its character shingles. Candidates that share an LSH band
are verified by exact Jaccard similarity and merged by union-find. One line per component is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from closebook.llm.arrays import (
    lengths_to_bounds,
    strings_to_bytes,
    decode_code_points,
    to_list_array,
    matrix_to_lists,
    mix_bits,
    text_udf,
)
from closebook.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from closebook.llm.linking import TILE_BYTES, SimilarityCriteria, find_similar_groups
from closebook.llm.staging import checkpoint_and_clean_shuffle, work_tables
from closebook.operators.joins import broadcast_if_small

_EMPTY = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH for matching lines with a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_chars`` characters long; a shorter line forms a single shingle. The
    signature has ``bands * band_rows`` values.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 14
    band_rows: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a band.

        With the defaults, this is 0.996 at similarity 0.8 and 0.9997 at 0.85.
        """
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def shingles(self, line: str) -> set[str]:
        """Return the distinct shingles of a normalised line."""
        width = self.shingle_chars
        return {
            line[start : start + width]
            for start in range(max(1, len(line) - width + 1))
        }

    def band_hashes(self, lines: pa.Array) -> pa.Array:
        """Hash each band of each line's signature, using a different seed per band."""
        bands = self._signatures(lines).reshape(len(lines), self.bands, self.band_rows)
        hashes = mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            hashes = mix_bits(hashes + bands[:, :, row])
        return matrix_to_lists(hashes.view(np.int64))

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures, hashing each shingle once into one bin.

        An empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, "Optimal
        Densification for Fast and Accurate Minwise Hashing", ICML 2017).
        """
        width = self.shingle_chars
        num_bins = self.bands * self.band_rows
        lines = pc.utf8_rpad(lines, width, "\n")
        lengths = pc.utf8_length(lines).to_numpy()
        code_points = np.pad(decode_code_points(strings_to_bytes(lines)[0]), (0, width))
        hashes = np.zeros(len(code_points) - width, np.uint32)
        for offset in range(width):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x85EBCA6B)
        hashes ^= hashes >> np.uint32(13)
        hashes[(lengths_to_bounds(lengths)[1:, None] - np.arange(1, width)).ravel()] = (
            _EMPTY
        )

        bin_indices = np.repeat(np.arange(len(lines)) * num_bins, lengths)
        bin_indices += ((hashes >> np.uint32(16)) * np.uint32(num_bins)) >> np.uint32(
            16
        )
        min_hashes = np.full((len(lines), num_bins), _EMPTY, np.uint32)
        np.minimum.at(min_hashes.ravel(), bin_indices, hashes)

        signatures = min_hashes.copy()
        rows, empty_bins = np.nonzero(min_hashes == _EMPTY)
        for source_bins in (
            np.random.default_rng(0).random((num_bins, num_bins)).argsort(axis=0)
        ):
            signatures[rows, empty_bins] = fill_values = min_hashes[
                rows, source_bins[empty_bins]
            ]
            rows = rows[fill_values == _EMPTY]
            empty_bins = empty_bins[fill_values == _EMPTY]
        return signatures


def remove_similar_lines(
    docs: DataFrame,
    minhash: LineMinHash | None = None,
    drop_emptied: bool = False,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep one line from each group of near duplicates and add a ``removed_lines`` column.

    Text is split on line feeds, and lines are compared after lowercasing and collapsing whitespace.
    Each group keeps its first line, ordered by document id and then line number. ``removed_lines``
    holds the zero-based numbers of the others. Blank lines are always kept, so null and empty texts
    are unchanged. A document that loses all its non-blank lines is kept unless ``drop_emptied``.
    """
    minhash = minhash or LineMinHash()
    criteria = SimilarityCriteria(minhash.shingles, minhash.threshold, min_agreement=1)
    band_udf = text_udf(minhash.band_hashes, "array<long>", slice_bytes=1 << 18)
    normalise_udf = text_udf(_normalise_lines, "array<string>")
    with work_tables(docs.sparkSession) as store:
        lines = store(
            docs.select(document_key(), normalise_udf(text_or_empty()).alias("lines"))
            .select("document", posexplode("lines").alias("number", "text"))
            .groupBy("text")
            .agg(F.min(struct("document", "number")).alias("first"))
            .withColumns(
                {"node": monotonically_increasing_id(), "signature": band_udf("text")}
            )
            .filter("text != ''")
        )
        groups = find_similar_groups(
            lines.select("node", explode("signature").alias("bucket")),
            lines.count() * minhash.bands,
            lambda nodes: lines.drop("first").join(
                broadcast_if_small(nodes, nodes.count()), "node"
            ),
            criteria,
            store,
            tile_bytes,
        )
        retained_lines = checkpoint_and_clean_shuffle(
            _find_retained_lines(lines.select("node", "first"), groups)
        )
    rows = wrap_rows(docs).join(retained_lines, "document", "left")
    if drop_emptied:
        rows = rows.filter(
            col("survivors").isNotNull() | ~text_or_empty("row.text").rlike(r"\S")
        )
    return _drop_duplicate_lines(rows)


def _normalise_lines(texts: pa.Array) -> pa.Array:
    """Split each text into lowercased, trimmed lines with whitespace collapsed to single spaces."""
    lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
    trimmed = pc.ascii_trim_whitespace(lines.values)
    collapsed = pc.replace_substring_regex(trimmed, r"[\t-\r ]{2,}|[\t-\r]", " ")
    return to_list_array(collapsed, lines.offsets.to_numpy())


def _find_retained_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the line numbers to keep per document: singletons and the first line of each group."""
    roots = groups.select(col("component").alias("node"), "component").distinct()
    members = broadcast_if_small(groups.union(roots), 2 * groups.count())
    first_lines = (
        lines.join(members, "node")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    singletons = lines.join(members, "node", "left_anti")
    return (
        singletons.select("first.*")
        .union(first_lines.select("first.*"))
        .repartition("document")
        .groupBy("document")
        .agg(collect_list("number").alias("survivors"))
    )


def _drop_duplicate_lines(rows: DataFrame) -> DataFrame:
    lines = col("lines")
    line_numbers = sequence(lit(0), size(lines) - 1)
    removal_candidates = array_except(line_numbers, coalesce("survivors", array()))
    rows = rows.withColumn("lines", split(text_or_empty("row.text"), "\n")).withColumn(
        "removed", F.filter(removal_candidates, lambda i: lines[i].rlike(r"\S"))
    )
    retained_lines = transform(
        array_except(line_numbers, "removed"), lambda i: lines[i]
    )
    return unwrap_rows(
        rows,
        text=when(size("removed") > 0, array_join(retained_lines, "\n")).otherwise(
            col("row.text")
        ),
        removed_lines=col("removed"),
    )
