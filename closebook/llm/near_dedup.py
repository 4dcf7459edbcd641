"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

Based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012), and Li
and König, "b-Bit Minwise Hashing" (WWW 2010). A signature is split into ``m`` chunks. If two
signatures differ in fewer than ``m * (e + 1)`` positions, then by the pigeonhole principle some
chunk differs in at most ``e``. Each chunk is indexed once for every way to omit ``e`` positions, so
all such pairs are guaranteed to share a bucket. They are then verified on their full shingle sets.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from closebook.llm.arrays import (
    lengths_to_bounds,
    matrix_to_lists,
    bounds_to_row_indices,
    concat_ranges,
    mix_bits,
    text_udf,
)
from closebook.llm.documents import document_key, text_or_empty, unwrap_rows, wrap_rows
from closebook.llm.linking import TILE_BYTES, SimilarityCriteria, find_similar_groups
from closebook.llm.staging import checkpoint_and_clean_shuffle, work_tables
from closebook.llm.words import Words
from closebook.operators.joins import broadcast_if_small, skew_join


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for matching documents with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are ``shingle_words`` words
    long; a shorter text forms a single shingle. The signature has ``chunks * chunk_size`` MinHash
    values of ``bits`` bits each, and a chunk tolerates up to ``chunk_errors`` mismatched values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 16
    chunks: int = 16
    chunk_size: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_size):
            raise ValueError(
                "bits must be 1 to 16, and chunk_errors less than chunk_size"
            )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.chunks * self.chunk_size

    @property
    def buckets(self) -> int:
        """The number of buckets in which a signature is indexed."""
        return self.chunks * math.comb(self.chunk_size, self.chunk_errors)

    @property
    def max_distance(self) -> int:
        """The Hamming distance, in values, up to which every pair of signatures is found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents' signatures are within ``max_distance``.

        With the defaults, this is 0.99997 at similarity 0.8.
        """
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(self.length, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (self.length - k)
            for k in range(self.max_distance + 1)
        )

    def shingles(self, text: str) -> set[bytes]:
        """Return the distinct shingles of a text containing at least one word."""
        words = text.encode().lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and ``signature``."""
        hashes, bounds = self._shingle_hashes(Words.of(texts))
        sizes, digests = [], []
        for doc_hashes in np.split(hashes, bounds[1:-1]):
            doc_hashes.sort()
            distinct = np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )
            sizes.append(len(distinct))
            digests.append(xxhash.xxh3_128_digest(distinct))

        has_words = np.diff(bounds) > 0
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.zeros((self.length, len(texts)), np.uint64)
        salts = np.random.default_rng(0).integers(
            1 << 32, size=(self.length, 2), dtype=np.uint32
        )
        for position, (mask, factor) in enumerate(salts):
            permuted = (hashes32 ^ mask) * (factor | np.uint32(1))
            min_hashes[position, has_words] = np.minimum.reduceat(
                permuted, bounds[:-1][has_words]
            )
        signatures = (mix_bits(min_hashes.T) >> np.uint64(64 - self.bits)).astype(
            np.int16
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                matrix_to_lists(signatures),
            ],
            ["n_shingles", "digest", "signature"],
        )

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Emit ``node`` and ``bucket`` per ``signature`` chunk and choice of omitted positions."""

        def hash_chunk(variant: int, positions: tuple[int, ...]) -> Column:
            values = (
                col("signature")[col("start") + position] for position in positions
            )
            return xxhash64("start", lit(variant), *values)

        position_sets = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        buckets = array(*(hash_chunk(*variant) for variant in enumerate(position_sets)))
        starts = lit(list(range(0, self.length, self.chunk_size)))
        return signatures.withColumn("start", explode(starts)).select(
            "node", explode(buckets).alias("bucket")
        )

    def _shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        width = self.shingle_words
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a short text still yields one full-width shingle.
        padded = np.zeros(len(words.codes) + width * (len(word_counts) + 1), np.uint64)
        positions = np.arange(len(words.codes)) + width * bounds_to_row_indices(
            words.bounds
        )
        padded[positions] = words.hashes(pc.ascii_lower)
        hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[offset : offset + len(hashes)]
            )
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(
            words.bounds[:-1] + width * np.arange(len(word_counts)), shingle_counts
        )
        return mix_bits(hashes[starts]), lengths_to_bounds(shingle_counts)


def find_near_duplicates(
    docs: DataFrame, index: MultiIndex | None = None, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each connected component is identified by its smallest id, and that document is kept. Null texts
    and texts without words have no shingles, match nothing and are kept. Repeated rows are returned
    once per occurrence. Documents with identical shingle sets are deduplicated before the join, so
    any number of copies counts as one.
    """
    return _compute_dedup_results(docs, index or MultiIndex(), tile_bytes).drop(
        "document"
    )


def drop_near_duplicates(docs: DataFrame, index: MultiIndex | None = None) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, deduplicating repeated rows."""
    retained_keys = (
        _compute_dedup_results(docs, index or MultiIndex(), TILE_BYTES)
        .filter("kept")
        .select("document")
    )
    return unwrap_rows(
        wrap_rows(docs)
        .join(retained_keys, "document", "left_semi")
        .dropDuplicates(["document"])
    )


def _compute_dedup_results(
    docs: DataFrame, index: MultiIndex, tile_bytes: int
) -> DataFrame:
    sketch_udf = text_udf(
        index.sketches, "n_shingles long, digest binary, signature array<short>"
    )
    criteria = SimilarityCriteria(
        index.shingles, index.threshold, index.length - index.max_distance
    )
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with work_tables(docs.sparkSession) as store:
        sketches = store(
            texts.select("document", sketch_udf("text").alias("of")).select(
                "document", "of.*"
            )
        )
        unique_sets = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("document").alias("document"),
                first("signature").alias("signature"),
            )
            .withColumn("node", monotonically_increasing_id())
        )

        def attach_texts(nodes: DataFrame) -> DataFrame:
            doc_keys = checkpoint_and_clean_shuffle(
                nodes.join(unique_sets.select("node", "document"), "node")
            )
            node_texts = texts.join(
                broadcast_if_small(doc_keys, doc_keys.count()), "document"
            )
            return node_texts.drop("document").join(
                unique_sets.select("node", "signature"), "node"
            )

        entries = index.entries(unique_sets)
        entry_count = unique_sets.count() * index.buckets
        groups = find_similar_groups(
            entries, entry_count, attach_texts, criteria, store, tile_bytes
        )
        grouped = unique_sets.join(groups, "node", "left").select(
            "digest", "document", coalesce("component", "node").alias("group")
        )
        canonical_docs = grouped.groupBy("group").agg(F.min("document").alias("first"))
        canonical_by_digest = skew_join(grouped, canonical_docs, ["group"]).select(
            "digest", "first"
        )
        canonical_key = coalesce("first", "document")
        return checkpoint_and_clean_shuffle(
            skew_join(sketches, canonical_by_digest, ["digest"], "left").select(
                "document",
                "document.doc_id",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == col("document")).alias("kept"),
            )
        )
