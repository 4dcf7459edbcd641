"""Queries that run each text operator over a full corpus with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from closebook.llm import credentials, recipes
from closebook.llm.corpus import Corpus
from closebook.llm.exact_dedup import find_exact_duplicates
from closebook.llm.line_dedup import remove_similar_lines
from closebook.llm.near_dedup import MultiIndex, find_near_duplicates
from closebook.llm.neighbours import find_nearest_neighbours
from closebook.llm.pieces import PieceModel, encode_documents
from closebook.llm.substring_dedup import remove_repeated_units
from closebook.llm.tokenizing import resolve_tokenizer_path


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, returning each cleaned text and its removed spans."""
    cleaned = remove_repeated_units(Corpus(spark, sf_dir).documents)
    has_repeats = (col("removed_chars") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "removed_chars", "removed_spans", "text"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality from its text, source and language within that source."""
    corpus = Corpus(spark, sf_dir)
    return recipes.with_quality(corpus.documents, corpus).select(
        "doc_id", "keep", "quality", "text_quality", "host_quality", "path_quality"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's insult, contempt and overall toxicity probabilities."""
    corpus = Corpus(spark, sf_dir)
    return recipes.with_toxicity(corpus.documents, corpus).select(
        "doc_id", col("flagged").alias("toxic"), "p_toxic", "p_insult", "p_contempt"
    )


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(recipes.PIECE_MODEL))
    encoded = encode_documents(Corpus(spark, sf_dir).documents, model)
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five vectors by cosine similarity to each vector whose id is divisible by 50."""
    vectors = Corpus(spark, sf_dir).embeddings
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, returning each text and its removed line numbers."""
    cleaned = remove_similar_lines(Corpus(spark, sf_dir).documents)
    n_removed = size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    return recipes.pack_training_sequences(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return find_exact_duplicates(Corpus(spark, sf_dir).documents)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all findings as a string."""
    docs = Corpus(spark, sf_dir).documents
    finding = struct("start", "rule", "end", "kind", "strong")
    findings_by_doc = (
        credentials.find_secrets(docs)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    findings = coalesce("findings", array())

    def format_spans(findings_col: Column) -> Column:
        spans = transform(
            findings_col, lambda f: concat_ws(":", f.kind, f.start, f.end)
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(findings, lambda f: f.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        docs.select("doc_id")
        .join(findings_by_doc, col("doc_id").eqNullSafe(col("found_in")), "left")
        .select(
            "doc_id",
            *(count_findings(rule.kind) for rule in credentials.RULES if rule.strong),
            sha2(format_spans(F.filter(findings, lambda f: f.strong)), 256).alias(
                "base_sha256"
            ),
            format_spans(findings).alias("spans"),
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    return find_near_duplicates(
        Corpus(spark, sf_dir).documents, MultiIndex(shingle_words=4)
    )
