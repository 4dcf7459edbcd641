"""Skew-resistant exact deduplication that never shuffles a heavily duplicated text to one task.

A Misra-Gries summary finds candidate heavy-hitter digests, and exact counts verify them. The id to
keep for each is broadcast, so their duplicates are resolved map-side. All other digests are rare
and go through a regular shuffle. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, row_number, sha2

from closebook.llm.documents import ascii_lower, text_or_empty, unwrap_rows, wrap_rows
from closebook.session import checkpoint_rows

HEAVY_HITTER_SHARE = 0.0005


def find_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. Each group
    keeps its highest id, or a null id if it has no other. Repeated rows are counted and returned
    once per occurrence. Texts that make up more than ``heavy_share`` (minimum 0.0001) of all rows
    are resolved without a shuffle; this optimisation never changes the result.
    """
    digests = checkpoint_rows(_compute_digests(docs))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, heavy_share)), "digest", "left"
    )
    by_digest = Window.partitionBy("digest")
    frequent = joined.filter(col("group_size").isNotNull())
    rare = joined.filter(col("group_size").isNull()).withColumns(
        {
            "keep_id": F.max("doc_id").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    return frequent.unionByName(rare).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, deduplicating repeated rows."""
    heavy_hitters = find_heavy_hitters(
        checkpoint_rows(_compute_digests(docs)), heavy_share
    )
    doc_id = col("document.doc_id")
    row_num = row_number().over(
        Window.partitionBy("digest").orderBy(doc_id.desc_nulls_last())
    )
    return unwrap_rows(
        wrap_rows(docs, digest=_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(col("group_size").isNull() | doc_id.eqNullSafe(col("keep_id")))
        .withColumn("place", row_num)
        .filter("place = 1")
    )


def find_heavy_hitters(digests: DataFrame, share: float) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for digests in over ``share`` of the rows.

    Both the candidates and the result are bounded by ``1 / share`` rows, so they are safe to
    broadcast. ``freqItems`` is Spark's Misra-Gries summary. Its input is coalesced to one partition
    per core so that the number of summaries to merge does not grow with the table.
    """
    num_cores = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_cores).freqItems(["digest"], share)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    return checkpoint_rows(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1.0, share * digests.count()))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), _digest().alias("digest")
    )


def _digest() -> Column:
    return sha2(ascii_lower(text_or_empty()), 256)
