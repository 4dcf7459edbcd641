"""Transform raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes a session, the previous stage's output and the corpus directory. All stages except
the last preserve their input columns, recomputing ``n_chars`` where the text may change. Null IDs,
sources and languages are treated as ordinary values, and identical rows are deduplicated.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from closebook.llm import recipes
from closebook.llm.corpus import Corpus
from closebook.llm.credentials import redact_secrets
from closebook.llm.line_dedup import remove_similar_lines
from closebook.llm.near_dedup import drop_near_duplicates
from closebook.session import build_session, create_scratch_dir
from closebook.sources.locations import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to return its input columns, even if their names collide with ones it adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            n if n in _DOCUMENT_COLUMNS else f"extra_{i}"
            for i, n in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null or blank text."""
    return recipes.with_quality(docs, Corpus(spark, sf_dir)).filter("keep")


@_preserve_columns
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop any documents left blank as a result."""
    return _recompute_n_chars(remove_similar_lines(docs, drop_emptied=True))


@_preserve_columns
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


@_preserve_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a sequence."""
    return recipes.pack_training_sequences(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to a corpus.

    Each stage's output is written to shared storage and deleted once the next stage completes.
    """
    scratch_dir = Location.of(spark, create_scratch_dir(spark))
    docs = Corpus(spark, sf_dir).documents
    discard_input = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        discard_output = (scratch_dir / name).make_discardable()
        result_df.write.parquet(str(scratch_dir / name), mode="append")
        if discard_input:
            discard_input()
        docs = spark.read.schema(result_df.schema).parquet(str(scratch_dir / name))
        discard_input = discard_output
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
