"""Tests for the built-in queries and corpus pipeline. The access key in the test corpus is fake."""

import inspect
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

import corpus_pipeline
from closebook import sql_specs
from closebook.llm import queries
from closebook.llm.corpus import Corpus
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def no_corpus(market, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(market, name)).empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if sql_specs.has_statement(name)]
)
def test_query_matches_sql_spec(spark, market, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{market}/documents.parquet").create_view("documents")
        expected = connection.sql(sql_specs.statement(name)).to_arrow_table()
    assert_results_equal(QUERIES[name](spark, market), expected)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "piece_encodings", "packed_pieces"]
)
def test_plan_has_one_python_operator_and_no_shuffle(spark, market, capsys, name):
    QUERIES[name](spark, market).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
        and "Exchange" not in plan
    )


def test_each_pipeline_stage_produces_expected_output(spark, large_market):
    body = generate_text("body", 300)
    footer = generate_text("footer", 20)
    fake_key = "AKIA" + "MADEUP00" * 2
    rewrapped = re.sub(r"((?:\S+ ){9}\S+) ", "\\1\n", body)
    rows = [
        (1, f"{body}\n{footer}"),
        (2, "BUY!! NOW!! " * 50),
        (3, f"{generate_text(3, 100)}\n{footer}"),
        (4, f"{body}\n{footer}"),
        (5, rewrapped),
        (None, f"{generate_text(6, 100)} {fake_key}"),
        *[(7, generate_text(7, 100))] * 2,
        *EDGE_CASE_ROWS[:3],
    ]
    null_columns = {name: lit(None).cast("string") for name in ("lang", "source")}
    docs_df = documents(spark, rows).withColumns(
        {**null_columns, "n_chars": lit(None).cast("long")}
    )
    docs_df, ids_by_stage = with_conflicting_columns(docs_df, "keep"), []
    (*cleaning_stages, (_, pack)), input_dtypes = corpus_pipeline.STAGES, docs_df.dtypes
    for _, stage in cleaning_stages:
        docs_df = spark.createDataFrame(stage(spark, docs_df, large_market).toArrow())
        assert docs_df.dtypes == input_dtypes and set(
            to_sorted_tuples(docs_df, "keep")
        ) == {("mine",)}
        ids_by_stage.append([doc_id for doc_id, *_ in to_sorted_tuples(docs_df)])
    assert ids_by_stage == [
        [None, 1, 3, 4, 5, 7, 7],
        [None, 1, 3, 5, 7, 7],
        *[[None, 1, 3, 7]] * 2,
    ]

    expected_texts = [
        f"{generate_text(6, 100)} <REDACTED>",
        rows[0][1],
        generate_text(3, 100),
        generate_text(7, 100),
    ]
    cleaned_rows = to_sorted_tuples(docs_df, "doc_id", "text", "n_chars")
    assert [row[1:] for row in cleaned_rows] == [
        (text, len(text)) for text in expected_texts
    ]
    assert {
        piece.doc_id for piece in pack(spark, docs_df, large_market).collect()
    } == set(ids_by_stage[-1])


def test_pipeline_packs_most_documents_with_low_padding(spark, market):
    aggregates = (
        count_distinct("doc_id"),
        count_distinct("sequence_id"),
        F.sum("length"),
    )
    doc_count, sequence_count, token_count = (
        corpus_pipeline.run(spark, market).agg(*aggregates).first()
    )
    assert 0.6 < doc_count / Corpus(spark, market).documents.count() < 0.9
    assert token_count / (4096 * sequence_count) > 0.97
