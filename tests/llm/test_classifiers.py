"""Test the quality and toxicity classifiers on held-out labels. Spam and abuse are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, concat, count_if, lit, size, split

from closebook.llm.corpus import Corpus
from closebook.llm.linear import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from closebook.llm.quality import score_quality, parse_host_and_path, train_quality
from closebook.llm.toxicity import (
    ToxicityChain,
    contains_any_word,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

HOLDOUT_FILTER = "doc_id % 4 = 0"


@pytest.fixture(scope="module")
def corpus(spark, large_market):
    return Corpus(spark, large_market)


@pytest.fixture(scope="module")
def quality_model(corpus):
    return train_quality(
        corpus.documents, corpus.labels.filter(f"NOT {HOLDOUT_FILTER}")
    )


@pytest.fixture(scope="module")
def chain(corpus):
    is_toxic = col("toxic") == 1
    categories = {
        "insult": is_toxic & contains_any_word(["idiot", "moron"]),
        "toxic": is_toxic,
    }
    return train_toxicity(
        corpus.documents, corpus.labels.filter(f"NOT {HOLDOUT_FILTER}"), categories
    )


def compute_holdout_positive_rates(scored_df, corpus, label_col, prediction_col):
    """Return the positive prediction rates for held-out documents labelled 0 and 1, in order."""
    labels_df = corpus.labels.filter(HOLDOUT_FILTER).select(
        "doc_id", col(label_col).alias("label")
    )
    rates_df = (
        scored_df.join(labels_df, "doc_id")
        .groupBy("label")
        .agg(avg(col(prediction_col).cast("int")))
    )
    return [rate for _, rate in to_sorted_tuples(rates_df)]


def test_dense_and_sparse_fits_recover_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    labels = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    nonzero_indices = np.nonzero(features)
    for matrix in (
        features,
        SparseMatrix(*nonzero_indices, features[nonzero_indices], features.shape),
    ):
        model = fit_logistic(matrix, labels, ridge=0.1)
        assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.1)


def test_training_sample_respects_size_limit_with_duplicate_ids(spark):
    docs_df = documents(spark, [(n % 50, f"text {n}") for n in range(200)])
    labels_df = docs_df.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS quality")
    sample = sample_labelled_documents(docs_df, labels_df, 20).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 20
    assert {row.quality for row in sample} == {0, 1}


def test_quality_on_held_out_labels(corpus, quality_model):
    scored_df = score_quality(
        corpus.documents, quality_model, col("source"), col("lang")
    )
    false_positive_rate, recall = compute_holdout_positive_rates(
        scored_df, corpus, "quality", "keep"
    )
    assert false_positive_rate < 0.03 and recall > 0.995


def test_only_sparse_sites_shrink_toward_parent_score(spark, quality_model):
    page_counts = {
        "https://good.example/news/": (200, 0),
        "https://WWW.good.example/ads/": (0, 100),
        "https://good.example/new/": (1, 0),
        "https://spam.example/a/": (10, 190),
        "https://spam.example/new/": (1, 0),
        "https://unseen.example/": (1, 0),
    }
    pages = [
        (url, generate_text((url, n), 80) if n < num_good else "BUY!! " * 80)
        for url, (num_good, num_bad) in page_counts.items()
        for n in range(num_good + num_bad)
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = spark.createDataFrame(rows, "doc_id long, url string, text string")
    scored_rows = score_quality(
        docs_df, quality_model, *parse_host_and_path(col("url"))
    ).collect()
    news, ads, new_on_good, spam, new_on_spam, unseen = (
        next(row for row in scored_rows if row.url == url) for url in page_counts
    )
    assert (
        news.path_quality > 0.95 and ads.path_quality < 0.05 and spam.path_quality < 0.1
    )
    assert new_on_good.path_quality == pytest.approx(2 / 3, abs=0.03)
    assert unseen.path_quality == pytest.approx(213 / 503, abs=0.02)
    assert (
        new_on_spam.quality < new_on_spam.text_quality
        and news.quality > news.text_quality
    )


def test_quality_handles_edge_cases_with_and_without_labels(
    spark, corpus, quality_model
):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 300_000))])
    docs_df = with_conflicting_columns(docs_df, "quality", "keep")
    null_host = lit(None).cast("string")
    for model in (quality_model, train_quality(docs_df, corpus.labels.limit(0))):
        scored_df = score_quality(docs_df, model, null_host, col("site"))
        actual = to_sorted_tuples(scored_df, "doc_id", "keep", "quality")
        assert len(actual) == 9 and all(0 <= quality <= 1 for *_, quality in actual)
        assert actual[1][:2] == (1, True) and actual[5] == actual[6]
        assert actual[2:5] == [(doc_id, False, 0.0) for doc_id in (901, 902, 903)]
    assert sum(keep for _, keep, _ in actual) == 6
    assert_columns_preserved(scored_df)


def test_toxicity_on_held_out_labels(corpus, chain):
    scored_df = score_toxicity(corpus.documents.filter(HOLDOUT_FILTER), chain)
    false_positive_rate, recall = compute_holdout_positive_rates(
        scored_df, corpus, "toxic", "flagged"
    )
    assert false_positive_rate < 0.005 and recall > 0.9


def test_toxicity_handles_edge_cases_and_abuse_at_end_of_long_text(spark, chain):
    long_text = generate_text("long", 300_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} IDIOT,moron!"),
        (3, "pathetic, worthless scum"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "flagged"), chain
    )
    assert scored_df.count() == len(rows)
    flagged = to_sorted_tuples(
        scored_df.filter("flagged"), "doc_id", col("p_insult") > 0.5
    )
    assert flagged == [(2, True), (3, False)]
    assert_columns_preserved(scored_df)


@pytest.mark.parametrize("abuse", ["idiot moron", "pathetic worthless scum"])
def test_flags_abuse_appended_to_long_clean_texts_in_each_language(
    corpus, chain, abuse
):
    long_docs_df = corpus.documents.filter(size(split("text", r"\s+")) >= 1000)
    clean_df = score_toxicity(long_docs_df, chain).filter("NOT flagged")
    # The appended abuse is synthetic test data.
    scored_df = score_toxicity(
        clean_df.withColumn("text", concat("text", lit(f" {abuse}"))), chain
    )
    misses_by_lang = dict(
        scored_df.groupBy("lang").agg(count_if(~col("flagged"))).collect()
    )
    assert len(misses_by_lang) >= 4 and not any(misses_by_lang.values()), misses_by_lang


def test_each_category_uses_max_probability_across_passages(chain):
    # The abusive passages are synthetic test data.
    passages = ["los " * 200, "idiot moron", "", "pathetic worthless scum"]
    passage_probs = np.vstack(
        [chain.probabilities(pa.array([passage])) for passage in passages]
    )
    batch_probs = chain.probabilities(
        pa.array([*passages, (" the" * 256 + " ").join(passages)])
    )
    assert batch_probs.tolist() == [
        *passage_probs.tolist(),
        passage_probs.max(axis=0).tolist(),
    ]


@pytest.mark.parametrize("generalises", [True, False])
def test_chain_relies_on_upstream_model_only_if_it_generalises_out_of_fold(generalises):
    row_ids = np.arange(400)
    labels = np.random.default_rng(3).integers(2, size=400)
    # Use either one term per class, or a unique term per document, which can only be memorised.
    term_matrix = SparseMatrix(
        row_ids, labels if generalises else row_ids, np.ones(400), (400, 400)
    )
    usable_mask = np.ones((400, 4), bool)
    fitted_chain = ToxicityChain.fit(
        {"first": labels, "second": labels},
        row_ids,
        term_matrix,
        row_ids % 4,
        usable_mask,
    )
    assert (fitted_chain.models[1].weights[-1] > 1) == generalises
