"""Multi-label toxicity classification with a classifier chain.

Based on Read et al., "Classifier Chains for Multi-label Classification" (Machine Learning, 2011).
Each category has a linear model whose features are words, word stems and the probabilities of the
preceding categories. Models are trained on out-of-fold probabilities, so the weights of those
features reflect how the preceding models perform on unseen texts.

The chain scores a passage starting at each word that matches a selected term, and a text gets the
maximum probability per category. This keeps long texts from diluting toxic passages or accumulating
a high score from scattered matches.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from closebook.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    lists_to_matrix,
    matrix_to_lists,
    bounds_to_row_indices,
    find_sorted_positions,
    concat_ranges,
    hash_strings,
    text_udf,
)
from closebook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from closebook.llm.linear import (
    MAX_TRAINING_ROWS,
    LogisticModel,
    SparseMatrix,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from closebook.llm.words import WHITE_SPACE, Words
from closebook.session import checkpoint_rows

FOLDS = 4
MAX_TERMS = 4096
PASSAGE_WORDS = 256

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_STEM_LENGTHS = range(3, 8)
_G_CRITICAL_VALUE = 10.83  # Chi-squared critical value at p = 0.001.
_MIN_LIFT = 3.0
_RIDGE = 0.05
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain: ordered ``categories``, sorted term hashes and one model per category."""

    categories: tuple[str, ...]
    terms: np.ndarray
    models: tuple[LogisticModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum passage probability for each text (row) and category (column)."""
        passages = _Passages.of(texts, self.terms)
        probs: list[np.ndarray] = []
        for model in self.models:
            term_weights, chain_weights = np.split(model.weights, [len(self.terms)])
            chain_logits = sum(
                weight * p for weight, p in zip(chain_weights, probs, strict=True)
            )
            probs.append(
                sigmoid(passages.totals(term_weights) + chain_logits + model.bias)
            )
        return np.maximum.reduceat(np.column_stack(probs), passages.bounds[:-1])

    @classmethod
    def fit(
        cls,
        labels: Mapping[str, np.ndarray],
        terms: np.ndarray,
        counts: SparseMatrix,
        folds: np.ndarray,
        term_mask: np.ndarray,
    ) -> Self:
        """Train the chain. Term ``t`` is used to predict fold ``f`` only if ``term_mask[t, f]``."""
        models, chain_probs = [], []
        for target in labels.values():
            models.append(
                fit_logistic(_append_dense_columns(counts, chain_probs), target, _RIDGE)
            )
            if len(models) == len(labels):
                break
            out_of_fold = np.zeros(len(target))
            for fold in range(term_mask.shape[1]):
                is_selected = term_mask[counts.columns, fold].astype(float)
                masked_counts = SparseMatrix(
                    counts.rows, counts.columns, is_selected, counts.shape
                )
                features = _append_dense_columns(masked_counts, chain_probs)
                held_out = folds == fold
                model = fit_logistic(features, target, _RIDGE, counted=~held_out)
                out_of_fold[held_out] = sigmoid(model.log_odds(features))[held_out]
            chain_probs.append(out_of_fold)
        return cls(tuple(labels), terms, tuple(models))


def contains_any_word(words: Sequence[str]) -> Column:
    """Match texts containing any of ``words``, ignoring case, to narrow a label to a category."""
    return col("text").rlike(rf"(?iu)\b(?:{'|'.join(words)})\b")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityChain:
    """Fit a chain on at most ``max_training_rows`` labelled documents.

    ``categories`` maps each category, in chain order, to a membership predicate over ``text`` and
    the columns of ``labels``. Spark counts every word and word stem in the sample by label, and the
    ``max_terms`` most significant become features. If there are no labelled documents, all
    probabilities are 0.5 and nothing is flagged.
    """
    flags = (
        coalesce(predicate.cast("int"), lit(0)) for predicate in categories.values()
    )
    sample_df = checkpoint_rows(
        sample_labelled_documents(docs, labels, max_training_rows).select(
            "doc_id",
            "text",
            pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
            array(*flags).alias("labels"),
        )
    )
    terms, term_mask = _select_significant_terms(sample_df, max_terms)
    terms_udf = text_udf(lambda texts: _extract_term_lists(texts, terms), "array<long>")
    table = sample_df.withColumn("text", terms_udf("text")).toArrow().sort_by("doc_id")
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    counts = _build_count_matrix(table["text"].combine_chunks(), len(terms))
    category_targets = dict(zip(categories, targets.T, strict=True))
    return ToxicityChain.fit(
        category_targets, terms, counts, table["fold"].to_numpy(), term_mask
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``flagged`` and a probability ``p_<category>`` per category, without a shuffle.

    A document is flagged if the last category's probability exceeds ``threshold``. A null or empty
    text scores the same as a text with no matching terms.
    """
    score_udf = text_udf(
        lambda texts: matrix_to_lists(chain.probabilities(texts)), "array<double>"
    )
    scores = {
        f"p_{name}": col("scores")[index] for index, name in enumerate(chain.categories)
    }
    flagged = element_at("scores", -1) > threshold
    return unwrap_rows(
        wrap_rows(docs, scores=score_udf(text_or_empty())), flagged=flagged, **scores
    )


def _select_significant_terms(
    sample_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of terms that are significantly more frequent in toxic texts.

    Also return a term-by-fold mask of whether each term stays significant with that fold held out,
    so that feature selection does not leak labels into the out-of-fold predictions.
    """
    is_toxic = array_max("labels") == 1
    count_exprs = [
        array(
            *(count_if(in_class & (col("fold") != fold)) for fold in range(FOLDS + 1))
        )
        for in_class in (col("is_toxic"), ~col("is_toxic"))
    ]
    labelled_df = sample_df.select("text", "fold", is_toxic.alias("is_toxic"))
    n_toxic, n_clean = labelled_df.agg(*count_exprs).first()
    g_stats = [
        _g_statistic(
            col("toxic")[fold], col("clean")[fold], n_toxic[fold], n_clean[fold]
        )
        for fold in range(FOLDS + 1)
    ]
    selected = (
        labelled_df.withColumn("terms", text_udf(_term_hashes, "array<long>")("text"))
        .select("fold", "is_toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_exprs[0].alias("toxic"), count_exprs[1].alias("clean"))
        .select(
            "term", array(*g_stats[:-1]).alias("by_fold"), g_stats[-1].alias("overall")
        )
        .filter(col("overall") >= _G_CRITICAL_VALUE)
        .orderBy(desc("overall"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    if not len(selected):
        return np.zeros(0, np.int64), np.zeros((0, FOLDS), bool)
    return (
        selected["term"].to_numpy(),
        lists_to_matrix(selected["by_fold"].combine_chunks()) >= _G_CRITICAL_VALUE,
    )


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Compute a term's G-statistic, or 0 if its lift in toxic texts is below ``_MIN_LIFT``."""
    if not n_toxic or not n_clean:
        return lit(0.0)
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    log_ratio = sum(
        when(count > 0, count * log(count / (pooled_rate * total))).otherwise(0.0)
        for count, total in ((toxic, n_toxic), (clean, n_clean))
    )
    return when(
        toxic / n_toxic >= _MIN_LIFT * clean / n_clean, 2 * log_ratio
    ).otherwise(0.0)


def _hash_words_and_stems(words: Words) -> np.ndarray:
    """Hash the lowercase form of each distinct word and its stems (prefixes ending in a dash)."""
    lowercase = pc.utf8_lower(words.spellings)
    stems = (pc.utf8_slice_codeunits(lowercase, 0, length) for length in _STEM_LENGTHS)
    terms = [lowercase, *(pc.binary_join_element_wise(stem, "", "-") for stem in stems)]
    return np.column_stack([hash_strings(term) for term in terms]).view(np.int64)


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text id, value) pairs."""
    pairs = np.sort(text_ids << 32 | values, axis=None)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _term_hashes(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct terms."""
    words = Words.of(texts, _SEPARATORS)
    word_hashes = _hash_words_and_stems(words)
    hashes, term_ids = np.unique(word_hashes, return_inverse=True)
    text_ids, codes = _distinct_pairs(bounds_to_row_indices(words.bounds), words.codes)
    text_ids, term_ids = _distinct_pairs(
        text_ids[:, None], term_ids.reshape(word_hashes.shape)[codes]
    )
    return to_list_array(
        hashes[term_ids], np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )


class _Passages(NamedTuple):
    """Sliding windows over a batch: one per matched word, or an empty one for a text with no match.

    Passage ``i`` covers the matched words from ``i`` up to ``ends[i]``. A repeated word counts once
    per passage, so word ``i`` contributes to passages ``since[i]`` through ``i``. Its term indices
    are ``places[codes[i]]``, with -1 for no match.
    """

    places: np.ndarray
    codes: np.ndarray
    since: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray) -> Self:
        words = Words.of(texts, _SEPARATORS)
        term_ids = find_sorted_positions(terms, _hash_words_and_stems(words))
        matches = np.flatnonzero((term_ids >= 0).any(axis=1)[words.codes])
        match_bounds = np.searchsorted(matches, words.bounds)
        unmatched_texts = np.flatnonzero(np.diff(match_bounds) == 0)
        codes = np.insert(
            words.codes[matches], match_bounds[unmatched_texts], len(term_ids)
        )
        term_ids = np.pad(term_ids, ((0, 1), (0, 0)), constant_values=-1)
        bounds = lengths_to_bounds(np.maximum(np.diff(match_bounds), 1))

        # Offset each text by one passage length so that no passage crosses a text boundary.
        starts = np.insert(
            matches, match_bounds[unmatched_texts], words.bounds[unmatched_texts]
        )
        starts += PASSAGE_WORDS * bounds_to_row_indices(bounds)
        first_passage = np.searchsorted(starts, starts - PASSAGE_WORDS, "right")
        code_order = np.argsort(codes, kind="stable")
        repeats = np.flatnonzero(np.diff(codes[code_order]) == 0)
        np.maximum.at(first_passage, code_order[repeats + 1], code_order[repeats] + 1)
        return cls(
            term_ids,
            codes,
            first_passage,
            np.searchsorted(starts, starts + PASSAGE_WORDS),
            bounds,
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the term weights in each passage.

        The cumulative sum uses fixed-point arithmetic so rounding errors do not carry across texts.
        """
        word_weights = np.append(weights, 0)[self.places].sum(axis=1)
        match_weights = np.rint(word_weights * _FIXED_POINT_SCALE).astype(np.int64)[
            self.codes
        ]
        deltas = np.append(0, -match_weights)
        np.add.at(deltas, self.since, match_weights)
        return np.cumsum(deltas[:-1]) / _FIXED_POINT_SCALE


def _extract_term_lists(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    """Return the term indices of the distinct words in each text's passage with the most matches.

    Labels apply to whole documents, so training attributes the toxicity to this passage.
    """
    passages = _Passages.of(texts, terms)
    text_ids = bounds_to_row_indices(passages.bounds)
    term_ids = passages.places
    top_passages = np.lexsort((-passages.totals(np.ones(len(terms))), text_ids))[
        passages.bounds[:-1]
    ]

    matches = concat_ranges(top_passages, passages.ends[top_passages] - top_passages)
    text_ids, codes = _distinct_pairs(text_ids[matches], passages.codes[matches])
    word_idx, term_idx = np.nonzero(term_ids[codes] >= 0)
    bounds = np.searchsorted(text_ids[word_idx], np.arange(len(texts) + 1))
    return to_list_array(term_ids[codes[word_idx], term_idx], bounds)


def _build_count_matrix(term_lists: pa.Array, n_terms: int) -> SparseMatrix:
    columns = term_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    return SparseMatrix(
        rows, columns, np.ones(len(columns)), (len(term_lists), n_terms)
    )


def _append_dense_columns(
    matrix: SparseMatrix, columns: Sequence[np.ndarray]
) -> SparseMatrix:
    """Return a copy of the sparse matrix with dense columns appended."""
    n_rows, n_cols = matrix.shape
    return SparseMatrix(
        np.append(matrix.rows, np.tile(np.arange(n_rows), len(columns))),
        np.append(matrix.columns, np.repeat(n_cols + np.arange(len(columns)), n_rows)),
        np.concatenate([matrix.values, *columns]),
        (n_rows, n_cols + len(columns)),
    )
