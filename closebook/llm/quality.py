"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps text features to a log likelihood ratio (the evidence). Its predictions are
aggregated over the corpus into a posterior rate of good documents for each host, shrunk toward the
global rate, and for each path within a host, shrunk toward the host's rate. A document's quality
is its path's posterior updated with its own evidence. The shrinkage strength at each level is also
estimated from the corpus: the lower the true variance between sites, the more documents a site
needs to move away from its prior.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
    xxhash64,
)

from closebook.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    bounds_to_row_indices,
    mix_bits,
    text_udf,
)
from closebook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from closebook.llm.linear import (
    MAX_TRAINING_ROWS,
    LogisticModel,
    fit_logistic,
    sample_labelled_documents,
)
from closebook.llm.words import Words
from closebook.operators.joins import broadcast_if_small, skew_join
from closebook.session import checkpoint_rows

# Word patterns whose match ratios are used as features: short, long, all caps, capitalized, no
# letters, contains a digit, contains a symbol, and ends a sentence.
_WORD_KINDS = (
    r"^\pL{1,3}$",
    r"^.{20}",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"^\p{Lu}",
    r"^\PL+$",
    r"\d",
    r"[^\pL\pM\d.,'’-]",
    r"\pL[.?!]$",
)
_LEAST_STRENGTH, _GREATEST_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over text features, min-max scaled to their training range."""

    lowest: np.ndarray
    highest: np.ndarray
    logistic: LogisticModel
    training_log_odds: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log likelihood ratio of a good document versus a bad one."""
        scaled = _scale_features(features, self.lowest, self.highest)
        return self.logistic.log_odds(scaled) - self.training_log_odds


def train_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on at most ``max_training_rows`` documents whose ``quality`` label is 0 or 1.

    With no labeled documents, the model returns zero evidence, and every document with at least
    one word is kept.
    """
    features_udf = text_udf(
        lambda texts: matrix_to_lists(_extract_features(Words.of(texts))),
        "array<double>",
    )
    sample = (
        sample_labelled_documents(
            docs, labels.select("doc_id", "quality"), max_training_rows
        )
        .select(
            "doc_id",
            col("quality").cast("double"),
            features_udf("text").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        (zeros,) = np.zeros_like(_extract_features(Words.of(pa.array([""]))))
        return QualityModel(zeros, zeros, LogisticModel(zeros, 0.0), 0.0)
    features = lists_to_matrix(sample["features"].combine_chunks())
    targets = sample["quality"].to_numpy()
    lower, upper = np.quantile(features, [0.005, 0.995], axis=0)
    logistic = fit_logistic(_scale_features(features, lower, upper), targets, ridge=0.1)
    log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    return QualityModel(lower, upper, logistic, log_odds)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``quality``, ``keep``, ``text_quality``, ``host_quality`` and ``path_quality``.

    ``text_quality`` is the classifier's probability. The host and path posteriors are
    leave-one-out, to avoid counting the document twice. ``keep`` is true when the combined
    ``quality`` is at least ``threshold``. A text with no words has quality 0, is not kept and does
    not contribute to its site's statistics. A null host or path is treated as a regular site, and
    duplicate rows count once per occurrence.

    Texts are scored twice instead of being persisted, and are shuffled only if the site table is
    too large to broadcast. In that case, adaptive query execution splits the skewed partitions.
    """

    def compute_evidence(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        return pa.array(
            model.evidence(_extract_features(words)), mask=np.diff(words.bounds) == 0
        )

    scored_docs = wrap_rows(
        docs,
        host=xxhash64(host),
        site=xxhash64(xxhash64(host), path),
        evidence=text_udf(compute_evidence, "double")(text_or_empty()),
    ).withColumn("own", _sigmoid(col("evidence") + model.training_log_odds))
    site_totals = _aggregate_site_totals(scored_docs)
    prior = _fit_prior(site_totals)

    def compute_posterior(
        level: str, parent_mean: Column | float, strength: float
    ) -> Column:
        other_good_docs = col(f"{level}_good") - coalesce("own", lit(0.0))
        other_docs = col(f"{level}_docs") - col("own").isNotNull().cast("int")
        return (other_good_docs + strength * parent_mean) / (other_docs + strength)

    host_quality = compute_posterior("host", prior.mean, prior.host_strength)
    path_quality = compute_posterior("path", host_quality, prior.path_strength)
    quality = coalesce(_sigmoid(_log_odds(path_quality) + col("evidence")), lit(0.0))
    return unwrap_rows(
        scored_docs.join(
            broadcast_if_small(site_totals.drop("host"), prior.sites), "site", "left"
        ),
        quality=quality,
        keep=col("own").isNotNull() & (quality >= threshold),
        text_quality=coalesce("own", lit(0.0)),
        host_quality=host_quality,
        path_quality=path_quality,
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host without ``www.`` and the first directory of its path."""
    host = regexp_replace(F.lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class _Prior:
    """The global rate of good documents and each level's prior strength, as a pseudo-count."""

    sites: int
    mean: float = 0.5
    host_strength: float = _GREATEST_STRENGTH
    path_strength: float = _GREATEST_STRENGTH


def _aggregate_site_totals(scored_docs: DataFrame) -> DataFrame:
    """Return document counts and probability sums per (host, path), joined with host totals."""
    path_totals = checkpoint_rows(
        scored_docs.groupBy("host", "site").agg(
            count("own").alias("path_docs"),
            coalesce(F.sum("own"), lit(0.0)).alias("path_good"),
            F.sum(col("own") ** 2).alias("squares"),
        )
    )
    host_totals = path_totals.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    return checkpoint_rows(skew_join(path_totals, host_totals, ["host"]))


def _fit_prior(site_totals: DataFrame) -> _Prior:
    """Estimate each level's variance by the method of moments, as in a nested ANOVA.

    A level's prior strength is the ratio of within-site variance to between-site variance.
    """
    totals = site_totals.selectExpr(
        "count(*) AS sites",
        "count_if(path_docs > 0) AS paths",
        "sum(try_divide(path_docs, host_docs)) AS hosts",
        "sum(path_docs) AS docs",
        "sum(path_good) AS good",
        "sum(squares) AS squares",
        "sum(try_divide(pow(path_good, 2), path_docs)) AS by_path",
        "sum(try_divide(path_good * host_good, host_docs)) AS by_host",
        "sum(try_divide(pow(path_docs, 2), host_docs)) AS path_overlap",
        "sum(double(path_docs) * host_docs) AS host_overlap",
    ).first()
    if not totals.docs:
        return _Prior(totals.sites)
    mean = totals.good / totals.docs
    n_hosts = round(totals.hosts)

    def fit_strength(
        ss_within: float, n_sites: int, ss_between: float, n_parents: int, weight: float
    ) -> float:
        if totals.docs == n_sites or n_sites == n_parents:
            return _GREATEST_STRENGTH
        within_variance = ss_within / (totals.docs - n_sites)
        between_variance = (
            ss_between - (n_sites - n_parents) * within_variance
        ) / weight
        if between_variance * _GREATEST_STRENGTH <= abs(within_variance):
            return _GREATEST_STRENGTH
        return max(_LEAST_STRENGTH, within_variance / between_variance)

    return _Prior(
        totals.sites,
        mean,
        host_strength=fit_strength(
            ss_within=totals.squares - totals.by_host,
            n_sites=n_hosts,
            ss_between=totals.by_host - totals.good * mean,
            n_parents=1,
            weight=totals.docs - totals.host_overlap / totals.docs,
        ),
        path_strength=fit_strength(
            ss_within=totals.squares - totals.by_path,
            n_sites=totals.paths,
            ss_between=totals.by_path - totals.by_host,
            n_parents=n_hosts,
            weight=totals.docs - totals.path_overlap,
        ),
    )


def _extract_features(words: Words) -> np.ndarray:
    """Compute each text's word count, word length, word pattern and repetition features."""
    counts = np.diff(words.bounds)
    text_indices = bounds_to_row_indices(words.bounds)

    def mean_per_text(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, len(counts)) / np.maximum(counts, 1)

    def duplicate_ratio(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_indices << 32 | values)
        return mean_per_text(sorted_keys[1:] == sorted_keys[:-1], sorted_keys[1:] >> 32)

    codes = words.codes.astype(np.int64)
    prev_codes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(codes, 1), len(words.spellings)
    )
    bigram_hashes = mix_bits((prev_codes << 32 | codes).view(np.uint64)) >> np.uint64(
        32
    )
    masks = (
        pc.match_substring_regex(words.spellings, pattern) for pattern in _WORD_KINDS
    )
    ratios = [
        *(mean_per_text(mask.to_numpy(zero_copy_only=False)[codes]) for mask in masks),
        mean_per_text(codes == prev_codes),
        duplicate_ratio(codes),
        duplicate_ratio(bigram_hashes.view(np.int64)),
    ]
    word_length = mean_per_text(pc.utf8_length(words.spellings).to_numpy()[codes])
    return np.column_stack(
        [np.log1p(counts), np.log1p(word_length), *ratios, *np.square(ratios)]
    )


def _scale_features(
    features: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Scale features to [-0.5, 0.5], clipping values outside the training range."""
    return np.clip((features - lower) / np.maximum(upper - lower, 0.1), 0, 1) - 0.5


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _log_odds(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-6)), lit(1 - 1e-6))
    return log(clipped / (1 - clipped))
