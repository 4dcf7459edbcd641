"""Cluster stocks by trading behaviour and infer their sectors from returns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    md5,
    sqrt,
    struct,
    substring,
    tanh,
    try_divide,
    when,
)

from closebook.analytics.vectors import MIN_RETURNS
from closebook.functions.measures import is_finite
from closebook.operators.joins import broadcast_if_small
from closebook.plans.prices import PRICE_KEY, returns, with_returns
from closebook.session import checkpoint_rows, run_concurrently


def cluster_trading_profiles(
    prices: DataFrame, num_clusters: int = 4, num_starts: int = 10
) -> DataFrame:
    """Return each stock's mean absolute return, liquidity, delivery share and k-means cluster.

    K-means can converge to a poor local optimum, so the best of ``num_starts`` runs is used.
    """
    turnover = col("traded_value")
    delivery = col("pct_delivery")
    features = {
        "mean_move": avg(F.abs("log_return")),
        "log_turnover": avg(when((turnover > 0) & is_finite(turnover), log(turnover))),
        "mean_delivery": avg(when(delivery.between(0, 100), delivery)),
    }
    stocks = checkpoint_rows(
        with_returns(prices)
        .groupBy("symbol")
        .agg(
            count("log_return").alias("moves"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(col("moves") >= MIN_RETURNS)
        .dropna()
        .withColumn("traits", array_to_vector(array(*features)))
    )
    if stocks.select(*features).distinct().limit(2).count() < 2:
        return stocks.select("symbol", *features, lit(0).alias("cluster_id"))

    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(stocks).transform(stocks)
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
        for seed in range(num_starts)
    ]
    models = run_concurrently(
        prices.sparkSession,
        [partial(estimator.fit, scaled) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select("symbol", *features, "cluster_id")


def suggest_sectors(prices: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each stock's predicted sector alongside its label in ``sectors``, if any.

    A sector's signature is the daily excess return of its training stocks over the market. Each
    stock is assigned the sector whose signature best explains its returns. Sector size is the
    prior, so the usual name outranks a rare misspelling. Three sixteenths of the labelled stocks,
    chosen by a hash of the symbol, are held out for evaluation.
    """
    by_symbol = Window.partitionBy("symbol")
    mean_abs_return = avg(F.abs("log_return")).over(by_symbol)
    scaled_return = coalesce(
        tanh(try_divide("log_return", 2 * mean_abs_return)), lit(0.0)
    )
    data_split = (
        when(isnull("sector"), "unlabelled")
        .when(substring(md5("symbol"), 1, 1).isin("0", "1", "2"), "test")
        .otherwise("train")
    )
    scaled_returns = checkpoint_rows(
        returns(prices)
        .select(
            *PRICE_KEY,
            scaled_return.alias("move"),
            count("*").over(by_symbol).alias("moves")
        )
        .filter(col("moves") >= MIN_RETURNS)
        .join(sectors.select("symbol", "sector"), "symbol", "left")
        .select(
            *PRICE_KEY,
            "move",
            col("sector").alias("known_sector"),
            data_split.alias("data_split")
        )
    )
    signatures = checkpoint_rows(_compute_sector_signatures(scaled_returns))
    excess_return = col("move") - col("market")
    projection = F.sum(excess_return * col("weight"))
    log_likelihood = try_divide(
        projection * F.abs(projection), 2 * avg(excess_return * excess_return)
    )
    score = log_likelihood + log(F.max("stocks"))
    largest_sector = signatures.agg(
        max_by("sector", struct("stocks", "sector"))
    ).scalar()
    group_keys = ["symbol", "known_sector", "data_split"]
    return (
        scaled_returns.join(
            broadcast_if_small(signatures, signatures.count()), "price_date", "left"
        )
        .groupBy(*group_keys, "sector")
        .agg(score.alias("fit"))
        .groupBy(*group_keys)
        .agg(max_by("sector", struct("fit", "sector")).alias("predicted_sector"))
        .withColumn("predicted_sector", coalesce("predicted_sector", largest_sector))
    )


def _compute_sector_signatures(scaled_returns: DataFrame) -> DataFrame:
    """Return the market mean and L2-normalized excess return for each training sector and date."""
    label = when(col("data_split") == "train", col("known_sector")).alias("sector")
    by_date = Window.partitionBy("price_date")
    excess_return = col("total") - col("stocks") * col("market")
    norm = sqrt(F.sum(excess_return * excess_return).over(Window.partitionBy("sector")))
    return (
        scaled_returns.groupBy("price_date", label)
        .agg(F.sum("move").alias("total"), count("*").alias("stocks"))
        .withColumn(
            "market", F.sum("total").over(by_date) / F.sum("stocks").over(by_date)
        )
        .filter(isnotnull("sector"))
        .select(
            "price_date",
            "sector",
            "stocks",
            "market",
            try_divide(excess_return, norm).alias("weight"),
        )
    )
