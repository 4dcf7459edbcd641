"""Queries that fit models to a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.ingest.indexes import get_current_members
from closebook.learning import (
    anomalies,
    factors,
    forecasts,
    neighbours,
    profiles,
    variance,
)
from closebook.plans.prices import sound_prices
from closebook.plans.stocks import deduplicate_extracts, get_latest_extract
from closebook.sources.inputs import Inputs

FIRST_TEST_DATE = date(2024, 1, 1)


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's loading on the dominant common factor of returns."""
    return factors.compute_dominant_factor(_prices(spark, folder))


def approx_similar_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's five approximate nearest neighbours market-wide by return similarity."""
    return neighbours.find_similar_stocks(_prices(spark, folder))


def index_top_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current index member's five nearest peers in that index by return similarity."""
    members = get_current_members(Inputs(spark, folder).index_payloads)
    return neighbours.find_similar_members(_prices(spark, folder), members)


def volume_forecast(
    spark: SparkSession, folder: str, split: date = FIRST_TEST_DATE
) -> DataFrame:
    """Return predicted and actual log volume for the test period."""
    return forecasts.forecast_volume(_prices(spark, folder), split)


def large_move_probability(
    spark: SparkSession, folder: str, split: date = FIRST_TEST_DATE
) -> DataFrame:
    """Return the probability of a move beyond three percent for each date in the test period."""
    return forecasts.forecast_large_moves(_prices(spark, folder), split)


def stock_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stocks into four profiles by mean absolute return, liquidity and delivery share."""
    return profiles.cluster_trading_profiles(_prices(spark, folder))


def sector_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each stock's sector with a model trained on the returns of labelled stocks."""
    sectors = deduplicate_extracts(
        get_latest_extract(Inputs(spark, folder).stock_extracts)
    )
    return profiles.suggest_sectors(_prices(spark, folder), sectors)


def volatility_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's GARCH(1,1) parameters and next-day variance forecast."""
    return variance.fit_variance_models(_prices(spark, folder))


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each valid price by how strongly it resembles a feed error."""
    return anomalies.compute_anomaly_scores(_prices(spark, folder))


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return sound_prices(Inputs(spark, folder).raw_prices)
