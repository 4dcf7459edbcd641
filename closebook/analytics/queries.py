"""Price analytics over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import indexes, indicators, market, series
from closebook.ingest.indexes import get_current_members, build_membership_intervals
from closebook.plans.prices import sound_prices
from closebook.plans.stocks import build_stock_versions
from closebook.sources.inputs import Inputs


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and monthly OHLCV bars for each stock."""
    return series.build_weekly_and_monthly_bars(_prices(spark, folder))


def rolling_52_week_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag closes that set a new 52-week high or low."""
    return series.flag_new_highs_and_lows(_prices(spark, folder))


def moving_average_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's 20-day and 50-day moving averages and their crossovers."""
    return series.compute_moving_averages(_prices(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's annualized volatility and mean range over a rolling 20 trading days."""
    return series.compute_realized_volatility(_prices(spark, folder))


def trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing price changes over 30 and 365 calendar days."""
    return series.compute_trailing_changes(_prices(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's maximum drawdown and recovery date."""
    return series.compute_max_drawdowns(_prices(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return days with volume spikes, with actual and trailing average delivery percentages."""
    return series.find_volume_spikes(_prices(spark, folder))


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return closes back-adjusted for splits inferred from the feed's previous close."""
    return series.adjust_for_splits(_prices(spark, folder))


def recursive_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return exponential moving averages and RSI over each stock's full history."""
    return indicators.compute_smoothed_indicators(_prices(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded stocks."""
    return market.build_leaderboards(_prices(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily advancers, decliners, median return and the advance-decline line."""
    return market.compute_market_breadth(_prices(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock's beta against the equal-weighted market."""
    return market.compute_betas(_prices(spark, folder))


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean monthly returns by quintile of prior-month return."""
    return market.compute_momentum_quintiles(_prices(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate tail quantiles and median of daily returns, per month and overall."""
    return market.compute_return_quantiles(_prices(spark, folder))


def sector_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trading aggregates at the industry, sector and market level."""
    versions = build_stock_versions(Inputs(spark, folder).stock_extracts)
    return market.build_sector_rollup(_prices(spark, folder), versions)


def index_equal_weight_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the equal-weighted daily return and level of each index."""
    membership = build_membership_intervals(Inputs(spark, folder).index_payloads)
    return indexes.compute_equal_weight_levels(_prices(spark, folder), membership)


def index_peer_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise covariance and correlation for stocks that currently share an index."""
    members = get_current_members(Inputs(spark, folder).index_payloads)
    return indexes.compute_peer_correlations(_prices(spark, folder), members)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return sound_prices(Inputs(spark, folder).raw_prices)
