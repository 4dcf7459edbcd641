"""Daily and monthly market-wide metrics. All functions expect validated prices.

A single date has too many stocks for one task, so aggregations, limits and sorts are distributed.
Only results with one row per date are moved to a single partition or broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    trunc,
    try_divide,
    when,
)

from closebook.functions.measures import is_finite
from closebook.operators.dedup import top_n_per_key
from closebook.operators.joins import broadcast_daily_table
from closebook.operators.ranking import median_by_position, with_position
from closebook.plans.prices import returns, with_returns
from closebook.plans.stocks import with_classification

UNCLASSIFIED = "Unclassified"
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_leaderboards(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers, top losers and most traded stocks."""

    def build_entry(board: str, metric: Column, condition: Column) -> Column:
        return struct(
            lit(board).alias("board"), when(condition, metric).alias("metric")
        )

    return_pct = col("return_pct")
    turnover = col("traded_value")
    entries = array(
        build_entry("gainers", return_pct, return_pct > 0),
        build_entry("losers", return_pct, return_pct < 0),
        build_entry("most_traded", turnover, (turnover > 0) & is_finite(turnover)),
    )
    candidates = (
        with_returns(prices)
        .select("price_date", "symbol", inline(entries))
        .filter(isnotnull("metric"))
    )
    top_ranked = top_n_per_key(
        candidates, ["price_date", "board"], [F.abs("metric").desc(), "symbol"], top_n
    )
    return top_ranked.select("price_date", "board", "place", "symbol", "metric")


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, exact median return and the advance-decline line."""
    return_pct = col("return_pct")
    daily_returns = with_returns(prices).select(
        "price_date",
        "symbol",
        return_pct,
        "traded_value",
        return_pct.isNull().alias("is_first"),
    )
    net_advances = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("price_date")
    )
    return (
        with_position(
            daily_returns, ["price_date", "is_first"], ["return_pct", "symbol"]
        )
        .groupBy("price_date")
        .agg(
            count("*").alias("stocks"),
            count_if(return_pct > 0).alias("advancers"),
            count_if(return_pct < 0).alias("decliners"),
            count_if(return_pct == 0).alias("unchanged"),
            median_by_position("return_pct").alias("median_return_pct"),
            F.sum("traded_value").alias("traded_value"),
        )
        .withColumn("advance_decline_line", net_advances)
    )


def compute_betas(prices: DataFrame, min_returns: int = 60) -> DataFrame:
    """Fit an OLS regression of each stock's log returns on the equal-weighted market's."""
    daily_returns = returns(prices)
    market_returns = daily_returns.groupBy("price_date").agg(
        avg("log_return").alias("market")
    )
    has_variance = (F.min("log_return") != F.max("log_return")) & (
        F.min("market") != F.max("market")
    )
    return (
        daily_returns.join(broadcast_daily_table(market_returns), "price_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            regr_slope("log_return", "market").alias("beta"),
            regr_intercept("log_return", "market").alias("alpha"),
            when(has_variance, regr_r2("log_return", "market")).alias("r_squared"),
        )
        .filter(col("observations") >= min_returns)
    )


def compute_momentum_quintiles(prices: DataFrame) -> DataFrame:
    """Compute the mean monthly return of each quintile of stocks ranked by prior-month return."""
    by_month = Window.partitionBy("symbol").orderBy("month_start")
    close, close_lag1, close_lag2 = (
        lag("close_price", offset).over(by_month) for offset in range(3)
    )
    is_consecutive = lag("month_start", 2).over(by_month) == add_months(
        "month_start", -2
    )
    monthly_returns = (
        prices.repartition("symbol")
        .groupBy("symbol", _month_start())
        .agg(max_by("close_price", "price_date").alias("close_price"))
        .select(
            "month_start",
            "symbol",
            when(is_consecutive, close_lag1 / close_lag2 - 1).alias("prior_return"),
            (close / close_lag1 - 1).alias("current_return"),
        )
        .filter(isnotnull("prior_return"))
    )
    quintile = F.expr("CAST(5 * position DIV group_size + 1 AS INT)")
    return (
        with_position(monthly_returns, ["month_start"], ["prior_return", "symbol"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("stocks"),
            avg("prior_return").alias("mean_prior_return"),
            avg("current_return").alias("mean_return"),
        )
    )


def compute_return_quantiles(prices: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate daily return quantiles per month and overall, with rank error 1 / ``accuracy``."""
    estimates = percentile_approx(
        "return_pct", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        returns(prices)
        .select(_month_start(), "return_pct")
        .rollup("month_start")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .select(
            coalesce(date_format("month_start", "yyyy-MM"), lit("all")).alias(
                "time_span"
            ),
            "observations",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def build_sector_rollup(prices: DataFrame, stock_versions: DataFrame) -> DataFrame:
    """Roll up monthly trading by industry, sector and market using point-in-time classifications.

    Prices are pre-aggregated by stock and month, so the rollup expands about 20x fewer rows.
    """
    monthly_by_stock = (
        with_classification(with_returns(prices), stock_versions)
        .fillna(UNCLASSIFIED, ["sector", "industry"])
        .groupBy("symbol", _month_start(), "sector", "industry")
        .agg(
            count("*").alias("price_rows"),
            F.sum("traded_value").alias("traded_value"),
            F.sum("log_return").alias("return_sum"),
            count("log_return").alias("return_count"),
        )
    )
    levels = ["month_start", "sector", "industry"]
    aggregates = {
        "stocks": count_distinct("symbol"),
        "price_rows": F.sum("price_rows"),
        "traded_value": F.sum("traded_value"),
        "mean_return": try_divide(F.sum("return_sum"), F.sum("return_count")),
    }
    grain = when(isnull("sector"), "market").when(isnull("industry"), "sector")
    return (
        monthly_by_stock.groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            "month_start",
            grain.otherwise("industry").alias("grain"),
            *levels[1:],
            *aggregates,
        )
    )


def _month_start() -> Column:
    return trunc("price_date", "month").alias("month_start")
