"""Jobs that compare funds with their peers by class, fee, past return and correlation."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.market import Market
from fundmill.operators import comovement, peers, twins


def class_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds per class and year by Sharpe ratio against CDI."""
    market = Market(spark, data_dir)
    return peers.league_table(market.fund_returns, market.register, market.rate_returns)


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily peer benchmark for each class from its median fund return."""
    market = Market(spark, data_dir)
    return peers.class_index(market.business_day_returns, market.register)


def class_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly fund returns by class and year, with subtotals and a grand total."""
    market = Market(spark, data_dir)
    return peers.class_year_rollup(market.fund_returns, market.register)


def quartile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure performance persistence as year-over-year quartile transitions within each class."""
    market = Market(spark, data_dir)
    return peers.quartile_transitions(market.fund_returns, market.register)


def fee_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median return by class, fee band and whether a performance fee is charged."""
    market = Market(spark, data_dir)
    return peers.fee_bands(market.fund_returns, market.register)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the survivorship bias in monthly returns from including only currently registered funds."""
    market = Market(spark, data_dir)
    return peers.survivorship_bias(market.fund_returns, market.register)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a six-month momentum strategy, reporting each quintile's return in the following month."""
    return peers.momentum_quintiles(Market(spark, data_dir).fund_returns)


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily returns per class and month, for peer bands on charts."""
    market = Market(spark, data_dir)
    return peers.return_quantiles(market.fund_returns, market.register)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each manager's fund family."""
    market = Market(spark, data_dir)
    return comovement.family_correlations(market.business_day_returns, market.register)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five most correlated peers in its class, with the fee saved by switching."""
    market = Market(spark, data_dir)
    return comovement.nearest_peers(market.business_day_returns, market.register)


def clone_fund_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group almost perfectly correlated funds within a family so that rankings can deduplicate them."""
    market = Market(spark, data_dir)
    return comovement.clone_groups(market.business_day_returns, market.register)


def correlation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a maximum spanning tree of correlations per class, for hierarchical clustering."""
    market = Market(spark, data_dir)
    return comovement.correlation_tree(market.business_day_returns, market.register)


def yearly_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs across the whole market with near-duplicate daily returns in a year."""
    return twins.find_yearly_near_duplicates(
        Market(spark, data_dir).business_day_returns
    )
