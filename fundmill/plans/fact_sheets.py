"""Jobs that compute per-fund metrics: valuation, risk and performance relative to benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.market import Market
from fundmill.operators import benchmarks, risk, valuation
from fundmill.operators.calendar import join_benchmark
from fundmill.operators.returns import valid_price_returns


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1- to 36-month returns, alongside the CDI return and as a percentage of it."""
    market = Market(spark, data_dir)
    return valuation.trailing_returns(market.valid_prices, market.rates)


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest price as of every month end, with the price's age in days."""
    return valuation.month_end_prices(Market(spark, data_dir).valid_prices)


def savings_plan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized money-weighted return of a monthly savings plan in each fund."""
    return valuation.savings_plan_yield(Market(spark, data_dir).valid_prices)


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-year return, volatility and Sharpe ratio against CDI per fund and day."""
    market = Market(spark, data_dir)
    return risk.rolling_risk(join_benchmark(market.fund_returns, market.rate_returns))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility per fund and day, which responds quickly to recent returns."""
    return risk.ewma_volatility(valid_price_returns(Market(spark, data_dir).prices))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's drawdowns with their depth and their peak, trough and recovery dates."""
    return risk.drawdown_episodes(Market(spark, data_dir).valid_prices)


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical 95% value at risk, expected shortfall and downside volatility per fund and year."""
    return risk.tail_risk(Market(spark, data_dir).fund_returns)


def index_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's beta, alpha, R-squared and tracking error against the equity index."""
    market = Market(spark, data_dir)
    return benchmarks.regress_on_benchmark(
        join_benchmark(market.fund_returns, market.index_returns)
    )


def stated_benchmark_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered fund's yearly excess return over its stated benchmark."""
    market = Market(spark, data_dir)
    return benchmarks.compute_stated_benchmark_excess(
        market.fund_returns, market.register, market.benchmark_returns
    )


def benchmark_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streaks in which each fund's cumulative return stays above, or at or below, the CDI's."""
    market = Market(spark, data_dir)
    return benchmarks.find_performance_streaks(
        join_benchmark(market.fund_returns, market.rate_returns)
    )


def off_calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fund's total return with its aligned return, which excludes days missing from the benchmark."""
    market = Market(spark, data_dir)
    return benchmarks.summarize_off_calendar_returns(
        market.fund_returns, market.benchmark_returns
    )
