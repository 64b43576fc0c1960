"""Jobs that treat the funds of each request as one portfolio."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.operators import portfolios
from fundmill.plans.reports import build_request_reports


def basket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return and NAV of each request's equal-weight portfolio, rebalanced monthly."""
    return portfolios.equal_weight_returns(
        build_request_reports(spark, data_dir).listed_returns
    )


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights for each request's funds."""
    return portfolios.optimal_weights(
        build_request_reports(spark, data_dir).listed_returns,
        portfolios.minimum_variance,
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity (equal risk contribution) weights for each request's funds."""
    return portfolios.optimal_weights(
        build_request_reports(spark, data_dir).listed_returns, portfolios.risk_parity
    )
