"""Jobs that fit a model and return its estimates."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.market import Market
from fundmill.models import (
    anomalies,
    bootstrap,
    closure,
    factors,
    fund_profiles,
    imputation,
    volatility,
)
from fundmill.models.search_ranker import predict_choices
from fundmill.operators.calendar import join_benchmark
from fundmill.operators.returns import valid_price_returns


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from the last year's fund returns and compute each fund's loadings."""
    market = Market(spark, data_dir)
    return factors.compute_factor_loadings(market.fund_returns, market.rates)


def missing_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fund returns from the returns of other funds."""
    market = Market(spark, data_dir)
    return imputation.fill_missing_returns(market.fund_returns, market.rates)


def return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% bootstrap confidence interval for each fund's annualized excess return over CDI."""
    market = Market(spark, data_dir)
    return bootstrap.estimate_excess_return_intervals(
        join_benchmark(market.fund_returns, market.rate_returns)
    )


def fund_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's class from its prices, to fill missing classes and detect misclassified funds."""
    market = Market(spark, data_dir)
    return fund_profiles.predict_classes(
        market.valid_prices, market.register, market.rate_returns, market.index_returns
    )


def fund_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into six styles by risk, equity exposure and consistency, regardless of declared class."""
    market = Market(spark, data_dir)
    return fund_profiles.cluster_by_style(
        join_benchmark(market.fund_returns, market.index_returns)
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's forecast and realized monthly volatility over the last year."""
    return volatility.forecast_monthly_volatility(Market(spark, data_dir).fund_returns)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per fund and forecast next-day volatility."""
    return volatility.forecast_garch_volatility(
        valid_price_returns(Market(spark, data_dir).prices)
    )


def closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's risk of ceasing to report within a year, and include the observed outcome."""
    market = Market(spark, data_dir)
    return closure.predict_closure_risk(market.valid_prices, market.rates)


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reported price, based on how the fund usually tracks its peers."""
    market = Market(spark, data_dir)
    return anomalies.score_anomalies(
        market.prices, market.register, market.rates, market.index_prices
    )


def search_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely fund for each search, using a model trained on user selections."""
    market = Market(spark, data_dir)
    return predict_choices(market.table("name_searches"), market.register)
