"""Volatility forecasts: a pooled monthly regression and a daily GARCH model per fund."""

from itertools import accumulate

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_label, month_start
from fundmill.functions.finance import (
    MIN_SUM_OF_SQUARES,
    TRADING_DAYS,
    annualized_volatility_pct,
)
from fundmill.models.learning import null_if_jump, with_features
from fundmill.operators.packing import map_series, pack_series
from fundmill.operators.risk import ROLLING_FLAT_PCT
from fundmill.scratch import materialize

MIN_MONTH_RETURNS = 10
TEST_MONTHS = 12
# Upper bound on alpha + beta, in hundredths.
MAX_PERSISTENCE = 99

# Months whose log volatility is at least this far from the fund's recent median are excluded from training as outliers.
_LOG_CHANGE_LIMIT = 1.5


def _compute_monthly_volatility(returns: DataFrame) -> DataFrame:
    """Compute each fund's monthly volatility, with lagged log volatility features that exclude jumps."""
    volatility = annualized_volatility_pct(F.stddev_samp("log_return"))
    jump_free_volatility = annualized_volatility_pct(
        F.stddev_samp(null_if_jump(F.col("log_return")))
    )
    monthly = (
        returns.groupBy("cnpj", month_start().alias("month"))
        .agg(
            F.count("*").alias("n_obs"),
            volatility.alias("actual_pct"),
            jump_free_volatility.alias("ordinary_pct"),
        )
        .filter(
            (F.col("n_obs") >= MIN_MONTH_RETURNS)
            & (F.col("actual_pct") > ROLLING_FLAT_PCT)
        )
        .withColumn("level", F.log(F.greatest("ordinary_pct", F.lit(ROLLING_FLAT_PCT))))
    )
    fund_window = Window.partitionBy("cnpj").orderBy("month")

    def trailing_median(n_months: int) -> Column:
        levels = F.sort_array(
            F.collect_list("level").over(fund_window.rowsBetween(-n_months, -1))
        )
        return F.get(levels, F.shiftright(F.size(levels), 1))

    is_consecutive = F.lag("month").over(fund_window) == F.add_months("month", -1)
    return monthly.withColumns(
        {
            "previous_pct": F.when(
                is_consecutive, F.lag("actual_pct").over(fund_window)
            ),
            "last_level": F.lag("level").over(fund_window),
            "quarter_level": trailing_median(3),
            "year_level": trailing_median(12),
        }
    )


def forecast_monthly_volatility(returns: DataFrame) -> DataFrame:
    """Forecast each fund's volatility in the latest twelve months with a regression trained on earlier months.

    The model estimates mean reversion of log volatility from last month's level towards the
    trailing quarterly and yearly medians.
    """
    monthly = materialize(_compute_monthly_volatility(returns))
    test_months = (
        monthly.select("month").distinct().orderBy(F.desc("month")).limit(TEST_MONTHS)
    )
    is_test = F.col("month").isin([row.month for row in test_months.collect()])

    last_level = F.col("last_level")
    reversion_terms = [
        F.col("quarter_level") - last_level,
        F.col("year_level") - last_level,
    ]
    features = with_features(
        monthly.filter(F.isnotnull("previous_pct")), reversion_terms
    )
    train_df = features.filter(
        ~is_test
        & (F.abs(F.log("actual_pct") - F.col("quarter_level")) < _LOG_CHANGE_LIMIT)
    )
    if train_df.isEmpty():
        predicted = features.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(solver="normal", regParam=0.001)
        predicted = regression.fit(
            train_df.withColumn("label", F.log("actual_pct") - last_level)
        ).transform(features)
    return predicted.filter(is_test).select(
        "cnpj",
        month_label("month").alias("period"),
        "previous_pct",
        "actual_pct",
        F.exp(last_level + F.col("prediction")).alias("forecast_pct"),
    )


def _log_likelihoods(
    sq_residuals: np.ndarray, shocks: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    variances = 1 + np.outer(alphas, shocks[:-1])
    return -0.5 * (np.log(variances).sum(axis=1) + (1 / variances) @ sq_residuals)


def _fit_garch(returns: np.ndarray) -> tuple | None:
    """Fit GARCH(1,1) by grid search over alpha and beta in steps of 0.01.

    The search is exhaustive because one mistyped price can give the likelihood several local maxima.

    Relative to the fund's overall variance, the conditional variance is 1 plus alpha times the past
    shocks decayed by beta. The recursion therefore runs once per beta and is reused for every alpha.
    """
    variance = returns.var()
    if variance <= MIN_SUM_OF_SQUARES:
        return None
    sq_residuals = (returns - returns.mean()) ** 2 / variance
    grid = np.arange(MAX_PERSISTENCE + 1) / 100
    shocks = np.array(
        list(
            accumulate(
                sq_residuals - 1,
                lambda acc, shock: grid * acc + shock,
                initial=0 * grid,
            )
        )
    ).T

    # Single precision is enough to find the best grid point, which is then re-evaluated in double precision.
    sq_residuals_f32, shocks_f32, grid_f32 = (
        values.astype(np.float32, "C") for values in (sq_residuals, shocks, grid)
    )
    surface = np.full((len(grid), len(grid)), -np.inf)
    for beta_idx, n_alphas in enumerate(range(len(grid), 0, -1)):
        surface[beta_idx, :n_alphas] = _log_likelihoods(
            sq_residuals_f32, shocks_f32[beta_idx], grid_f32[:n_alphas]
        )
    beta_idx, alpha_idx = np.unravel_index(surface.argmax(), surface.shape)

    (loglik,) = _log_likelihoods(
        sq_residuals, shocks[beta_idx], grid[alpha_idx]
    ) - 0.5 * len(returns) * np.log(variance)
    forecast_pct = 100 * np.sqrt(
        TRADING_DAYS * variance * (1 + grid[alpha_idx] * shocks[beta_idx, -1])
    )
    return len(returns), grid[alpha_idx], grid[beta_idx], loglik, forecast_pct


def forecast_garch_volatility(returns: DataFrame) -> DataFrame:
    """Forecast next-day volatility using GARCH(1,1) with variance targeting.

    Only funds with at least a year of returns are fitted.
    """
    packed = pack_series(returns, ["cnpj"], in_order=True).filter(
        F.size("values") >= TRADING_DAYS
    )
    schema = "n_obs bigint, alpha double, beta double, log_likelihood double, forecast_pct double"
    return map_series(packed, _fit_garch, schema)
