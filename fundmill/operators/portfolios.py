"""Portfolio returns and weight optimization, with one portfolio per request."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.functions.dates import month_label
from fundmill.functions.finance import RATE_ID, TRADING_DAYS
from fundmill.operators.correlation import centre_rows
from fundmill.operators.packing import as_matrix, pack_series
from fundmill.operators.performance import monthly_returns
from fundmill.operators.requests import MEMBER_KEY
from fundmill.session import repartition_for_compute

MIN_SHARED_DAYS = 60
# Added to each annualized variance so the optimum is unique even with constant or identical series.
RIDGE = 1e-6

_TOLERANCE = 1e-9
_ROUNDING = 1e-14
_MAX_STEPS = 500
_WEIGHTS_SCHEMA = "request_id bigint, series_id string, n_dates bigint, weight double, volatility_pct double"


def equal_weight_returns(returns: DataFrame) -> DataFrame:
    """Compute each request's monthly return and NAV for an equal-weight portfolio rebalanced monthly."""
    monthly_df = (
        monthly_returns(returns, MEMBER_KEY)
        .groupBy("request_id", "month")
        .agg(F.count("*").alias("n_members"), F.avg("return_pct").alias("return_pct"))
    )
    nav = (
        F.product(1 + F.col("return_pct") / 100)
        .over(Window.partitionBy("request_id").orderBy("month"))
        .alias("nav")
    )
    return monthly_df.select(
        "request_id",
        month_label("month").alias("period"),
        "n_members",
        "return_pct",
        nav,
    )


def _solve_linear_system(
    shocks: np.ndarray, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``(shocks shocks' + diagonal) x = rhs``, using the Woodbury identity if funds outnumber days."""
    n_funds, n_days = shocks.shape
    if n_funds <= n_days:
        return np.linalg.solve(shocks @ shocks.T + np.diag(diagonal), rhs)
    scaled = shocks / diagonal[:, None]
    return rhs / diagonal - scaled @ np.linalg.solve(
        np.eye(n_days) + shocks.T @ scaled, rhs @ scaled
    )


def _solve_holdings(
    shocks: np.ndarray, reward: float, contribution: float
) -> np.ndarray:
    """Solve for positive holdings ``x`` such that ``x * (Cx - reward)`` equals ``contribution`` for every fund.

    ``C`` is the covariance matrix ``shocks shocks'`` plus the ridge term. Uses a primal-dual interior-point
    method, which converges in a few dozen Newton steps regardless of the number of funds or their correlation.
    """
    volatility = np.sqrt((shocks**2).sum(axis=1) + RIDGE)
    reward *= volatility.min()
    # Hedged positions can be far larger than standalone risk implies; starting high converges faster.
    initial_scale = max(1, reward**2 / RIDGE)
    holdings = initial_scale / volatility
    slack = initial_scale * volatility
    for _ in range(_MAX_STEPS):
        gradient = shocks @ (holdings @ shocks) + RIDGE * holdings - reward
        complementarity = holdings * slack
        residual = max(
            np.abs(complementarity - contribution).max(),
            np.abs((gradient - slack) / volatility).max(),
        )
        # Scale the tolerance, since large offsetting holdings increase rounding error in the marginal risks.
        if residual < _TOLERANCE + _ROUNDING * (holdings @ volatility):
            return holdings
        barrier_term = max(contribution, complementarity.mean() / 10) / holdings
        step = _solve_linear_system(
            shocks, RIDGE + slack / holdings, barrier_term - gradient
        )
        slack_step = barrier_term - slack - slack / holdings * step
        # Limit the step size to keep holdings and slack variables strictly positive.
        step_size = 0.98 / max(
            0.98, (-step / holdings).max(), (-slack_step / slack).max()
        )
        holdings = holdings + step_size * step
        slack = slack + step_size * slack_step
    raise ArithmeticError("The portfolio weights did not converge.")


def minimum_variance(shocks: np.ndarray) -> np.ndarray:
    """Return unnormalized long-only minimum-variance holdings; all held funds have equal marginal risk."""
    return _solve_holdings(shocks, reward=1, contribution=0)


def risk_parity(shocks: np.ndarray) -> np.ndarray:
    """Return unnormalized holdings with equal risk contributions."""
    return _solve_holdings(shocks, reward=0, contribution=1)


def optimal_weights(
    returns: DataFrame, solver: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Optimize weights for each request's series, excluding the rate, using returns on their common dates.

    ``solver`` receives the returns as ``shocks``, centred and scaled so that ``shocks shocks'`` is the
    annualized covariance matrix. Each task holds one request at a time, with one packed row per listed id.
    """
    schema = StructType.fromDDL(_WEIGHTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_weights(members: pa.Table) -> pa.Table:
        members = members.sort_by("series_id")
        return_matrix = as_matrix(members)
        common_returns = return_matrix[:, ~np.isnan(return_matrix).any(axis=0)]
        n_members, n_dates = common_returns.shape
        if n_members < 2 or n_dates < MIN_SHARED_DAYS:
            return arrow_schema.empty_table()
        shocks = centre_rows(common_returns) * np.sqrt(TRADING_DAYS / (n_dates - 1))
        try:
            holdings = solver(shocks)
        except (ArithmeticError, np.linalg.LinAlgError) as error:
            raise ArithmeticError(
                f"No weights were found for request {members['request_id'][0]}: {error}"
            ) from error
        weights = holdings / holdings.sum()
        volatility_pct = 100 * np.sqrt(
            ((weights @ shocks) ** 2).sum() + RIDGE * (weights**2).sum()
        )
        metrics = [
            np.full(n_members, n_dates),
            weights,
            np.full(n_members, volatility_pct),
        ]
        return pa.table(
            [members["request_id"], members["series_id"], *metrics], schema=arrow_schema
        )

    packed_df = pack_series(
        returns.where((F.col("n_series") > 1) & (F.col("series_id") != RATE_ID)),
        MEMBER_KEY,
    )
    return (
        repartition_for_compute(packed_df, "request_id")
        .groupBy("request_id")
        .applyInArrow(compute_weights, schema)
    )
