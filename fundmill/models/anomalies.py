"""Anomaly scores for reported prices, based on how each fund normally tracks its peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import is_in_report_range
from fundmill.functions.finance import MIN_SUM_OF_SQUARES, is_valid_price
from fundmill.models.learning import null_if_jump
from fundmill.operators.calendar import (
    filter_to_benchmark_dates,
    with_business_day_totals,
)
from fundmill.operators.peers import class_index
from fundmill.operators.register import UNCLASSIFIED
from fundmill.operators.returns import (
    preceding_window,
    price_returns,
    cumulative_window,
)
from fundmill.scratch import materialize
from fundmill.session import repartition_by_input_size

# A price this many robust standard deviations from its expected value scores 0.5.
HALF_SCORE_DEVIATIONS = 8

_MAD_TO_STDDEV = 1.4826
# Noise floor that prevents price rounding from being flagged in low-volatility funds.
_MIN_DAILY_NOISE = 1e-5
_L2_PENALTY = 1e-3


def _change_since_last_price(level: Column) -> Column:
    return level - F.last(F.when(is_valid_price(), level), ignorenulls=True).over(
        preceding_window("cnpj")
    )


def _compute_excess_returns(
    prices: DataFrame, register: DataFrame, rates: DataFrame, index_prices: DataFrame
) -> DataFrame:
    """Compute ``fund``, ``peers`` and ``index`` excess returns over CDI since the fund's last valid price.

    Prices are materialized so that deduplication runs once for both passes. Peer levels have one row per class and
    day; materializing them gives the optimizer their true size, so prices stay partitioned by fund through all joins.
    """
    prices = repartition_by_input_size(materialize(prices), "cnpj")
    peer_levels = class_index(
        filter_to_benchmark_dates(price_returns(prices), rates),
        register.fillna(UNCLASSIFIED, "classe"),
    )
    levels = (
        with_business_day_totals(prices, rates)
        .join(
            F.broadcast(index_prices.filter(is_valid_price("adj_close"))),
            "ref_date",
            "left",
        )
        .join(register.select("cnpj", "classe"), "cnpj", "left")
        .fillna(UNCLASSIFIED, "classe")
        .join(
            materialize(peer_levels.select("classe", "ref_date", "level")),
            ["classe", "ref_date"],
            "left",
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(cumulative_window("cnpj"))
                for name in ("level", "adj_close")
            }
        )
    )

    def excess_return(column: str) -> Column:
        return _change_since_last_price(F.log(column) - F.col("rate_accrued"))

    return levels.select(
        "cnpj",
        "ref_date",
        "quota",
        F.greatest(_change_since_last_price(F.col("business_days")), F.lit(1)).alias(
            "n_days"
        ),
        F.when(is_valid_price(), excess_return("quota")).alias("fund"),
        F.zeroifnull(excess_return("level")).alias("peers"),
        F.zeroifnull(excess_return("adj_close")).alias("index"),
    )


def _expected_excess_return() -> Column:
    """Predict excess returns with a per-fund ridge regression on peer and index returns, fitted without jumps."""
    is_inlier = null_if_jump(F.col("fund")).isNotNull()

    def sum_products(a: str, b: str) -> Column:
        daily_product = F.when(is_inlier, F.col(a) * F.col(b) / F.col("n_days"))
        return F.zeroifnull(F.sum(daily_product).over(Window.partitionBy("cnpj")))

    peer_sum_sq, index_sum_sq = (
        sum_products(name, name) * (1 + _L2_PENALTY) + MIN_SUM_OF_SQUARES
        for name in ("peers", "index")
    )
    peer_index_sum = sum_products("peers", "index")
    fund_peer_sum = sum_products("fund", "peers")
    fund_index_sum = sum_products("fund", "index")
    peer_term = (
        fund_peer_sum * index_sum_sq - fund_index_sum * peer_index_sum
    ) * F.col("peers")
    index_term = (
        fund_index_sum * peer_sum_sq - fund_peer_sum * peer_index_sum
    ) * F.col("index")
    return (peer_term + index_term) / (
        peer_sum_sq * index_sum_sq - peer_index_sum * peer_index_sum
    )


def score_anomalies(
    prices: DataFrame, register: DataFrame, rates: DataFrame, index_prices: DataFrame
) -> DataFrame:
    """Assign each reported price an anomaly ``score`` from 0 (as expected) to 1 (certainly wrong).

    Each fund's returns are regressed on its class's median returns and the index returns to get
    ``expected_quota``. ``deviations`` is the residual in the fund's robust standard deviations. A price that
    only reverses the previous residual is not penalized. First prices score 0 and invalid prices score 1.
    """
    residual, noise = F.col("miss"), F.col("noise")
    robust_stddev = (
        F.median(F.abs(residual) / F.sqrt("n_days")).over(Window.partitionBy("cnpj"))
        * _MAD_TO_STDDEV
    )
    previous_residual = F.last(residual, ignorenulls=True).over(
        preceding_window("cnpj")
    )
    adjusted_z_score = (
        F.least(F.abs(residual), F.abs(residual + previous_residual)) / noise
    )
    score = F.zeroifnull(1 - 1 / (1 + (adjusted_z_score / HALF_SCORE_DEVIATIONS) ** 2))
    return (
        _compute_excess_returns(
            prices.filter(is_in_report_range()), register, rates, index_prices
        )
        .withColumn("miss", F.col("fund") - _expected_excess_return())
        .withColumn(
            "noise",
            F.greatest(robust_stddev, F.lit(_MIN_DAILY_NOISE)) * F.sqrt("n_days"),
        )
        .select(
            "cnpj",
            "ref_date",
            "quota",
            (F.col("quota") * F.exp(-residual)).alias("expected_quota"),
            (residual / noise).alias("deviations"),
            F.when(is_valid_price(), score).otherwise(1.0).alias("score"),
        )
    )
