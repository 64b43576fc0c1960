"""Predict which funds are likely to stop reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.finance import clip
from fundmill.models.learning import null_if_jump, with_features, with_probability
from fundmill.operators.calendar import with_business_day_totals
from fundmill.operators.returns import date_window, price_returns
from fundmill.scratch import materialize

HORIZON_DAYS = 365
# A fund is active if it reported a price in the ACTIVE_WINDOW_DAYS up to the cutoff, and closed if
# it has not reported for more than INACTIVITY_DAYS at the end of the data.
ACTIVE_WINDOW_DAYS = 30
INACTIVITY_DAYS = 60

_LOOKBACK_DAYS = (90, 365)
_EXCESS_RETURN_LIMIT = 0.3
_MISSING_DAY_RATIO_LIMIT = 0.1


def predict_closure_risk(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Predict each active fund's closure ``risk`` as of a cutoff one year before the latest date.

    The features are excess return over the rate and the frequency of skipped business days. Funds
    whose id ends in an even digit are ``held_out`` of training.
    """

    def diff_from_previous(column: str) -> Column:
        return F.col(column) - F.lag(column).over(date_window("cnpj"))

    latest_date = prices.agg(F.max("ref_date")).scalar()
    daily_metrics = with_business_day_totals(price_returns(prices), rates).select(
        "cnpj",
        (F.datediff(latest_date, "ref_date") - HORIZON_DAYS).alias("before_cutoff"),
        (null_if_jump(F.col("log_return")) - diff_from_previous("rate_accrued")).alias(
            "excess"
        ),
        (diff_from_previous("business_days") > 1).cast("double").alias("skipped"),
    )
    days_before_cutoff = F.col("before_cutoff")

    def lookback(column: str, n_days: int) -> Column:
        return F.when(days_before_cutoff.between(0, n_days), F.col(column))

    features = {}
    for n_days in _LOOKBACK_DAYS:
        features[f"excess_{n_days}"] = clip(
            F.zeroifnull(F.sum(lookback("excess", n_days))), F.lit(_EXCESS_RETURN_LIMIT)
        )
        features[f"skipping_{n_days}"] = F.sqrt(
            F.least(F.avg(lookback("skipped", n_days)), F.lit(_MISSING_DAY_RATIO_LIMIT))
        )
    funds = materialize(
        daily_metrics.groupBy("cnpj")
        .agg(
            F.bool_or(days_before_cutoff.between(0, ACTIVE_WINDOW_DAYS)).alias("alive"),
            (F.min(days_before_cutoff) + HORIZON_DAYS > INACTIVITY_DAYS).alias(
                "closed"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("alive")
        .withColumn("held_out", F.right("cnpj", F.lit(1)).isin(*"02468"))
    )
    funds = with_features(funds, [F.col(name) for name in features])
    scored = with_probability(
        funds, funds.filter("NOT held_out"), "closed", "risk", ["cnpj"]
    )
    return scored.select("cnpj", "closed", "held_out", "risk")
