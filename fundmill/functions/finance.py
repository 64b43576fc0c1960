"""Return and risk calculations. Returns are natural log returns, so they compound by summing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252

# Series ids for the interbank rate and the equity index, used alongside fund ids.
RATE_ID = "cdi"
INDEX_ID = "ibov"
BENCHMARK_IDS = (RATE_ID, INDEX_ID)

# Thresholds below which a value is treated as floating-point noise: a sum of squared deviations,
# an annualized volatility in percent, and a return or difference between returns in percent.
MIN_SUM_OF_SQUARES = 1e-20
MIN_VOLATILITY_PCT = 1e-8
ZERO_TOLERANCE_PCT = 1e-9


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def is_valid_price(price_col: str = "quota") -> Column:
    """Check whether a price is finite and positive."""
    return (F.col(price_col) > 0) & (F.col(price_col) < math.inf)


def daily_rate_factor(rate_pct: Column) -> Column:
    """Convert an annual rate in percent to a growth factor for one business day."""
    return F.pow(1 + rate_pct / 100, 1 / TRADING_DAYS)


def daily_rate_return(rate_pct: Column) -> Column:
    """Compute the log of `daily_rate_factor` directly, avoiding the precision loss of a factor near 1."""
    return F.log(1 + rate_pct / 100) / TRADING_DAYS


def growth_pct(log_sum: Column) -> Column:
    """Convert a sum of log returns to a cumulative percentage return."""
    return (F.exp(log_sum) - 1) * 100


def annualized_return_pct(log_sum: Column, n_days: Column) -> Column:
    """Annualize a total log return of ``log_sum`` over ``n_days`` business days, in percent."""
    return finite_or_null(growth_pct(F.try_divide(log_sum * TRADING_DAYS, n_days)))


def annualized_volatility_pct(daily_stddev: Column) -> Column:
    """Convert the standard deviation of daily log returns to annualized volatility in percent."""
    return daily_stddev * (100 * math.sqrt(TRADING_DAYS))


def zero_below(value: Column, threshold: float) -> Column:
    """Return the value, or exactly 0 if its absolute value is below ``threshold``."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def sharpe_ratio(excess_pct: Column, volatility_pct: Column) -> Column:
    """Divide excess return by the series' own volatility; return null if the volatility is zero."""
    return finite_or_null(F.try_divide(excess_pct, volatility_pct))


def correlation(y: Column, x: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; return null if either side has near-zero variance."""
    syy, sxx = F.regr_syy(y, x), F.regr_sxx(y, x)
    has_variance = (syy > MIN_SUM_OF_SQUARES) & (sxx > MIN_SUM_OF_SQUARES)
    return F.when(has_variance, clip(F.regr_sxy(y, x) / F.sqrt(syy * sxx), F.lit(1.0)))


def clip(value: Column, limit: Column) -> Column:
    """Clip a non-null value to the range ``[-limit, limit]``."""
    return F.greatest(-limit, F.least(limit, value))
