"""Bootstrap confidence intervals for each fund's excess return over the CDI rate."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.finance import TRADING_DAYS
from fundmill.operators.packing import map_series, pack_series

MIN_DAYS = 120
N_RESAMPLES = 1000
CONFIDENCE_QUANTILES = (0.05, 0.95)

# Small enough for each batch of resampled days to fit in the CPU cache.
_RESAMPLES_PER_BATCH = 50


def _bootstrap_interval(excess: np.ndarray) -> tuple:
    # Use the same seed for every fund so that results do not depend on partitioning or task retries.
    rng = np.random.default_rng(0)
    batch_shape = (_RESAMPLES_PER_BATCH, len(excess))
    means = [
        excess.take(rng.integers(len(excess), size=batch_shape, dtype=np.uint16)).mean(
            axis=1
        )
        for _ in range(N_RESAMPLES // _RESAMPLES_PER_BATCH)
    ]
    return len(excess), excess.mean(), *np.quantile(means, CONFIDENCE_QUANTILES)


def estimate_excess_return_intervals(paired_returns: DataFrame) -> DataFrame:
    """Estimate each fund's annualized excess log return in percent, with a 90% bootstrap confidence interval."""
    excess = (F.col("log_return") - F.col("bench_return")) * (100 * TRADING_DAYS)
    packed = pack_series(
        paired_returns.withColumn("excess", excess), ["cnpj"], "excess", in_order=True
    )
    schema = "n_obs bigint, excess_pct double, low_pct double, high_pct double"
    return map_series(
        packed.filter(F.size("values") >= MIN_DAYS), _bootstrap_interval, schema
    )
