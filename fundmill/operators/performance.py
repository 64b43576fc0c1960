"""Monthly and yearly returns, and cumulative performance against a benchmark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_label, month_start
from fundmill.functions.finance import ZERO_TOLERANCE_PCT, growth_pct, zero_below
from fundmill.operators.returns import cumulative_return_pct

MONTH_COLUMNS = [f"m{month:02d}" for month in range(1, 13)]


def _period_returns(
    returns: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    return (
        returns.groupBy(*keys, period)
        .agg(F.count("*").alias("n_obs"), F.sum("log_return").alias("log_sum"))
        .withColumn("return_pct", growth_pct(F.col("log_sum")))
    )


def monthly_returns(returns: DataFrame, keys: Sequence[str] = ("cnpj",)) -> DataFrame:
    """Compute ``n_obs``, ``log_sum`` and ``return_pct`` per series and ``month`` (the month's start date)."""
    return _period_returns(returns, keys, month_start().alias("month"))


def yearly_returns(returns: DataFrame, keys: Sequence[str] = ("cnpj",)) -> DataFrame:
    """Compute ``n_obs``, ``log_sum`` and ``return_pct`` per series and calendar ``year``."""
    return _period_returns(returns, keys, F.year("ref_date").alias("year"))


def performance_table(returns: DataFrame, keys: Sequence[str] = ("cnpj",)) -> DataFrame:
    """Pivot monthly percentage returns to one row per series and year, with the year's return in ``ytd``."""
    month_cols = [
        F.max(F.when(F.month("month") == month, F.col("return_pct"))).alias(name)
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    return (
        monthly_returns(returns, keys)
        .groupBy(*keys, F.year("month").alias("year"))
        .agg(*month_cols, growth_pct(F.sum("log_sum")).alias("ytd"))
    )


def gains_and_losses(returns: DataFrame) -> DataFrame:
    """Label each fund's monthly and yearly returns as a gain or loss, in long format. Zero counts as a gain."""
    periods = F.array(month_label("month"), F.date_format("month", "yyyy"))
    return (
        monthly_returns(returns)
        .withColumn("period", F.explode(periods))
        .groupBy("cnpj", "period")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            zero_below(growth_pct(F.sum("log_sum")), ZERO_TOLERANCE_PCT).alias(
                "return_pct"
            ),
        )
        .withColumn(
            "direction", F.when(F.col("return_pct") < 0, "loss").otherwise("gain")
        )
    )


def versus_benchmark(
    paired_returns: DataFrame, keys: Sequence[str] = ("cnpj",)
) -> DataFrame:
    """Compute cumulative fund and benchmark returns over their shared dates; ``above`` flags outperformance."""
    curves = paired_returns.select(
        *keys,
        "ref_date",
        cumulative_return_pct(keys).alias("fund_pct"),
        cumulative_return_pct(keys, "bench_return").alias("bench_pct"),
    )
    return curves.withColumn(
        "above", F.col("fund_pct") - F.col("bench_pct") > ZERO_TOLERANCE_PCT
    )
