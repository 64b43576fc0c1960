"""Compare fund performance with the rate and equity index benchmarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_start
from fundmill.functions.finance import (
    BENCHMARK_IDS,
    MIN_SUM_OF_SQUARES,
    INDEX_ID,
    RATE_ID,
    TRADING_DAYS,
    annualized_volatility_pct,
    correlation,
    growth_pct,
)
from fundmill.operators.calendar import join_assigned_benchmark
from fundmill.operators.performance import versus_benchmark
from fundmill.operators.runs import aggregate_runs

MIN_REGRESSION_DAYS = 60
# A fund's summed log returns must exceed its benchmark's by more than this to count as outperformance, not a tie.
_OUTPERFORMANCE_TOLERANCE = 1e-12


def regress_on_benchmark(
    aligned_returns: DataFrame, min_days: int = MIN_REGRESSION_DAYS
) -> DataFrame:
    """Compute each fund's beta, annualized alpha, R-squared and tracking error against the joined benchmark."""
    fund = F.col("log_return")
    bench = F.col("bench_return")
    beta = F.when(
        F.regr_sxx(fund, bench) > MIN_SUM_OF_SQUARES,
        F.regr_sxy(fund, bench) / F.regr_sxx(fund, bench),
    )
    return (
        aligned_returns.groupBy("cnpj")
        .agg(
            F.count("*").alias("n_obs"),
            beta.alias("beta"),
            ((F.avg(fund) - beta * F.avg(bench)) * (100 * TRADING_DAYS)).alias(
                "alpha_pct"
            ),
            (correlation(fund, bench) ** 2).alias("r_squared"),
            annualized_volatility_pct(F.stddev_samp(fund - bench)).alias(
                "tracking_error_pct"
            ),
        )
        .filter(F.col("n_obs") >= min_days)
    )


def compute_stated_benchmark_excess(
    returns: DataFrame, register: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compute each registered fund's yearly excess return over its stated benchmark.

    The benchmark is the index if the fund's register entry mentions it, and the rate otherwise.
    """
    stated_benchmark = F.when(
        F.lower("rentab_fundo").contains(INDEX_ID), INDEX_ID
    ).otherwise(RATE_ID)
    fund_returns = returns.join(
        register.select("cnpj", stated_benchmark.alias("benchmark_id")), "cnpj"
    )
    monthly_returns = (
        join_assigned_benchmark(fund_returns, benchmarks)
        .groupBy("cnpj", "benchmark_id", month_start().alias("month"))
        .agg(F.sum("log_return").alias("fund"), F.sum("bench_return").alias("bench"))
    )
    fund_pct = growth_pct(F.sum("fund"))
    bench_pct = growth_pct(F.sum("bench"))
    return monthly_returns.groupBy(
        "cnpj", F.year("month").alias("year"), "benchmark_id"
    ).agg(
        fund_pct.alias("fund_pct"),
        bench_pct.alias("bench_pct"),
        (fund_pct - bench_pct).alias("excess_pct"),
        F.count("*").alias("n_months"),
        F.count_if(F.col("fund") - F.col("bench") > _OUTPERFORMANCE_TOLERANCE).alias(
            "months_beaten"
        ),
    )


def find_performance_streaks(aligned_returns: DataFrame) -> DataFrame:
    """Split each fund's history into streaks by whether its cumulative return exceeds the benchmark's."""
    max_gap = F.max(F.abs(F.col("fund_pct") - F.col("bench_pct"))).alias("max_gap_pct")
    runs = aggregate_runs(
        versus_benchmark(aligned_returns),
        "above",
        F.count("*").alias("n_days"),
        max_gap,
    )
    return runs.select(
        "cnpj", "first_date", "last_date", "above", "n_days", "max_gap_pct"
    )


def summarize_off_calendar_returns(
    returns: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Count the days each fund loses when aligned to a benchmark's calendar, with total returns before and after.

    Only fund and benchmark pairs that lose at least one day are included.
    """
    # One row per day, so small enough to broadcast.
    calendars = F.broadcast(
        benchmarks.groupBy("ref_date").agg(
            F.collect_list("series_id").alias("open_for")
        )
    )
    aligned_return = F.when(
        F.array_contains("open_for", F.col("benchmark_id")), F.col("log_return")
    )
    return (
        returns.join(calendars, "ref_date", "left")
        .withColumn("benchmark_id", F.explode(F.lit(list(BENCHMARK_IDS))))
        .groupBy("cnpj", "benchmark_id")
        .agg(
            (F.count("*") - F.count(aligned_return)).alias("lost_days"),
            growth_pct(F.sum("log_return")).alias("own_total_pct"),
            growth_pct(F.coalesce(F.sum(aligned_return), F.lit(0.0))).alias(
                "aligned_total_pct"
            ),
        )
        .filter("lost_days > 0")
    )
