"""Join fund data to benchmark calendars.

A benchmark has at most one row per calendar day, regardless of the number of funds. Every join here
can therefore broadcast it and avoid shuffling the fund rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import MAX_REPORT_DATE, is_in_report_range
from fundmill.functions.finance import daily_rate_return


def filter_to_benchmark_dates(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep rows whose ``ref_date`` is in the benchmark's calendar."""
    return df.join(F.broadcast(benchmark.select("ref_date")), "ref_date")


def join_benchmark(returns: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``bench_return`` with an inner join on ``ref_date``, dropping dates missing from either side."""
    bench_returns = benchmark.select(
        "ref_date", F.col("log_return").alias("bench_return")
    )
    return returns.join(F.broadcast(bench_returns), "ref_date")


def _as_benchmark_columns(benchmarks: DataFrame) -> DataFrame:
    column_mapping = {
        "series_id": "benchmark_id",
        "log_return": "bench_return",
        "base_date": "bench_base_date",
    }
    return F.broadcast(benchmarks.withColumnsRenamed(column_mapping))


def join_all_benchmarks(returns: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Like `join_benchmark`, but join every benchmark and add ``benchmark_id`` to identify each."""
    return returns.join(_as_benchmark_columns(benchmarks), "ref_date")


def join_assigned_benchmark(returns: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Like `join_benchmark`, but join each row to the benchmark given by its ``benchmark_id``."""
    return returns.join(_as_benchmark_columns(benchmarks), ["benchmark_id", "ref_date"])


def explode_benchmark_dates(
    histories: DataFrame, benchmarks: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per ``ref_date`` of the benchmark given by its ``benchmark_id``.

    ``ref_date`` and ``value_cols`` must be arrays of equal length. Dates missing from the input get null values.
    """
    benchmark_dates = benchmarks.select("series_id", "ref_date")
    array_cols = ["ref_date", *value_cols]
    calendars = benchmark_dates.groupBy("series_id").agg(
        F.collect_set("ref_date").alias("calendar")
    )
    return (
        histories.join(_as_benchmark_columns(calendars), "benchmark_id")
        .withColumn(
            "ref_date", F.concat("ref_date", F.array_except("calendar", "ref_date"))
        )
        .select(
            *histories.drop(*array_cols).columns,
            F.inline(F.arrays_zip(*array_cols)).alias(*array_cols)
        )
        .join(_as_benchmark_columns(benchmark_dates), ["benchmark_id", "ref_date"])
    )


def with_business_day_totals(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add running totals over the rate calendar up to and including each row's date, business day or not.

    ``business_days`` is the cumulative day count and ``rate_accrued`` the cumulative log return, so the
    total between two rows is a subtraction rather than a range join. ``is_business_day`` is 0 or 1.
    """
    calendar_window = Window.orderBy("ref_date")
    running_totals = rates.filter(is_in_report_range()).select(
        F.col("ref_date").alias("business_day"),
        F.coalesce(
            F.lead("ref_date").over(calendar_window) - 1, F.lit(MAX_REPORT_DATE)
        ).alias("valid_until"),
        F.count("*").over(calendar_window).alias("business_days"),
        F.sum(daily_rate_return(F.col("cdi")))
        .over(calendar_window)
        .alias("rate_accrued"),
    )
    daily_totals = running_totals.withColumn(
        "ref_date", F.explode(F.sequence("business_day", "valid_until"))
    ).select(
        "ref_date",
        "business_days",
        "rate_accrued",
        (F.col("ref_date") == F.col("business_day"))
        .cast("int")
        .alias("is_business_day"),
    )
    return df.join(F.broadcast(daily_totals), "ref_date", "left").fillna(
        0, daily_totals.columns[1:]
    )
