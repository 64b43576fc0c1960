"""Jobs that expose the main jobs' intermediate tables, for lineage tracing and downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.dates import is_in_report_range
from fundmill.market import Market
from fundmill.operators import calendar, comparison, performance, register, returns
from fundmill.operators.requests import MEMBER_KEY, listed_members, windowed_prices
from fundmill.plans.files import register_lines
from fundmill.plans.reports import build_request_reports
from fundmill.sources.pieces import PUBLICATION_KEY


def eligible_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter every register snapshot to rows for operating, open-ended funds with assets."""
    return register.filter_eligible_lines(register_lines(spark, data_dir))


def snapshot_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's register, keeping the last eligible row per fund and applying default fees."""
    return register.clean_register(register_lines(spark, data_dir), PUBLICATION_KEY)


def registered_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of registered funds."""
    market = Market(spark, data_dir)
    return register.filter_registered(market.prices, market.register).select(
        "cnpj", "ref_date", "quota"
    )


def requested_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's input prices, numbered in date order; ``in_window`` is false for lookback rows."""
    market = Market(spark, data_dir)
    members = listed_members(market.table("report_requests"))
    member_prices = windowed_prices(
        members, returns.series_prices(market.prices, market.index_prices)
    )
    seq = F.row_number().over(returns.date_window(*MEMBER_KEY)).alias("seq")
    return member_prices.select(
        "request_id", "series_id", "ref_date", seq, "quota", "in_window"
    )


def fund_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the legal name for each series ID listed in a request."""
    market = Market(spark, data_dir)
    members = listed_members(market.table("report_requests"))
    return register.with_names(members, market.register).select(
        "request_id", "series_id", "denom_social"
    )


def daily_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each price to the fund's previous valid price, along with that base price's date."""
    factors = returns.with_daily_factor(
        Market(spark, data_dir).prices.filter(is_in_report_range())
    )
    return factors.select("cnpj", "ref_date", "quota", "base_date", "d_factor")


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's percentage return per calendar month."""
    return performance.monthly_returns(Market(spark, data_dir).fund_returns).drop(
        "log_sum"
    )


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's percentage return per calendar year."""
    return performance.yearly_returns(Market(spark, data_dir).fund_returns).drop(
        "log_sum"
    )


def shared_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join daily fund returns with each benchmark's returns on date."""
    market = Market(spark, data_dir)
    joined_returns = calendar.join_all_benchmarks(
        market.fund_returns, market.benchmark_returns
    )
    return joined_returns.select(
        "cnpj", "benchmark_id", "ref_date", "log_return", "bench_return"
    )


def align_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each compared series to its benchmark's calendar, with nulls for missing returns."""
    reports = build_request_reports(spark, data_dir)
    panel = comparison.build_aligned_panel(
        reports.members, reports.series, reports.benchmarks
    )
    return panel.select("request_id", "series_id", "ref_date", "log_return")


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the returns used in each comparison, dropping incomplete dates if requested."""
    return build_request_reports(spark, data_dir).panel.select(
        "request_id", "series_id", "ref_date", "log_return"
    )


def excess_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered fund's annualized excess return over each benchmark."""
    market = Market(spark, data_dir)
    metrics = comparison.screen_funds(
        market.register, market.fund_returns, market.benchmark_returns
    )
    return metrics.select(
        "benchmark_id", "series_id", "annualized_return_pct", "excess_return_pct"
    )
