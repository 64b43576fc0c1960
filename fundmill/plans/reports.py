"""Jobs that report returns, performance and comparisons, per fund or per request."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.market import Market
from fundmill.operators.performance import gains_and_losses
from fundmill.reports import MarketReports, Reports
from fundmill.scratch import write_results, new_scratch_path
from fundmill.session import cached


def build_request_reports(spark: SparkSession, data_dir: str) -> Reports:
    """Build the reports for all requests in the data directory's ``report_requests`` table."""
    market = Market(spark, data_dir)
    return Reports.answer(market, market.table("report_requests"))


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log return, NAV (base 1) and cumulative return of every fund, CDI and the index."""
    return MarketReports(Market(spark, data_dir)).returns()


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly percentage returns into one row per fund and year."""
    return MarketReports(Market(spark, data_dir)).performance_table()


def accumulated_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's cumulative percentage return on its own reporting dates."""
    return MarketReports(Market(spark, data_dir)).accumulated_return()


def fund_versus_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's cumulative return with CDI over their common dates."""
    return MarketReports(Market(spark, data_dir)).versus_benchmark()


def fund_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the performance table, cumulative returns and CDI comparison for all funds, and return the table."""
    reports = MarketReports(Market(spark, data_dir))
    with cached(reports.market.fund_returns):
        return write_results(
            output_dir or new_scratch_path(spark, "performance"),
            performance_table=reports.performance_table(),
            accumulated_return=reports.accumulated_return(),
            versus_rate=reports.versus_benchmark(),
        )


def gain_or_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fund's monthly and yearly returns as gains or losses."""
    return gains_and_losses(Market(spark, data_dir).fund_returns)


def compare_all_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered fund's volatility, Sharpe ratio and returns against CDI and the index."""
    return MarketReports(Market(spark, data_dir)).details()


def requested_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log return and NAV (base 1) of each series within its requested date range."""
    return build_request_reports(spark, data_dir).returns()


def requested_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the performance table and cumulative returns for all requested series, and return the table."""
    with build_request_reports(spark, data_dir).sharing_returns() as reports:
        return write_results(
            output_dir or new_scratch_path(spark, "performance"),
            performance_table=reports.performance_table(),
            accumulated_return=reports.returns().drop("log_return", "nav"),
        )


def versus_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested series' cumulative return with its benchmark and flag outperformance."""
    return build_request_reports(spark, data_dir).versus_benchmark()


def comparison_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, Sharpe ratio, and annualized and total return per comparison and series."""
    return build_request_reports(spark, data_dir).details()


def comparison_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comparison's cumulative return curves, aligned to its benchmark's calendar."""
    return build_request_reports(spark, data_dir).curves()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for each comparison, including its benchmark."""
    return build_request_reports(spark, data_dir).correlations()


def compare_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each comparison's metrics, curves and correlations, and return the metrics.

    Requests with an unknown benchmark are written to a separate ``rejected_requests`` table.
    """
    with build_request_reports(spark, data_dir).sharing_panel() as reports:
        return write_results(
            output_dir or new_scratch_path(spark, "comparison"),
            details=reports.details(),
            curves=reports.curves(),
            correlations=reports.correlations(),
            rejected_requests=reports.rejected(),
        )
