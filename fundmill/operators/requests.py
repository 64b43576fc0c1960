"""Batch processing of report requests in a single query plan.

Returns are computed once per series and then filtered to each request's date window, so the cost of
processing the price table is shared by all requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import MIN_REPORT_DATE, MAX_REPORT_DATE
from fundmill.functions.finance import BENCHMARK_IDS, INDEX_ID, RATE_ID
from fundmill.operators.skew import fan_out_join

# Maximum number of days before a window's start that a price can serve as the base of a return in it.
FUND_LOOKBACK_DAYS = 6
INDEX_LOOKBACK_DAYS = 7

# Identifies one series of one request. The last two columns are functionally dependent on the first two;
# including them lets windows and aggregations reuse the output partitioning of `windowed_returns`.
MEMBER_KEY = ["request_id", "series_id", "benchmark_id", "lane"]


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request fields with defaults: the full date range, benchmarked against the rate on all its dates."""
    defaults = {
        "fund_ids": F.array().cast("array<string>"),
        "start_date": F.lit(MIN_REPORT_DATE),
        "end_date": F.lit(MAX_REPORT_DATE),
        "benchmark_id": F.lit(RATE_ID),
        "best_start_date": F.lit(False),
    }
    return requests.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def has_known_benchmark() -> Column:
    """Check whether a request's benchmark is supported or unspecified."""
    return F.isnull("benchmark_id") | F.col("benchmark_id").isin(*BENCHMARK_IDS)


def unknown_benchmark_requests(requests: DataFrame) -> DataFrame:
    """Return requests with an unsupported benchmark."""
    return requests.filter(~has_known_benchmark())


def _explode_members(requests: DataFrame, series_ids: Column) -> DataFrame:
    distinct_ids = F.array_distinct(F.array_compact(series_ids))
    request_cols = [
        "request_id",
        "start_date",
        "end_date",
        "benchmark_id",
        "best_start_date",
    ]
    return (
        with_defaults(requests)
        .select(*request_cols, distinct_ids.alias("ids"))
        .withColumn("n_series", F.size("ids"))
        .select(*request_cols, "n_series", F.explode("ids").alias("series_id"))
    )


def listed_members(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct id in ``fund_ids``."""
    return _explode_members(requests, F.col("fund_ids"))


def compared_members(requests: DataFrame) -> DataFrame:
    """Explode each request with a known benchmark into one row per distinct series, including the benchmark."""
    return _explode_members(
        requests.filter(has_known_benchmark()),
        F.array_append("fund_ids", F.col("benchmark_id")),
    )


def windowed_prices(members: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each member to its window and lookback prices; ``in_window`` is false for lookback rows."""
    return (
        fan_out_join(members, prices, ["series_id"], salt="request_id")
        .filter(
            F.col("ref_date").between(
                F.date_sub("start_date", _lookback_days("series_id")), F.col("end_date")
            )
        )
        .withColumn("in_window", F.col("ref_date") >= F.col("start_date"))
    )


def _lookback_days(series_id_col: str) -> Column:
    return F.when(F.col(series_id_col) == INDEX_ID, INDEX_LOOKBACK_DAYS).otherwise(
        FUND_LOOKBACK_DAYS
    )


def _apply_lookback_limit(
    series_id_col: str, return_col: str, base_date_col: str
) -> Column:
    """Set a return to 0 if its base date precedes the window's lookback period."""
    return F.when(
        F.datediff("start_date", base_date_col) > _lookback_days(series_id_col), 0.0
    ).otherwise(F.col(return_col))


def filter_to_window(returns: DataFrame) -> DataFrame:
    """Keep each member's daily returns from ``start_date`` to ``end_date`` and apply the lookback limit."""
    in_window_df = returns.filter(
        F.col("ref_date").between(F.col("start_date"), F.col("end_date"))
    )
    return in_window_df.withColumn(
        "log_return", _apply_lookback_limit("series_id", "log_return", "base_date")
    )


def windowed_returns(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each member to its series' daily returns from ``start_date`` to ``end_date``."""
    return filter_to_window(
        fan_out_join(members, returns, ["series_id"], salt="request_id")
    )


def apply_benchmark_lookback(paired_returns: DataFrame) -> DataFrame:
    """Apply the lookback limit to benchmark returns joined to the output of `windowed_returns`."""
    return paired_returns.withColumn(
        "bench_return",
        _apply_lookback_limit("benchmark_id", "bench_return", "bench_base_date"),
    )
