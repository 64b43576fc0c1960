"""Daily log returns and cumulative returns from prices and rates.

All series are stored in one long-format table. After deduplication a series has one row per day, so its
window partition is bounded by the number of dates, and later aggregations by series reuse that shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundmill.functions.dates import is_in_report_range
from fundmill.functions.finance import (
    BENCHMARK_IDS,
    INDEX_ID,
    RATE_ID,
    daily_rate_factor,
    daily_rate_return,
    finite_or_null,
    growth_pct,
    is_valid_price,
)
from fundmill.operators.keep_last import deduplicate_keep_last
from fundmill.session import repartition_by_input_size


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("ref_date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window over all rows of a series up to and including the current row."""
    return date_window(*keys).rowsBetween(Window.unboundedPreceding, 0)


def preceding_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window over all rows of a series before the current row."""
    return date_window(*keys).rowsBetween(Window.unboundedPreceding, -1)


def deduplicate_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate a raw price feed, keeping the last-loaded row per fund and day."""
    return deduplicate_keep_last(
        raw_prices.filter(F.isnotnull("ref_date")),
        ["cnpj", "ref_date"],
        ["row_id"],
        ["quota"],
    )


def deduplicate_prices_by_fund(raw_prices: DataFrame) -> DataFrame:
    """Apply `deduplicate_prices` with output partitioned by fund and task size independent of feed size.

    Partial aggregation at the scan would buffer every price in a file split, so rows are repartitioned first.
    Duplicates of a fund and day are salted into one bucket (``lane``) per core, and only the last row of
    each bucket is shuffled to the fund's task.
    """
    keys = ["cnpj", "ref_date", "lane"]
    n_buckets = raw_prices.sparkSession.sparkContext.defaultParallelism
    salted_df = repartition_by_input_size(
        raw_prices.withColumn("lane", F.pmod(F.xxhash64("row_id"), F.lit(n_buckets))),
        *keys
    )
    return deduplicate_prices(
        repartition_by_input_size(
            deduplicate_keep_last(salted_df, keys, ["row_id"], ["row_id", "quota"]),
            "cnpj",
        )
    )


def valid_prices(prices: DataFrame) -> DataFrame:
    """Filter to rows with a valid price and a date in the reporting range."""
    return prices.filter(is_in_report_range() & is_valid_price())


def with_daily_factor(prices: DataFrame, key: str = "cnpj") -> DataFrame:
    """Add ``d_factor``: the price divided by the previous valid price (``base_quota``, as of ``base_date``).

    A missing, zero, negative or infinite price is treated as unchanged and is never used as a base.
    """
    is_valid = is_valid_price()
    base_price = F.last(F.when(is_valid, F.col("quota")), ignorenulls=True).over(
        preceding_window(key)
    )
    base_date = F.last(F.when(is_valid, F.col("ref_date")), ignorenulls=True).over(
        preceding_window(key)
    )
    factor = F.coalesce(F.when(is_valid, F.col("quota")) / base_price, F.lit(1.0))
    return prices.withColumns(
        {"d_factor": factor, "base_quota": base_price, "base_date": base_date}
    )


def price_returns(prices: DataFrame, key: str = "cnpj") -> DataFrame:
    """Compute each price row's ``log_return`` and the ``base_date`` it is measured from."""
    # The ratio is more precise but overflows for extreme prices, so fall back to a difference of logs.
    log_return = F.coalesce(
        F.log(finite_or_null(F.col("d_factor"))), F.log("quota") - F.log("base_quota")
    )
    return with_daily_factor(prices, key).select(
        key, "ref_date", log_return.alias("log_return"), "base_date"
    )


def valid_price_returns(prices: DataFrame) -> DataFrame:
    """Compute `price_returns` without the placeholder zeros for first and invalid prices."""
    return price_returns(valid_prices(prices)).filter(F.isnotnull("base_date"))


def with_rate_factor(rates: DataFrame) -> DataFrame:
    """Add ``d_factor``, the daily growth factor of the CDI rate."""
    return rates.withColumn("d_factor", daily_rate_factor(F.col("cdi")))


def rate_returns(rates: DataFrame) -> DataFrame:
    """Convert the rate to a return series. The first day also accrues, since no prior value is needed."""
    return rates.select(
        F.lit(RATE_ID).alias("series_id"),
        "ref_date",
        daily_rate_return(F.col("cdi")).alias("log_return"),
        F.lit(None).cast("date").alias("base_date"),
    )


def _index_as_prices(index_prices: DataFrame) -> DataFrame:
    return index_prices.select(
        F.lit(INDEX_ID).alias("series_id"),
        "ref_date",
        F.col("adj_close").alias("quota"),
    )


def index_returns(index_prices: DataFrame) -> DataFrame:
    """Compute the equity index's daily returns using the same rules as for funds."""
    return price_returns(_index_as_prices(index_prices), "series_id")


def benchmark_returns(rates: DataFrame, index_prices: DataFrame) -> DataFrame:
    """Union the daily returns of both benchmarks, keyed by ``series_id``."""
    return rate_returns(rates).unionByName(index_returns(index_prices))


def _funds_as_series(prices: DataFrame) -> DataFrame:
    fund_prices = prices.select(F.col("cnpj").alias("series_id"), "ref_date", "quota")
    return fund_prices.filter(~F.col("series_id").isin(*BENCHMARK_IDS))


def series_prices(prices: DataFrame, index_prices: DataFrame) -> DataFrame:
    """Union fund and index prices, keyed by ``series_id``."""
    return _funds_as_series(prices).unionByName(_index_as_prices(index_prices))


def series_returns(
    prices: DataFrame, rates: DataFrame, index_prices: DataFrame
) -> DataFrame:
    """Compute daily returns for all funds, the index and the rate, keyed by ``series_id``."""
    # Compute returns before the union to avoid a shuffle when prices are already partitioned by fund.
    return price_returns(_funds_as_series(prices), "series_id").unionByName(
        benchmark_returns(rates, index_prices)
    )


def cumulative_return_pct(
    keys: Sequence[str], return_col: str = "log_return"
) -> Column:
    """Compute a series' cumulative percentage return from its log returns."""
    return growth_pct(F.sum(return_col).over(cumulative_window(*keys)))


def with_growth(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``nav``, the value of an initial investment of 1, and ``acc_return``, the cumulative return in percent."""
    nav_df = returns.withColumn(
        "nav", F.exp(F.sum("log_return").over(cumulative_window(*keys)))
    )
    return nav_df.withColumn("acc_return", (F.col("nav") - 1) * 100)
