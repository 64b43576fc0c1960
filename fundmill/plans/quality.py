"""Data quality jobs for the stored prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.market import Market
from fundmill.operators import quality
from fundmill.scratch import new_scratch_path, staged
from fundmill.session import run_concurrently
from fundmill.sources.stored_table import StoredTable, partition_by_month
from fundmill.sources.tables import SCHEMAS

_REPAIRED_SCHEMA = (
    "cnpj string, ref_date date, quota double, factor double, adjusted_quota double"
)
_DROPPED_SCHEMA = "cnpj string, ref_date date, quota double, reason string"


def compact_quotas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw prices by fund and date and partition them by month; write null-date rows separately."""
    output_dir = output_dir or new_scratch_path(spark, "compacted")
    schema = "cnpj string, ref_date date, ym int, quota double, n_versions bigint, n_values bigint"
    compacted_table = StoredTable(
        spark,
        f"{output_dir}/compacted",
        schema,
        [partition_by_month()],
        sort_by=["cnpj", "ref_date"],
    )
    undated_table = StoredTable(spark, f"{output_dir}/undated", SCHEMAS["quotas"])
    quotas = Market(spark, data_dir).quotas
    run_concurrently(
        spark,
        lambda: compacted_table.overwrite(quality.compact_prices(quotas)),
        lambda: undated_table.overwrite(quotas.filter(F.isnull("ref_date"))),
    )
    return compacted_table.read()


def fund_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the register with prices, reporting each fund's date range, bad rows and missing business days."""
    market = Market(spark, data_dir)
    return quality.compute_coverage(market.quotas, market.register, market.rates)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more business days between a fund's valid prices."""
    market = Market(spark, data_dir)
    return quality.find_price_gaps(market.valid_prices, market.rates)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive unchanged prices, which understate a fund's volatility."""
    return quality.find_stale_runs(Market(spark, data_dir).valid_prices)


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible price moves, distinguishing one-day data entry errors from persistent level shifts."""
    return quality.find_price_jumps(Market(spark, data_dir).valid_prices)


def repaired_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned, split-adjusted prices for analysis, and quarantine data entry errors."""
    output_dir = output_dir or new_scratch_path(spark, "repaired")
    repaired_table = StoredTable(
        spark,
        f"{output_dir}/repaired_prices",
        _REPAIRED_SCHEMA,
        sort_by=["cnpj", "ref_date"],
    )
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine/prices", _DROPPED_SCHEMA
    )
    with staged(
        quality.repair_prices(Market(spark, data_dir).prices)
    ) as checked_prices:
        run_concurrently(
            spark,
            lambda: repaired_table.overwrite(checked_prices.filter(F.isnull("reason"))),
            lambda: quarantine_table.overwrite(
                checked_prices.filter(F.isnotnull("reason"))
            ),
        )
    return repaired_table.read()


def active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly, trailing-year and cumulative distinct counts of reporting funds."""
    return quality.estimate_active_funds(Market(spark, data_dir).quotas)
