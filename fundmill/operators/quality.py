"""Data quality checks for prices: duplicates, gaps, stale runs, jumps and active fund counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import (
    is_in_report_range,
    month_label,
    month_index,
    month_start,
)
from fundmill.functions.finance import finite_or_null, is_valid_price
from fundmill.operators.calendar import with_business_day_totals
from fundmill.operators.returns import date_window, valid_prices
from fundmill.operators.runs import aggregate_runs

MIN_STALE_RUN_LENGTH = 5
JUMP_RATIO = 1.5
REVERSION_TOLERANCE = 0.2
# 16,384 hashes per sketch: exact up to that many funds, with a standard error of 0.8% above it.
SKETCH_LOG_SIZE = 14


def compact_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate to the last row per fund and day, with counts of source rows and distinct values."""
    return (
        raw_prices.filter(F.isnotnull("ref_date"))
        .groupBy("cnpj", "ref_date")
        .agg(
            F.max_by("quota", "row_id").alias("quota"),
            F.count("*").alias("n_versions"),
            F.count_distinct("quota").alias("n_values"),
        )
    )


def compute_coverage(
    raw_prices: DataFrame, register: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count rows by outcome and business days without a price for each fund in the feed or register."""
    daily_prices = raw_prices.groupBy(
        "cnpj", F.when(is_in_report_range(), F.col("ref_date")).alias("ref_date")
    ).agg(F.count("*").alias("n_versions"), F.max_by("quota", "row_id").alias("quota"))
    has_date = F.isnotnull("ref_date")
    has_price = has_date & is_valid_price()
    days_through_date = F.when(has_price, F.col("business_days"))
    days_before_date = days_through_date - F.col("is_business_day")
    days_in_span = F.max(days_through_date) - F.min(days_before_date)
    fund_coverage = (
        with_business_day_totals(daily_prices, rates)
        .groupBy("cnpj")
        .agg(
            F.sum("n_versions").alias("n_rows"),
            F.sum(F.when(~has_date, F.col("n_versions"))).alias("n_undated"),
            F.sum(F.when(has_date, F.col("n_versions") - 1)).alias("n_superseded"),
            (F.count_if(has_date) - F.count_if(has_price)).alias("n_invalid"),
            F.count_if(has_price).alias("n_prices"),
            F.min(F.when(has_price, F.col("ref_date"))).alias("first_date"),
            F.max(F.when(has_price, F.col("ref_date"))).alias("last_date"),
            (days_in_span - F.sum(F.when(has_price, F.col("is_business_day")))).alias(
                "missing_days"
            ),
        )
    )
    registered_funds = register.select("cnpj", F.lit(True).alias("registered"))
    return registered_funds.join(fund_coverage, "cnpj", "full").fillna(False).fillna(0)


def find_price_gaps(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Find pairs of consecutive valid prices with missing business days between them."""
    fund_window = date_window("cnpj")
    days_between = (
        F.col("business_days")
        - F.col("is_business_day")
        - F.lag("business_days").over(fund_window)
    )
    return (
        with_business_day_totals(prices, rates)
        .select(
            "cnpj",
            F.lag("ref_date").over(fund_window).alias("before_date"),
            F.col("ref_date").alias("after_date"),
            days_between.alias("missing_days"),
            ((F.col("quota") / F.lag("quota").over(fund_window) - 1) * 100).alias(
                "change_pct"
            ),
        )
        .filter("missing_days > 0")
    )


def find_stale_runs(
    prices: DataFrame, min_run_length: int = MIN_STALE_RUN_LENGTH
) -> DataFrame:
    """Find runs of at least ``min_run_length`` equal valid prices; ``ongoing`` runs include the fund's latest."""
    flagged_df = prices.withColumn(
        "is_last", F.lead("ref_date").over(date_window("cnpj")).isNull()
    )
    runs = aggregate_runs(
        flagged_df,
        "quota",
        F.count("*").alias("n_prices"),
        F.bool_or("is_last").alias("ongoing"),
    )
    return runs.filter(F.col("n_prices") >= min_run_length).select(
        "cnpj", "first_date", "last_date", "n_prices", "quota", "ongoing"
    )


def _with_jumps(prices: DataFrame) -> DataFrame:
    """Add each valid price's ``ratio`` to the previous price and its jump ``kind``, or null if not a jump."""
    fund_window = date_window("cnpj")
    ratio = F.col("ratio")
    is_jump = (ratio > JUMP_RATIO) | (ratio < 1 / JUMP_RATIO)
    is_spike = is_jump & (
        F.abs(F.col("next_quota") / F.col("prev_quota") - 1) <= REVERSION_TOLERANCE
    )
    jump_kind = (
        F.when(F.lag(is_spike).over(fund_window), "rebound")
        .when(is_spike, "spike")
        .when(F.isnull("next_quota"), "unconfirmed")
        .otherwise("shift")
    )
    return (
        prices.withColumns(
            {
                "prev_quota": F.lag("quota").over(fund_window),
                "next_quota": F.lead("quota").over(fund_window),
            }
        )
        .withColumn("ratio", F.col("quota") / F.col("prev_quota"))
        .withColumn("kind", F.when(is_jump, jump_kind))
    )


def find_price_jumps(prices: DataFrame) -> DataFrame:
    """Find anomalous changes between valid prices and classify them by ``kind``.

    A 'spike' is reversed by the next price (the 'rebound') and suggests a data entry error. A 'shift'
    persists, as a unit split would. A jump in a fund's latest price is 'unconfirmed'.
    """
    jumps = _with_jumps(prices).filter(F.isnotnull("kind"))
    return jumps.select("cnpj", "ref_date", "quota", "prev_quota", "ratio", "kind")


def repair_prices(prices: DataFrame) -> DataFrame:
    """Back-adjust prices for splits and flag rows to drop with a ``reason`` of 'invalid' or 'spike'.

    Every shift from `find_price_jumps` is treated as a split or reverse split. ``factor`` is the product of
    all later shift ratios, so ``adjusted_quota`` is flat on the day of a shift and the latest price is unchanged.
    """
    following_window = (
        Window.partitionBy("cnpj")
        .orderBy(F.desc("ref_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.coalesce(
        F.product(F.when(F.col("kind") == "shift", F.col("ratio"))).over(
            following_window
        ),
        F.lit(1.0),
    )
    adjusted_df = (
        _with_jumps(valid_prices(prices))
        .withColumn("factor", finite_or_null(factor))
        .select(
            *prices.columns,
            "factor",
            finite_or_null(F.col("quota") * F.col("factor")).alias("adjusted_quota"),
            F.when(F.col("kind") == "spike", "spike").alias("reason"),
        )
    )
    invalid_df = prices.filter(
        is_in_report_range() & ~is_valid_price().eqNullSafe(True)
    ).withColumn("reason", F.lit("invalid"))
    return adjusted_df.unionByName(invalid_df, allowMissingColumns=True)


def estimate_active_funds(raw_prices: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct counts of funds with a valid price.

    The feed is scanned once to build one sketch per month. A theta sketch union depends only on the
    set of ids, so duplicate rows and row order do not affect the estimates.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("cnpj"), SKETCH_LOG_SIZE).alias("funds")
    monthly_sketches = (
        valid_prices(raw_prices)
        .groupBy(month_start().alias("month"))
        .agg(F.count("*").alias("n_rows"), sketch)
    )
    # An unpartitioned window is safe here: there is only one row per month.
    month_window = Window.orderBy(month_index("month"))

    def estimate_distinct(start_offset: int) -> Column:
        merged_sketch = F.theta_union_agg("funds", SKETCH_LOG_SIZE).over(
            month_window.rangeBetween(start_offset, 0)
        )
        return F.theta_sketch_estimate(merged_sketch)

    return monthly_sketches.select(
        month_label("month").alias("period"),
        "n_rows",
        estimate_distinct(0).alias("funds_month"),
        estimate_distinct(-11).alias("funds_12m"),
        estimate_distinct(Window.unboundedPreceding).alias("funds_ever"),
    )
