"""Peer group analytics: league tables, class benchmarks and market-wide studies.

Classes are skewed (one may hold a third of all funds), so no step sorts or collects a class in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_label, month_index, month_start
from fundmill.functions.finance import (
    MIN_VOLATILITY_PCT,
    ZERO_TOLERANCE_PCT,
    TRADING_DAYS,
    annualized_return_pct,
    annualized_volatility_pct,
    growth_pct,
    sharpe_ratio,
)
from fundmill.operators.calendar import filter_to_benchmark_dates
from fundmill.operators.order_statistics import (
    aggregate_with_median,
    rank_band,
    top_k,
    with_rank,
)
from fundmill.operators.performance import monthly_returns, yearly_returns
from fundmill.operators.register import UNCLASSIFIED, classified_funds
from fundmill.operators.returns import cumulative_window
from fundmill.scratch import materialize

LEAGUE_SIZE = 10
LEAGUE_MIN_COVERAGE_PCT = 90
MIN_RANKED_DAYS = 100
MOMENTUM_MONTHS = 6
# Inclusive upper bounds of the management fee in percent; any fee above them is 'high'.
FEE_BANDS = {"none": 0.0, "low": 0.5, "mid": 1.5}
PERCENTILES = (5, 25, 50, 75, 95)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000

ALL = "all"


def _with_class(df: DataFrame, register: DataFrame) -> DataFrame:
    return df.join(classified_funds(register).select("cnpj", "classe"), "cnpj")


def _ranking_order(score_col: str, decimals: int) -> list[Column]:
    """Order by descending score, then fund id. Rounding keeps floating-point noise from breaking ties."""
    return [F.round(score_col, decimals).desc(), F.asc("cnpj")]


def league_table(
    returns: DataFrame, register: DataFrame, rate_returns: DataFrame
) -> DataFrame:
    """Rank the top funds per class and year by Sharpe ratio against the rate, among those with enough date coverage."""
    rate_years = yearly_returns(rate_returns, []).select(
        "year",
        F.col("n_obs").alias("n_dates"),
        annualized_return_pct(F.col("log_sum"), F.col("n_obs")).alias("rate_pct"),
    )
    fund_years = (
        filter_to_benchmark_dates(returns, rate_returns)
        .groupBy("cnpj", F.year("ref_date").alias("year"))
        .agg(
            F.count("*").alias("n_obs"),
            F.sum("log_return").alias("log_sum"),
            annualized_volatility_pct(F.stddev_samp("log_return")).alias(
                "volatility_pct"
            ),
        )
    )
    eligible_funds = materialize(
        _with_class(fund_years, register)
        .join(F.broadcast(rate_years), "year")
        .filter(F.col("n_obs") * 100 >= F.col("n_dates") * LEAGUE_MIN_COVERAGE_PCT)
        .filter(F.col("volatility_pct") > MIN_VOLATILITY_PCT)
        .withColumn(
            "annualized_return_pct",
            annualized_return_pct(F.col("log_sum"), F.col("n_dates")),
        )
        .withColumn(
            "sharpe",
            sharpe_ratio(
                F.col("annualized_return_pct") - F.col("rate_pct"),
                F.col("volatility_pct"),
            ),
        )
    )
    group_cols = ["classe", "year"]
    return (
        top_k(eligible_funds, group_cols, _ranking_order("sharpe", 6), LEAGUE_SIZE)
        .join(
            eligible_funds.groupBy(*group_cols).agg(F.count("*").alias("n_peers")),
            group_cols,
        )
        .select(
            *group_cols,
            "rank",
            "cnpj",
            "sharpe",
            "annualized_return_pct",
            "volatility_pct",
            "n_peers",
        )
    )


def class_index(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the mean and median return per class and day, and a base-100 index that compounds the median."""
    class_returns = _with_class(returns, register).select(
        "classe", "ref_date", "log_return"
    )
    daily_stats = aggregate_with_median(
        class_returns,
        ["classe", "ref_date"],
        "log_return",
        F.avg("log_return").alias("mean"),
    )
    return daily_stats.select(
        "classe",
        "ref_date",
        F.col("n_values").alias("n_funds"),
        F.col("mean").alias("mean_log_return"),
        F.col("median").alias("median_log_return"),
        (F.exp(F.sum("median").over(cumulative_window("classe"))) * 100).alias("level"),
    )


def class_year_rollup(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate the yearly returns of registered funds by class and year, by class, by year and overall."""
    fund_years = (
        yearly_returns(returns)
        .withColumn(
            "is_first_year",
            F.col("year") == F.min("year").over(Window.partitionBy("cnpj")),
        )
        .join(register, "cnpj")
    )

    def build_grain_struct(grain: str, by_class: bool, by_year: bool) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            (
                F.coalesce("classe", F.lit(UNCLASSIFIED)) if by_class else F.lit(ALL)
            ).alias("class_name"),
            (F.col("year").cast("string") if by_year else F.lit(ALL)).alias("period"),
            # For grains that span all years, count a fund only in its first year to avoid a distinct count.
            (F.lit(True) if by_year else F.col("is_first_year")).alias(
                "counts_as_fund"
            ),
        )

    grains = F.array(
        build_grain_struct("class_year", by_class=True, by_year=True),
        build_grain_struct("class", by_class=True, by_year=False),
        build_grain_struct("year", by_class=False, by_year=True),
        build_grain_struct(ALL, by_class=False, by_year=False),
    )
    keys = ["grain", "class_name", "period"]
    rollup = aggregate_with_median(
        fund_years.select(F.inline(grains), "return_pct"),
        keys,
        "return_pct",
        F.count_if("counts_as_fund").alias("n_funds"),
        F.count_if(F.col("return_pct") < -ZERO_TOLERANCE_PCT).alias("n_losses"),
        F.min("return_pct").alias("min_pct"),
        F.max("return_pct").alias("max_pct"),
    )
    median_pct = F.col("median").alias("median_pct")
    return rollup.select(
        *keys, "n_funds", "n_values", "n_losses", median_pct, "min_pct", "max_pct"
    )


def quartile_transitions(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Compute year-over-year transitions between return quartiles within each class; 0 means unranked."""
    fund_years = _with_class(
        yearly_returns(returns).filter(F.col("n_obs") >= MIN_RANKED_DAYS), register
    )
    ranked = with_rank(
        fund_years.drop("n_obs", "return_pct"),
        ["classe", "year"],
        _ranking_order("log_sum", 9),
    )
    fund_window = Window.partitionBy("cnpj").orderBy("year")
    ranked_next_year = F.lead("year").over(fund_window) == F.col("year") + 1
    origin_cols = ["classe", "year", "from_quartile"]
    return (
        ranked.withColumn("from_quartile", rank_band(4))
        .withColumn(
            "to_quartile",
            F.when(
                ranked_next_year, F.lead("from_quartile").over(fund_window)
            ).otherwise(0),
        )
        .groupBy(*origin_cols, "to_quartile")
        .agg(F.count("*").alias("n_funds"))
        .withColumn("last_year", F.max("year").over(Window.partitionBy("classe")))
        .filter("year < last_year")
        .withColumn(
            "share",
            F.col("n_funds") / F.sum("n_funds").over(Window.partitionBy(*origin_cols)),
        )
        .drop("last_year")
    )


def fee_bands(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the median annualized return by class and fee structure, for funds with at least a year of history."""
    annualized_returns = (
        returns.groupBy("cnpj")
        .agg(
            F.count("*").alias("n_obs"),
            growth_pct(F.avg("log_return") * TRADING_DAYS).alias("yearly_pct"),
        )
        .filter(F.col("n_obs") >= TRADING_DAYS)
    )
    band = F.coalesce(
        *(
            F.when(F.col("taxa_adm") <= limit, name)
            for name, limit in FEE_BANDS.items()
        ),
        F.lit("high"),
    )
    funds = annualized_returns.join(classified_funds(register), "cnpj").select(
        "classe",
        band.alias("fee_band"),
        (F.col("taxa_perfm") > 0).alias("has_performance_fee"),
        "taxa_adm",
        "yearly_pct",
    )
    keys = ["classe", "fee_band", "has_performance_fee"]
    return aggregate_with_median(
        funds, keys, "yearly_pct", F.avg("taxa_adm").alias("mean_fee")
    ).select(
        *keys,
        F.col("n_values").alias("n_funds"),
        "mean_fee",
        F.col("median").alias("median_return_pct"),
    )


def survivorship_bias(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Compare the median monthly return of funds still registered, funds no longer registered, and all funds."""
    survivors = register.select("cnpj", F.lit("survivors").alias("fate"))
    cohorts = F.array(F.lit(ALL), F.coalesce("fate", F.lit("gone")))
    fund_months = monthly_returns(returns).join(survivors, "cnpj", "left")
    medians = aggregate_with_median(
        fund_months.select("month", F.explode(cohorts).alias("cohort"), "return_pct"),
        ["month", "cohort"],
        "return_pct",
    )

    def pivot_cohort(cohort: str, column: str) -> Column:
        return F.max(F.when(F.col("cohort") == cohort, F.col(column)))

    return medians.groupBy(month_label("month").alias("period")).agg(
        *(
            F.coalesce(pivot_cohort(cohort, "n_values"), F.lit(0)).alias(f"n_{cohort}")
            for cohort in ("survivors", "gone")
        ),
        *(
            pivot_cohort(cohort, "median").alias(f"{cohort}_pct")
            for cohort in (ALL, "survivors", "gone")
        ),
        (pivot_cohort("survivors", "median") - pivot_cohort(ALL, "median")).alias(
            "bias_pct"
        ),
    )


def momentum_quintiles(returns: DataFrame) -> DataFrame:
    """Compute the mean monthly return of each quintile of funds, ranked by their prior six-month return."""
    fund_months = materialize(monthly_returns(returns))
    fund_window = Window.partitionBy("cnpj").orderBy(month_index("month"))
    formation_window = fund_window.rangeBetween(1 - MOMENTUM_MONTHS, 0)
    holding_window = fund_window.rangeBetween(1, 1)
    holdings = (
        fund_months.select(
            "cnpj",
            F.add_months("month", 1).alias("held_in"),
            F.count("*").over(formation_window).alias("n_months"),
            F.sum("log_sum").over(formation_window).alias("momentum"),
            F.coalesce(F.sum("return_pct").over(holding_window), F.lit(0.0)).alias(
                "earned_pct"
            ),
        )
        .filter(F.col("n_months") == MOMENTUM_MONTHS)
        .filter(F.col("held_in") <= fund_months.agg(F.max("month")).scalar())
    )
    return (
        with_rank(holdings, ["held_in"], _ranking_order("momentum", 9))
        .groupBy(month_label("held_in").alias("period"), rank_band(5).alias("quintile"))
        .agg(F.count("*").alias("n_funds"), F.avg("earned_pct").alias("return_pct"))
    )


def return_quantiles(returns: DataFrame, register: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each class's daily returns, per month and over the full history."""
    quantiles = F.percentile_approx(
        "log_return", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        _with_class(returns, register)
        .withColumn("month", month_start())
        .groupingSets([["classe", "month"], ["classe"]], "classe", "month")
        .agg(F.count("*").alias("n_obs"), quantiles.alias("quantiles"))
        .select(
            "classe",
            F.coalesce(month_label("month"), F.lit(ALL)).alias("period"),
            "n_obs",
            *(
                F.col("quantiles")[index].alias(f"p{p:02d}")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )
