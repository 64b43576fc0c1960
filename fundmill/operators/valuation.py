"""As-of valuation of holdings, using the latest valid price on or before each date.

A price is effective until the fund's next price. Each price row derives the target dates that fall in
its validity interval, so these as-of lookups need no join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_index
from fundmill.functions.finance import growth_pct
from fundmill.operators.calendar import with_business_day_totals
from fundmill.operators.returns import date_window

HORIZON_MONTHS = [1, 3, 6, 12, 24, 36]
MIN_PAYMENTS = 12
DAYS_PER_YEAR = 365

_NEWTON_STEPS = 20
_RESIDUAL_LIMIT = 1e-11


def _last_fund_value(column: str) -> Column:
    return F.last(column).over(
        date_window("cnpj").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price and its age in days as of every month end in each fund's history."""
    next_date = F.lead("ref_date").over(date_window("cnpj"))
    month_end = F.last_day(F.add_months("ref_date", F.col("months_on")))
    return (
        prices.withColumn(
            "n_month_ends", F.coalesce(month_index(next_date) - month_index(), F.lit(1))
        )
        .filter("n_month_ends > 0")
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.col("n_month_ends") - 1))
        )
        .select(
            "cnpj",
            month_end.alias("month_end"),
            F.col("ref_date").alias("price_date"),
            "quota",
            F.datediff(month_end, "ref_date").alias("age_days"),
        )
    )


def trailing_returns(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each fund's trailing returns as of its last price, with the CDI return for the same periods."""
    price_intervals = with_business_day_totals(prices, rates).withColumns(
        {
            "next_date": F.lead("ref_date").over(date_window("cnpj")),
            "end_date": _last_fund_value("ref_date"),
            "return_pct": (_last_fund_value("quota") / F.col("quota") - 1) * 100,
            "cdi_pct": growth_pct(
                _last_fund_value("rate_accrued") - F.col("rate_accrued")
            ),
        }
    )
    horizon_start = F.add_months("end_date", -F.col("horizon_months"))
    return (
        price_intervals.withColumn("horizon_months", F.explode(F.lit(HORIZON_MONTHS)))
        .filter(
            (F.col("ref_date") <= horizon_start) & (horizon_start < F.col("next_date"))
        )
        .select(
            "cnpj",
            "horizon_months",
            F.col("ref_date").alias("base_date"),
            "end_date",
            "return_pct",
            "cdi_pct",
            F.try_divide(F.col("return_pct") * 100, "cdi_pct").alias("pct_of_cdi"),
        )
    )


def _solve_log_yield(years: Column, target_value: Column) -> Column:
    """Solve ``sum(exp(x * t)) = target_value`` for ``x``, over the positive holding periods ``t`` in ``years``.

    The log of the sum is convex and increasing in ``x``, so Newton's method converges from any initial
    guess. Returns null unless the solution reproduces ``target_value`` within tolerance.
    """

    def evaluate(x: Column, finish: Callable[[Column, Column], Column]) -> Column:
        def add_term(acc: Column, t: Column) -> Column:
            term = F.exp(x * t - F.log(target_value))
            return F.array(acc[0] + term, acc[1] + term * t)

        return F.aggregate(
            years, F.lit([0.0, 0.0]), add_term, lambda acc: finish(acc[0], acc[1])
        )

    def newton_step(x: Column, _: Column) -> Column:
        return evaluate(
            x,
            lambda ratio, derivative: x
            - F.log(ratio) * F.try_divide(ratio, derivative),
        )

    def check_convergence(x: Column) -> Column:
        return evaluate(
            x, lambda ratio, _: F.when(F.abs(ratio - 1) < _RESIDUAL_LIMIT, x)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)),
        F.lit(0.0),
        newton_step,
        check_convergence,
    )


def savings_plan_yield(prices: DataFrame) -> DataFrame:
    """Compute the annualized money-weighted return of investing 1 in each fund at its first price of every month."""
    previous_date = F.lag("ref_date").over(date_window("cnpj"))
    payments = prices.withColumns(
        {
            "pays": ~month_index(previous_date).eqNullSafe(month_index()),
            "end_date": _last_fund_value("ref_date"),
            "grown": _last_fund_value("quota") / F.col("quota"),
        }
    ).filter("pays")
    # A payment on the end date is worth 1 at any yield, so exclude it from both sides of the equation.
    is_before_end = F.col("ref_date") < F.col("end_date")
    plans = payments.groupBy("cnpj", "end_date").agg(
        F.count("*").alias("n_payments"),
        F.sum("grown").alias("final_value"),
        F.sum(F.when(is_before_end, F.col("grown"))).alias("invested_value"),
        F.collect_list(
            F.when(is_before_end, F.datediff("end_date", "ref_date") / DAYS_PER_YEAR)
        ).alias("years"),
    )
    yield_pct = growth_pct(_solve_log_yield(F.col("years"), F.col("invested_value")))
    return plans.filter(F.col("n_payments") >= MIN_PAYMENTS).select(
        "cnpj", "n_payments", "end_date", "final_value", yield_pct.alias("yield_pct")
    )
