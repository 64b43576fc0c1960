"""Return, performance and comparison reports for the whole market, a single request or a batch of requests."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import (
    MIN_REPORT_DATE,
    MAX_REPORT_DATE,
    is_in_report_range,
)
from fundmill.functions.finance import BENCHMARK_IDS, INDEX_ID, RATE_ID
from fundmill.market import Market
from fundmill.operators import comparison, performance, returns
from fundmill.operators.calendar import join_assigned_benchmark, join_benchmark
from fundmill.operators.register import with_labels
from fundmill.operators.requests import (
    FUND_LOOKBACK_DAYS,
    MEMBER_KEY,
    compared_members,
    listed_members,
    unknown_benchmark_requests,
    apply_benchmark_lookback,
    windowed_returns,
    with_defaults,
)
from fundmill.scratch import staged
from fundmill.session import repartition_by_input_size
from fundmill.sources.tables import SCHEMAS, create_local_dataframe

_REQUEST_SERIES_KEY = ["request_id", "series_id"]


@dataclass(frozen=True)
class MarketReports:
    """Reports covering every fund over all dates. All are lazily evaluated."""

    market: Market

    def returns(self) -> DataFrame:
        """Compute the daily log return, NAV and cumulative percentage return of the funds, index and rate."""
        prices = returns.series_prices(
            self.market.prices, self.market.index_prices
        ).filter(is_in_report_range())
        # Accumulate before the union to reuse the partitioning from the funds' daily return calculation.
        price_growth, rate_growth = (
            returns.with_growth(daily_returns.drop("base_date"), ["series_id"])
            for daily_returns in (
                returns.price_returns(prices, "series_id"),
                self.market.rate_returns,
            )
        )
        return price_growth.unionByName(rate_growth)

    def performance_table(self) -> DataFrame:
        """Compute monthly percentage returns, with one row per fund and year."""
        table = with_labels(
            performance.performance_table(self.market.fund_returns),
            self.market.register,
            "cnpj",
        )
        return table.select("cnpj", "year", "label", *performance.MONTH_COLUMNS, "ytd")

    def accumulated_return(self) -> DataFrame:
        """Compute each fund's cumulative percentage return on its own observation dates."""
        acc_return = returns.cumulative_return_pct(["cnpj"]).alias("acc_return")
        return self.market.fund_returns.select("cnpj", "ref_date", acc_return)

    def versus_benchmark(self, benchmark: str = RATE_ID) -> DataFrame:
        """Compare each fund's cumulative return with the rate's or the index's on their common dates."""
        _check_benchmark(benchmark)
        benchmark_returns = (
            self.market.rate_returns
            if benchmark == RATE_ID
            else self.market.index_returns
        )
        return performance.versus_benchmark(
            join_benchmark(self.market.fund_returns, benchmark_returns)
        )

    def details(self) -> DataFrame:
        """Compute volatility, Sharpe ratio, annualized and total return of registered funds against both benchmarks."""
        metrics = comparison.screen_funds(
            self.market.register,
            self.market.fund_returns,
            self.market.benchmark_returns,
        )
        return metrics.select("benchmark_id", "series_id", "n_obs", *comparison.METRICS)


@dataclass(frozen=True)
class Reports:
    """Reports for requests that follow the ``report_requests`` schema. All are lazily evaluated.

    Create with `answer` for a table of requests, or with `ask` for a single request. Both filter
    the market's prices to those that the requests may need.
    """

    market: Market
    requests: DataFrame
    series: DataFrame
    benchmarks: DataFrame
    stored_panel: DataFrame | None = None

    @classmethod
    def _over(
        cls,
        market: Market,
        requests: DataFrame,
        prices: DataFrame,
        index_prices: DataFrame,
    ) -> "Reports":
        series = returns.series_returns(prices, market.rates, index_prices)
        return cls(
            market,
            requests,
            series,
            returns.benchmark_returns(market.rates, index_prices),
        )

    @classmethod
    def answer(cls, market: Market, requests: DataFrame) -> "Reports":
        """Build the reports for every row of ``requests``."""
        if market.warehouse:
            date_ranges = with_defaults(requests)
            start_date, end_date = date_ranges.agg(
                F.date_sub(F.min("start_date"), FUND_LOOKBACK_DAYS), F.max("end_date")
            ).first()
            prices = repartition_by_input_size(
                market.prices_between(
                    start_date or MIN_REPORT_DATE, end_date or MAX_REPORT_DATE
                ),
                "cnpj",
            )
        else:
            prices = returns.deduplicate_prices_by_fund(market.quotas)
        # If there are few enough ids to broadcast, Spark pushes this filter down to the scan.
        requested_ids = requests.select(F.explode("fund_ids").alias("cnpj")).distinct()
        return cls._over(
            market,
            requests,
            prices.join(requested_ids, "cnpj", "left_semi"),
            market.index_prices,
        )

    @classmethod
    def ask(
        cls,
        market: Market,
        fund_ids: str | Sequence[str],
        start: date | str | None = None,
        end: date | str | None = None,
        benchmark: str = RATE_ID,
        best_start_date: bool = False,
    ) -> "Reports":
        """Build the reports for the given funds, rate or index, reading only the prices their date range needs.

        ``start`` and ``end`` are inclusive; None or 'all' means unbounded. ``best_start_date``
        restricts a comparison to the dates on which every series has a return.
        """
        _check_benchmark(benchmark)
        ids = [fund_ids] if isinstance(fund_ids, str) else list(fund_ids)
        start_date = _as_date(start, MIN_REPORT_DATE)
        end_date = _as_date(end, MAX_REPORT_DATE)
        request = (1, None, ids, start_date, end_date, benchmark, best_start_date)
        prices = market.prices_between(
            start_date - timedelta(FUND_LOOKBACK_DAYS), end_date
        ).filter(F.col("cnpj").isin(ids))
        if INDEX_ID in (benchmark, *ids):
            index_prices = market.index_prices
        else:
            index_prices = create_local_dataframe(
                market.spark, [], SCHEMAS["index_prices"]
            )
        requests = create_local_dataframe(
            market.spark, [request], SCHEMAS["report_requests"]
        )
        return cls._over(market, requests, prices, index_prices)

    @contextmanager
    def sharing_returns(self) -> Iterator["Reports"]:
        """Yield a copy backed by materialized daily returns, so that reports inside the block can reuse them."""
        with staged(self.series) as series:
            yield replace(self, series=series)

    @contextmanager
    def sharing_panel(self) -> Iterator["Reports"]:
        """Yield a copy backed by a materialized panel, so that returns are joined to the requests only once."""
        with staged(self._tracked_panel()) as panel:
            yield replace(self, stored_panel=panel)

    def _tracked_panel(self) -> DataFrame:
        if self.stored_panel is not None:
            return self.stored_panel
        return comparison.build_cumulative_panel(
            comparison.build_aligned_panel(self.members, self.series, self.benchmarks)
        )

    @cached_property
    def listed_returns(self) -> DataFrame:
        """The daily returns of each requested series, on its own observation dates within the date range."""
        return windowed_returns(listed_members(self.requests), self.series)

    @cached_property
    def members(self) -> DataFrame:
        """The series in each comparison, including the benchmark."""
        return compared_members(self.requests)

    @cached_property
    def panel(self) -> DataFrame:
        """The observed daily returns used in each comparison."""
        if self.stored_panel is not None:
            return self.stored_panel.filter(F.isnotnull("log_return"))
        return comparison.build_observed_panel(
            self.members, self.series, self.benchmarks
        )

    def returns(self) -> DataFrame:
        """Compute the daily log return, NAV and cumulative percentage return of each requested series."""
        growth = returns.with_growth(self.listed_returns, MEMBER_KEY)
        return growth.select(
            *_REQUEST_SERIES_KEY, "ref_date", "log_return", "nav", "acc_return"
        )

    def performance_table(self) -> DataFrame:
        """Compute monthly percentage returns, with one row per requested series and year."""
        table = with_labels(
            performance.performance_table(self.listed_returns, MEMBER_KEY),
            self.market.register,
        )
        return table.select(
            *_REQUEST_SERIES_KEY, "year", "label", *performance.MONTH_COLUMNS, "ytd"
        )

    def versus_benchmark(self) -> DataFrame:
        """Compare each requested series' cumulative return with the benchmark's on their common dates."""
        joined = apply_benchmark_lookback(
            join_assigned_benchmark(self.listed_returns, self.benchmarks)
        )
        return performance.versus_benchmark(joined, MEMBER_KEY).select(
            *_REQUEST_SERIES_KEY, "ref_date", "fund_pct", "bench_pct", "above"
        )

    def details(self) -> DataFrame:
        """Compute volatility, Sharpe ratio, annualized and total return of each series in a comparison."""
        metrics = with_labels(
            comparison.details(self.members, self.panel), self.market.register
        )
        return metrics.select(
            *_REQUEST_SERIES_KEY, "label", "n_dates", "n_obs", *comparison.METRICS
        )

    def curves(self) -> DataFrame:
        """Compute each series' cumulative return on every date of its comparison."""
        return comparison.curves(self._tracked_panel())

    def correlations(self) -> DataFrame:
        """Compute the correlation matrix of each comparison, with one row per cell."""
        return comparison.correlations(self.members, self.panel)

    def rejected(self) -> DataFrame:
        """Return the requests excluded from comparisons because their benchmark is unknown."""
        return unknown_benchmark_requests(self.requests)


def _check_benchmark(benchmark: str) -> None:
    if benchmark not in BENCHMARK_IDS:
        raise ValueError(
            f"The benchmark must be one of {BENCHMARK_IDS}, not {benchmark!r}."
        )


def _as_date(bound: date | str | None, default: date) -> date:
    if bound in (None, "all"):
        return default
    return date.fromisoformat(bound) if isinstance(bound, str) else bound
