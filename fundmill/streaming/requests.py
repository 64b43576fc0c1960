"""Streaming feed for report requests."""

from hashlib import sha256

from pyspark.sql import DataFrame

from fundmill.market import Market
from fundmill.operators.comparison import METRICS
from fundmill.operators.requests import compared_members
from fundmill.operators.returns import benchmark_returns, series_returns
from fundmill.reports import Reports
from fundmill.session import cached, run_concurrently
from fundmill.sources.stored_table import single_partition
from fundmill.sources.tables import SCHEMAS
from fundmill.streaming.feed import Feed, append_once, by_batch

_RETURNS_SCHEMA = "series_id string, ref_date date, log_return double, base_date date"
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)
_RESPONSES_SCHEMA = f"request_id bigint, series_id string, label string, n_dates bigint, n_obs bigint, {_METRICS_SCHEMA}"


class ComparisonFeed(Feed):
    """Processes each comparison request exactly once, using market data that is static while the feed runs.

    Daily returns are materialized by the first batch and recomputed only if the market's input files have changed.
    """

    def __init__(self, market: Market, output_dir: str):
        super().__init__(market.spark, output_dir)
        self.market = market
        self.derived = series_returns(market.prices, market.rates, market.index_prices)
        input_hash = sha256(
            repr(sorted(self.derived.inputFiles())).encode()
        ).hexdigest()
        self.series = self._table(
            f"returns/{input_hash}",
            _RETURNS_SCHEMA,
            single_partition(),
            sort_by=["series_id", "ref_date"],
        )
        self.answers = self._table("answers", _RESPONSES_SCHEMA, by_batch())
        self.rejected = self._table(
            "rejected_requests", SCHEMAS["report_requests"], by_batch()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.series.exists():
            self.series.overwrite(self.derived)
        with cached(batch):
            requested_series_ids = (
                compared_members(batch).select("series_id").distinct()
            )
            series = self.series.read().join(
                requested_series_ids, "series_id", "left_semi"
            )
            benchmarks = benchmark_returns(self.market.rates, self.market.index_prices)
            reports = Reports(self.market, batch, series, benchmarks)
            run_concurrently(
                self.spark,
                lambda: append_once(self.answers, reports.details(), batch_id),
                lambda: append_once(self.rejected, reports.rejected(), batch_id),
            )

    def result(self) -> DataFrame:
        return self.answers.read()
