"""Cleaned market data shared by all reports."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.dates import is_in_report_range
from fundmill.operators import returns
from fundmill.operators.calendar import filter_to_benchmark_dates
from fundmill.session import repartition_by_input_size
from fundmill.sources.filesystem import exists
from fundmill.sources.landing import Landing, open_landing
from fundmill.sources.tables import read_table
from fundmill.sources.warehouse import Warehouse


class Market:
    """Access to fund prices, the fund register, CDI rates, the equity index and the derived daily returns.

    Reads from the warehouse at ``warehouse_dir`` (default: ``data_dir``) if one exists, and otherwise
    from the flat input tables. Input tables missing from ``data_dir`` fall back to the landing path
    of the warehouse's last refresh. Tables are loaded lazily.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        warehouse = Warehouse(spark, warehouse_dir or data_dir)
        self.warehouse = warehouse if warehouse.prices.exists() else None
        if warehouse_dir and not self.warehouse:
            raise FileNotFoundError(
                f"There is no warehouse at {warehouse_dir}; run a refresh first."
            )

    def _folder_of(self, name: str) -> str:
        if self.warehouse and not exists(self.spark, f"{self.data_dir}/{name}.parquet"):
            return self.warehouse.landing_path() or self.data_dir
        return self.data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self._folder_of(name), name)

    @cached_property
    def landing(self) -> Landing:
        """The landing zone for data received from the publishers."""
        return open_landing(self.spark, self._folder_of("listings"))

    @cached_property
    def loaded_files(self) -> DataFrame:
        """The manifest, with one row per file."""
        return (
            self.warehouse.loaded_files()
            if self.warehouse
            else self.table("loaded_files").distinct()
        )

    @cached_property
    def quotas(self) -> DataFrame:
        """All stored price rows with a ``row_id``, which is 0 for warehouse rows as they are already deduplicated."""
        if self.warehouse:
            return self.prices.select(F.lit(0).cast("long").alias("row_id"), "*")
        return self.table("quotas")

    @cached_property
    def prices(self) -> DataFrame:
        """One row per fund and day, including invalid prices. Only the flat table needs deduplication."""
        if self.warehouse:
            return self.warehouse.prices.read().drop("source_file")
        return returns.deduplicate_prices(self.table("quotas"))

    def prices_between(self, start: date, end: date) -> DataFrame:
        """Return `prices` from ``start`` to ``end`` inclusive, pruning warehouse months outside the range."""
        prices = (
            self.warehouse.prices_around(start, end).drop("source_file")
            if self.warehouse
            else self.prices
        )
        return prices.filter(F.col("ref_date").between(start, end))

    @cached_property
    def register(self) -> DataFrame:
        """One row per registered fund."""
        return (
            self.warehouse.register.read()
            if self.warehouse
            else self.table("fund_register")
        )

    @cached_property
    def rates(self) -> DataFrame:
        """The CDI rate (``cdi``) for each business day."""
        return (
            self.warehouse.rates.read()
            if self.warehouse
            else self.table("cdi_rates").distinct()
        )

    @cached_property
    def index_prices(self) -> DataFrame:
        """The equity index's closing price for each trading day."""
        is_in_warehouse = self.warehouse and self.warehouse.index.exists()
        return (
            self.warehouse.index.read()
            if is_in_warehouse
            else self.table("index_prices")
        )

    @cached_property
    def valid_prices(self) -> DataFrame:
        """Finite, positive prices within the reporting date range, partitioned by fund."""
        return repartition_by_input_size(returns.valid_prices(self.prices), "cnpj")

    @cached_property
    def fund_returns(self) -> DataFrame:
        """Daily log returns of all funds, including unregistered ones."""
        return returns.price_returns(
            repartition_by_input_size(self.prices.filter(is_in_report_range()), "cnpj")
        )

    @cached_property
    def business_day_returns(self) -> DataFrame:
        """Fund returns filtered to dates with a CDI rate."""
        return filter_to_benchmark_dates(self.fund_returns, self.rates)

    @cached_property
    def rate_returns(self) -> DataFrame:
        """Daily log returns of the CDI rate."""
        return returns.rate_returns(self.rates)

    @cached_property
    def index_returns(self) -> DataFrame:
        """Daily log returns of the equity index."""
        return returns.index_returns(self.index_prices.filter(is_in_report_range()))

    @cached_property
    def benchmark_returns(self) -> DataFrame:
        """Daily log returns of both benchmarks, identified by ``series_id``."""
        return returns.benchmark_returns(
            self.rates, self.index_prices.filter(is_in_report_range())
        )
