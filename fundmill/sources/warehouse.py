"""Warehouse tables maintained by a refresh, stored under one root folder."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.session import run_concurrently
from fundmill.sources.filesystem import qualify_path, read_text_file, write_text_file
from fundmill.sources.rate_files import REJECTED_RATE_FILES_SCHEMA
from fundmill.sources.stored_table import (
    StoredTable,
    partition_by_column,
    partition_by_month,
    single_partition,
)
from fundmill.sources.tables import SCHEMAS

PRICES_SCHEMA = "cnpj string, ref_date date, quota double, source_file string"
RATES_SCHEMA = "ref_date date, cdi double, d_factor double"
REJECTED_LINES_SCHEMA = (
    "file_name string, published_at timestamp_ntz, piece_id bigint, member_pos int, line_no bigint, "
    "reason string, line string"
)
LOAD_LOG_SCHEMA = "run_at timestamp_ntz, file_name string, published_at timestamp_ntz, months_replaced bigint, rows_written bigint"


class Warehouse:
    """The register, price, rate and index tables, plus the file manifest, quarantine tables and load log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.register = StoredTable(
            spark, f"{path}/register", SCHEMAS["fund_register"], [single_partition()]
        )
        # Partition by month because the publisher restates whole months. Sorting within a partition
        # lets queries for a few funds skip row groups.
        self.prices = StoredTable(
            spark,
            f"{path}/prices",
            PRICES_SCHEMA,
            [partition_by_month()],
            sort_by=["cnpj", "ref_date"],
        )
        self.rates = StoredTable(spark, f"{path}/rates", RATES_SCHEMA)
        self.index = StoredTable(
            spark, f"{path}/index", SCHEMAS["index_prices"], [single_partition()]
        )
        self.manifest = StoredTable(spark, f"{path}/manifest", SCHEMAS["loaded_files"])
        self.load_log = StoredTable(spark, f"{path}/load_log", LOAD_LOG_SCHEMA)
        self.rejected_lines = StoredTable(
            spark,
            f"{path}/quarantine/lines",
            REJECTED_LINES_SCHEMA,
            [partition_by_column("file_name")],
        )
        self.rejected_rate_files = StoredTable(
            spark, f"{path}/quarantine/rate_files", REJECTED_RATE_FILES_SCHEMA
        )

    def prices_in(self, months: Iterable[int]) -> DataFrame:
        """Read prices for the given months (yyyyMM), pruning all other partitions."""
        return self.prices.read(F.col("ym").isin(list(months)))

    def prices_around(self, start: date, end: date) -> DataFrame:
        """Read prices for whole months, from the month of ``start`` through the month of ``end``."""
        return self.prices.read(
            F.col("ym").between(month_key(F.lit(start)), month_key(F.lit(end)))
        )

    def create_missing_tables(self) -> None:
        """Create the register, prices, rates and manifest tables if they do not exist."""
        tables = (self.register, self.prices, self.rates, self.manifest)
        run_concurrently(self.spark, *(table.create for table in tables))

    def landing_path(self) -> str:
        """Return the landing path of the last full refresh, or an empty string if none has run."""
        return read_text_file(self.spark, f"{self.path}/landing.txt")

    def remember_landing(self, path: str) -> None:
        """Save the landing path so other jobs on this warehouse can locate the source files."""
        path = qualify_path(self.spark, path)
        if self.landing_path() != path:
            write_text_file(self.spark, f"{self.path}/landing.txt", path)

    def record_files(self, entries: DataFrame) -> None:
        """Upsert manifest entries. Writes are append-only, so a failed write cannot lose older entries."""
        self.manifest.append(entries)

    def loaded_files(self) -> DataFrame:
        """Return the latest manifest entry per file. A file is only reloaded for a later ``last_modified``."""
        return (
            self.manifest.read()
            .groupBy("file_name")
            .agg(F.max("last_modified").alias("last_modified"))
        )
