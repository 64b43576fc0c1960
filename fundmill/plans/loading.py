"""Jobs that load published files into a warehouse.

The warehouse is located at ``output_dir``. Any missing table that a job requires is bootstrapped
from the flat table in the data directory. Only `first_load` skips this step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill import maintenance, refresh
from fundmill.functions.finance import INDEX_ID
from fundmill.market import Market
from fundmill.operators import monthly_book
from fundmill.preview import preview_refresh
from fundmill.reports import MarketReports
from fundmill.return_book import MonthlyReturnStore
from fundmill.scratch import new_scratch_path
from fundmill.sources.landing import TableLanding, open_landing
from fundmill.sources.tables import read_table
from fundmill.sources.warehouse import Warehouse

STORED_TABLES = ("fund_register", "quotas", "cdi_rates", "loaded_files")


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *adopted: str
) -> Warehouse:
    """Open the warehouse at ``output_dir``, bootstrapping any missing ``adopted`` tables from ``data_dir``."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    maintenance.bootstrap_warehouse(
        warehouse, **{name: read_table(spark, data_dir, name) for name in adopted}
    )
    return warehouse


def refresh_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored register with the operating, open-ended funds in the latest snapshot."""
    warehouse = open_warehouse(spark, data_dir, output_dir, "fund_register")
    refresh.refresh_register(open_landing(spark, data_dir), warehouse)
    return warehouse.register.read()


def refresh_quotas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new and restated price files, overwriting whole months, and return the stored prices."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, "fund_register", "quotas", "loaded_files"
    )
    refresh.refresh_prices(open_landing(spark, data_dir), warehouse)
    return warehouse.prices.read()


def refresh_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rates and their daily factors from files not yet loaded, and return the stored rates."""
    warehouse = open_warehouse(spark, data_dir, output_dir, "cdi_rates", "loaded_files")
    refresh.refresh_rates(open_landing(spark, data_dir), warehouse)
    return warehouse.rates.read()


def refresh_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily refresh of the register, prices and rates, and return a warehouse summary."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    refresh.refresh_warehouse(open_landing(spark, data_dir), warehouse)
    return maintenance.summarize(warehouse)


def first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the full published history into an empty warehouse, and return the stored prices."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    refresh.refresh_warehouse(open_landing(spark, data_dir), warehouse)
    return warehouse.prices.read()


def refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate two failures between data and manifest writes, complete the refresh, and audit the manifest."""
    path = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES).path
    for stop_after in (
        refresh.RefreshStep.PRICES_WRITTEN,
        refresh.RefreshStep.RATES_WRITTEN,
        None,
    ):
        refresh.refresh_warehouse(
            open_landing(spark, data_dir), Warehouse(spark, path), stop_after=stop_after
        )
    return maintenance.audit_manifest(Warehouse(spark, path))


def refresh_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay one refresh per listing snapshot in chronological order, and return the load log."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    for (fetched_at,) in sorted(
        read_table(spark, data_dir, "listings")
        .select("fetched_at")
        .distinct()
        .collect()
    ):
        refresh.refresh_warehouse(
            TableLanding(spark, data_dir, as_of=fetched_at),
            warehouse,
            run_at=fetched_at,
        )
    return warehouse.load_log.read()


def refresh_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the next refresh, reporting the files it would load and the prices each would change.

    A warehouse that has never been refreshed is first refreshed as of the earliest listing snapshot.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    if not warehouse.landing_path():
        (first_fetched_at,) = (
            read_table(spark, data_dir, "listings").agg(F.min("fetched_at")).first()
        )
        refresh.refresh_warehouse(
            TableLanding(spark, data_dir, as_of=first_fetched_at), warehouse
        )
    return preview_refresh(open_landing(spark, data_dir), warehouse)


def warehouse_index_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load index prices, refresh, and compare each fund's return with the index using only warehouse tables."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    refresh.refresh_index(read_table(spark, data_dir, "index_prices"), warehouse)
    refresh.refresh_warehouse(open_landing(spark, data_dir), warehouse)
    return MarketReports(Market(spark, warehouse.path)).versus_benchmark(INDEX_ID)


def refresh_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse from the landing zone, then compare every registered fund with both benchmarks."""
    warehouse = open_warehouse(spark, data_dir, output_dir, *STORED_TABLES)
    refresh.refresh_warehouse(open_landing(spark, data_dir), warehouse)
    return MarketReports(Market(spark, data_dir, warehouse.path)).details()


def backfill_new_funds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the published history of newly registered funds, and return the inserted rows."""
    warehouse = open_warehouse(spark, data_dir, output_dir, "quotas")
    return refresh.backfill(
        open_landing(spark, data_dir),
        warehouse,
        read_table(spark, data_dir, "fund_register"),
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the prices, update the stored monthly returns, and report those that changed materially."""
    warehouse = open_warehouse(
        spark, data_dir, output_dir, "fund_register", "quotas", "loaded_files"
    )
    return_store = MonthlyReturnStore(warehouse)
    return_store.open()
    refresh.refresh_prices(open_landing(spark, data_dir), warehouse)
    return monthly_book.filter_material_changes(return_store.revise())
