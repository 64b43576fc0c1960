"""Incremental load of published files into the warehouse.

Parquet has no cross-table transactions. Instead, every data write is idempotent, and a file is
recorded in the manifest only after its data is written. A run interrupted at any point can
therefore be recovered by rerunning it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.operators import catalog, price_lines
from fundmill.operators.register import clean_register
from fundmill.operators.returns import with_rate_factor
from fundmill.scratch import materialize, staged
from fundmill.session import run_concurrently
from fundmill.sources.landing import PRICE_FILES, REGISTER_FILES, Landing
from fundmill.sources.pieces import UNREADABLE, Publication
from fundmill.sources.rate_files import scan_rate_files
from fundmill.sources.tables import SCHEMAS, create_local_dataframe
from fundmill.sources.warehouse import LOAD_LOG_SCHEMA, Warehouse


class RefreshStep(Enum):
    """Steps of a refresh, each marking a completed durable write."""

    REGISTER_WRITTEN = auto()
    PRICES_WRITTEN = auto()
    PRICES_RECORDED = auto()
    RATES_WRITTEN = auto()
    RATES_RECORDED = auto()


@dataclass(frozen=True)
class PriceLoad:
    """Result of a price load: the publications read, in load order, and each month's source file."""

    publications: list[Publication]
    month_sources: dict[int, str]


def refresh_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    stop_after: RefreshStep | None = None,
) -> None:
    """Refresh the register, the prices and the rates, in that order.

    If ``run_at`` is given, the price files are recorded in the load log with that timestamp.
    ``stop_after`` ends the run early, to test failure recovery.
    """
    for step in _run_steps(landing, warehouse, run_at):
        if step is stop_after:
            return


def _run_steps(
    landing: Landing, warehouse: Warehouse, run_at: datetime | None
) -> Iterator[RefreshStep]:
    warehouse.create_missing_tables()
    warehouse.remember_landing(landing.path)
    refresh_register(landing, warehouse)
    yield RefreshStep.REGISTER_WRITTEN
    price_load = write_prices(landing, warehouse)
    yield RefreshStep.PRICES_WRITTEN
    if run_at:
        log_price_load(price_load, warehouse, run_at)
    record_price_files(price_load, warehouse)
    yield RefreshStep.PRICES_RECORDED
    rate_files = write_rates(landing, warehouse)
    yield RefreshStep.RATES_WRITTEN
    record_rate_files(rate_files, warehouse)
    yield RefreshStep.RATES_RECORDED


def scan_latest_snapshot(landing: Landing) -> DataFrame | None:
    """Return the lines of the latest listed register snapshot, or None if there is none or it has not landed."""
    snapshot = catalog.get_landed_publications(
        catalog.get_latest_snapshot(landing.catalog()), landing.pieces(REGISTER_FILES)
    )
    return landing.scan(REGISTER_FILES, snapshot) if snapshot else None


def refresh_register(landing: Landing, warehouse: Warehouse) -> None:
    """Overwrite the register with the eligible funds from the latest snapshot, if it has landed."""
    snapshot = scan_latest_snapshot(landing)
    if snapshot is None:
        return
    unreadable = snapshot.filter(F.isnull("line_no")).withColumn(
        "reason", F.lit(UNREADABLE)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.register.replace_all(clean_register(snapshot)),
        lambda: warehouse.rejected_lines.overwrite(unreadable),
    )


def refresh_prices(landing: Landing, warehouse: Warehouse) -> None:
    """Load new and restated price files and record them in the manifest."""
    record_price_files(write_prices(landing, warehouse), warehouse)


def refresh_rates(landing: Landing, warehouse: Warehouse) -> None:
    """Load new rate files and record them in the manifest."""
    record_rate_files(write_rates(landing, warehouse), warehouse)


def refresh_index(index_prices: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the equity index. Its closing prices are adjusted, so they are published as a full history."""
    warehouse.index.replace_all(index_prices)


def find_changed_publications(
    landing: Landing, warehouse: Warehouse
) -> list[Publication]:
    """Return the landed price files that are new or restated, in load order."""
    changed_files = catalog.find_changed_files(
        catalog.get_price_entries(landing.catalog()), warehouse.loaded_files()
    )
    return catalog.get_landed_publications(changed_files, landing.pieces(PRICE_FILES))


def write_prices(landing: Landing, warehouse: Warehouse) -> PriceLoad:
    """Overwrite each affected month with the prices from the last-listed changed file that covers it.

    Only funds in the stored register are loaded. A removed fund loses its rows in the reloaded
    months, and a newly added fund gets only those months until `backfill` runs.
    """
    publications = find_changed_publications(landing, warehouse)
    if not publications:
        return PriceLoad([], {})

    register = warehouse.register.read()
    with staged(
        price_lines.with_parse_errors(landing.scan(PRICE_FILES, publications))
    ) as parsed_lines:
        valid_lines = parsed_lines.filter(F.isnull("reason"))
        month_sources = price_lines.month_sources(
            valid_lines, register, ["load_order", "file_name"]
        )
        prices = price_lines.resolve_month_prices(
            valid_lines, register, month_sources, ["quota"]
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.prices.overwrite(
                prices.withColumnRenamed("file_name", "source_file")
            ),
            lambda: warehouse.rejected_lines.overwrite(
                parsed_lines.filter(F.isnotnull("reason"))
            ),
        )
    return PriceLoad(
        publications, {row.ym: row.file_name for row in month_sources.collect()}
    )


def record_price_files(price_load: PriceLoad, warehouse: Warehouse) -> None:
    """Record every file that was read in the manifest, even if no month was loaded from it."""
    if price_load.publications:
        entries = [
            (name, published_at.date())
            for name, published_at in price_load.publications
        ]
        warehouse.record_files(
            create_local_dataframe(warehouse.spark, entries, SCHEMAS["loaded_files"])
        )


def log_price_load(
    price_load: PriceLoad, warehouse: Warehouse, run_at: datetime
) -> None:
    """Append each file's month and row counts to the load log, counting rows from the stored prices.

    Files that an interrupted attempt already logged for the same ``run_at`` are skipped.
    """
    if not price_load.publications:
        return
    row_count_by_month = dict(
        warehouse.prices_in(price_load.month_sources)
        .groupBy(month_key())
        .count()
        .collect()
    )
    entries = []
    for name, published_at in dict(price_load.publications).items():
        row_counts = [
            row_count_by_month[ym]
            for ym, source_file in price_load.month_sources.items()
            if source_file == name
        ]
        entries.append((run_at, name, published_at, len(row_counts), sum(row_counts)))
    log = warehouse.load_log
    log.append(
        create_local_dataframe(warehouse.spark, entries, LOAD_LOG_SCHEMA).join(
            log.read(), ["run_at", "file_name"], "left_anti"
        )
    )


def scan_new_rate_files(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Run `scan_rate_files` on the listed files that have landed but have not been loaded yet."""
    new_files = catalog.find_new_rate_files(
        landing.catalog(), warehouse.manifest.read()
    )
    # Safe to collect: a listing page has one name per day. Filtering by name avoids opening the other files.
    file_names = [row.file_name for row in new_files.collect()]
    return scan_rate_files(
        landing.rate_files().filter(F.col("file_name").isin(file_names))
    )


def write_rates(landing: Landing, warehouse: Warehouse) -> list[str]:
    """Append the rates from new files and return the loaded file names. Existing dates are never updated.

    Rejected files are left out of the manifest so that they are retried, in case they get fixed.
    """
    parsed_files = scan_new_rate_files(landing, warehouse)
    valid_files = parsed_files.filter(F.isnull("reason"))

    def append_valid_rates() -> list[str]:
        loaded_names = [
            row.file_name for row in valid_files.select("file_name").collect()
        ]
        if loaded_names:
            rates = valid_files.groupBy("ref_date").agg(
                F.min_by("cdi", "file_name").alias("cdi")
            )
            warehouse.rates.append(
                with_rate_factor(
                    rates.join(warehouse.rates.read(), "ref_date", "left_anti")
                )
            )
        return loaded_names

    loaded_names, _ = run_concurrently(
        warehouse.spark,
        append_valid_rates,
        lambda: warehouse.rejected_rate_files.overwrite(
            parsed_files.filter(F.isnotnull("reason"))
        ),
    )
    return loaded_names


def record_rate_files(file_names: list[str], warehouse: Warehouse) -> None:
    """Record loaded rate files in the manifest."""
    if file_names:
        entries = [(name, catalog.NEVER_LOADED_DATE) for name in file_names]
        warehouse.record_files(
            create_local_dataframe(warehouse.spark, entries, SCHEMAS["loaded_files"])
        )


def backfill(
    landing: Landing, warehouse: Warehouse, known_funds: DataFrame
) -> DataFrame:
    """Backfill the price history of funds that are in the latest snapshot but not in ``known_funds``.

    Reads all landed price files, regardless of the manifest. Existing rows are never updated.
    Returns the inserted rows.
    """
    stored_prices = warehouse.prices.read()
    snapshot, publications = run_concurrently(
        warehouse.spark,
        lambda: scan_latest_snapshot(landing),
        lambda: catalog.get_landed_publications(
            catalog.get_price_entries(landing.catalog()), landing.pieces(PRICE_FILES)
        ),
    )
    if snapshot is None or not publications:
        return stored_prices.limit(0)
    new_funds = materialize(
        clean_register(snapshot).select("cnpj").join(known_funds, "cnpj", "left_anti")
    )
    history = price_lines.resolve_fund_histories(
        landing.scan(PRICE_FILES, publications), new_funds
    )
    existing_history = stored_prices.join(new_funds, "cnpj", "left_semi")
    missing_history = materialize(
        history.join(existing_history, price_lines.PRICE_KEY, "left_anti")
    )
    warehouse.prices.append(missing_history)
    return missing_history
