"""Dry run of the refresh: report what it would load and change without writing to the warehouse."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.operators import price_lines
from fundmill.operators.price_lines import PRICE_KEY
from fundmill.operators.register import clean_register
from fundmill.refresh import (
    find_changed_publications,
    scan_latest_snapshot,
    scan_new_rate_files,
)
from fundmill.scratch import materialize
from fundmill.sources.landing import PRICE_FILES, Landing
from fundmill.sources.tables import create_local_dataframe
from fundmill.sources.warehouse import Warehouse

_CHANGES_SCHEMA = "file_name string, months_replaced bigint, n_added bigint, n_removed bigint, n_changed bigint"
_COUNT_COLUMNS = ["months_replaced", "n_added", "n_removed", "n_changed"]


def _count_price_changes(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Compute `_COUNT_COLUMNS` for each price file that the next refresh would read."""
    publications = find_changed_publications(landing, warehouse)
    if not publications:
        return create_local_dataframe(warehouse.spark, [], _CHANGES_SCHEMA)
    snapshot = scan_latest_snapshot(landing)
    register = (
        warehouse.register.read()
        if snapshot is None
        else materialize(clean_register(snapshot).select("cnpj"))
    )
    lines = materialize(
        landing.scan(PRICE_FILES, publications).dropna(subset=PRICE_KEY).drop("line")
    )
    month_sources = price_lines.month_sources(
        lines, register, ["load_order", "file_name"]
    )
    file_by_month = dict(month_sources.select("ym", "file_name").collect())

    def select_quota_struct(prices: DataFrame, alias: str) -> DataFrame:
        return prices.select(*PRICE_KEY, F.struct("quota").alias(alias))

    old_prices = select_quota_struct(warehouse.prices_in(file_by_month), "old")
    new_prices = select_quota_struct(
        price_lines.resolve_month_prices(lines, register, month_sources, ["quota"]),
        "new",
    )
    is_changed = (
        F.isnotnull("old")
        & F.isnotnull("new")
        & ~F.col("old.quota").eqNullSafe(F.col("new.quota"))
    )
    change_counts = (
        old_prices.join(new_prices, PRICE_KEY, "full")
        .join(F.broadcast(month_sources), month_key() == F.col("ym"))
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("old")).alias("n_added"),
            F.count_if(F.isnull("new")).alias("n_removed"),
            F.count_if(is_changed).alias("n_changed"),
        )
    )
    month_counts = Counter(file_by_month.values())
    file_rows = {name: month_counts[name] for name, _ in publications}.items()
    files = create_local_dataframe(
        warehouse.spark, file_rows, "file_name string, months_replaced bigint"
    )
    return files.join(change_counts, "file_name", "left")


def preview_refresh(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """List the files the next refresh would load, with their status ('new' or 'restated') and manifest date.

    ``months_replaced`` counts the months a file would overwrite. ``n_added``, ``n_removed`` and ``n_changed``
    compare its prices with those stored for the same months. Only the files that would be loaded are read.
    """
    rate_files = (
        scan_new_rate_files(landing, warehouse)
        .filter(F.isnull("reason"))
        .select("file_name")
    )
    files = _count_price_changes(landing, warehouse).unionByName(
        rate_files, allowMissingColumns=True
    )
    status = (
        F.when(F.isnull("last_modified"), "new").otherwise("restated").alias("status")
    )
    files_with_manifest = files.join(warehouse.loaded_files(), "file_name", "left")
    # Materialize so that the result stays readable after the actual refresh has run.
    return materialize(
        files_with_manifest.select(
            "file_name", status, "last_modified", *_COUNT_COLUMNS
        ).fillna(0)
    )
