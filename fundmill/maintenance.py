"""Warehouse maintenance outside the refresh: bootstrapping from existing tables, reconciliation and auditing."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_label, month_start
from fundmill.functions.finance import finite_or_null
from fundmill.functions.formats import parse_compact_date
from fundmill.operators.returns import deduplicate_prices, with_rate_factor
from fundmill.session import run_concurrently
from fundmill.sources.listings import RATE_SUFFIX
from fundmill.sources.warehouse import Warehouse


def bootstrap_warehouse(
    warehouse: Warehouse,
    *,
    fund_register: DataFrame | None = None,
    quotas: DataFrame | None = None,
    cdi_rates: DataFrame | None = None,
    loaded_files: DataFrame | None = None,
    index_prices: DataFrame | None = None,
) -> None:
    """Initialize a warehouse from external flat tables. Existing warehouse tables are left unchanged."""
    imports = [
        (warehouse.register, fund_register, lambda df: df),
        (
            warehouse.prices,
            quotas,
            lambda df: deduplicate_prices(df).withColumn("source_file", F.lit(None)),
        ),
        (warehouse.rates, cdi_rates, lambda df: with_rate_factor(df.distinct())),
        (warehouse.manifest, loaded_files, lambda df: df.distinct()),
        (warehouse.index, index_prices, lambda df: df),
    ]
    writes = [
        partial(table.overwrite, transform(source_df))
        for table, source_df, transform in imports
        if source_df is not None and not table.exists()
    ]
    run_concurrently(warehouse.spark, *writes)


def summarize(warehouse: Warehouse) -> DataFrame:
    """Return row counts, fund counts and value checksums per table and month, for load reconciliation."""
    n_rows = F.count("*").alias("n_rows")
    n_funds = F.count_distinct("cnpj").alias("n_funds")
    null_month = F.lit(None).cast("date").alias("month")
    month = month_start().alias("month")
    fee_sum, quota_sum, rate_sum = (
        F.sum(finite_or_null(F.col(name))).alias("value_sum")
        for name in ("taxa_adm", "quota", "cdi")
    )
    totals_by_table = {
        "register": warehouse.register.read()
        .groupBy(null_month)
        .agg(n_rows, n_funds, fee_sum),
        "quotas": warehouse.prices.read()
        .groupBy(month)
        .agg(n_rows, n_funds, quota_sum),
        "rates": warehouse.rates.read().groupBy(month).agg(n_rows, rate_sum),
        "manifest": warehouse.loaded_files().groupBy(null_month).agg(n_rows),
    }
    labeled_totals = (
        totals.withColumn("table_name", F.lit(name))
        for name, totals in totals_by_table.items()
    )
    summary = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_totals
    )
    period = F.coalesce(month_label("month"), F.lit("all"))
    return summary.select(
        "table_name", period.alias("period"), "n_rows", "n_funds", "value_sum"
    )


def audit_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the manifest with ``stored_rows``, the number of price or rate rows stored for each file."""
    file_name = F.col("file_name")
    price_counts = (
        warehouse.prices.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("n_prices"))
    )
    rate_counts = (
        warehouse.rates.read().groupBy("ref_date").agg(F.count("*").alias("n_rates"))
    )
    stored_rows = F.when(file_name.endswith(RATE_SUFFIX), F.col("n_rates")).otherwise(
        F.col("n_prices")
    )
    return (
        warehouse.loaded_files()
        .withColumn("ref_date", parse_compact_date(file_name))
        .join(price_counts, file_name == F.col("source_file"), "left")
        .join(rate_counts, "ref_date", "left")
        .select(
            "file_name",
            "last_modified",
            F.coalesce(stored_rows, F.lit(0)).alias("stored_rows"),
        )
    )
