"""Monthly returns stored in the warehouse and updated incrementally when its prices change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.operators.monthly_book import (
    MONTHLY_RETURNS_KEY,
    MONTHLY_RETURNS_SCHEMA,
    apply_revisions,
    with_monthly_return,
    revisions,
    summarize_months,
)
from fundmill.sources.stored_table import (
    StoredTable,
    partition_by_column,
    partition_by_year,
)
from fundmill.sources.tables import create_local_dataframe
from fundmill.sources.warehouse import Warehouse

_ENTRY_TYPE = (
    "struct<n_obs bigint, first_price double, last_price double, return_pct double>"
)
_REVISIONS_SCHEMA = (
    f"cnpj string, month date, old {_ENTRY_TYPE}, new {_ENTRY_TYPE}, edition bigint"
)
_EDITIONS_SCHEMA = "edition bigint, months array<bigint>, versions array<bigint>"


class MonthlyReturnStore:
    """The monthly returns table, its revision log, and the version of each price month it reflects.

    Changes are detected from the stored prices rather than from what a run has loaded, so loads by other
    jobs are picked up too. Revisions are logged before they are applied and the edition is committed
    last, so the next run completes an interrupted one and reports its changes.
    """

    def __init__(self, warehouse: Warehouse):
        spark, path = warehouse.spark, warehouse.path
        self.warehouse = warehouse
        self.entries = StoredTable(
            spark,
            f"{path}/monthly_returns",
            MONTHLY_RETURNS_SCHEMA,
            [partition_by_year("month")],
        )
        self.revisions = StoredTable(
            spark,
            f"{path}/monthly_revisions",
            _REVISIONS_SCHEMA,
            [partition_by_column("edition")],
        )
        self.editions = StoredTable(spark, f"{path}/monthly_editions", _EDITIONS_SCHEMA)

    def open(self) -> None:
        """Initialize the monthly returns from all stored prices, unless already initialized."""
        if not self.editions.exists():
            self.entries.overwrite(
                with_monthly_return(summarize_months(self.warehouse.prices.read()))
            )
            self._record(0, self.warehouse.prices.versions())

    def revise(self) -> DataFrame:
        """Update the table and return the ``old`` and ``new`` values of each row changed since the last edition."""
        last_commit = self.editions.read().orderBy(F.desc("edition")).first()
        is_unreported = F.col("edition") > last_commit.edition
        (pending_edition,) = (
            self.revisions.read(is_unreported).agg(F.max("edition")).first()
        )
        if pending_edition:
            self._apply(pending_edition)

        edition = (pending_edition or last_commit.edition) + 1
        versions = self.warehouse.prices.versions()
        changed_months = {
            month
            for month, _ in versions.items()
            ^ zip(last_commit.months, last_commit.versions, strict=True)
        }
        existing = self.entries.read()
        recomputed = summarize_months(self.warehouse.prices_in(changed_months))
        changes = revisions(
            existing,
            existing.filter(~month_key("month").isin(changed_months)),
            recomputed,
        )
        self.revisions.overwrite(changes.withColumn("edition", F.lit(edition)))
        self._apply(edition)
        self._record(edition, versions)
        agg_exprs = F.min_by("old", "edition").alias("old"), F.max_by(
            "new", "edition"
        ).alias("new")
        return (
            self.revisions.read(is_unreported)
            .groupBy(*MONTHLY_RETURNS_KEY)
            .agg(*agg_exprs)
        )

    def _apply(self, edition: int) -> None:
        changes = self.revisions.read(F.col("edition") == edition)
        self.entries.merge(
            changes,
            lambda existing: apply_revisions(existing, changes),
            f"edition-{edition}",
        )

    def _record(self, edition: int, versions: dict[int, int]) -> None:
        row = (edition, list(versions), list(versions.values()))
        self.editions.append(
            create_local_dataframe(self.warehouse.spark, [row], _EDITIONS_SCHEMA)
        )
