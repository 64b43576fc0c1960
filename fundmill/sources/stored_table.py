"""A partitioned Parquet table with retry-safe writes. Assumes a single writer at a time."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundmill.functions.dates import month_key
from fundmill.scratch import staged
from fundmill.sources.filesystem import (
    SUCCESS_MARKER,
    list_names,
    exists,
    has_committed_output,
    staging_folder,
)
from fundmill.sources.tables import create_local_dataframe


class Partition(NamedTuple):
    """A partition column and the expression that populates it on write."""

    name: str
    value: Column


def partition_by_month(date_column: str = "ref_date") -> Partition:
    """Partition by the month (``ym``) of a date column."""
    return Partition("ym", month_key(date_column))


def partition_by_year(date_column: str = "ref_date") -> Partition:
    """Partition by the year of a date column, for summaries too small to partition by month."""
    return Partition("year", F.year(date_column))


def partition_by_column(name: str) -> Partition:
    """Partition by an existing column of the data being written."""
    return Partition(name, F.col(name))


def single_partition() -> Partition:
    """Use one constant partition, so the whole table is replaced only after the new data is written."""
    return Partition("part", F.lit(0))


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table at ``path`` with a fixed ``schema``.

    Partition columns not in the schema are integers. They support partition pruning but are not returned.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Sequence[Partition] = ()
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return has_committed_output(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self._no_rows())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``predicate``. A missing table reads as empty."""
        df = self._read(self.path) if self.exists() else self._no_rows()
        return (df if predicate is None else df.filter(predicate)).select(
            *self._columns.names
        )

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a predicate that prunes a read to the top-level partitions ``df`` would be written to."""
        name, expression = self.partitions[0]
        return F.col(name).isin(
            [row[0] for row in df.select(expression).distinct().collect()]
        )

    def versions(self) -> dict:
        """Return a hash per top-level partition that changes whenever its files do. Reads no data columns."""
        if not self.exists():
            return {}
        name = self.partitions[0].name
        files = (
            self._read(self.path)
            .select(name, F.col("_metadata.file_name").alias("file"))
            .distinct()
        )
        return dict(files.groupBy(name).agg(F.bit_xor(F.xxhash64("file"))).collect())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        # With Hadoop's default attempt ID, the commit would also publish files left by a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).mode("append").options(**attempt_options).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        The old partitions stay in place until all new files are written. An unpartitioned
        table is replaced entirely.
        """
        self._overwrite(df, "dynamic")

    def replace_all(self, df: DataFrame) -> None:
        """Replace the contents of a `single_partition` table, even if ``df`` is empty."""
        with staged(df) as staged_df:
            if staged_df.isEmpty():
                self._overwrite(self._no_rows(), "static")
            else:
                self.overwrite(staged_df)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their existing rows.

        The merged data is written to a journal first. If a run fails while swapping partitions, the next
        call with the same ``label`` completes the swap from the journal, so no stored row is lost.
        ``merge_fn`` must be idempotent (safe to apply to its own output), and must leave at least
        one row in each partition.
        """
        journal_root = f"{self.path}/_journal"
        for name in list_names(self.spark, journal_root):
            if name.startswith(f"{label}.") and exists(
                self.spark, f"{journal_root}/{name}/{SUCCESS_MARKER}"
            ):
                self.overwrite(self._read(f"{journal_root}/{name}"))
                return
        if not self.exists():
            self.overwrite(merge_fn(self.read()))
            return
        merged = merge_fn(self.read(self.partitions_of(changes)))
        with staging_folder(self.spark, f"{journal_root}/{label}.") as journal_path:
            self._conform(merged).write.mode("append").parquet(journal_path)
            self.overwrite(self._read(journal_path))

    def upsert(self, df: DataFrame, keys: Sequence[str], label: str) -> None:
        """Upsert ``df`` using `merge`, replacing existing rows that match on ``keys``."""
        updates = df.select(*self._columns.names)
        self.merge(
            updates,
            lambda target: target.join(updates, list(keys), "left_anti").unionByName(
                updates
            ),
            label,
        )

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _stored_columns(self) -> StructType:
        extra_fields = [
            StructField(name, LongType())
            for name, _ in self.partitions
            if name not in self._columns.names
        ]
        return StructType([*self._columns, *extra_fields])

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self._stored_columns)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_columns).parquet(path)

    def _conform(self, df: DataFrame) -> DataFrame:
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self._stored_columns
        ]
        return df.withColumns(dict(self.partitions)).select(*typed_columns)

    def _overwrite(self, df: DataFrame, partition_mode: str) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", partition_mode
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [partition.name for partition in self.partitions]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced = self._conform(df).hint("rebalance", *partition_columns)
        if self.sort_by:
            rebalanced = rebalanced.sortWithinPartitions(
                *partition_columns, *self.sort_by
            )
        return rebalanced.write.partitionBy(*partition_columns)
