"""Deduplication by key, keeping the last row.

Both functions use an aggregate instead of a row_number window. Partial aggregation combines duplicates
before the shuffle, so a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.scratch import materialize


def deduplicate_keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key, with the ``value_cols`` of the last row by ``order``, including nulls."""
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Keeping structs out of the aggregation buffer lets Spark use a hash aggregate and avoid a sort.
        return grouped.agg(
            *(F.max_by(name, order[0]).alias(name) for name in value_cols)
        )
    last_row = F.max(F.struct(*dict.fromkeys([*order, *value_cols]))).alias("last")
    return grouped.agg(last_row).select(*keys, *(f"last.{name}" for name in value_cols))


def mark_superseded(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], verdict: str
) -> DataFrame:
    """Among rows with a null ``verdict``, set it to 'superseded' on all but the last row per key."""
    is_unmarked = F.isnull(verdict)
    duplicate_keys = materialize(
        rows.filter(is_unmarked)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"), F.max(F.struct(*order)).alias("last_position")
        )
        .filter("n_rows > 1")
    )
    is_superseded = is_unmarked & (F.struct(*order) < F.col("last_position"))
    return (
        rows.join(duplicate_keys, list(keys), "left")
        .withColumn(
            verdict, F.when(is_superseded, "superseded").otherwise(F.col(verdict))
        )
        .select(*rows.columns)
    )
