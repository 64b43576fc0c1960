"""Packs each daily series into a single row of arrays for processing with NumPy.

Row size is bounded by the calendar, and a packed row is much cheaper to shuffle than one row per day.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_CELLS_PER_SLICE = 2_000_000


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "log_return",
    in_order: bool = False,
) -> DataFrame:
    """Collect ``days`` (since the Unix epoch) and ``values`` arrays per key, sorted by date only if ``in_order``."""
    grouped = df.groupBy(*keys)
    day = F.unix_date("ref_date")
    if not in_order:
        # Two primitive arrays have half the shuffle size of an array of structs. Both skip days with a null value.
        days = F.collect_list(F.when(F.isnotnull(value_col), day))
        return grouped.agg(
            days.alias("days"), F.collect_list(value_col).alias("values")
        )
    points = F.sort_array(
        F.collect_list(F.struct(day.alias("day"), F.col(value_col).alias("value")))
    ).alias("points")
    return grouped.agg(points).select(
        *keys, F.col("points.day").alias("days"), F.col("points.value").alias("values")
    )


def as_matrix(
    packed: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert packed series to a matrix with one row per series and NaN for missing days.

    Columns follow the sorted ``calendar``, which defaults to the union of days across all series.
    """
    days = pc.list_flatten(packed["days"]).to_numpy()
    rows = np.repeat(
        np.arange(packed.num_rows), pc.list_value_length(packed["days"]).to_numpy()
    )
    if calendar is None:
        offsets = days - days.min(initial=np.iinfo(days.dtype).max)
        is_observed = np.bincount(offsets) > 0
        columns = (is_observed.cumsum() - 1)[offsets]
        n_columns = is_observed.sum()
    else:
        columns = np.searchsorted(calendar, days)
        n_columns = len(calendar)
    matrix = np.full((packed.num_rows, n_columns), np.nan)
    matrix[rows, columns] = pc.list_flatten(packed["values"]).to_numpy()
    return matrix


def iter_matrix_slices(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of packed series with their `as_matrix` output, limiting the number of cells per slice."""
    rows_per_slice = max(1, _CELLS_PER_SLICE // max(1, len(calendar)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            yield batch_slice, as_matrix(batch_slice, calendar)


def map_series(
    packed: DataFrame, func: Callable[[np.ndarray], tuple | None], schema: str
) -> DataFrame:
    """Apply ``func`` to each fund's values to produce the ``schema`` columns; a None result drops the fund."""
    output_schema = StructType.fromDDL(f"cnpj string, {schema}")
    row_type = to_arrow_type(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (func(series.values.to_numpy()) for series in batch["values"])
            rows = [
                (cnpj, *row)
                for cnpj, row in zip(batch["cnpj"].to_pylist(), results, strict=True)
                if row
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return packed.select("cnpj", "values").mapInArrow(map_batches, output_schema)
