"""Pairwise computation within groups of any size, without materializing the pairs in a self-join.

Each group is split into blocks. A tile pairs two blocks, or one block with itself, and every pair of
rows in the group belongs to exactly one tile. A tile's pairs exist only as an in-memory matrix, and
only qualifying pairs are emitted. Larger groups therefore produce more tiles, not larger ones.

Blocks are shuffled in bundles. A task receives two bundles once and processes all tiles between them,
so a row is replicated once per bundle in its group rather than once per block. The bundle count is
capped at what is needed to saturate the cluster, which keeps shuffle size linear in the row count.
Tasks spill reused blocks to a temporary file, so memory usage does not grow with bundle size.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.session import repartition_for_compute

BLOCK_SIZE = 512
BLOCKS_PER_BUNDLE = 12

_SPILL_THRESHOLD_BYTES = 8 << 20
_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Tile(NamedTuple):
    """A tile's ``rows`` sorted by id, with the row indices of its ``left`` and ``right`` blocks."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    @property
    def on_diagonal(self) -> bool:
        """Whether both sides are the same block."""
        return self.left is self.right

    def once(self, mask: np.ndarray) -> np.ndarray:
        """Return the left-by-right mask with duplicate pairs and self-pairs removed."""
        return np.triu(mask, 1) if self.on_diagonal else mask

    def pairs(
        self, mask: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Return the cell and the lower and higher row index of each unique pair in a left-by-right mask."""
        cells = np.nonzero(self.once(mask))
        left = self.left[cells[0]]
        right = self.right[cells[1]]
        return cells, np.minimum(left, right), np.maximum(left, right)


def with_block_count(
    df: DataFrame, group_cols: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add each group's block count as ``n_blocks`` and drop single-row groups."""
    group_sizes = df.groupBy(*group_cols).count().where("count > 1")
    return df.join(
        group_sizes.select(
            *group_cols, F.ceil(F.col("count") / block_size).alias("n_blocks")
        ),
        list(group_cols),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to less than one block of series for actions run in this context.

    A default-sized batch holds thousands of packed series and stays in memory while any of them is referenced.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key_values, batch)`` for each group of consecutive rows with equal ``keys``."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            codes = np.array(
                [
                    batch[key].dictionary_encode("encode").indices.to_numpy()
                    for key in keys
                ]
            )
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            key_values = zip(
                *(batch[key].take(starts).to_pylist() for key in keys), strict=True
            )
            yield from zip(
                key_values,
                (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
                strict=True,
            )

    for key_values, slices in groupby(iter_slices(), itemgetter(0)):
        yield key_values, pa.concat_batches([batch_slice for _, batch_slice in slices])


def _build_tile(left: pa.RecordBatch, right: pa.RecordBatch, id_col: str) -> Tile:
    rows = pa.Table.from_batches([left, right])
    order = pc.sort_indices(rows[id_col]).to_numpy()
    return Tile(
        rows.take(order),
        np.flatnonzero(order < len(left)),
        np.flatnonzero(order >= len(left)),
    )


def _iter_tiles(
    blocks: Iterator[pa.RecordBatch], id_col: str, low_bundle: int, high_bundle: int
) -> Iterator[Tile]:
    """Yield all tiles between two bundles. Expects each block sorted by id and the low bundle's blocks first."""
    with SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES) as spill_file:
        serialized_sizes = []
        for block in blocks:
            bundle = block["bundle"][0].as_py()
            if low_bundle == high_bundle:
                row_indices = np.arange(len(block))
                yield Tile(pa.Table.from_batches([block]), row_indices, row_indices)
            if bundle == high_bundle:
                spill_file.seek(0)
                for size in serialized_sizes:
                    yield _build_tile(
                        pa.ipc.read_record_batch(spill_file.read(size), block.schema),
                        block,
                        id_col,
                    )
            if bundle == low_bundle:
                serialized_sizes.append(spill_file.write(block.serialize()))


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    tile_func: Callable[[Tile], Mapping],
    schema: str,
    block: Column | None = None,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``tile_func`` to every tile and add ``group_cols`` to its output.

    ``df`` must have one row per group and ``id_col`` value, with the group's ``n_blocks``. ``block`` is
    each row's zero-based block index and defaults to hash partitioning by id. ``tile_func`` returns the
    columns in ``schema``, or an empty mapping. The results of all tiles between two bundles are passed
    through ``combine`` within the task before they are emitted.
    """
    output_schema = StructType(
        [*df.select(*group_cols).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    partition_cols = [*group_cols, "low_bundle", "high_bundle"]

    def process_tiles(
        tiles: Iterator[Tile], group_values: Sequence
    ) -> Iterator[pa.RecordBatch]:
        for columns in filter(None, map(tile_func, tiles)):
            n_rows = len(next(iter(columns.values())))
            group_arrays = {
                name: pa.repeat(value, n_rows)
                for name, value in zip(group_cols, group_values, strict=True)
            }
            yield from pa.table({**group_arrays, **columns}, arrow_schema).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (*group_values, low, high), blocks in groupby(
            _iter_key_groups(batches, [*partition_cols, "block"]),
            lambda item: item[0][:-1],
        ):
            yield from combine(
                process_tiles(
                    _iter_tiles(map(itemgetter(1), blocks), id_col, low, high),
                    group_values,
                )
            )

    # Cap the bundle count at roughly one bundle pair per core.
    max_bundles = math.ceil(
        math.sqrt(2 * df.sparkSession.sparkContext.defaultParallelism)
    )
    n_bundles = F.least(
        F.ceil(F.col("n_blocks") / BLOCKS_PER_BUNDLE), F.lit(max_bundles)
    )
    replicated = (
        df.withColumn(
            "block",
            (F.pmod(F.xxhash64(id_col), "n_blocks") if block is None else block).cast(
                "int"
            ),
        )
        .withColumn("bundle", F.col("block") % n_bundles)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_bundles - 1)))
        .withColumns(
            {
                "low_bundle": F.least("bundle", "other"),
                "high_bundle": F.greatest("bundle", "other"),
            }
        )
        .drop("n_blocks", "other")
    )
    return (
        repartition_for_compute(replicated, *partition_cols)
        .sortWithinPartitions(*partition_cols, "bundle", "block", id_col)
        .mapInArrow(process_partition, output_schema)
    )
