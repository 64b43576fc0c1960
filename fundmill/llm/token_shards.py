"""A tokenized corpus stored as wavelet matrices, which can be read and searched in place.

    shards/   one zstd-compressed Parquet file per shard: its bit planes, their rank directory, and
              the ids and lengths of its documents
    parts/    the global token offset of each partition that wrote shards

Files are committed by Spark's writer, so task retries leave no orphan files. ``parts`` is
written last and marks the store as complete.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.llm.batches import (
    split_balanced_ranges,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from fundmill.llm.chunks import ChunkEncoder, make_library_encoder_getter
from fundmill.llm.corpus import null_to_empty
from fundmill.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 4 << 20

_END_OF_STORE = 2**63 - 1
_LOOKUPS_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_BATCH = 6 << 20
_TOKENS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary, ranks binary"

Document = tuple[int | None, np.ndarray]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, eos_id: int
) -> Iterator[Document]:
    for batch in batches:
        for start, stop in split_balanced_ranges(
            get_bytes_and_offsets(batch["text"])[1], _TEXT_BYTES_PER_BATCH
        ):
            ids, offsets = encoder.encode(batch["text"][start:stop])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield from zip(
                batch["doc_id"][start:stop].to_pylist(),
                np.split(ids, offsets[1:-1]),
                strict=True,
            )


def _group_into_shards(
    documents: Iterator[Document], shard_tokens: int
) -> Iterator[list[Document]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        if shard and n_tokens + len(ids) > shard_tokens:
            yield shard
            shard, n_tokens = [], 0
        shard.append((doc_id, ids))
        n_tokens += len(ids)
    if shard:
        yield shard


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize the documents, append ``eos_id`` to each, and write them in id order to the new directory ``path``.

    Each shard holds whole documents and at most ``shard_tokens`` tokens; a longer document gets its
    own shard. The texts are shuffled once, to range-partition them by id.

    A null or empty text is stored as just the EOS token. Null ids sort first. Rows with duplicate
    ids are all stored, ordered by text hash. Empty input produces an empty store.
    """
    get_encoder = make_library_encoder_getter(docs.sparkSession, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _group_into_shards(
            _encode_batches(batches, get_encoder(), eos_id), shard_tokens
        ):
            matrix = WaveletMatrix.build(np.concatenate([ids for _, ids in shard]))
            row = {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_tokens": [matrix.size],
                "doc_ids": pa.array(
                    [[doc_id for doc_id, _ in shard]], pa.list_(pa.int64())
                ),
                "lengths": [[len(ids) for _, ids in shard]],
                "planes": [matrix.planes.tobytes()],
                "ranks": [matrix.ranks.tobytes()],
            }
            yield pa.record_batch(row)
            offset += matrix.size

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    writer = shards.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(f"{path}/shards", compression="zstd")

    stored_shards = docs.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{path}/shards"
    )
    # This unpartitioned window only processes one row per shuffle partition.
    part_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts = (
        stored_shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("part", part_offset.alias("before"))
    )
    parts.write.parquet(f"{path}/parts")
    return TokenShards(docs.sparkSession, path)


def _iter_position_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    return (
        np.arange(offset, min(offset + _LOOKUPS_PER_BATCH, stop))
        for offset in range(start, stop, _LOOKUPS_PER_BATCH)
    )


class _Shard:
    """A shard loaded in a task, with the requested range clipped to the shard-local positions ``[low, high)``."""

    def __init__(self, row: pa.StructScalar, start: int, stop: int):
        n_tokens = row["n_tokens"].as_py()
        self.start = row["start"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.lengths = row["lengths"].values
        self.matrix = WaveletMatrix.from_buffers(
            n_tokens, row["planes"].as_buffer(), row["ranks"].as_buffer()
        )
        self.low = max(start - self.start, 0)
        self.high = max(min(stop - self.start, n_tokens), self.low)


class TokenShards:
    """Reader for a store written by `write_token_shards`. Positions are zero-based global token offsets.

    Queries run shard by shard in the tasks that scan the files, so bit planes are never shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._parts = spark.read.schema("part int, before long").parquet(
            f"{path}/parts"
        )

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        start: int = 0,
        stop: int = _END_OF_STORE,
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, query_fn(_Shard(row, start, stop)))

        shards = self._shards
        if (start, stop) != (0, _END_OF_STORE):
            # The filter on `part` is pushed down to the scan, which uses file statistics to skip all other shards.
            part_bounds = [
                F.zeroifnull(F.max(F.when(F.col("before") <= pos, F.col("part"))))
                for pos in (start, stop)
            ]
            shards = shards.filter(
                F.col("part").between(*self._parts.agg(*part_bounds).first())
            )
        # Safe to broadcast: there is one row per shuffle partition of the job that wrote the store.
        shards_with_start = shards.join(F.broadcast(self._parts), "part").withColumn(
            "start", F.col("before") + F.col("offset")
        )
        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return shards_with_start.filter(overlaps_range).mapInArrow(query_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, little-endian uint32)."""

        def read_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.matrix.unpack()
            offsets = lengths_to_offsets(shard.lengths.to_numpy())
            for batch_start, batch_stop in split_balanced_ranges(
                offsets, _TOKENS_PER_BATCH
            ):
                batch_offsets = offsets[batch_start : batch_stop + 1]
                yield {
                    "doc_id": shard.doc_ids[batch_start:batch_stop],
                    "start": shard.start + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(
                        ids[batch_offsets[0] : batch_offsets[-1]],
                        batch_offsets - batch_offsets[0],
                    ),
                }

        return self._ask(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            for positions in _iter_position_batches(shard.low, shard.high):
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        return self._ask(read_tokens, "position long, token long", start, stop)

    def count(
        self, tokens: Sequence[int], start: int = 0, stop: int = _END_OF_STORE
    ) -> DataFrame:
        """Return ``n_occurrences`` of each ``token`` in ``[start, stop)``, omitting tokens that do not occur."""
        query_tokens = np.unique(np.array(tokens, np.int64))

        def count_occurrences(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": query_tokens,
                "n": shard.matrix.count(query_tokens, shard.low, shard.high),
            }

        counts = self._ask(count_occurrences, "token long, n long", start, stop)
        return (
            counts.filter("n > 0")
            .groupBy("token")
            .agg(F.sum("n").alias("n_occurrences"))
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return every ``position`` of each ``token``, with its ``doc_id`` and ``offset`` within that document."""
        query_tokens = np.unique(np.array(tokens, np.int64))

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            offsets = lengths_to_offsets(shard.lengths.to_numpy())
            for token, n in zip(
                query_tokens.tolist(),
                shard.matrix.count(query_tokens, shard.low, shard.high),
                strict=True,
            ):
                for ordinals in _iter_position_batches(0, n):
                    positions = shard.matrix.locate(token, ordinals)
                    doc_indices = np.searchsorted(offsets, positions, "right") - 1
                    yield {
                        "token": np.full(len(positions), token),
                        "position": shard.start + positions,
                        "doc_id": shard.doc_ids.take(doc_indices),
                        "offset": positions - offsets[doc_indices],
                    }

        return self._ask(
            find_occurrences, "token long, position long, doc_id long, offset long"
        )
