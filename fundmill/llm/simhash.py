"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code bucket keys.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints that
share a bucket key form candidate pairs, which are verified by Hamming distance. Each task emits only the
edges needed to preserve connectivity, and distributed connected components produces the final groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.llm.batches import make_batched_udf
from fundmill.llm.corpus import get_keyed_rows, get_keyed_texts, null_to_empty
from fundmill.llm.golay import (
    build_error_patterns,
    generate_fuzzy_keys,
    plan_hash_tables,
)
from fundmill.llm.shingles import hash_shingles
from fundmill.operators.graph import connected_components, label_components
from fundmill.operators.skew import salted_lookup
from fundmill.scratch import materialize, staged
from fundmill.session import repartition_for_compute

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512

_CELL_KEYS = ["bucket", "block_a", "block_b"]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in hash_shingles(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return 2 * bit_counts > n_shingles


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingle hashes, counting duplicates.

    Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        )
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return make_batched_udf(compute_fingerprints, "long")(
        null_to_empty(text).cast("binary")
    )


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    hash_tables = plan_hash_tables(max_distance)
    error_patterns = build_error_patterns()

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, key_fingerprints in generate_fuzzy_keys(
                batch["fingerprint"].to_numpy(), hash_tables, error_patterns
            ):
                yield pa.record_batch({"bucket": keys, "fingerprint": key_fingerprints})

    return fingerprints.mapInArrow(add_bucket_keys, "bucket long, fingerprint long")


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input so that no cell spans batches, yielding arrays of cell ids and fingerprints."""
    carryover = np.zeros((len(_CELL_KEYS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in (*_CELL_KEYS, "fingerprint")],
            ]
        )
        cell_ids = np.concatenate(
            [[0], np.cumsum((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))]
        )
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield cell_ids[:last_cell_start], rows[-1, :last_cell_start]
        carryover = rows[:, last_cell_start:]
    yield np.zeros(carryover.shape[1], np.int64), carryover[-1]


def _find_verified_edges(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify all pairs within each cell and link each fingerprint to the minimum of its local component."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    cell_ends = np.searchsorted(cell_ids, cell_ids, "right")
    rows = np.arange(len(cell_ids))
    offset = 1
    pairs = [np.zeros((2, 0), np.int32)]
    while len(rows := rows[rows + offset < cell_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        pairs.append(
            np.array([nodes[matched_rows], nodes[matched_rows + offset]], np.int32)
        )
        offset += 1
    roots = unique_fingerprints[
        label_components(*np.hstack(pairs), len(unique_fingerprints))
    ]
    return pa.record_batch({"id_a": unique_fingerprints, "id_b": roots}).filter(
        roots != unique_fingerprints
    )


def _find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``group``, the minimum fingerprint in its component.

    Buckets with more than ``block_size`` fingerprints are split into blocks of about that size, and each
    block pair is compared in its own cell. No task holds a whole skewed bucket, and no pair is skipped.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_verified_edges(*cell_batch, max_distance)
            for cell_batch in _rebatch_by_cell(batches)
        )

    buckets = _assign_buckets(repartition_for_compute(fingerprints), max_distance)
    block_counts = buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks")
    )
    with staged(block_counts.filter("n_blocks > 1")) as skewed_buckets:
        n_blocks = F.coalesce("n_blocks", F.lit(1))
        replicated = buckets.join(skewed_buckets, "bucket", "left").select(
            "bucket",
            "fingerprint",
            F.pmod(F.hash("fingerprint"), n_blocks).alias("own"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
        )
        block_cols = {
            "block_a": F.least("own", "other"),
            "block_b": F.greatest("own", "other"),
        }
        cells = (
            replicated.withColumns(block_cols)
            .drop("own", "other")
            .repartition(*_CELL_KEYS)
            .sortWithinPartitions(*_CELL_KEYS)
        )
        # There are far fewer edges than keys. Staged edges are read by fewer tasks, so each can merge more locally.
        with staged(
            cells.mapInArrow(verify_candidates, "id_a long, id_b long")
        ) as edges:
            return connected_components(edges).toDF("fingerprint", "group")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``group`` of each row."""
    fingerprints = materialize(
        get_keyed_texts(docs).select(
            "key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, block_size)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each ``key`` and ``fingerprint`` a ``group``: the minimum fingerprint in its connected component."""
    components = _find_fingerprint_components(
        fingerprints.select("fingerprint").distinct(), max_distance, block_size
    )
    grouped = salted_lookup(
        fingerprints.select("key", "fingerprint"), components, "fingerprint", "key"
    )
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def _select_representatives(grouped: DataFrame) -> DataFrame:
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    return grouped.groupBy("group").agg(
        min_key.alias("leader"), F.count("*").alias("component_size")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance`` (0 to 8).
    The component id is the smallest ``doc_id`` in the component, or null if all of its ids are null.
    ``block_size`` bounds the work per task and does not affect the result.

    Null texts and texts with no words share fingerprint 0. Duplicate rows are preserved, and sharing
    an id does not by itself link rows. Empty input returns no rows.
    """
    grouped = materialize(
        _group_documents(docs, shingle_words, max_distance, block_size)
    )
    representatives = _select_representatives(grouped).filter("component_size > 1")
    return salted_lookup(grouped, representatives, "group", "key").select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, with all its columns.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    representatives = _select_representatives(
        _group_documents(docs, shingle_words, max_distance, block_size)
    )
    # Representatives are unique, so the inner join only filters. Unlike a semi join, it lets the window reuse its shuffle.
    representative_rows = get_keyed_rows(docs).join(
        representatives.select(F.col("leader").alias("key")), "key"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        representative_rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
