"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is a sorted array of the ``k`` smallest distinct hashes of a shingle set, truncated to 63
bits (Broder, "On the resemblance and containment of documents", 1997). A sketch shorter than ``k``
contains the entire set, so estimates from such sketches are exact. Sketches can only be merged or compared
if they were built with the same ``k`` and shingle length. A null sketch produces a null estimate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fundmill.llm.corpus import let, null_to_empty
from fundmill.llm.shingles import hash_shingles
from fundmill.operators.order_statistics import top_k

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def _bottom_k(text: bytes, k: int, shingle_words: int) -> np.ndarray:
    sketch = np.zeros(0, np.int64)
    for hashes in hash_shingles(text, shingle_words):
        merged = np.sort(np.concatenate([sketch, (hashes >> 1).view(np.int64)]))
        sketch = merged[np.concatenate([[True], merged[1:] != merged[:-1]])][:k].copy()
    return sketch


def sketch_each(
    *texts: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return an array with one sketch per column in ``texts``. Duplicate texts in a batch are sketched once.

    Long texts are sketched in chunks and merged. Null texts and texts with no words have an empty
    sketch; texts with fewer than ``shingle_words`` words have a single shingle.
    """

    def sketch_texts(text_lists: pa.Array) -> pa.Array:
        sketch_cache, sketches = {}, []
        for value in text_lists.flatten():
            text = value.as_py()
            digest = xxh3_128_digest(text)
            if digest not in sketch_cache:
                sketch_cache[digest] = _bottom_k(text, k, shingle_words)
            sketches.append(sketch_cache[digest])
        offsets = text_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], pa.array(sketches, pa.list_(pa.int64()))
        )

    return F.arrow_udf(sketch_texts, "array<array<long>>")(
        F.array(*(null_to_empty(text).cast("binary") for text in texts))
    )


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        (k - 1) * 2.0**63 / (F.get(sketch, k - 1) + 1.0)
    )


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in ``sketch`` that fall within the hash range covered by ``other``."""
    upper_bound = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return let(
        upper_bound,
        lambda max_hash: F.size(F.filter(sketch, lambda value: value <= max_hash)),
    )


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

    def estimate_jaccard(n_intersection: Column) -> Column:
        n_union = (
            _count_comparable_hashes(a, b, k)
            + _count_comparable_hashes(b, a, k)
            - n_intersection
        )
        return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
            F.try_divide(n_intersection, n_union)
        )

    return let(F.size(F.array_intersect(a, b)), estimate_jaccard)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``a`` that are also in ``b``. Returns 1 if ``a`` is empty.

    Returns null if ``b`` is so much larger that no hash of ``a`` falls in the range its sketch covers.
    """
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.try_divide(F.size(F.array_intersect(a, b)), _count_comparable_hashes(a, b, k))
    )


def sketch_to_string(sketch: Column) -> Column:
    """Serialize a sketch as a comma-separated string of hashes."""
    return F.concat_ws(",", sketch.cast("array<string>"))


def sketch_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` (see `sketch_each`) and estimated ``n_shingles`` per row, without a shuffle.

    Rows are sketched independently, including duplicates and rows with a null id. Empty input returns no rows.
    """
    sketched = docs.select(
        "doc_id",
        sketch_each("text", k=k, shingle_words=shingle_words)[0].alias("sketch"),
    )
    return sketched.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge_sketches_by_group(
    sketches: DataFrame, group_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` values in each group, e.g. the chunks of a document or all documents from a source.

    Returns ``group``, ``sketch`` and ``n_shingles``; null keys form their own group. Hashes are
    deduplicated globally, and each task emits only the ``k`` smallest per group.
    """
    hashes = sketches.select(
        F.col(group_col).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    smallest_hashes = top_k(hashes, ["group"], [F.col("hash").asc_nulls_last()], k)
    merged = smallest_hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.withColumn("n_shingles", estimate_distinct_count(F.col("sketch"), k))
