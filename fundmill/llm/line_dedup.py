"""Cross-document line deduplication for boilerplate such as menus and legal notices.

Only 128-bit line hashes are sorted. They are range-partitioned by hash *and* document, which spreads
very common lines over many tasks to avoid skew. The result is a small keep bitmap per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fundmill.llm.batches import split_balanced_ranges, get_bytes_and_offsets
from fundmill.llm.corpus import get_keyed_rows, get_keyed_texts, let, row_key
from fundmill.scratch import materialize, staged

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_LINE_SCHEMA = "high long, low long, doc_id long, text_hash long, line int"


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash (as two 64-bit halves), document and line number of each line key that meets ``min_length``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_balanced_ranges(
                get_bytes_and_offsets(batch["text"])[1]
            ):
                digests, rows, line_numbers = bytearray(), [], []
                for row, text in enumerate(
                    batch["text"][start:stop].to_pylist(), start
                ):
                    # On bytes, lower and strip only affect ASCII letters and ASCII whitespace.
                    for line_number, key in enumerate(
                        map(bytes.strip, text.lower().split(b"\n"))
                    ):
                        if (
                            len(key) >= 4 * min_length
                            or len(key.decode(errors="replace")) >= min_length
                        ):
                            digests += xxh3_128_digest(key)
                            rows.append(row)
                            line_numbers.append(line_number)
                high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                doc_columns = {
                    name: batch[name].take(pa.array(rows, pa.int32()))
                    for name in ("doc_id", "text_hash")
                }
                yield pa.record_batch(
                    {
                        "high": high,
                        "low": low,
                        **doc_columns,
                        "line": pa.array(line_numbers, pa.int32()),
                    }
                )

    texts = (
        get_keyed_texts(docs)
        .select("key.*", F.col("text").cast("binary"))
        .filter(F.col("doc_id").isNotNull())
    )
    return texts.mapInArrow(hash_lines, _LINE_SCHEMA)


def _mark_run_starts(batch: pa.RecordBatch, column_name: str) -> np.ndarray:
    values = batch[column_name].to_numpy()
    return np.concatenate([[True], values[1:] != values[:-1]])


def _stream_duplicate_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition once, yielding the lines to drop and the lines flagged ``undecided``.

    Only the first and last keys can span a partition boundary. Their first ``min_documents`` documents in
    this partition are undecided; lines in later documents are dropped regardless of adjacent partitions.
    """
    carryover, carryover_is_first_key = None, True
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        is_new_key = _mark_run_starts(rows, "high") | _mark_run_starts(rows, "low")
        key_index = np.cumsum(is_new_key) - 1
        doc_index = np.cumsum(is_new_key | _mark_run_starts(rows, "doc_id"))
        rank = doc_index - doc_index[is_new_key][key_index]
        n_documents = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_key))[key_index] + 1
        )
        is_carryover = (key_index == key_index[-1]) & (rank < min_documents)
        is_undecided = (
            carryover_is_first_key & (key_index == 0) & (rank < min_documents)
        )
        is_duplicate = (rank > 0) & (n_documents >= min_documents)
        yield rows.append_column("undecided", pa.array(is_undecided)).filter(
            ~is_carryover & (is_undecided | is_duplicate)
        )
        carryover = rows.filter(is_carryover)
        carryover_is_first_key = carryover_is_first_key and key_index[-1] == 0
    if carryover is not None:
        yield carryover.append_column("undecided", pa.repeat(True, len(carryover)))


def _run_length_encode(dropped_lines: Column) -> Column:
    next_lines = F.transform(dropped_lines, lambda line: line + 1)
    return F.sort_array(
        F.concat(
            F.array_except(dropped_lines, next_lines),
            F.array_except(next_lines, dropped_lines),
        )
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``key``, ``n_dropped`` and the keep bitmap, ``flips``, for each document with lines to drop.

    The bitmap is run-length encoded. It starts as "keep", and ``flips`` lists the zero-based line numbers
    at which it toggles: [2, 5] drops lines 2 to 4.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and
    A-Z lowercased. A key of at least ``min_length`` code points that occurs in at least ``min_documents``
    documents is kept only in the document with the largest id, which retains all of its occurrences.

    Rows that share an id count as one document. Rows with a null id are neither counted nor deduplicated.
    """
    sort_columns = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    # Range partitioning samples its input in an extra pass, so stage the hashes to avoid recomputing them.
    with staged(_hash_lines(docs, min_length)) as line_hashes:
        sorted_hashes = line_hashes.repartitionByRange(
            *sort_columns
        ).sortWithinPartitions(*sort_columns, "line")
        candidates = sorted_hashes.mapInArrow(
            lambda batches: _stream_duplicate_lines(batches, min_documents),
            f"{_LINE_SCHEMA}, undecided boolean",
        )
        with staged(candidates) as staged_candidates:
            # The window stays small: each partition contributes at most ``min_documents`` documents per key.
            key_window = Window.partitionBy("high", "low")
            boundary_duplicates = (
                staged_candidates.filter("undecided")
                .withColumn(
                    "rank", F.dense_rank().over(key_window.orderBy(sort_columns[-1]))
                )
                .withColumn("n_documents", F.max("rank").over(key_window))
                .filter((F.col("rank") > 1) & (F.col("n_documents") >= min_documents))
            )
            duplicates = staged_candidates.filter("NOT undecided").unionByName(
                boundary_duplicates.select(staged_candidates.columns)
            )
            grouped_by_row = duplicates.groupBy(
                row_key(F.col("doc_id"), F.col("text_hash")).alias("key")
            )
            dropped_lines = grouped_by_row.agg(F.collect_set("line").alias("lines"))
            return materialize(
                dropped_lines.select(
                    "key",
                    F.size("lines").alias("n_dropped"),
                    _run_length_encode(F.col("lines")).alias("flips"),
                )
            )


def _apply_keep_bitmap(text: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = F.coalesce(F.get("flips", 2 * run_index - 1), F.lit(0))
            return F.slice(
                lines,
                start + 1,
                F.coalesce(F.get("flips", 2 * run_index), F.size(lines)) - start,
            )

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.shiftright(F.size("flips"), 1)), slice_run
            )
        )

    return F.when(F.col("flips").isNull(), text).otherwise(
        F.concat_ws("\n", let(F.split(text, "\n"), filter_lines))
    )


def build_line_report(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text``; see `build_keep_bitmaps`.

    Null or empty text counts as one empty line. Duplicate rows are reported separately. Empty input returns no rows.
    """
    return (
        get_keyed_texts(docs)
        .join(bitmaps, "key", "left")
        .select(
            "key.doc_id",
            F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
            _apply_keep_bitmap(F.col("text")).alias("text"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from ``text``, preserving all rows and columns.

    Null text stays null. Text with every line dropped becomes an empty string.
    """
    docs_with_bitmaps = get_keyed_rows(docs).join(
        build_keep_bitmaps(docs, min_length, min_documents), "key", "left"
    )
    return docs_with_bitmaps.select(
        F.col("row")
        .withField("text", _apply_keep_bitmap(F.col("row.text")))
        .alias("row")
    ).select("row.*")
