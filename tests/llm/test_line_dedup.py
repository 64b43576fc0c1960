"""Test line deduplication against an in-memory reference implementation."""

import random

import pytest

from fundmill.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    build_line_report,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_line_dedup,
    with_passthrough_values,
)
from tests.support import assert_same_rows, settings

BOILERPLATE_LINE = "This line is exactly forty letters long."


def test_dedup_applies_length_and_frequency_thresholds_and_keeps_max_doc_id(spark):
    short = "é" * 39
    rare = "a line of over forty letters in only four documents"
    accented = "É" + BOILERPLATE_LINE
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{short}\n{rare}\n{rare}\n{accented}"),
        (
            2,
            f"first\n \t{BOILERPLATE_LINE.upper()}\r\n{BOILERPLATE_LINE}\n{short}\n{rare}\n{accented}\n",
        ),
        (3, BOILERPLATE_LINE),
        (4, f"{short}\n{rare}\n{BOILERPLATE_LINE}\n{accented}\n{BOILERPLATE_LINE}"),
        (5, f"{short}\n{rare}\n\u00a0{BOILERPLATE_LINE}\n{accented}"),
        (9, f"{BOILERPLATE_LINE}\n{short}\n{BOILERPLATE_LINE}\n{accented.lower()}"),
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows))
    assert_same_rows(
        bitmaps.select("key.doc_id", "flips"),
        [(1, [0, 1]), (2, [1, 3]), (3, [0, 1]), (4, [2, 3, 4, 5])],
    )
    assert_same_rows(
        build_line_report(documents(spark, rows), bitmaps), reference_line_dedup(rows)
    )


@pytest.mark.parametrize(
    ("min_documents", "rows_per_batch"), [(5, 3), (2, 1000), (30, 7)]
)
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, min_documents, rows_per_batch
):
    rng = random.Random(min_documents)
    lines = [f"line {i}" for i in range(60)]
    weights = [1 / (i + 1) ** 1.3 for i in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, weights, k=4))) for doc_id in range(70)
    ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch),
    }
    with settings(spark, spark_conf):
        bitmaps = build_keep_bitmaps(documents(spark, rows), 1, min_documents)
    assert_same_rows(
        build_line_report(documents(spark, rows), bitmaps),
        reference_line_dedup(rows, 1, min_documents),
    )


def test_preserves_extra_columns_and_null_text_in_edge_case_rows(spark):
    long_text = "\n".join(BOILERPLATE_LINE if i % 2 else str(i) for i in range(60_000))
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"{text}\n{BOILERPLATE_LINE}") for doc_id, text in EDGE_CASE_ROWS),
        (8, long_text),
    ]
    deduped_texts = [row[-1] for row in reference_line_dedup(rows)]
    expected = [
        (doc_id, text and deduped)
        for (doc_id, text), deduped in zip(rows, deduped_texts, strict=True)
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)), with_passthrough_values(expected)
    )
