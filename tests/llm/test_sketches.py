"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundmill.llm import sketches
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, shingles
from tests.support import assert_same_rows, collect_rows


def reference_sketch(*texts: str | None, k: int = 128) -> list[int]:
    return sorted(
        {
            xxh64_intdigest(shingle.encode(), 42) >> 1
            for text in texts
            for shingle in shingles(text, 5)
        }
    )[:k]


def estimate_overlap_metrics(spark, pairs: list[tuple], k: int = 128) -> list[tuple]:
    sketch_pairs = create_local_dataframe(spark, pairs, "a string, b string").select(
        sketches.sketch_each("a", "b", k=k).alias("both")
    )
    a, b = F.col("both")[0], F.col("both")[1]
    union_size = sketches.estimate_distinct_count(sketches.merge(a, b, k), k)
    return collect_rows(
        sketch_pairs.select(
            sketches.resemblance(a, b, k), sketches.containment(a, b, k), union_size
        )
    )


def compute_exact_overlap_metrics(text_a: str, text_b: str) -> tuple:
    set_a = set(shingles(text_a, 5))
    set_b = set(shingles(text_b, 5))
    return (
        len(set_a & set_b) / len(set_a | set_b),
        len(set_a & set_b) / len(set_a),
        len(set_a | set_b),
    )


def test_sketches_match_reference_for_edge_case_and_long_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{generate_text(300)} " * 700 + generate_text(300, seed=1)),
    ]
    actual = sketches.sketch_documents(documents(spark, rows))
    assert_same_rows(
        actual.drop("n_shingles"),
        [(doc_id, reference_sketch(text)) for doc_id, text in rows],
    )


def test_resemblance_and_containment_are_exact_for_short_texts(spark):
    pairs = [
        (generate_text(100), generate_text(120)),
        (generate_text(120), f"{generate_text(60)} {generate_text(60, 1)}"),
        ("one two", "ONE  two"),
        ("a", "b"),
    ]
    assert estimate_overlap_metrics(spark, pairs) == [
        pytest.approx(compute_exact_overlap_metrics(*pair), rel=0.2) for pair in pairs
    ]
    assert [row[:2] for row in estimate_overlap_metrics(spark, pairs)] == [
        compute_exact_overlap_metrics(*pair)[:2] for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_tolerance(spark):
    pairs = [
        (
            generate_text(4000, seed),
            f"{generate_text(500 * seed, seed)} {generate_text(2000, 99)}",
        )
        for seed in range(9)
    ]
    for estimated, exact in zip(
        estimate_overlap_metrics(spark, pairs, k=512),
        (compute_exact_overlap_metrics(*pair) for pair in pairs),
        strict=True,
    ):
        assert estimated[:2] == pytest.approx(exact[:2], abs=0.07)
        assert estimated[2] == pytest.approx(exact[2], rel=0.15)


def test_null_and_blank_texts_match_each_other_and_are_contained_in_any_text(spark):
    assert estimate_overlap_metrics(spark, [(None, " "), ("", "a"), ("a", None)]) == [
        (1, 1, 0),
        (0, 1, 1),
        (0, 0, 1),
    ]


def test_merged_sketches_equal_sketch_of_union(spark):
    texts_by_doc_id = {
        1: [generate_text(200, seed % 5) for seed in range(30)],
        None: ["a b", None, "c d"],
        3: [None, ""],
    }
    rows = [
        (doc_id, text) for doc_id, texts in texts_by_doc_id.items() for text in texts
    ]
    merged = sketches.merge_sketches_by_group(
        sketches.sketch_documents(documents(spark, rows)), "doc_id"
    )
    assert_same_rows(
        merged.drop("n_shingles"),
        [
            (doc_id, reference_sketch(*texts))
            for doc_id, texts in texts_by_doc_id.items()
        ],
    )
