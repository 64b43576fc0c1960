"""Test benchmark decontamination against a brute-force n-gram matching reference."""

import pytest
from pyspark.sql import functions as F

from fundmill.llm.decontamination import (
    BROADCAST_THRESHOLD_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_contamination,
    generate_text,
    with_passthrough_values,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [
    (10, generate_text(14)),
    (9, generate_text(11)),
    (9, generate_text(11)),
    (2, "Où est, CAFÉ?"),
    (None, "nameless"),
    (3, None),
    (4, "?! ..."),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"before {generate_text(9)} after"),
    (21, generate_text(10).upper().replace(" ", "_-\n")),
    (22, f"{generate_text(14)} between {generate_text(12)}"),
    (23, "Où est cafÉ"),
    (24, "où est café, OÙ EST CAFÉ"),
    (25, "Nameless"),
    (26, f"{generate_text(40_000, seed=5)} {generate_text(10)}"),
]


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).withColumn("words", F.lit(1))


def expand_spans(contamination_df) -> list[tuple]:
    return [
        (
            doc_id,
            n_words,
            n_hit,
            [n for span in spans for n in range(span["start"], span["stop"])],
            item_ids,
        )
        for doc_id, n_words, n_hit, item_ids, spans in collect_rows(contamination_df)
    ]


def expected_contamination() -> list[tuple]:
    return [
        (doc_id, n_words, len(hits), hits, item_ids)
        for doc_id, n_words, hits, item_ids in reference_contamination(
            set(ROWS), BENCHMARK_ITEMS
        )
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_broadcast_and_shuffle_joins_match_reference(
    spark, benchmark, broadcast_bytes, capsys
):
    contamination_df = find_contamination(
        documents(spark, ROWS), benchmark, broadcast_bytes=broadcast_bytes
    )
    contamination_df.explain()
    plan = capsys.readouterr().out
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )
    assert {row[0] for row in expected_contamination() if row[2]} == {
        21,
        22,
        23,
        25,
        26,
    }
    assert_same_rows(expand_spans(contamination_df), expected_contamination())


def test_hash_collisions_cause_no_false_positives(spark, benchmark, monkeypatch):
    original_hash = F.xxhash64

    def weak_hash(value):
        return (
            original_hash(value) if isinstance(value, str) else original_hash(value) % 2
        )

    monkeypatch.setattr(F, "xxhash64", weak_hash)
    assert_same_rows(
        expand_spans(find_contamination(documents(spark, ROWS), benchmark)),
        expected_contamination(),
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_rows = [row for row in ROWS if row[0] not in (21, 22, 23, 25, 26)]
    assert_same_rows(
        drop_contaminated(documents(spark, ROWS), benchmark),
        with_passthrough_values(clean_rows),
    )
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_span_removal_preserves_surrounding_text(spark, benchmark):
    rows = [
        (30, f"Keep THIS: {generate_text(12)}. And (nameless) this"),
        (31, generate_text(10)),
        (32, f"...{generate_text(10)}!"),
    ]
    expected = [(30, "Keep THIS: . And () this"), (31, ""), (32, "...!")]
    assert_same_rows(
        remove_contaminated_spans(documents(spark, EDGE_CASE_ROWS + rows), benchmark),
        with_passthrough_values(EDGE_CASE_ROWS + expected),
    )
