"""Finding personal data. Every address, number and key here is made up for the test."""

import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundmill.llm.boosting import (
    fit_calibration,
    fit_forest,
    sigmoid,
    find_threshold_for_precision,
)
from fundmill.llm.pii import find_pii, fit_pii_model, redact_pii
from fundmill.llm.pii_examples import generate_synthetic_examples
from fundmill.llm.pii_spans import candidate_spans, certain_spans, find_candidate_lines
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    many_examples,
    reference_always_redacted_spans,
    generate_text,
    with_passthrough_values,
)
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *"a1@.+- ()_\né٣",
    "255",
    "256",
    "0007",
    "1.2",
    "x@y.z",
    "4111111111111111",
    "4111 1111",
    "+1 (555) 010",
]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model()


def detect_spans(spark, model, texts: list[str]) -> list[set[tuple]]:
    rows = sorted(
        collect_rows(find_pii(documents(spark, enumerate(texts)), model)),
        key=lambda row: row[0],
    )
    return [
        {(span["kind"], span["start"], span["end"]) for span in spans}
        for _, spans in rows
    ]


@many_examples
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    actual = [
        span
        for line in find_candidate_lines(text)
        for span in certain_spans(text, *line)
    ]
    assert sorted(actual) == sorted(reference_always_redacted_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "a.", "+1(", "1 ", "a:", "AB12", "(at)"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = f"@ 1 {unit * 100_000}"
    start_time = time.process_time()
    for detector in (certain_spans, candidate_spans):
        assert all(span.end <= len(text) for span in detector(text, 0, len(text)))
    assert time.process_time() - start_time < 20


def test_boosting_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = sigmoid(
        6 * ((features[:, 0] > 0.3) & (features[:, 1] > 0.5)) - 4 * features[:, 2]
    )
    labels = rng.random(len(true_probs)) < true_probs
    forest = fit_forest(features[:4000], labels[:4000], n_trees=20, depth=3)
    calibration_curve = fit_calibration(
        forest.margins(features[4000:8000]), labels[4000:8000]
    )
    predicted_probs = np.interp(forest.margins(features[8000:]), *calibration_curve)
    assert np.abs(predicted_probs - true_probs[8000:]).mean() < 0.04
    threshold = find_threshold_for_precision(predicted_probs, labels[8000:], 0.98)
    assert threshold > 0.5
    assert labels[8000:][predicted_probs >= threshold].mean() >= 0.98


def test_precision_and_recall_on_unseen_examples(spark, model):
    texts, ground_truth = zip(*generate_synthetic_examples(1500, seed=99), strict=True)
    predictions = detect_spans(spark, model, list(texts))
    true_positives = sum(
        len(predicted & set(expected))
        for predicted, expected in zip(predictions, ground_truth, strict=True)
    )
    rule_true_positives = sum(
        len({*reference_always_redacted_spans(text)} & {*expected})
        for text, expected in zip(texts, ground_truth, strict=True)
    )
    assert true_positives / sum(map(len, predictions)) > 0.92
    assert true_positives / sum(map(len, ground_truth)) > 0.95
    assert true_positives > 2 * rule_true_positives


def test_redaction_uses_format_and_context(spark, model):
    redactions = {
        "Please call me at 5550104477 tonight.": "Please call me at [PHONE] tonight.",
        "The desk answers on (555) 010-4477, daily.": "The desk answers on [PHONE], daily.",
        "😀 jo.doe [at] example [dot] org or jo@example.org": "😀 [EMAIL] or [EMAIL]",
        "Both 4111111111111111 5500005555555559 failed": "Both [CARD] [CARD] failed",
        'api_key = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"': 'api_key = "[SECRET]"',
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to [IBAN] today",
        "Seen from 2001:db8::8a2e:370:7334 and 192.0.2.7": "Seen from [IP] and [IP]",
        f"{generate_text(50_000)} jo@example.org": f"{generate_text(50_000)} [EMAIL]",
    }
    non_pii_texts = [
        "Your order number 5550104477 has shipped.",
        "Fixed in commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0 on 2021-03-14.",
        "Between 1998-2004 it grew to 1 250 000 people, or 3.1415926 times as many.",
        "Licensed under CC BY-NC 4.0. ISBN 978-3-161-48410-0",
    ]
    unchanged = [*EDGE_CASE_ROWS, *enumerate(non_pii_texts, 100)]
    result = redact_pii(
        documents(spark, [*unchanged, *enumerate(redactions, 200)]), model
    )
    assert_same_rows(
        result,
        with_passthrough_values([*unchanged, *enumerate(redactions.values(), 200)]),
    )


def test_edge_case_rows_return_empty_span_lists(spark, model):
    assert_same_rows(
        find_pii(documents(spark, EDGE_CASE_ROWS), model),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_custom_labels_affect_model_spans_but_not_rule_based_spans(spark):
    rows = [
        (text, [span._asdict() for span in spans if span.kind == "ssn"])
        for text, spans in generate_synthetic_examples(900)
    ]
    training_df = create_local_dataframe(
        spark, rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    custom_model = fit_pii_model(training_df, max_examples=700)
    (detected_spans,) = detect_spans(
        spark, custom_model, ["ssn: 123-45-6789, call (555) 010-4477 or jo@example.org"]
    )
    assert {kind for kind, *_ in detected_spans} == {"ssn", "email"}
