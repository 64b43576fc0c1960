"""Detection and redaction of personally identifiable information (PII).

Rule-based matches are always redacted. In addition, high-recall patterns generate overlapping candidates,
which boosted trees score on format and context. Candidates whose calibrated probability meets the threshold
for their kind are also redacted. The model is shipped in the task closure; inference needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.batches import make_batched_udf
from fundmill.llm.boosting import (
    Forest,
    fit_calibration,
    fit_forest,
    find_threshold_for_precision,
)
from fundmill.llm.corpus import null_to_empty
from fundmill.llm.pii_examples import generate_synthetic_examples
from fundmill.llm.pii_spans import (
    KINDS,
    TRIGGER,
    Span,
    candidate_spans,
    certain_spans,
    extract_span_features,
    find_candidate_lines,
)

MAX_EXAMPLES = 4000
TARGET_PRECISION = 0.95

_SPANS_TYPE = "array<struct<kind string, start int, end int, certain boolean, probability double>>"
_SPAN_FIELDS = {
    "kind": "string",
    "start": "int32",
    "end": "int32",
    "certain": "bool",
    "probability": "float64",
}
_CANDIDATES_PER_BATCH = 4096
_N_TREES, _DEPTH = 60, 6


class Finding(NamedTuple):
    """A span to redact. Rule-based (``certain``) findings have probability 1."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


class PiiModel(NamedTuple):
    """Boosted trees, their margin-to-probability calibration curve, and a decision threshold per PII kind."""

    forest: Forest
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        return np.interp(self.forest.margins(features), *self.calibration)


def _build_training_data(
    examples: list[tuple[str, list[Span]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [
        (extract_span_features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for line in find_candidate_lines(text)
        for span in candidate_spans(text, *line)
    ]
    if not rows:
        raise ValueError(
            "The examples hold too few candidates to fit and calibrate a model."
        )
    features, labels, kinds = zip(*rows, strict=True)
    return np.array(features, float), np.array(labels), np.array(kinds)


def _fit(
    examples: Iterable[tuple[str, list[Span]]], target_precision: float
) -> PiiModel:
    examples = list(examples)
    calibration_set = examples[: len(examples) // 4]
    training_set = examples[len(examples) // 4 :]
    forest = fit_forest(*_build_training_data(training_set)[:2], _N_TREES, _DEPTH)
    features, labels, kinds = _build_training_data(calibration_set)
    model = PiiModel(forest, fit_calibration(forest.margins(features), labels), {})
    probabilities = model.probabilities(features)
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return model._replace(thresholds=thresholds)


def fit_pii_model(
    labelled_docs: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Fit the model on at most ``max_examples`` rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    If ``labelled_docs`` is omitted, that many synthetic sentences are used. A quarter of the examples is held
    out to calibrate the scores and to find, per kind, the lowest threshold that reaches ``target_precision``.
    For kinds with no such threshold, only rule-based matches are redacted. Null ``spans`` are treated as empty.
    """
    if labelled_docs is None:
        return _fit(generate_synthetic_examples(max_examples), target_precision)
    eligible_docs = labelled_docs.select("text", "spans").filter(
        F.col("text").rlike(TRIGGER)
    )
    sample = eligible_docs.orderBy(F.xxhash64("text")).limit(max_examples).collect()
    return _fit(
        (
            (text, [Span(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in sample
        ),
        target_precision,
    )


def _iter_accepted_findings(
    texts: dict[int, str], lines: dict[int, list], model: PiiModel
) -> Iterator[tuple[int, Finding]]:
    candidates = (
        (row, span)
        for row in texts
        for line in lines[row]
        for span in candidate_spans(texts[row], *line)
    )
    while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        probabilities = model.probabilities(
            np.array(
                [extract_span_features(texts[row], span) for row, span in batch], float
            )
        )
        for (row, span), probability in zip(batch, probabilities.tolist(), strict=True):
            if probability >= model.thresholds[span.kind]:
                yield row, Finding(*span, False, probability)


def _select(
    rule_findings: list[Finding], model_findings: list[Finding], n_chars: int
) -> list[Finding]:
    """Keep all rule-based findings and greedily add model findings by descending probability, then length.

    A model finding is skipped if rule-based findings fully cover it or if it overlaps a selected model finding.
    """
    selected = list(rule_findings)
    rule_mask = np.zeros(n_chars, bool)
    model_mask = np.zeros(n_chars, bool)
    for finding in rule_findings:
        rule_mask[finding.start : finding.end] = True
    for finding in sorted(
        model_findings,
        key=lambda finding: (
            -finding.probability,
            finding.start - finding.end,
            finding,
        ),
    ):
        if (
            not rule_mask[finding.start : finding.end].all()
            and not model_mask[finding.start : finding.end].any()
        ):
            model_mask[finding.start : finding.end] = True
            selected.append(finding)
    return sorted(
        selected,
        key=lambda finding: (KINDS.index(finding.kind), finding.start, finding.end),
    )


def _find_pii_in_batch(
    batch: pa.Array, model: PiiModel
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the row index, text and findings for each text that matches `TRIGGER`."""
    rows = np.flatnonzero(pc.match_substring_regex(batch, TRIGGER)).tolist()
    texts = {
        row: batch[row].as_buffer().to_pybytes().decode(errors="replace")
        for row in rows
    }
    lines = {row: list(find_candidate_lines(text)) for row, text in texts.items()}
    model_findings = {row: [] for row in rows}
    for row, finding in _iter_accepted_findings(texts, lines, model):
        model_findings[row].append(finding)
    for row, text in texts.items():
        rule_findings = [
            Finding(*span, True, 1.0)
            for line in lines[row]
            for span in certain_spans(text, *line)
        ]
        yield row, text, _select(rule_findings, model_findings[row], len(text))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind in `KINDS` order, then by position.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``certain`` flag for
    rule-based matches, and a ``probability``. Spans of different kinds can overlap.

    Null or empty text has no spans, and long text is not truncated. Rows are scanned independently,
    including duplicates and rows with a null id. Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: [finding._asdict() for finding in findings]
            for row, _, findings in _find_pii_in_batch(texts, model)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return docs.select(
        "doc_id",
        make_batched_udf(detect_spans, _SPANS_TYPE)(null_to_empty()).alias("spans"),
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= position:
            parts += [text[position : finding.start], f"[{finding.kind.upper()}]"]
        position = max(position, finding.end)
    return "".join(parts) + text[position:]


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each `find_pii` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into the first span's placeholder. All rows and columns are preserved; null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_text(text, findings)
            for row, text, findings in _find_pii_in_batch(texts, model)
            if findings
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    return docs.withColumn(
        "text",
        F.coalesce(make_batched_udf(redact_batch, "string")(null_to_empty()), "text"),
    )
