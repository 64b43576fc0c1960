"""Test the GRU's numerical correctness and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from fundmill.llm import gru, jobs
from fundmill.llm.corpus import read_corpus_table
from fundmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    find_language_spans,
)
from fundmill.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, with_passthrough_values
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return jobs.fit_on_training_folds(read_corpus_table(spark, sample_dir, "documents"))


@pytest.fixture(scope="module")
def held_out(sample_dir) -> list[tuple]:
    return [
        row[:3]
        for row in read_rows(sample_dir, "documents")
        if zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]


def get_language_sample(held_out: list[tuple], language: str, n_chars: int) -> str:
    return " ".join(text for _, text, lang in held_out if lang == language)[:n_chars]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, (7, 6))
    windows[4:, 0] = gru.PADDING_ID

    def loss(perturbed: gru.Network) -> float:
        probabilities = np.take_along_axis(
            gru.predict_probabilities(perturbed, windows), labels[:, None], axis=1
        )[:, 0]
        return -np.log(probabilities[windows != gru.PADDING_ID]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(3, 8, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded = gru.predict_probabilities(network, windows)
    padded = gru.predict_probabilities(
        network, np.pad(windows, ((0, 50), (0, 0)), constant_values=gru.PADDING_ID)
    )
    assert len({*unpadded[1, 0].round(5)}) == 3
    assert padded[:3] == pytest.approx(unpadded, abs=1e-5)
    assert not padded[3:].any()


def test_accuracy_on_held_out_documents(spark, sample_dir, held_out):
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(jobs.document_languages(spark, sample_dir))
    }
    assert {doc_id for doc_id, row in predictions.items() if row[0]} == {
        row[0] for row in held_out
    }
    assert all(0 <= score <= 1 for *_, score in predictions.values())
    assert (
        np.mean([predictions[doc_id][1] == lang for doc_id, _, lang in held_out])
        >= 0.98
    )


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, held_out, model
):
    held_out_ids = {row[0] for row in held_out}
    rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang, *_ in read_rows(sample_dir, "documents")
    ]
    retrained = jobs.fit_on_training_folds(
        create_local_dataframe(
            spark, rows[::-1], "doc_id long, text string, lang string"
        )
    )
    assert retrained.languages == model.languages
    assert all(
        np.array_equal(a, b)
        for a, b in zip(retrained.network, model.network, strict=True)
    )


def test_mixed_language_text_gets_dominant_language_and_per_span_labels(
    spark, model, held_out
):
    german_text = get_language_sample(held_out, "de", 10_000)
    english_text = get_language_sample(held_out, "en", 200_000)
    docs = documents(
        spark,
        [
            (1, german_text + english_text),
            (2, None),
            (3, get_language_sample(held_out, "fr", 90)),
        ],
    )
    assert_same_rows(
        identify_languages(docs, model).drop("score"),
        [(1, "en"), (2, "und"), (3, "fr")],
    )
    spans = collect_rows(find_language_spans(docs, model))
    labels = np.array(
        [
            lang
            for doc_id, start, stop, lang in spans
            if doc_id == 1
            for _ in range(start, stop)
        ]
    )
    assert len(labels) == len((german_text + english_text).encode())
    assert np.mean(labels[: len(german_text.encode())] == "de") > 0.9
    assert np.mean(labels[len(german_text.encode()) :] == "en") > 0.9
    assert {doc_id for doc_id, start, *_ in spans if start == 0} == {1, 3}


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_rows(
        identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    } == {(7, 0), (3, 0), (-5, 0), (6, 0)}


def test_filter_keeps_monolingual_rows_and_drops_rows_without_dominant_language(
    spark, model, held_out, capsys
):
    monolingual_rows = [
        (None, get_language_sample(held_out, "es", 500)),
        *[(1, get_language_sample(held_out, "fr", 500))] * 2,
    ]
    multilingual_text = " ".join(
        get_language_sample(held_out, language, 500) for language in model.languages
    )
    docs = documents(
        spark, [*monolingual_rows, (2, multilingual_text), (3, None), (4, "404")]
    )
    filter_identified_languages(docs, model).explain()
    assert capsys.readouterr().out.count("in_batches(") == 1
    assert_same_rows(
        filter_identified_languages(docs, model),
        with_passthrough_values(monolingual_rows),
    )
    assert_same_rows(
        filter_identified_languages(docs, model, languages=["es"]),
        with_passthrough_values(monolingual_rows[:1]),
    )


def test_all_predictions_are_undetermined_without_labelled_text(spark):
    docs = create_local_dataframe(
        spark,
        [(1, "some text", None), (2, None, "en")],
        "doc_id long, text string, lang string",
    )
    assert_same_rows(
        identify_languages(docs, fit_language_model(docs)),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
