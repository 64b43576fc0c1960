"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte, and document probabilities are the mean over all bytes. Texts are
split into consecutive windows and processed in batches, so a long text needs no more memory than many
short ones. The network is fitted on a bounded sample and shipped in the task closure; inference needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.llm.batches import (
    make_batched_udf,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from fundmill.llm.gru import (
    PADDING_ID,
    Network,
    init_network,
    predict_probabilities,
    train,
)
from fundmill.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_PASSAGE_BYTES = 1024
_WINDOWS_PER_BATCH = 1024
_PROBABILITIES_PER_BATCH = 1 << 21
_TRAINING_WINDOW_BYTES = 48
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.06


class LanguageModel(NamedTuple):
    """A trained network and its language labels, ordered by class index."""

    languages: list[str]
    network: Network


def _empty_if_no_letters(text: Column) -> Column:
    return F.when(text.rlike(_LETTER), text).otherwise("")


def _sample_passages(
    labelled_docs: DataFrame, samples_per_language: int, max_samples: int
) -> pa.Table:
    """Sample the lowest-hash rows of each language and extract one passage per row at a hash-derived offset.

    Ranks are estimated from the row hash and the language's row count, to avoid collecting a language in one task.
    """
    docs = labelled_docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    language_counts = materialize(docs.groupBy("lang").count())
    row_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(
            row_hash, F.greatest(F.octet_length("text") - _PASSAGE_BYTES, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    passages = (
        docs.filter(F.col("text").rlike(_LETTER))
        .join(language_counts, "lang")
        .select(
            ((row_hash / 2.0**64 + 0.5) * F.col("count")).alias("rank"),
            "lang",
            F.substring(F.col("text").cast("binary"), start, _PASSAGE_BYTES).alias(
                "passage"
            ),
        )
    )
    return (
        passages.filter(F.col("rank") <= samples_per_language)
        .orderBy(*passages.columns)
        .limit(max_samples)
        .toArrow()
    )


def fit_language_model(
    labelled_docs: DataFrame,
    samples_per_language: int = 1000,
    max_samples: int = 20_000,
    hidden_size: int = 8,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``; ``doc_id`` is only used for sampling.

    Training uses one 1 KB passage from each of about ``samples_per_language`` rows per language, capped at
    ``max_samples`` rows in total. The sample is independent of partitioning. Rows with a null language or
    no letters are excluded; if none remain, the model has no languages. The defaults suit a
    handful of languages. Increase ``hidden_size`` and ``n_steps`` for more.
    """
    sample = _sample_passages(labelled_docs, samples_per_language, max_samples)
    languages, class_ids = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = init_network(max(len(languages), 1), hidden_size, rng)
    if len(sample):
        data, offsets = get_bytes_and_offsets(sample["passage"].combine_chunks())
        sampling_weights = 1 / np.bincount(class_ids)[class_ids] / len(languages)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            rows = rng.choice(len(class_ids), _TRAINING_BATCH_SIZE, p=sampling_weights)
            max_starts = np.maximum(
                offsets[rows + 1] - _TRAINING_WINDOW_BYTES, offsets[rows]
            )
            starts = rng.integers(offsets[rows], max_starts, endpoint=True)
            windows = _build_windows(
                data, starts, offsets[rows + 1], _TRAINING_WINDOW_BYTES
            )
            return windows, np.broadcast_to(class_ids[rows], windows.shape)

        train(network, sample_batch, n_steps, _LEARNING_RATE)
    return LanguageModel(languages.tolist(), network)


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a (T, B) array of ``length`` bytes from each start offset, padded past the end of each text."""
    positions = np.arange(length)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING_ID)
    )


def _predict_byte_probabilities(
    network: Network, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text indices and the `predict_probabilities` output for each batch of windows, in order."""
    data, offsets = get_bytes_and_offsets(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    batch_size = min(
        _WINDOWS_PER_BATCH,
        _PROBABILITIES_PER_BATCH // (WINDOW_BYTES * len(network.bias)) + 1,
    )
    for batch_start in range(0, window_offsets[-1], batch_size):
        window_indices = np.arange(
            batch_start, min(batch_start + batch_size, window_offsets[-1])
        )
        text_indices = np.searchsorted(window_offsets, window_indices, "right") - 1
        starts = offsets[text_indices] + WINDOW_BYTES * (
            window_indices - window_offsets[text_indices]
        )
        yield text_indices, predict_probabilities(
            network,
            _build_windows(data, starts, offsets[text_indices + 1], WINDOW_BYTES),
        )


def _classifiable_text(model: LanguageModel, text: Column) -> Column:
    """Return the text, or an empty string if it has no letters or the model has no languages."""
    return _empty_if_no_letters(text) if model.languages else F.lit("")


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language, ``lang_pred``, and its mean-pooled probability, ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """

    def predict(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(model.network.bias)))
        for text_indices, probabilities in _predict_byte_probabilities(
            model.network, texts
        ):
            np.add.at(totals, text_indices, probabilities.sum(axis=0).T)
        n_bytes = totals.sum(axis=1)
        languages = pa.array([UNDETERMINED, *model.languages]).take(
            np.where(n_bytes > 0, totals.argmax(axis=1) + 1, 0)
        )
        scores = totals.max(axis=1) / np.where(n_bytes > 0, n_bytes, 1)
        return pa.record_batch(
            {"lang_pred": languages, "score": scores}
        ).to_struct_array()

    return make_batched_udf(predict, "struct<lang_pred string, score double>")(
        _classifiable_text(model, text)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, based only on its text; see `predict_language`.

    Rows are classified independently, including duplicates and rows with a null id. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", predict_language(F.col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return contiguous byte spans with the same predicted language: ``doc_id``, ``start``, ``stop`` and ``lang``.

    The spans cover every UTF-8 byte of a text. Texts that `predict_language` labels ``und`` have no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        offsets = get_bytes_and_offsets(texts)[1]
        label_batches = [
            probs.argmax(axis=1).T[probs.any(axis=1).T]
            for _, probs in _predict_byte_probabilities(model.network, texts)
        ]
        labels = np.concatenate([np.zeros(0, np.int16), *label_batches], dtype=np.int16)
        boundaries = np.union1d(np.flatnonzero(labels[1:] != labels[:-1]) + 1, offsets)
        text_starts = offsets[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
        languages = pa.array(model.languages, pa.string()).take(labels[boundaries[:-1]])
        spans = pa.record_batch(
            {
                "start": boundaries[:-1] - text_starts,
                "stop": boundaries[1:] - text_starts,
                "lang": languages,
            }
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32),
            spans.to_struct_array(),
        )

    spans_udf = make_batched_udf(
        find_spans, "array<struct<start long, stop long, lang string>>"
    )
    return docs.select(
        "doc_id", F.inline(spans_udf(_classifiable_text(model, F.col("text"))))
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    By default all of the model's languages are allowed, so only texts with no letters or a low score are dropped.
    All columns and duplicate rows are preserved. Other columns, including the id, may be null.
    """
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    scored_docs = docs.select(
        F.struct("*").alias("row"),
        predict_language(F.col("text"), model).alias("found"),
    )
    return scored_docs.filter(
        F.col("found.lang_pred").isin(allowed_languages)
        & (F.col("found.score") >= min_score)
    ).select("row.*")
