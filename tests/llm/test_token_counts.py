"""Test that chunked encoding matches the tokenizer libraries' full-text output."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundmill.llm import chunks, jobs
from fundmill.llm.batches import split_balanced_ranges, lengths_to_offsets
from fundmill.llm.corpus import TOKENIZER_DIR_ENV_VAR, resolve_tokenizer_path
from fundmill.llm.token_counts import count_tokens
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    PIECE_BPE,
    WORD_BPE,
    edge_case_texts,
    documents,
    reference_token_ids,
    many_examples,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


@cache
def whole_and_chunked(name: str) -> tuple:
    content = Path(resolve_tokenizer_path(name)).read_bytes()
    if name == PIECE_BPE:
        return SentencePieceProcessor(
            model_proto=content
        ).encode, chunks.load_sentencepiece(content)
    return lambda text: reference_token_ids(text, name), chunks.load_tokenizers(content)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@many_examples
@given(texts=st.lists(edge_case_texts, max_size=6))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    reference_encode, chunk_encoder = whole_and_chunked(name)
    expected = [reference_encode(text) for text in texts]
    ids, offsets = chunk_encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ] == expected
    assert chunk_encoder.count(
        pa.array(texts, pa.string()), batch_bytes=16
    ).tolist() == [*map(len, expected)]


def test_cache_eviction_does_not_change_token_counts(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 20)
    reference_encode, chunk_encoder = whole_and_chunked(WORD_BPE)
    text = f"{generate_text(150)} " * 3
    assert chunk_encoder.count(pa.array([text]), batch_bytes=100).tolist() == [
        len(reference_encode(text))
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Replace", "pattern": {"String": " "}, "content": ""}},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
            }
        },
    ],
)
def test_falls_back_to_full_text_when_chunking_would_change_tokens(change):
    tokenizer_json = json.dumps(
        json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes()) | change
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunk_encoder = chunks.load_tokenizers(tokenizer_json.encode())
    for text in ("some thing", "some thing\nnew", "some"):
        assert (
            chunk_encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_repeated_word_is_encoded_once():
    encoded_texts = []

    def encode_word_lengths(texts: list[str]) -> pa.Array:
        encoded_texts.extend(texts)
        return pa.array(
            [[*map(len, text.split())] for text in texts], chunks.ID_LIST_TYPE
        )

    chunk_encoder = chunks.ChunkEncoder(
        encode_word_lengths, chunks.build_split_table(b" ")
    )
    encoded_texts.clear()
    assert [
        chunk_encoder.count(pa.array([" over and" * 500])).tolist() for _ in range(2)
    ] == [[1000], [1000]]
    assert encoded_texts == [" over", " and"]


def test_batches_are_balanced_by_byte_size():
    offsets = lengths_to_offsets(np.random.default_rng(0).integers(0, 50, 1000))
    ranges = list(split_balanced_ranges(offsets, 4000))
    sizes = [offsets[stop] - offsets[start] for start, stop in ranges]
    assert (ranges[0][0], ranges[-1][1], sum(sizes)) == (0, 1000, offsets[-1])
    assert max(sizes) - min(sizes) < 100
    assert max(sizes) < 4050


@pytest.mark.parametrize("name", [WORD_BPE, PIECE_BPE])
def test_counts_match_reference_for_edge_case_and_long_documents(spark, name):
    rows = [*EDGE_CASE_ROWS, (9, generate_text(20_000))]
    reference_encode = whole_and_chunked(name)[0]
    counts = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(name), batch_bytes=10_000
    )
    assert_same_rows(
        counts,
        [
            (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
            for doc_id, text in rows
        ],
    )


def test_job_flags_documents_exceeding_context_length(spark, sample_dir):
    sizes = [
        (row[0], len(row[1].encode()), len(reference_token_ids(row[1])))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        jobs.token_counts(spark, sample_dir), [(*row, row[2] > 2048) for row in sizes]
    )


def test_unset_tokenizer_dir_raises_error_naming_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        resolve_tokenizer_path(WORD_BPE)
