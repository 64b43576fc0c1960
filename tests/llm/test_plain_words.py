"""Test that the plain-word fast path either matches the reference tokenizer's IDs or rejects the input."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundmill.llm.chunks import load_tokenizers
from fundmill.llm.corpus import resolve_tokenizer_path
from fundmill.llm.plain_words import PlainWordEncoder
from tests.llm.support import BYTE_BPE, WORD_BPE

BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
ADDED_TOKEN_FLAGS = dict.fromkeys(
    ("single_word", "lstrip", "rstrip", "normalized", "special"), False
)


def build_fast_path(tokenizer: Tokenizer) -> PlainWordEncoder:
    return PlainWordEncoder(
        tokenizer, lambda word: [token.id for token in tokenizer.model.tokenize(word)]
    )


def make_split_config(pattern: str) -> dict:
    split = {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Isolated",
        "invert": False,
    }
    return {
        "pre_tokenizer": {
            "type": "Sequence",
            "pretokenizers": [split, BYTE_LEVEL_CONFIG],
        }
    }


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_fast_path_matches_reference_for_accepted_characters_in_any_position(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = build_fast_path(tokenizer)
    templates = (" {0}", " {0}ing", " The{0}", " x{0}{0}É")
    chunks = pa.array(
        [
            template.format(chr(codepoint)).encode()
            for codepoint in range(0x500)
            for template in templates
        ]
    )
    accepted = chunks.filter(encoder.accepts(chunks))
    assert len(accepted) > 500 * len(templates)
    expected = [
        tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        for chunk in accepted.to_pylist()
    ]
    assert pa.concat_arrays(list(encoder.encode(accepted))).to_pylist() == expected


def test_fast_path_accepts_only_a_space_followed_by_letters():
    encoder = build_fast_path(Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE)))
    unsupported = [
        "",
        " ",
        "word",
        "  word",
        " word\n",
        " two words",
        " it's",
        " a1",
        " e\u0301",
        " İ",
    ]
    assert not encoder.accepts(
        pa.array([*map(str.encode, unsupported), b" a\xc3"])
    ).any()
    assert encoder.accepts(pa.array([" Straße".encode(), " мир".encode()])).all()


@pytest.mark.parametrize(
    "change",
    [
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "thing"},
                "content": "one",
            }
        },
        {"added_tokens": [{"id": 50257, "content": "methi", **ADDED_TOKEN_FLAGS}]},
        make_split_config("th"),
        make_split_config(r"\p{L}{1,3}"),
        make_split_config(r"\p{L}"),
    ],
)
def test_fast_path_is_disabled_when_tokenizer_rules_match_within_words(change):
    tokenizer_json = json.dumps(
        json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_bytes()) | change
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    text = "say something"
    assert not build_fast_path(tokenizer).accepts(pa.array([b" something"])).any()
    assert (
        load_tokenizers(tokenizer_json.encode()).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )
