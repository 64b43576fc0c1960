"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a word therefore
has exactly one possible last token: the one that ends there and is compatible with the last token of the
preceding prefix. An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and
backtracking through the last tokens recovers the encoding. No merges are applied, and the running time
is linear in the word length.

Token ids are packed as binary, four little-endian bytes each. `unpack_ids` converts them to an array.
"""

import json
import math
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundmill.llm.batches import (
    make_batched_udf,
    to_binary_array,
    get_bytes_and_offsets,
    cache_per_worker,
)
from fundmill.llm.chunks import (
    ChunkEncoder,
    normalizes_word_starts,
    build_word_split_table,
)
from fundmill.llm.corpus import null_to_empty
from fundmill.llm.plain_words import ID_LIST_TYPE, PlainWordEncoder

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Code point offset added to a word's last character when the vocabulary uses an end-of-word suffix.
_WORD_END_SHIFT = 0x200
_WORD_CACHE_SIZE = 1 << 16
_MAX_CACHED_WORD_LENGTH = 32


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        options += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer is not a byte-level BPE.")
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        options.append("decoder")
    if options:
        raise ValueError(
            f"The tokenizer uses options that are not supported: {', '.join(sorted({*options}))}."
        )


class PrefixEncoder:
    """BPE encoder for a ``tokenizer.json``; uses ``tokenizers`` only for normalization and pre-tokenization.

    Tokens are indexed internally by rank: single characters first, then one token per merge in merge order.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = definition["model"]["vocab"]
        preprocessor = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.folds, self.words = normalizes_word_starts(preprocessor), PlainWordEncoder(
            preprocessor, self._encode_word
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._find_words = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split

        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _WORD_END_SHIFT if suffix else 0
        patterns = {char: char for char in _CHAR_TO_BYTE}
        patterns |= {
            char + suffix: chr(ord(char) + self._end_shift) for char in _CHAR_TO_BYTE
        }
        ranks = {token: rank for rank, token in enumerate(patterns)}
        self._n_signs = len(ranks)
        self._halves: dict[int, tuple[int, int]] = {}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from earlier ones."
                )
            self._halves[len(ranks)] = ranks[left], ranks[right]
            patterns[left + right], ranks[left + right] = patterns[left] + patterns[
                right
            ], len(ranks)
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        self._ids = [vocabulary[token] for token in ranks]
        self._automaton = self._build_automaton(list(patterns.values()))
        self._compatible: dict[int, bool] = {}
        self._word_ids = lru_cache(_WORD_CACHE_SIZE)(self._encode_word)

    def _build_automaton(self, patterns: list[str]) -> ahocorasick.Automaton:
        """Build an automaton of the tokens that are the encoding of their own text. All others are unreachable."""
        automaton = ahocorasick.Automaton()
        reachable = set(range(self._n_signs))
        for rank, (left, right) in self._halves.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(rank)
        for rank in reachable:
            automaton.add_word(patterns[rank], (rank, len(patterns[rank])))
        automaton.make_automaton()
        return automaton

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` would cross the boundary between two tokens.

        Undoes the merges that built the tokens in descending rank order. At each step, the pair at the
        boundary must not take priority over the merge just undone; for equal ranks, the leftmost applies first.
        """
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._n_signs and right < self._n_signs:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if len(self._compatible) > _WORD_CACHE_SIZE:
            self._compatible.clear()
        compatibility_cache = self._compatible
        n_tokens = len(self._ids)
        last_tokens = [None] * len(word)
        for end, match in self._automaton.iter(
            word[:-1] + chr(ord(word[-1]) + self._end_shift)
        ):
            if last_tokens[end] is None:
                token, length = match
                if length <= end:
                    prev_token = last_tokens[end - length][0]
                    is_compatible = compatibility_cache.get(
                        pair_key := prev_token * n_tokens + token
                    )
                    if is_compatible is None:
                        is_compatible = compatibility_cache[pair_key] = (
                            self._stay_apart(prev_token, token)
                        )
                    if not is_compatible:
                        continue
                last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(self._ids[token])
            end -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Added tokens found in the text map directly to their ids."""
        ids = []
        for part in self._split_at_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._find_words(self._normalize(part)):
                    ids += (
                        self._word_ids(word)
                        if len(word) <= _MAX_CACHED_WORD_LENGTH
                        else self._encode_word(word)
                    )
        return ids


class Decoder:
    """Decodes token ids as bytes, or as space-separated tokens if the ``tokenizer.json`` has no decoder.

    ``extra_tokens`` are assigned ids after the last vocabulary id. Unknown ids are skipped.
    """

    def __init__(self, definition: dict, extra_tokens: tuple[str, ...] = ()):
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        id_to_token |= dict(enumerate(extra_tokens, max(id_to_token) + 1))
        self._as_bytes = bool(definition["decoder"])
        id_to_bytes = {
            token_id: self._spell(token) for token_id, token in id_to_token.items()
        }
        self._spellings = pa.array(
            [*map(id_to_bytes.get, range(max(id_to_token) + 2))], pa.binary()
        )

    def _spell(self, token: str) -> bytes:
        if self._as_bytes and all(char in _CHAR_TO_BYTE for char in token):
            return bytes(_CHAR_TO_BYTE[char] for char in token)
        return token.encode()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``offsets``. Invalid UTF-8 is replaced with U+FFFD."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            unknown_positions = np.flatnonzero(token_bytes.is_null())
            token_bytes = token_bytes.drop_null()
            offsets = offsets - np.searchsorted(unknown_positions, offsets)
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes),
            b"" if self._as_bytes else b" ",
        )
        if self._as_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())


def read_tokenizer_definition(path: str) -> bytes:
    """Read a ``tokenizer.json`` and validate that this module fully supports its configuration."""
    content = Path(path).read_bytes()
    _check_supported(json.loads(content))
    return content


def _load_encoder(content: bytes) -> ChunkEncoder:
    definition = json.loads(content)
    encoder = PrefixEncoder(definition)
    split_table = build_word_split_table(
        token["content"] for token in definition["added_tokens"]
    )

    def encode_chunks(chunks: list[str]) -> pa.Array:
        return pa.array([*map(encoder.encode, chunks)], ID_LIST_TYPE)

    return ChunkEncoder(encode_chunks, split_table, encoder.folds, words=encoder.words)


def load_decoder(content: bytes, extra_tokens: tuple[str, ...] = ()) -> Decoder:
    """Build a decoder from the bytes returned by `read_tokenizer_definition`."""
    return Decoder(json.loads(content), extra_tokens)


def _get_ids_and_offsets(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed)
    return data.view("<u4"), offsets // 4


def unpack_ids(packed: Column | str) -> Column:
    """Unpack binary token ids into an integer array; null becomes an empty array."""

    def unpack_batch(values: pa.Array) -> pa.Array:
        ids, offsets = _get_ids_and_offsets(values)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return make_batched_udf(unpack_batch, "array<int>")(F.coalesce(packed, F.lit(b"")))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens`` and binary ``ids``.

    The ids match the output of the ``tokenizers`` library with no special tokens added.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text in the same pass. No shuffle is needed.

    Null and empty texts produce no tokens. Long texts and words are not truncated. Each row is encoded
    independently, including duplicates and rows with a null id. Empty input produces empty output.
    """
    content = read_tokenizer_definition(tokenizer_path)
    get_codec = cache_per_worker(
        docs.sparkSession,
        lambda data: (_load_encoder(data), load_decoder(data)),
        content,
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids, offsets = encoder.encode(texts)
        fields = {
            "n_tokens": pa.array(np.diff(offsets)),
            "ids": to_binary_array(ids, offsets),
        }
        if with_decoded:
            fields["decoded"] = decoder.decode(ids, offsets)
        return pa.record_batch(fields).to_struct_array()

    return_type = (
        f"struct<n_tokens long, ids binary{', decoded string' if with_decoded else ''}>"
    )
    encoded = docs.select(
        "doc_id",
        make_batched_udf(encode_batch, return_type)(null_to_empty()).alias("encoded"),
    )
    return encoded.select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode binary ``ids``, including special tokens, and return ``doc_id`` and ``text``. Null decodes to ''."""
    get_decoder = cache_per_worker(
        encoded.sparkSession, load_decoder, read_tokenizer_definition(tokenizer_path)
    )
    decode_udf = make_batched_udf(
        lambda packed: get_decoder().decode(*_get_ids_and_offsets(packed)), "string"
    )
    return encoded.select(
        "doc_id", decode_udf(F.coalesce("ids", F.lit(b""))).alias("text")
    )
