"""Encode texts in chunks, split at boundaries that no token can cross.

A chunk is roughly a word with its leading space. Encoding chunk by chunk bounds memory usage for
long texts, and lets a worker cache a frequent word instead of encoding it at every occurrence.
"""

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundmill.llm.batches import (
    BATCH_BYTES,
    split_balanced_ranges,
    to_binary_array,
    get_bytes_and_offsets,
    cache_per_worker,
    lengths_to_offsets,
)
from fundmill.llm.plain_words import ID_LIST_TYPE, PlainWordEncoder

REMEMBERED_CHUNKS = 1_500_000
MAX_CACHE_BYTES = 64 << 20

_LOOKUP_BYTES = 12 << 20
_BYTES_PER_CALL = 4 << 10
# Splitting is unsafe inside a run of whitespace, or after the symbol that sentencepiece uses for a space.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1]
    for char in map(chr, range(0x3001))
    if char.isspace() or char == "▁"
]
_COMBINING_MARK_LEAD_BYTE = "\u0300".encode()[0]
_PUNCTUATION = b'!"#$%&)*,.:;?'
_PROBE_TEXTS = [
    " It's  a test, of the\n\n cuts:\t1 23 é ́x \n end ",
    "New York.\nIn 2000 (e.g. U.S.A.)!",
    " ",
    "",
]


def build_split_table(
    whitespace: bytes, punctuation: bytes = b"", protected_tokens: Iterable[str] = ()
) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text may be split.

    Splits are allowed before ``whitespace`` that follows a visible character and before ``punctuation`` that
    follows an ASCII letter, but never between two bytes that are adjacent in any of the ``protected_tokens``.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[
        np.ix_(np.setdiff1d(range(256), _WHITESPACE_LAST_BYTES), list(whitespace))
    ] = True
    split_table[np.ix_(list(string.ascii_letters.encode()), list(punctuation))] = True
    for token in protected_tokens:
        for pair in pairwise(token.encode()):
            split_table[pair] = False
    return split_table


def build_word_split_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build the split table for tokenizers that pre-tokenize text into words, numbers and punctuation."""
    return build_split_table(b" \n", _PUNCTUATION, added_tokens)


def normalizes_word_starts(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer treats newlines as spaces and ignores the case of a word's first letter."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.normalizer is None or any(
        re.search(r"^[A-Za-z]|\s", token) for token in added_tokens
    ):
        return False
    return (
        tokenizer.normalizer.normalize_str(f"x\n{string.ascii_uppercase}")
        == f"x {string.ascii_lowercase}"
    )


def _normalize_word_starts(data: np.ndarray) -> np.ndarray:
    normalized = np.where(data == ord("\n"), ord(" "), data)
    capitals = (
        np.flatnonzero(
            (normalized[:-2] == ord(" "))
            & (data[1:-1] >= ord("A"))
            & (data[1:-1] <= ord("Z"))
        )
        + 1
    )
    # Some accents compose only with the lowercase letter, so leave a capital before a combining mark unchanged.
    normalized[capitals[data[capitals + 1] < _COMBINING_MARK_LEAD_BYTE]] += ord(
        "a"
    ) - ord("A")
    return normalized


class ChunkEncoder:
    """Applies ``encode`` to text chunks and caches the most frequently used results.

    ``encode`` takes a list of chunks and returns their token ids as an `ID_LIST_TYPE` array. The chunks meet
    at boundaries allowed by ``split_table`` (see `build_split_table`), so it may encode them as one text.
    With ``implied_space`` the tokenizer prepends a space to its input, so a chunk's leading space is stripped.
    With ``normalize_word_starts`` (see `normalizes_word_starts`), "\\nWord" is cached as " word".
    If splitting changes the encoding of the probe texts, the encoder falls back to whole texts.
    Chunks that ``words`` accepts are encoded by it instead of ``encode``.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        split_table: np.ndarray,
        normalize_word_starts: bool = False,
        implied_space: bool = False,
        words: PlainWordEncoder | None = None,
    ):
        self._encode = encode
        self._may_cut = split_table
        self._folds = normalize_word_starts
        self._implied_space = implied_space
        self._words = words
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)
        if not self._cuts_are_safe():
            self._may_cut = build_split_table(b"")
            self._folds = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        chunks, chunk_offsets = self._cut(texts)
        id_lists = pa.chunked_array(
            [self._ids.take(rows) for rows in self._rows(chunks, _LOOKUP_BYTES)],
            ID_LIST_TYPE,
        )
        return (
            pc.list_flatten(id_lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())[
                chunk_offsets
            ],
        )

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Count the tokens in each text without concatenating its token ids."""
        chunks, chunk_offsets = self._cut(texts)
        lengths = [
            pc.list_value_length(self._ids).take(rows)
            for rows in self._rows(chunks, batch_bytes)
        ]
        return np.diff(
            lengths_to_offsets(pa.chunked_array(lengths, pa.int32()).to_numpy())[
                chunk_offsets
            ]
        )

    def _cuts_are_safe(self) -> bool:
        chunks, _ = self._cut(pa.array(_PROBE_TEXTS))
        per_chunk_ids = pa.concat_arrays(
            [
                next(self._encode_new(chunks[row : row + 1]))
                for row in range(len(chunks))
            ]
        )
        batched_ids = pa.concat_arrays(list(self._encode_new(chunks)))
        unsplit_ids = pa.concat_arrays(
            [self._encode([probe]) for probe in _PROBE_TEXTS]
        )
        return per_chunk_ids.equals(batched_ids) and per_chunk_ids.flatten().equals(
            unsplit_ids.flatten()
        )

    def _are_cuts(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Characters from U+00C0 to U+07FF are never whitespace, but may end in the same byte as one that is.
        lead_byte = data.take(positions - 2, mode="clip")
        last_byte = data.take(positions - 1, mode="clip")
        left_byte = np.where(
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF), lead_byte, last_byte
        )
        return self._may_cut.take(
            left_byte.astype(np.uint16) << 8 | data.take(positions)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return the chunks and each text's offset into them, ending with the total count."""
        data, offsets = get_bytes_and_offsets(texts)
        if self._folds:
            data = _normalize_word_starts(data)
        if self._implied_space:
            data = np.insert(data, offsets[:-1], ord(" "))
            offsets = offsets + np.arange(len(offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data <= max(_PUNCTUATION))
        is_boundary[candidates] = self._are_cuts(data, candidates)
        # Keep a text's trailing space in its last chunk.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _rows(self, chunks: pa.Array, batch_bytes: int) -> Iterator[np.ndarray]:
        """Yield the cache rows for each size-balanced batch of chunks. Rows are valid only until the next batch."""
        for start, stop in split_balanced_ranges(
            get_bytes_and_offsets(chunks)[1], batch_bytes
        ):
            self._forget_rare_chunks()
            dict_encoded = chunks[start:stop].dictionary_encode()
            rows = self._look_up(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
            self._uses += np.bincount(rows, minlength=len(self._uses))
            yield rows

    def _look_up(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache row of each chunk, encoding and inserting any cache misses."""
        # Probing the batch with the cached chunks needs a far smaller hash table than the reverse.
        batch_indices = pc.index_in(self._chunks, distinct_chunks)
        rows = np.full(len(distinct_chunks), -1, np.int32)
        rows[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = distinct_chunks.filter(rows < 0)
        is_plain = (
            self._words.accepts(misses) if self._words else np.zeros(len(misses), bool)
        )
        non_plain = misses.filter(~is_plain)
        plain = misses.filter(is_plain)
        rows[np.flatnonzero(rows < 0)[np.argsort(is_plain, kind="stable")]] = len(
            self._chunks
        ) + np.arange(len(misses))
        plain_ids = self._words.encode(plain) if len(plain) else ()
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_new(non_plain), *plain_ids]
        )
        self._chunks, self._uses = pa.concat_arrays(
            [self._chunks, non_plain, plain]
        ), np.pad(self._uses, (0, len(misses)))
        return rows

    def _encode_new(self, chunks: pa.Array) -> Iterator[pa.Array]:
        data, offsets = get_bytes_and_offsets(chunks)
        boundaries = offsets[1:-1]
        same_batch = self._are_cuts(data, boundaries) & (
            boundaries // _BYTES_PER_CALL == offsets[:-2] // _BYTES_PER_CALL
        )
        content = data.tobytes()
        prefix_len = int(self._implied_space)
        for first, last in pairwise(
            np.unique([0, *np.flatnonzero(~same_batch) + 1, len(chunks)])
        ):
            ranges = pairwise(offsets[first : last + 1].tolist())
            yield self._encode(
                [
                    content[start + prefix_len : stop].decode(errors="replace")
                    for start, stop in ranges
                ]
            )

    def _forget_rare_chunks(self) -> None:
        while (
            len(self._chunks) > REMEMBERED_CHUNKS
            or self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._keep_only(
                np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
            )

    def _keep_only(self, rows: np.ndarray) -> None:
        self._chunks, self._ids, self._uses = (
            self._chunks.take(rows),
            self._ids.take(rows),
            self._uses[rows],
        )


def load_tokenizers(definition: bytes, special_as_text: bool = False) -> ChunkEncoder:
    """Load an encoder backed by the tokenizers library from the contents of a ``tokenizer.json``."""
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text

    def encode(chunks: list[str]) -> pa.Array:
        # The library's per-input overhead exceeds its per-word cost, so encode the batch as one text.
        encoding = tokenizer.encode("".join(chunks), add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        first_token_indices = np.searchsorted(
            token_starts, lengths_to_offsets([*map(len, chunks[:-1])])
        )
        list_offsets = np.append(first_token_indices, len(encoding)).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, np.array(encoding.ids, np.uint32))

    # An added token with rstrip enabled consumes the whitespace after it.
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    split_table = build_word_split_table(
        token.content + space * token.rstrip
        for token in added_tokens
        for space in " \n"
    )
    tokenize = tokenizer.model.tokenize
    word_encoder = PlainWordEncoder(
        tokenizer, lambda word: [token.id for token in tokenize(word)]
    )
    return ChunkEncoder(
        encode, split_table, normalizes_word_starts(tokenizer), words=word_encoder
    )


def load_sentencepiece(definition: bytes) -> ChunkEncoder:
    """Load an encoder backed by the sentencepiece library from the contents of a ``.model`` file."""
    processor = SentencePieceProcessor(model_proto=definition)

    def encode(chunks: list[str]) -> pa.Array:
        return pa.array(processor.encode(chunks, num_threads=1), ID_LIST_TYPE)

    return ChunkEncoder(encode, build_split_table(b" "), implied_space=True)


def make_library_encoder_getter(
    spark: SparkSession, path: str, special_as_text: bool = False
) -> Callable[[], ChunkEncoder]:
    """Return an encoder getter for tasks, using sentencepiece for ``.model`` files and tokenizers otherwise.

    No BOS, EOS or padding token is added and nothing is truncated. The file is read on the driver
    and broadcast, so executors do not need a local copy.
    """
    definition = Path(path).read_bytes()
    if Path(path).suffix == ".model":
        return cache_per_worker(spark, load_sentencepiece, definition)
    return cache_per_worker(spark, load_tokenizers, definition, special_as_text)
