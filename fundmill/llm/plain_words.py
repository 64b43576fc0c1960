"""A fast path that bypasses the normalizer and pre-tokenizer for plain words: a space followed by letters.

Most distinct chunks in a corpus are plain words, and normalizing and pre-tokenizing one costs the library
twice as much as encoding it. Instead, the tokenizer is probed once to build a per-character translation table.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundmill.llm.batches import split_balanced_ranges, get_bytes_and_offsets

ID_LIST_TYPE = pa.list_(pa.uint32())

_BYTES_PER_BATCH = 16 << 10
# Latin and Cyrillic letters. None of them composes with another or has a context-dependent case mapping.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x460)])))


def _is_letter_agnostic(step: dict | None) -> bool:
    """Return whether a normalizer or pre-tokenizer is known not to match specific letter sequences."""
    match step:
        case (
            None
            | {"type": "NFC" | "Lowercase" | "ByteLevel"}
            | {"type": "Replace", "pattern": {"Regex": r"\s+"}}
        ):
            return True
        case {"normalizers": steps} | {"pretokenizers": steps}:
            return all(map(_is_letter_agnostic, steps))
        case {"type": "Split", "pattern": {"Regex": pattern}}:
            remaining_pattern = re.sub(r"\\p\{[LN]}|\\[sSrn]|'[a-z]+", "", pattern)
            return not re.search(r"[\w.{]", remaining_pattern)
    return False


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the leading space and each letter to its pre-tokenized form, or return {} if that could vary by word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    steps = [
        step
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        if step is not None
    ]
    if tokenizer.pre_tokenizer is None or not all(
        _is_letter_agnostic(json.loads(s.__getstate__())) for s in steps
    ):
        return {}
    # An added token without a delimiter character could match inside a word.
    if not all(
        re.search(r"[<>\[\]|]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}
    space_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
    probe_results = {letter: pre_tokenize(f" a{letter}a") for letter in _LETTERS}
    char_map = {" ": space_prefix} | {
        letter: words[0][len(space_prefix) + 1 : -1]
        for letter, words in probe_results.items()
        if len(words) == 1
    }
    return (
        char_map
        if "a" in char_map
        and pre_tokenize("".join(char_map)) == ["".join(char_map.values())]
        else {}
    )


class PlainWordEncoder:
    """Translates plain words to the pre-tokenized form used by ``tokenizer`` and encodes them with ``encode_word``.

    Rejects all chunks if the tokenizer might split or rewrite a sequence of letters.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_word: Callable[[str], Sequence[int]]
    ):
        char_map = _spellings(tokenizer)
        space_prefix = char_map.pop(" ", "")
        self._letters = "".join(char_map)
        self._encode_word = encode_word
        self._table = str.maketrans(char_map | {" ": f"\n{space_prefix}"})

    def accepts(self, chunks: pa.Array) -> np.ndarray:
        """Return a boolean mask of the binary chunks that are plain words."""
        if not self._letters:
            return np.zeros(len(chunks), bool)
        return np.array(
            pc.match_substring_regex(
                chunks.view(pa.string()), rf"\A [{self._letters}]+\z"
            ),
            bool,
        )

    def encode(self, chunks: pa.Array) -> Iterator[pa.Array]:
        """Encode accepted chunks in batches, yielding their token ids as `ID_LIST_TYPE` arrays."""
        data, offsets = get_bytes_and_offsets(chunks)
        for start, stop in split_balanced_ranges(offsets, _BYTES_PER_BATCH):
            pre_tokenized = (
                data[offsets[start] : offsets[stop]]
                .tobytes()
                .decode()
                .translate(self._table)
            )
            yield pa.array(
                [*map(self._encode_word, pre_tokenized.split("\n")[1:])], ID_LIST_TYPE
            )
