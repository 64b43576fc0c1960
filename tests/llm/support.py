"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from fundmill.llm.corpus import resolve_tokenizer_path
from fundmill.sources.tables import create_local_dataframe
from tests.support import find_connected_components

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# The operators use these names for their intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "flips",
    "found",
    "group",
    "lane",
    "words",
    "hash",
    "start",
    "spans",
    "copy",
    "fingerprint",
    "n_tokens",
    "ids",
    "rank",
    "path",
    "turns",
    "item_id",
    "n_dropped",
    "sketch",
    "score",
]
EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (None, "a row that has no id"),
    (None, "another row without an id"),
    (-5, " \t\n\x0b\x0c\r "),
    (1, "The same row, twice over."),
    (1, "The same row, twice over."),
    (2, "One id, with two"),
    (2, "different texts"),
    (
        4,
        "İSTANBUL ΣΊΣΥΦΟΣ Ǆ e\u0301 \u0301x ﬁ 日本語のテキスト 👩‍👩‍👧 a\u00a0 b\u2003\u2003c \x00 \x1c\x85 ▁ x",
    ),
    (
        5,
        "it's <|endoftext|><|startoftext|> <|ENDOFTEXT|> </s> </w> 12345 !!!'s  \n\n  x ",
    ),
    (6, "12 345 ... 678"),
    (2**62, "x" * 30_000),
]

many_examples = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
_FRAGMENTS = [
    *" \n\t\u00a0\u3000▁'.-0aAeéßİΣ\u0301\u0323\u0344ᄀ\u1161日😀",
    "  ",
    "the",
    "'ll",
    "ing",
    "<|endoftext|>",
]
_FRAGMENTS += [" J\u030c", "\nThe", "<|ENDOFTEXT|>", "!", "×", "\u2029", "я"]
edge_case_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustnrl", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' intermediate columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    )


def with_passthrough_values(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the values expected when an operator passes through the extra columns added by `documents`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


@cache
def library(name: str) -> Tokenizer:
    """Load the reference Hugging Face tokenizer for a vocabulary."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    """Return the reference tokenizer's token IDs for the full text."""
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII A-Z, leaving all other characters unchanged."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def shingles(text: str | None, n_words: int) -> list[str]:
    """Return all word shingles, including duplicates. A non-blank text shorter than `n_words` yields one shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return [
        " ".join(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    ]


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    hash_counts = Counter(
        xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, n in enumerate(bit_counts) if 2 * n > hash_counts.total()
    )


def reference_clusters(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, set[int]]:
    """Map each fingerprint to its connected component, using all-pairs Hamming distance."""
    distinct = sorted(set(fingerprints))
    edges = (
        (a, b)
        for a in distinct
        for b in distinct
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(distinct, edges)


def reference_line_dedup(
    rows: Sequence[tuple], min_length: int = 40, min_documents: int = 5
) -> list[tuple]:
    """Deduplicate lines and return each row's ID, line count, dropped line count and remaining text."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def reference_contamination(
    rows: Iterable[tuple], benchmark_items: Sequence[tuple]
) -> list[tuple]:
    """Return each row's ID, word count, contaminated word positions and matching benchmark item IDs."""

    def split_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index[item_words[start : start + 10]].add(item_id)
    result = []
    for doc_id, doc_words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = [
            (start, start + n)
            for n in set(map(len, ngram_index))
            for start in range(len(doc_words) - n + 1)
        ]
        matches = [span for span in spans if doc_words[slice(*span)] in ngram_index]
        item_ids = {
            item_id
            for span in matches
            for item_id in ngram_index[doc_words[slice(*span)]]
        } - {None}
        result.append(
            (
                doc_id,
                len(doc_words),
                sorted({n for span in matches for n in range(*span)}),
                sorted(item_ids),
            )
        )
    return result


def reference_always_redacted_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII span that is always redacted, using naive regexes."""

    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits(value)[-2::-2]]
        return (
            16 <= len(digits(value)) <= 19
            and sum(doubled + digits(value)[::-2]) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
