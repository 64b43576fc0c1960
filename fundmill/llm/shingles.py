"""Word shingle hashing."""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")


def hash_shingles(
    text: bytes, n_words: int, part_bytes: int = PART_BYTES
) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of the text's shingles, processing about ``part_bytes`` of text at a time.

    A shingle is ``n_words`` consecutive words joined by spaces. Words are split on ASCII whitespace and A-Z
    is lowercased. A text with fewer than ``n_words`` words has one shingle; a text with no words has none.
    """
    start, carryover, has_shingle = 0, [], False
    while start < len(text):
        space_match = _SPACE.search(text, start + part_bytes)
        stop = space_match.end() if space_match else len(text)
        words = carryover + text[start:stop].lower().split()
        n_shingles = max(len(words) - n_words + 1, 0)
        if n_shingles:
            shingles = map(
                b" ".join,
                zip(
                    *(islice(words, offset, None) for offset in range(n_words)),
                    strict=False
                ),
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n_shingles
            )
        start = stop
        carryover = words[n_shingles:]
        has_shingle = has_shingle or n_shingles > 0
    if carryover and not has_shingle:
        yield np.array([xxh64_intdigest(b" ".join(carryover), SEED)], np.uint64)
