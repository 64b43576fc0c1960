"""Generate join keys such that 64-bit fingerprints within a small Hamming distance always share one.

The Golay code is perfect: every 23-bit word lies within three bits of exactly one of its 4,096
codewords. Decoding a word to all codewords within *four* bits gives one or six, and two words at most
two bits apart always have one of those in common. A codeword's index is thus a fuzzy hash.

A fingerprint is split into three segments of two blocks each. A hash table combines the fuzzy hashes
of one segment with the exact values of some other blocks. The tables are chosen so that, wherever the
differing bits are, some table has at most two in its segment and none in its exact blocks. There are
therefore no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code; a codeword's upper 12 bits are its index.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_DECODING_RADIUS, _TOLERATED_BITS = 4, 2
_BLOCK_EDGES = (0, 11, 22, 33, 43, 54, 64)
_N_BLOCKS, _N_SEGMENTS = 6, 3


class HashTableSpec(NamedTuple):
    """The segment to fuzzy-hash, and the blocks outside it that must match exactly."""

    segment: int
    blocks: tuple[int, ...]

    def finds(self, flipped_blocks: tuple[int, ...]) -> bool:
        """Return whether this table guarantees a shared key, given the block of each differing bit."""
        n_segment_flips = sum(block // 2 == self.segment for block in flipped_blocks)
        return n_segment_flips <= _TOLERATED_BITS and not set(self.blocks) & set(
            flipped_blocks
        )


def plan_hash_tables(max_distance: int) -> list[HashTableSpec]:
    """Greedily select tables that cover all pairs within ``max_distance``, with as many exact blocks as possible."""
    for n_exact in reversed(range(_N_BLOCKS - 1)):
        uncovered = set(combinations_with_replacement(range(_N_BLOCKS), max_distance))
        candidates = [
            HashTableSpec(segment, blocks)
            for segment in range(_N_SEGMENTS)
            for blocks in combinations(
                [block for block in range(_N_BLOCKS) if block // 2 != segment], n_exact
            )
        ]
        coverage = {table: set(filter(table.finds, uncovered)) for table in candidates}
        if set().union(*coverage.values()) == uncovered:
            selected = []
            while uncovered:
                gains = {
                    table: len(coverage[table] & uncovered) for table in candidates
                }
                selected.append(max(gains, key=gains.get))
                uncovered -= coverage[selected[-1]]
            return selected
    raise ValueError(
        f"Three Golay segments cannot guarantee a distance of {max_distance} bits; the most is 8."
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of at most four bits, padded with -1."""
    bit_positions = (
        bits
        for n in range(_DECODING_RADIUS + 1)
        for bits in combinations(range(_WORD_BITS), n)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    columns = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    error_patterns = np.full((1 << _CHECK_BITS, columns.max() + 1), -1, np.int32)
    error_patterns[syndromes, columns] = errors
    return error_patterns


def find_nearby_codewords(
    words: np.ndarray, error_patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input row and codeword index for every codeword within four bits of one of the 23-bit ``words``."""
    errors = error_patterns[_compute_syndromes(words)]
    rows, columns = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, columns]) >> _CHECK_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray, tables: list[HashTableSpec], error_patterns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the join keys and their corresponding fingerprints for each table.

    A key holds the fingerprint's exact blocks, with the table id and a codeword index in place of the segment.
    """
    for table_id, table in enumerate(tables):
        low = _BLOCK_EDGES[2 * table.segment]
        high = _BLOCK_EDGES[2 * table.segment + 2]
        rows, indices = find_nearby_codewords(
            fingerprints >> low & ((1 << (high - low)) - 1), error_patterns
        )
        mask = np.uint64(
            sum(
                (1 << _BLOCK_EDGES[block + 1]) - (1 << _BLOCK_EDGES[block])
                for block in table.blocks
            )
        )
        yield fingerprints[rows] & mask.view(np.int64) | (
            table_id << _INDEX_BITS | indices
        ) << low, fingerprints[rows]
