"""A wavelet matrix over one shard of token ids (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).

Level 0 holds the most significant bit of every id. Each subsequent level holds the next bit, after a
stable sort by the previous one. Rank and select on these bit planes map a token's position between
adjacent levels, so ids can be accessed, counted and located without unpacking the shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_IDS_PER_BATCH = 1 << 15
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


def _iter_stable_sort_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a stable sort by ``bits`` as cache-sized moves: (batch slice, indices in the batch, target slice)."""
    target_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _IDS_PER_BATCH):
        batch = slice(start, start + _IDS_PER_BATCH)
        for bit, indices in enumerate(map(np.flatnonzero, (~bits[batch], bits[batch]))):
            yield batch, indices, slice(
                target_offsets[bit], target_offsets[bit] + len(indices)
            )
            target_offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit ``planes`` indexed by level, block and word, with ``ranks`` counting the set bits before each 512-bit block."""

    size: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one level per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        n_levels = max_id.bit_length()
        packed = np.zeros(
            (n_levels, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        next_level_ids = np.empty_like(ids)
        for level in range(n_levels):
            bits = ids & (1 << (n_levels - 1 - level)) != 0
            packed[level, : (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            for batch, indices, target in _iter_stable_sort_moves(bits):
                next_level_ids[target] = ids[batch].take(indices)
            ids, next_level_ids = next_level_ids, ids
        planes = packed.view("<u8").reshape(n_levels, -1, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_buffers(cls, size: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        """Deserialize a matrix from the raw bytes of its ``planes`` and ``ranks`` arrays."""
        n_blocks = size // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _WORDS_PER_BLOCK)
        return cls(size, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64)
        ]
        return self.ranks[level, blocks] + np.bitwise_count(
            self.planes[level, blocks] & masks
        ).sum(1, np.int64)

    def _n_zeros(self, level: int) -> int:
        return self.size - int(self._ones_before(level, np.array([self.size]))[0])

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        n_ones = self._ones_before(level, positions)
        return np.where(bits, self._n_zeros(level) + n_ones, positions - n_ones)

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` in a plane, for each zero-based n in ``ordinals``."""
        n_ones = self.ranks[level].astype(np.int64)
        block_ranks = n_ones if bit else _BLOCK_BITS * np.arange(len(n_ones)) - n_ones
        blocks = np.searchsorted(block_ranks, ordinals, "right") - 1
        rows = np.arange(len(ordinals))
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ordinals - block_ranks[blocks])[:, None] - (
            popcounts.cumsum(axis=1) - popcounts
        )
        word_index = (remaining >= 0).sum(axis=1) - 1
        word = words[rows, word_index]
        remaining = remaining[rows, word_index]
        bit_offset = np.zeros_like(rows)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return _BLOCK_BITS * blocks + 64 * word_index + bit_offset

    def _follow(self, tokens: np.ndarray, position: int) -> np.ndarray:
        """Map ``position`` down through all levels, following the bits of each token."""
        positions = np.full(len(tokens), position)
        for level in range(len(self.planes)):
            positions = self._descend(
                level, positions, tokens >> (len(self.planes) - 1 - level) & 1
            )
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7) & 1
            )
            ids = 2 * ids + bits
            positions = self._descend(level, positions, bits)
        return ids

    def count(self, tokens: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Count the occurrences of each token in ``[start, stop)``."""
        counts = self._follow(tokens, stop) - self._follow(tokens, start)
        return np.where(tokens >> len(self.planes) == 0, counts, 0)

    def locate(self, token: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``token``, for each zero-based n in ``ordinals``."""
        positions = self._follow(np.array([token]), 0) + ordinals
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            positions = self._select(level, bit, positions - bit * self._n_zeros(level))
        return positions

    def unpack(self) -> np.ndarray:
        """Decode all ids in their original order. Inverting the sorts is much cheaper than accessing each position."""
        ids, prev_level_ids = np.zeros(
            (2, self.size), np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            ids[self._n_zeros(level) :] |= 1 << (len(self.planes) - 1 - level)
            for batch, indices, target in _iter_stable_sort_moves(bits):
                prev_level_ids[batch][indices] = ids[target]
            ids, prev_level_ids = prev_level_ids, ids
        return ids.astype("<u4")
