"""Wavelet matrix over one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every id. The ids are then stably sorted by that bit, the
next plane holds their next bit in that order, and so on. Traversing the planes top-down with rank
reads the id at a position; traversing them bottom-up with select finds the positions of an id.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from airshed.llm.batches import sizes_to_offsets

# Number of bits covered by each counter in the rank directory.
BLOCK_BITS = 512

_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)


def _low_bit_masks(widths: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)


class BitPlane:
    """A packed, block-aligned bit vector with vectorized rank and select."""

    def __init__(self, packed: bytes) -> None:
        self.packed = np.frombuffer(packed, np.uint8)
        self._blocks = self.packed.view("<u8").reshape(-1, len(_WORD_STARTS))

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack ``bits``, padding with at least one zero so that rank is defined at ``len(bits)``."""
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0")
        )

    @cached_property
    def _directory(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        words = self._blocks[block] & _low_bit_masks(
            np.clip(bit_offset[:, None] - _WORD_STARTS, 0, 64)
        )
        return self._directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        one_ranks = self._directory
        block_ranks = (
            one_ranks if bit else np.arange(len(one_ranks)) * BLOCK_BITS - one_ranks
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        ranks = ranks - block_ranks[block]
        precedes_target = popcounts.cumsum(axis=1) <= ranks[:, None]
        ranks = ranks - (popcounts * precedes_target).sum(axis=1)
        word_index = precedes_target.sum(axis=1)
        word = words[np.arange(len(ranks)), word_index]
        bit_offset = np.zeros_like(ranks)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _low_bit_masks(bit_offset + step)) <= ranks
            )
        return block * BLOCK_BITS + word_index * 64 + bit_offset


class WaveletMatrix:
    """A sequence of ``size`` ids, stored as one plane per bit of the largest id."""

    def __init__(self, planes: Sequence[BitPlane], size: int) -> None:
        self.planes, self.size = planes, size

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from ``ids``."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            is_set = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(is_set))
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(planes, len(ids))

    @cached_property
    def _zeros(self) -> list[int]:
        return [
            self.size - int(plane.rank(np.array([self.size]))[0])
            for plane in self.planes
        ]

    def decode(self) -> np.ndarray:
        """Decode all ids in order. Inverting each plane's sort is much faster than per-id access."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            is_set = np.unpackbits(
                plane.packed, count=self.size, bitorder="little"
            ).view(bool)
            num_zeros = self.size - np.count_nonzero(is_set)
            sorted_ids, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~is_set)] = sorted_ids[:num_zeros]
            ids[np.flatnonzero(is_set)] = sorted_ids[num_zeros:] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        ids = np.zeros_like(positions)
        for plane, num_zeros in zip(self.planes, self._zeros):
            bits = plane.bits(positions)
            ranks = plane.rank(positions)
            ids = ids << 1 | bits
            positions = np.where(bits, num_zeros + ranks, positions - ranks)
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of ``token`` using two rank queries per plane."""
        start, end = self._sorted_range(token)
        return int(end - start)

    def locate(self, token: int) -> np.ndarray:
        """Return the ascending positions of ``token``, using one select per plane and position."""
        positions = np.arange(*self._sorted_range(token))
        for shift, (plane, num_zeros) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def _sorted_range(self, token: int) -> np.ndarray:
        """Return the half-open range that ``token`` occupies after the last plane's sort."""
        bounds = np.array([0, 0 if token >> len(self.planes) else self.size])
        for level, (plane, num_zeros) in enumerate(zip(self.planes, self._zeros), 1):
            ranks = plane.rank(bounds)
            bounds = (
                num_zeros + ranks
                if token >> (len(self.planes) - level) & 1
                else bounds - ranks
            )
        return bounds
