"""Storage format for a token shard, based on "The Wavelet Matrix" (SPIRE 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# With one 32-bit count per block, the rank directory is 1/16 the size of the bit planes.
BLOCK_BITS = 512

_BLOCK_WORDS = BLOCK_BITS // 64
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """An integer sequence stored as one bit plane per bit position.

    The first plane holds the most significant bit of every symbol. Each subsequent plane holds the
    next bit, after stably partitioning the symbols by the previous bit (zeros before ones).

    Attributes:
        length: The number of symbols.
        planes: 64-bit words, indexed by level, block and word.
        ranks: The number of set bits before each block, indexed by level and block.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, levels: int) -> "WaveletMatrix":
        """Build a matrix from fewer than 2^32 symbols, each less than ``2 ** levels``."""
        planes = np.zeros((levels, len(symbols) // BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        current = symbols.astype(_symbol_dtype(levels))
        for level in range(levels):
            plane = planes[level].reshape(-1).view(np.uint8)
            zeros = [current[:0]]
            ones = []
            for start in range(0, len(current), _CHUNK_SIZE):
                chunk = current[start : start + _CHUNK_SIZE]
                bits = (chunk & (1 << (levels - 1 - level))) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 : start // 8 + len(packed)] = packed
                zeros.append(chunk.take(np.flatnonzero(~bits), mode="wrap"))
                ones.append(chunk.take(np.flatnonzero(bits), mode="wrap"))
            current = np.concatenate(zeros + ones)
        ones_per_block = np.bitwise_count(planes).sum(axis=2)
        ranks = np.cumsum(ones_per_block, axis=1) - ones_per_block
        return cls(len(symbols), planes, ranks.astype("<u4"))

    @classmethod
    def from_buffers(
        cls, length: int, planes: memoryview, ranks: memoryview
    ) -> "WaveletMatrix":
        """Load a matrix from serialised ``planes`` and ``ranks`` buffers without copying."""
        n_blocks = length // BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4").reshape(-1, n_blocks),
        )

    @property
    def levels(self) -> int:
        """The number of bits per symbol."""
        return len(self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for level in range(self.levels):
            plane = self.planes[level].reshape(-1).view(np.uint8)
            bits = (plane[positions >> 3] >> (positions & 7)) & 1
            symbols = 2 * symbols + bits
            positions = self._step_down(level, bits, positions)
        return symbols

    def count(self, symbol: int) -> int:
        """Return the number of occurrences of a symbol."""
        return len(self._final_range(symbol))

    def locate(self, symbol: int) -> Iterator[np.ndarray]:
        """Yield the positions of a symbol in ascending order, in chunks of bounded size."""
        symbol_range = self._final_range(symbol)
        for start in symbol_range[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, symbol_range.stop))
            for level, bit in reversed(self._digits(symbol)):
                positions = self._select(
                    level, bit, positions - bit * self._zeros(level)
                )
            yield positions

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by reversing each level's partitioning, last to first."""
        current = np.zeros(self.length, _symbol_dtype(self.levels))
        merged = np.empty_like(current)
        for level in reversed(range(self.levels)):
            plane = self.planes[level].reshape(-1).view(np.uint8)
            partitions = np.split(current, [self._zeros(level)])
            partitions[1] |= 1 << (self.levels - 1 - level)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = merged[start : start + _CHUNK_SIZE]
                packed = plane[start // 8 : (start + _CHUNK_SIZE) // 8]
                bits = np.unpackbits(packed, count=len(chunk), bitorder="little").view(
                    bool
                )
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    chunk[indices] = partitions[bit][: len(indices)]
                    partitions[bit] = partitions[bit][len(indices) :]
            current, merged = merged, current
        return current

    def _digits(self, symbol: int) -> list[tuple[int, int]]:
        return [
            (level, (symbol >> (self.levels - 1 - level)) & 1)
            for level in range(self.levels)
        ]

    def _final_range(self, symbol: int) -> range:
        """Return the contiguous range a symbol occupies after the last level's partitioning."""
        if not 0 <= symbol < 1 << self.levels:
            return range(0)
        bounds = np.array([0, self.length])
        for level, bit in self._digits(symbol):
            bounds = self._step_down(level, bit, bounds)
        return range(*bounds)

    def _step_down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones_before, positions - ones_before)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        rank_in_block = _count_low_bits(self.planes[level, blocks], prefix_lengths).sum(
            axis=1
        )
        return self.ranks[level, blocks] + rank_in_block

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ordinals``."""
        block_ranks = self.ranks[level].astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ordinals, "right") - 1
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ordinals - block_ranks[blocks]
        precedes_target = np.cumsum(popcounts, axis=1) <= remaining[:, None]
        remaining -= (popcounts * precedes_target).sum(axis=1)
        word_indices = precedes_target.sum(axis=1)
        target_words = words[np.arange(len(words)), word_indices]
        offsets = np.zeros(len(words), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            offsets += step * (
                _count_low_bits(target_words, offsets + step) <= remaining
            )
        return BLOCK_BITS * blocks + 64 * word_indices + offsets


def _count_low_bits(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """Count the set bits in the lowest ``n_bits`` (0 to 64) of each word."""
    masks = (np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1)
    return np.bitwise_count(words & masks).astype(np.int64)


def _symbol_dtype(levels: int) -> np.dtype:
    return np.min_scalar_type((1 << levels) - 1)
