"""Word splitting for blocks of texts, and 64-bit hashing of words and word n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from redletter.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from redletter.llm.batches import utf8_bytes

# 2^64 divided by the golden ratio: an odd multiplier that scatters consecutive integers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Words:
    """Offsets of the whitespace-delimited words in an array of texts.

    Attributes:
        data: The concatenated UTF-8 bytes of all texts.
        byte_bounds: The byte offsets that delimit each text in ``data``.
        starts: The start byte offset of each word (inclusive).
        stops: The end byte offset of each word (exclusive).
        bounds: The word indices that delimit each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = utf8_bytes(texts)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundary_before = np.append(True, is_space)
        boundary_after = np.append(is_space, True)
        boundary_before[self.byte_bounds] = boundary_after[self.byte_bounds] = True
        self.starts = np.flatnonzero(boundary_before[:-1] & ~is_space)
        self.stops = np.flatnonzero(boundary_after[1:] & ~is_space) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.stops)


class RollingHash:
    """Polynomial rolling hash that hashes a word n-gram of any length in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_RATIO_64):
        self._prefixes = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=self._prefixes[1:])
        self._rewinds = _powers(pow(base, -1, 1 << 64), len(word_hashes))

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the n-grams of ``length`` words that begin at the word indices ``starts``."""
        range_sums = self._prefixes[starts + length] - self._prefixes[starts]
        return mix64(range_sums * self._rewinds[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Every span must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = stops - starts
    n_chunks = (lengths + 7) >> 3
    chunk_bounds = lengths_to_offsets(n_chunks)
    offsets = concat_ranges(0, n_chunks) << 3

    chunks = sliding_uint64_view(data)[np.repeat(starts, n_chunks) + offsets]
    bits_past_end = (-lengths & 7) << 3
    chunks[chunk_bounds[1:] - 1] <<= bits_past_end.view(np.uint64)
    chunks += offsets.view(np.uint64) * GOLDEN_RATIO_64
    return mix64(
        np.add.reduceat(mix64(chunks), chunk_bounds[:-1]) + lengths.view(np.uint64)
    )


def sliding_uint64_view(data: np.ndarray, padding: int = 8) -> np.ndarray:
    """Zero-pad ``data`` and return a view of the little-endian uint64 at each byte offset."""
    padded = np.append(data, np.zeros(padding, np.uint8))
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
