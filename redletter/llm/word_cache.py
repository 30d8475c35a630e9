"""A fixed-size cache that avoids re-tokenising repeated words."""

from collections.abc import Callable, Iterable, Sequence
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa

from redletter.llm.arrays import lengths_to_offsets, concat_ranges
from redletter.llm.batches import BLOCK_BYTES, binary_array, utf8_bytes
from redletter.llm.words import GOLDEN_RATIO_64, sliding_uint64_view

TOKEN_ID_DTYPE = np.dtype("<u4")

# The hash table takes 32 MB. The cache is cleared once the token ids exceed another 32 MB.
SLOT_BITS = 20
MAX_CACHED_IDS = 1 << 23

# A cache key packs up to 23 bytes of a word and its length into three 64-bit integers.
_KEY_BYTES = 24
_KEY_MASKS = (
    (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8").T.copy()
)

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# Byte classes. Split where one class's low nibble shares a set bit with the next's high nibble.
_OTHER = 0x01
_LETTER = 0x03
_SPACE = 0x10
_MARK = 0x21


class WordCache:
    """Encodes texts word by word, calling ``encode_word`` only on cache misses.

    A word includes leading whitespace and excludes trailing punctuation. The output matches
    whole-text encoding provided that, outside its ``special_tokens``, the tokenizer never merges a
    character with following whitespace or a letter with following punctuation.
    """

    def __init__(
        self, encode_word: Callable[[str], Sequence[int]], special_tokens: Iterable[str]
    ):
        char_classes = dict.fromkeys(
            set(punctuation).difference(*special_tokens), _MARK
        )
        char_classes |= dict.fromkeys(ascii_letters, _LETTER) | dict.fromkeys(
            whitespace, _SPACE
        )
        self._kinds = bytes(char_classes.get(chr(byte), _OTHER) for byte in range(256))
        self._encode_word = encode_word
        # Each slot holds a key and a span of the token id buffer (32-bit start, 32-bit length).
        self._slots = np.zeros((1 << SLOT_BITS, 4), np.uint64)
        self._ids = np.empty(MAX_CACHED_IDS + BLOCK_BYTES, TOKEN_ID_DTYPE)
        self._n_ids = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._n_ids > MAX_CACHED_IDS:
            self._slots[:] = self._n_ids = 0
        data, text_bounds = utf8_bytes(texts)
        word_bounds = self._cuts(data, text_bounds)
        keys, slots = _keys_and_slots(data, word_bounds)

        *cached_keys, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            np.any([a != b for a, b in zip(keys, cached_keys)], axis=0)
        )
        spans[misses] = self._learn(binary_array(data, word_bounds).take(misses))
        cacheable = misses[word_bounds[misses + 1] - word_bounds[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [part[cacheable] for part in (*keys, spans)]
        )

        starts = (spans >> 32).view(np.int64)
        lengths = (spans & 0xFFFFFFFF).view(np.int64)
        token_ids = self._ids.take(concat_ranges(starts, lengths))
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_bounds, text_bounds)],
        )

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[:-1] & (byte_classes[1:] >> 4)) != 0
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte[_MAY_END_IN_SPACE[data[after_multibyte - 2]]]] = (
            False
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words, append their token ids to the buffer, and return each word's span."""
        dict_encoded = words.dictionary_encode()
        token_ids, offsets = [], [0]
        for word in dict_encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        ):
            token_ids += self._encode_word(word)
            offsets.append(len(token_ids))

        bounds = self._n_ids + np.array(offsets, np.uint64)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids[: self._n_ids], int(bounds[-1]))
        self._ids[bounds[0] : bounds[-1]] = token_ids
        self._n_ids += len(token_ids)
        return ((bounds[:-1] << 32) | np.diff(bounds))[dict_encoded.indices.to_numpy()]


def _keys_and_slots(
    data: np.ndarray, word_bounds: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute cache keys and slots. Oversized words get a sentinel length, so they always miss."""
    uint64_view = sliding_uint64_view(data, padding=_KEY_BYTES)
    starts = word_bounds[:-1]
    lengths = np.minimum(np.diff(word_bounds), _KEY_BYTES)
    keys = [
        uint64_view[8 * part :][starts] & masks.take(lengths)
        for part, masks in enumerate(_KEY_MASKS)
    ]
    keys[-1] = (keys[-1] << 8) | lengths.view(np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for key in keys:
        hashes = (hashes ^ (hashes >> 32) ^ key) * GOLDEN_RATIO_64
    return keys, (hashes >> (64 - SLOT_BITS)).view(np.int64)
