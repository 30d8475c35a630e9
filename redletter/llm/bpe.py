"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore never applies merges. It takes the longest matching token, checks it against the previous
token, and falls back to a shorter match if the two are incompatible.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import json
import math
import re
from array import array
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substr
from tokenizers.pre_tokenizers import ByteLevel

from redletter.llm.arrays import lengths_to_offsets, concat_ranges
from redletter.llm.batches import Columns, binary_array, utf8_bytes, with_text_columns
from redletter.llm.columns import text_or_empty
from redletter.llm.word_cache import TOKEN_ID_DTYPE, WordCache

# A prime size spreads pairs evenly across the cache slots. The table takes 8 MB.
PAIR_TABLE_SLOTS = 1_048_573

# Encoding and decoding need dozens of bytes of temporary arrays per byte of text.
_BLOCK_BYTES = 1 << 18

# A byte-level vocabulary maps these bytes to the same code points, and all other bytes, in order,
# to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full and add ``token_ids`` and ``n_tokens``, without a shuffle.

    The ids match the ``tokenizers`` library's output for the same ``tokenizer.json``. Special
    tokens in the text are recognised, but none are added. ``with_decoded`` also adds the round-trip
    text as ``decoded``. Null text produces no tokens, and rows are encoded independently.
    """
    codec = _broadcast_codec(docs, tokenizer_file)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        columns = {
            "token_ids": binary_array(ids, offsets),
            "n_tokens": np.diff(offsets),
        }
        if with_decoded:
            columns["decoded"] = codec.value.decode(ids, offsets)
        return columns

    schema = "token_ids BINARY, n_tokens BIGINT" + (
        ", decoded STRING" if with_decoded else ""
    )
    return with_text_columns(docs, text_or_empty(), encode, schema, _BLOCK_BYTES)


def decode_ids(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null ids decode to an empty string. Unknown ids and a truncated final id are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _broadcast_codec(rows, tokenizer_file)

    def decode(packed: pa.Array) -> Columns:
        data, offsets = utf8_bytes(packed)
        return {
            "decoded": codec.value.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        }

    packed = coalesce("token_ids", lit(b""))
    complete_ids = substr(
        packed, lit(1), F.length(packed) - F.length(packed) % TOKEN_ID_DTYPE.itemsize
    )
    return with_text_columns(rows, complete_ids, decode, "decoded STRING", _BLOCK_BYTES)


class BacktrackingEncoder:
    """Encodes a pre-tokenized piece of text in linear time.

    ``_origins`` maps each token to its merge rank and two child tokens, all -1 for a single byte.
    A table of all pairs would have billions of entries, so compatibility is computed on demand and
    stored in a direct-mapped cache. Each slot holds a pair key and a one-bit result.
    """

    def __init__(self, vocabulary: Mapping[str, int], merges: Iterable[Sequence[str]]):
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = {vocabulary[text]: (-1, -1, -1) for text in _BYTE_OF_CHARACTER}
        for rank, pair in enumerate(merges):
            left = vocabulary[pair[0]]
            right = vocabulary[pair[1]]
            # A token is unreachable if an earlier merge crosses the boundary between its children.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._merge_ranks[left, right] = rank
                self._origins[vocabulary["".join(pair)]] = (rank, left, right)
        self._n_ids = max(self._origins) + 1
        self._pair_table = array("q", [-1]) * PAIR_TABLE_SLOTS

        # Each match is (token length, token id, match for the longest proper prefix).
        self._automaton = ahocorasick.Automaton()
        for text in sorted(vocabulary, key=len):
            if vocabulary[text] in self._origins:
                prefixes = (
                    self._automaton.get(text[:-n], None) for n in range(1, len(text))
                )
                prefix_match = next(filter(None, prefixes), None)
                self._automaton.add_word(
                    text, (len(text), vocabulary[text], prefix_match)
                )
        self._automaton.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Return the token ids for a piece already mapped to the byte-level alphabet."""
        longest_untried = [None] * len(piece)
        for end_index, match in self._automaton.iter(piece):
            longest_untried[end_index + 1 - match[0]] = match

        # Only one valid sequence leads to each position, so no match is ever tried twice.
        tokens, starts, position = [], [], 0
        while position < len(piece):
            if not longest_untried[position]:
                tokens.pop()
                position = starts.pop()
                continue
            length, token, longest_untried[position] = longest_untried[position]
            if not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                starts.append(position)
                position += length
        return tokens

    def _compatible(self, left: int, right: int) -> int:
        pair_key = left * self._n_ids + right
        slot = pair_key % PAIR_TABLE_SLOTS
        if (entry := self._pair_table[slot]) >> 1 != pair_key:
            entry = self._pair_table[slot] = pair_key << 1 | self._stay_apart(
                left, right
            )
        return entry & 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge would cross the boundary between two tokens.

        Undo their merges in reverse rank order, checking that no pair spanning the boundary would
        merge before either of its tokens is consumed by a merge on its own side.
        """
        min_rank = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= min_rank:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, min_rank = left_inner, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, min_rank = right_inner, right_rank + 1
            else:
                return True
        return False


class _Codec:
    """A broadcastable tokenizer. Each worker lazily builds and caches its lookup tables."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        self._vocabulary = config["model"]["vocab"]
        self._merges = [
            merge if isinstance(merge, str) else " ".join(merge)
            for merge in config["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._word_cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        vocab_bytes, vocab_offsets = self._offset_table
        clipped_ids = np.minimum(ids, len(vocab_offsets) - 2).astype(np.intp)
        lengths = np.diff(vocab_offsets)[clipped_ids]
        texts = binary_array(
            vocab_bytes[concat_ranges(vocab_offsets[clipped_ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    @cached_property
    def _word_cache(self) -> WordCache:
        encoder = BacktrackingEncoder(
            self._vocabulary, (pair.split(" ") for pair in self._merges)
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Which characters count as letters depends on the regex engine's Unicode version, so
        # pre-tokenize with the same engine as the reference tokenizer.
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        special_ids = self._special

        def encode_word(word: str) -> list[int]:
            ids = []
            for part in special_pattern.split(word):
                if part in special_ids:
                    ids.append(special_ids[part])
                    continue
                for piece, _ in pre_tokenizer.pre_tokenize_str(part):
                    ids += encoder.encode(piece)
            return ids

        return WordCache(encode_word, special_ids)

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Token bytes in id order and their offsets, with a final empty token for unknown ids."""
        tokens = {
            token: bytes(_BYTE_OF_CHARACTER[character] for character in text)
            for text, token in self._vocabulary.items()
            if text not in self._special
        } | {token: text.encode() for text, token in self._special.items()}
        return utf8_bytes(
            pa.array([tokens.get(token, b"") for token in range(max(tokens) + 2)])
        )


def _broadcast_codec(rows: DataFrame, tokenizer_file: str) -> Broadcast:
    codec = _Codec(json.loads(Path(tokenizer_file).read_bytes()))
    return rows.sparkSession.sparkContext.broadcast(codec)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normaliser can be encoded this way"
        )
