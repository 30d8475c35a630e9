"""A broadcastable wrapper for any tokenizer from the ``tokenizers`` library."""

import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from redletter.llm.arrays import lengths_to_offsets
from redletter.llm.word_cache import TOKEN_ID_DTYPE, WordCache

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PROBE_TEXT = f" It's 12 o'clock,  ÉTÉ!\n\n\tnew\r\nline . \n (end)\n{_LATIN_LETTERS} {_LATIN_LETTERS}"


class LibraryEncoder:
    """Encodes blocks of texts without special tokens, truncation or padding.

    Each worker loads the tokenizer once. Setting ``word_by_word`` enables a ``WordCache``, and
    raises ``ValueError`` if the tokenizer is detected to be incompatible with per-word encoding.
    """

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        self._definition = tokenizer_json
        self._word_by_word = word_by_word
        self.largest_id = max(self._tokenizer.get_vocab().values())
        ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if ids.tolist() != self._encode_text(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer gives other ids for single words than for whole texts"
            )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_word_by_word": self._word_by_word}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._word_by_word:
            return self._word_cache.encode(texts)
        sequences = [
            np.array(self._encode_text(text), TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Build a word encoder with a fast path that calls the model directly for Latin-1 words.

        Normalisation and pre-tokenization cost several times as much as the model. For words made
        only of letters, they reduce to a per-character mapping, which is precomputed.
        """
        tokenizer = self._tokenizer
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        char_map = {}
        for char in " \n" + _LATIN_LETTERS:
            normalised = normalizer.normalize_str(char) if normalizer else char
            char_map[char] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)
            )
        prefix_chars = " " if char_map["\n"] else " \n"
        is_latin_word = re.compile(f"[{prefix_chars}]?[{_LATIN_LETTERS}]+").fullmatch
        translation_table = str.maketrans(char_map)
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if is_latin_word(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return tokenizer.encode(word, add_special_tokens=False).ids

        return encode_word

    @cached_property
    def _word_cache(self) -> WordCache:
        added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not self._tokenizer.pre_tokenizer or any(
            t.isalpha() or " " in t for t in added_tokens
        ):
            raise ValueError("this tokenizer does not work word by word")
        return WordCache(self._word_encoder(), added_tokens)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
