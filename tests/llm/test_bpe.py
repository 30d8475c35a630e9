"""Test the backtracking BPE encoder against the tokenizers library and a naive implementation."""

import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from redletter.llm import bpe, queries, word_cache
from redletter.llm.bpe import BacktrackingEncoder, decode_ids, encode_texts
from redletter.llm.recipe import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_texts,
    assign_doc_ids,
    with_clashing_columns,
)
from tests.support import create_df, get_test_data_dir


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text, merges):
    tokens = list(text)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("pair_slots", [bpe.PAIR_TABLE_SLOTS, 3])
@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_reference_for_random_merges(monkeypatch, seed, pair_slots):
    monkeypatch.setattr(bpe, "PAIR_TABLE_SLOTS", pair_slots)
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = sorted({*ByteLevel.alphabet(), *tokens})
    encoder = BacktrackingEncoder({token: i for i, token in enumerate(vocab)}, merges)
    for text in map("".join, product("ab", repeat=9)):
        assert [
            vocab[token_id] for token_id in encoder.encode(text)
        ] == reference_bpe_merge(text, merges)


def test_edge_case_token_ids_match_library(spark, library):
    rng = random.Random(3)
    fragments = [*" \n\t\r'stl1é- \u0085　   ", "  ", "'ll", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    code_points = [
        chr(point) for point in range(1, 0x33500, 3) if not 0xD800 <= point < 0xE000
    ]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            "a".join(code_points),
            " " * 5000 + "=" * 5001,
        ]
    )
    rows += [rows[3], (None, "no id")]
    docs_df = with_clashing_columns(docs_frame(spark, rows))
    encoded = encode_texts(
        docs_df, tokenizer_file(BYTE_TOKENIZER), with_decoded=True
    ).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            row.text or "",
        )


def test_undersized_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "MAX_CACHED_IDS", 3000)
    monkeypatch.setattr(word_cache, "BLOCK_BYTES", 10)
    cache = word_cache.WordCache(lambda word: list(word.encode()), [])
    similar_words = " ".join(
        "a" * n + suffix for n in range(30) for suffix in ("", "\x00", "\x17", "b")
    )
    for text in [*filter(None, EDGE_CASE_TEXTS), "", similar_words, similar_words]:
        ids, offsets = cache.encode(pa.array([text, text]))
        assert ids[offsets[1] :].tolist() == list(text.encode())


def test_decoding_invalid_ids_matches_library(spark, library):
    rng = random.Random(4)
    sequences = [
        [],
        [50256, 999_999],
        *([rng.randrange(300) for _ in range(9)] for _ in range(50)),
    ]
    rows = [
        (pack_token_ids(ids), library.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ]
    rows += [(None, ""), (pack_token_ids([64]) + b"\x01", "a")]
    ids = create_df(spark, rows, "token_ids BINARY, expected STRING")
    decoded = decode_ids(ids, tokenizer_file(BYTE_TOKENIZER)).collect()
    assert [row.decoded for row in decoded] == [row.expected for row in decoded]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(docs_frame(spark, []), tokenizer_file(WORD_TOKENIZER))


def test_round_trip_query_digests_match_library(spark, library):
    expected = set()
    for doc_id, text in load_fixture_texts("sf0.01"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = [sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)]
        expected.add((doc_id, len(ids), *digests))
    assert (
        set(queries.bpe_round_trip(spark, get_test_data_dir("sf0.01")).collect())
        == expected
    )
