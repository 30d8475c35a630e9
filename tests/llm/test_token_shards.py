"""Test wavelet matrices against NumPy arrays, and token shards against the tokenizers library."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from redletter.llm import queries
from redletter.llm.recipe import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from redletter.llm.token_shards import TokenShards, write_token_shards
from redletter.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_texts,
    assign_doc_ids,
    with_clashing_columns,
)
from tests.support import get_test_data_dir, collect_tuples


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@pytest.mark.parametrize(
    "length, levels",
    [(0, 3), (1, 1), (511, 4), (512, 8), (1025, 9), (140_000, 1), (70_001, 17)],
)
def test_wavelet_matrix_operations_match_source_array(length, levels):
    symbols = np.random.default_rng(length).zipf(1.3, length) % (1 << levels)
    original = WaveletMatrix.build(symbols, levels)
    matrix = WaveletMatrix.from_buffers(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert np.array_equal(matrix.decode(), symbols)
    assert np.array_equal(matrix.access(np.arange(length)), symbols)
    for symbol in (-1, 0, 1, 5, (1 << levels) - 1, 1 << levels):
        positions = np.flatnonzero(symbols == symbol).tolist()
        assert matrix.count(symbol) == len(positions)
        assert [pos for batch in matrix.locate(symbol) for pos in batch] == positions


@pytest.mark.parametrize(
    "name, word_by_word",
    [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)],
    ids=["words", "texts"],
)
def test_shards_read_count_and_locate_tokens_for_edge_case_rows(
    spark, tmp_path, name, word_by_word
):
    rng = random.Random(5)
    fragments = [*" \n\t'sΣİe1́ 　", "'ll", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=50)) for _ in range(200)]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *random_texts]) + [
        (None, "no id"),
        (3, "again"),
        (3, "again"),
    ]
    docs_df = with_clashing_columns(docs_frame(spark, rows))
    write_token_shards(
        docs_df, str(tmp_path), tokenizer_file(name), 1, 1000, word_by_word
    )
    shards = TokenShards(spark, str(tmp_path))
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 5

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    sequences = reference_token_ids(name, [text for _, text in rows])
    starts = accumulate(map(len, sequences), initial=0)
    documents = list(zip([doc_id for doc_id, _ in rows], starts, sequences))
    assert collect_tuples(shards.documents().orderBy("start")) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in documents
    ]

    corpus = [token for ids in sequences for token in ids]
    query_tokens = [1, corpus[0], 49_000, 1 << 20]
    assert dict(shards.counts(query_tokens).collect()) == {
        t: corpus.count(t) for t in query_tokens
    }
    assert (
        sorted(shards.tokens(900, 2500).collect()) == list(enumerate(corpus))[900:2500]
    )
    assert shards.tokens(len(corpus), len(corpus) + 9).isEmpty()
    assert sorted(shards.occurrences(1).collect()) == [
        (start + len(ids) - 1, doc_id, len(ids) - 1) for doc_id, start, ids in documents
    ]


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids, texts = zip(*sorted(load_fixture_texts("sf0.01")))
    sequences = reference_token_ids(WORD_TOKENIZER, texts)
    starts = accumulate(map(len, sequences), initial=0)
    assert sorted(
        queries.token_shards(spark, get_test_data_dir("sf0.01")).collect()
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(doc_ids, starts, sequences)
    ]
