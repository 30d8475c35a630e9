"""Tests for word splitting, word hashing and duplicate hash detection."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from redletter.llm.batches import block_slices
from redletter.llm.id_filter import BITMAP_WORDS, split_by_ids
from redletter.llm.recurring import TextHashes, find_duplicate_hashes
from redletter.llm.words import RollingHash, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, docs_frame, load_fixture_texts, words_of
from tests.support import create_df

TEXTS = st.lists(st.text("ab\x00é \n\t ", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hashes_depend_only_on_bytes(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    tokens = [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )

    bigrams = list(pairwise(tokens))
    hashes = RollingHash(words.hashes).of(np.arange(len(bigrams)), 2)
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_block_slices_keep_texts_whole_and_isolate_oversized_text():
    texts = pa.array(["aaa", "bb", "", "c" * 20, "d"])
    assert list(block_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_finds_all_duplicate_hashes(spark):
    rows = load_fixture_texts() + [
        (-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    word_counts = Counter(word for _, text in rows for word in words_of(text))

    def hash_words(texts):
        words = Words(texts)
        return TextHashes(words.hashes, words.bounds, words.counts)

    duplicates_df = find_duplicate_hashes(docs_frame(spark, rows), hash_words).select(
        "doc_id", "recurring"
    )
    assert dict(duplicates_df.collect()) == {
        doc_id: [
            index for index, word in enumerate(words_of(text)) if word_counts[word] > 1
        ]
        for doc_id, text in rows
    }


def test_id_filter_has_no_false_negatives(spark):
    colliding_id = 7 + 64 * BITMAP_WORDS
    df = create_df(
        spark, [(n,) for n in (None, -65, -1, 7, 8, 63, colliding_id)], "doc_id BIGINT"
    )
    target_ids_df = create_df(spark, [(-1,), (7,), (7,), (None,)], "doc_id BIGINT")
    candidate_ids, unmatched_ids = (
        {row.doc_id for row in split_df.collect()}
        for split_df in split_by_ids(df, target_ids_df)
    )
    assert (candidate_ids, unmatched_ids) == ({-1, 7, colliding_id}, {None, -65, 8, 63})
