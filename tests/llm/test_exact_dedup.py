"""Test exact deduplication and its hash index against a dictionary-based reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from redletter.llm import queries
from redletter.llm.directory import Directory, build_hash_directory
from redletter.llm.exact_dedup import TextIndex, drop_exact_duplicates, find_copies
from redletter.llm.id_filter import BITMAP_WORDS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_texts,
    assign_doc_ids,
    with_clashing_columns,
)
from tests.support import bag, create_df, get_test_data_dir, physical_plan


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, min(ids), len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(sorted(ids))
    )


def test_directory_splits_only_overfull_buckets_and_doubles_as_needed():
    loads = {0b000: 4, 0b001: 4, 0b010: 1, 0b110: 5}
    directory = Directory()
    depth_history = []
    for _ in range(4):
        directory = directory.split_overfull(loads, bits=3, capacity=5)
        depth_history.append(directory.local_depths)
    assert depth_history == [(1, 1), (2, 2, 1, 1), *[(3, 3, 2, 2, 1, 1, 1, 1)] * 2]
    assert directory.buckets() == [0, 1, 2, 2, 3, 3, 3, 3]


def test_skewed_key_range_is_split_over_multiple_passes(spark):
    loads_df = create_df(
        spark, [(n << 50, 1.0) for n in range(8)], "key BIGINT, load DOUBLE"
    )
    directory = build_hash_directory(loads_df, capacity=2)
    assert (directory.depth, directory.buckets()[:5]) == (13, [0, 1, 2, 3, 4])


@pytest.mark.parametrize("key_bits", [64, 5], ids=["full keys", "colliding keys"])
def test_index_groups_exact_duplicates_and_matches_new_documents(
    spark, tmp_path, key_bits
):
    rng = random.Random(10)
    whitespace_variants = [
        "".join(rng.choices(["a", "A", " ", "\n\t", " "], k=4)) for _ in range(300)
    ]
    unique_texts = map(str, range(60))
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[4:],
            *whitespace_variants,
            *["hot text"] * 200,
            *unique_texts,
        ]
    )
    rows += [rows[-1], rows[20], (rows[21][0], "same id, other text")]
    docs_df = with_clashing_columns(docs_frame(spark, rows))
    TextIndex.build(docs_df, str(tmp_path), bucket_bytes=2000, key_bits=key_bits)
    index = TextIndex(docs_df, str(tmp_path))

    assert bag(index.groups()) == reference_duplicate_groups(rows)
    assert index.chains.select("bucket").distinct().count() > 4
    assert index.chains.filter("chain_length > 1").isEmpty() == (key_bits == 64)
    hot_id = min(doc_id for doc_id, text in rows if text == "hot text")
    new_docs_df = docs_frame(
        spark, [(1, "hot\n text"), (2, "hot text "), (3, "never seen")]
    )
    assert index.matches(new_docs_df).collect() == [(1, hot_id)]

    chain_df = index.chains_under(
        index.members.filter(f"doc_id = {hot_id}").select("key")
    )
    (bucket,) = {entry.bucket for entry in chain_df.collect()}
    assert f"EqualTo(bucket,{bucket})" in physical_plan(chain_df)
    assert index.chains_under(create_df(spark, [], "key BIGINT")).isEmpty()


def test_rows_with_null_id_form_singleton_groups(spark):
    groups_df = find_copies(docs_frame(spark, [(None, "a"), (None, "b"), (4, "a")]))
    assert bag(groups_df.drop("text_sha256")) == {
        (None, None, 1, True): 2,
        (4, 4, 1, True): 1,
    }


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    expected_rows = [(1, "a  b"), (2, None), (5, "c"), (5, "d"), (None, "c")]
    expected_rows += [
        (3 + 64 * BITMAP_WORDS, "shares its bit of the id filter with a copy")
    ]
    duplicate_rows = [(3, "a\nb"), (4, ""), (1, "a  b"), (5, "a b")]
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(docs_frame(spark, expected_rows + duplicate_rows))
    )
    assert bag(deduped_df) == bag(
        with_clashing_columns(docs_frame(spark, expected_rows))
    )


def test_exact_dedup_query_matches_reference(spark):
    groups_df = queries.exact_dedup(spark, get_test_data_dir("sf0.01"))
    assert bag(groups_df) == reference_duplicate_groups(load_fixture_texts("sf0.01"))
