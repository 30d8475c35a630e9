"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from redletter.llm import queries
from redletter.llm.id_filter import BITMAP_WORDS
from redletter.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from redletter.llm.set_keys import choose_heavy_threshold
from redletter.llm.shingles import Similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    apply_random_edits,
    load_fixture_texts,
    assign_doc_ids,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, create_df, get_test_data_dir


def reference_shingle_sets(rows, similarity):
    shingle_sets, n = {}, similarity.shingle_words
    for doc_id, text in sorted(rows):
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - n + 1, 1) if words else 0)
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + n]) for start in starts
        )
    return shingle_sets


def reference_similar_pairs(shingle_sets, similarity):
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if a and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap):
            yield id_a, id_b, overlap / (len(a) + len(b) - overlap)


def reference_components(rows, similarity):
    shingle_sets = reference_shingle_sets(rows, similarity)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for id_a, id_b, _ in reference_similar_pairs(shingle_sets, similarity):
        if components[id_a] is not components[id_b]:
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def rows():
    """Return clusters of documents of varying length with similarities near the threshold.

    Includes one large cluster, a transitive chain, and documents that share a passage.
    """
    rng, texts = random.Random(11), []
    for length in [*range(1, 60), 100, 400, 1500]:
        base = random_words(rng, length)
        texts += [base, base[1:]]
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(3)
        ]
    base, shared_passage = random_words(rng, 120), random_words(rng, 60)
    texts += [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(200)]
    texts += [shared_passage + random_words(rng, rng.randint(0, 15)) for _ in range(60)]
    chain_words = random_words(rng, 220)
    texts += [chain_words[start : start + 100] for start in range(0, 120, 4)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *map(" ".join, texts),
            " ".join(base).upper(),
        ]
    )


@pytest.mark.parametrize(
    "similarity, boundary, cell_shingles",
    [
        (Similarity(3, 90), None, 2000),
        (Similarity(5, 80), 0, 500),
        (Similarity(1, 75), 40, 20),
    ],
)
def test_components_and_links_match_reference_for_any_heavy_threshold(
    spark, rows, similarity, boundary, cell_shingles
):
    docs_df = with_clashing_columns(docs_frame(spark, rows))
    join = JaccardJoin(docs_df, similarity, boundary, cell_shingles)
    assert sorted(join.components().collect()) == reference_components(rows, similarity)

    shingle_sets = reference_shingle_sets(rows, similarity)
    set_ids = {}
    expected_membership = [
        (doc_id, len(shingles), set_ids.setdefault(shingles or doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert sorted(join.membership().collect()) == expected_membership
    distinct_sets = {set_id: shingle_sets[set_id] for set_id in set_ids.values()}
    assert sorted(join.links().collect()) == list(
        reference_similar_pairs(distinct_sets, similarity)
    )


def test_heavy_threshold_selects_subset_keys_only_when_cheaper(spark):
    def make_prefix(*frequencies):
        return [{"frequency": frequency, "shingle": 0} for frequency in frequencies]

    schema = "size BIGINT, prefix ARRAY<STRUCT<frequency: BIGINT, shingle: BIGINT>>"
    small_set = (12, make_prefix(2, 500))
    large_set = (300, make_prefix(*[2] * 30))
    assert (
        choose_heavy_threshold(create_df(spark, [small_set, large_set], schema)) == 13
    )
    assert choose_heavy_threshold(create_df(spark, [large_set], schema)) == 0


def test_drop_near_duplicates_keeps_first_full_row_per_component(spark):
    words = random_words(random.Random(12), 104)
    text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[20:], words[:-21])
    )
    expected_rows = [
        (1, text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (None, text),
        (6, "z"),
    ]
    expected_rows += [
        (2 + 64 * BITMAP_WORDS, "shares its bit of the id filter with a near copy")
    ]
    duplicate_rows = [(2, at_threshold), (1, text), (6, "a")]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(docs_frame(spark, expected_rows + duplicate_rows))
    )
    assert bag(deduped_df) == bag(
        with_clashing_columns(docs_frame(spark, expected_rows))
    )


def test_jaccard_components_query_matches_reference(spark):
    actual = queries.jaccard_components(spark, get_test_data_dir("sf0.01")).collect()
    assert sorted(actual) == reference_components(
        load_fixture_texts("sf0.01"), Similarity(3, 90)
    )
