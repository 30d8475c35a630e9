"""Test anchor-based substring deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import pytest

from redletter.llm import queries
from redletter.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_texts,
    assign_doc_ids,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, get_test_data_dir


def reference_substring_dedup(rows, window):
    """Yield each document's ID, its words, and the word positions to remove."""
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, words, removed


def remaining_words(words, removed):
    return [word for pos, word in enumerate(words) if pos not in removed]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_matches_are_found_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(400):
        passage = random_words(rng, window + rng.choice([-1, 0, 0, 0, 7]))
        for _ in range(2):
            padding = [
                random_words(rng, rng.choice([0, rng.randrange(35)])) for _ in range(2)
            ]
            texts.append(
                rng.choice([" ", "\n "]).join(padding[0] + passage + padding[1])
            )
    frequent_passage = random_words(rng, 3 * window)
    for _ in range(400):
        texts.append(
            " ".join(
                frequent_passage[rng.randrange(window) :][: rng.randrange(3 * window)]
            )
        )
    texts += [" ".join(random_words(rng, 3000, 2)) for _ in range(3)]
    rows = assign_doc_ids(texts)

    deduped_df = remove_repeated_passages(
        with_clashing_columns(docs_frame(spark, rows)), window
    )
    assert {
        row.doc_id: (
            words_of(row.text),
            row.n_words,
            row.n_removed,
            {pos for span in row.removed for pos in range(*span)},
        )
        for row in deduped_df.collect()
    } == {
        doc_id: (remaining_words(words, removed), len(words), len(removed), removed)
        for doc_id, words, removed in reference_substring_dedup(rows, window)
    }


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, " x\n\na b\tc  y\n"), (None, "a b c")]
    rows += [(3, "b"), (3, "z a b c"), (4, None)]
    deduped_df = remove_repeated_passages(docs_frame(spark, rows), 3).select(
        "doc_id", "text"
    )
    expected = [(1, "a b c"), (2, " x\n\ny\n"), (None, "a b c"), (3, "z "), (4, "")]
    assert bag(deduped_df) == dict.fromkeys(expected, 1)


def test_query_matches_reference_implementation(spark):
    assert set(
        queries.substring_dedup(spark, get_test_data_dir("sf0.01")).collect()
    ) == {
        (
            doc_id,
            len(words),
            len(removed),
            sha256(" ".join(remaining_words(words, removed)).encode()).hexdigest(),
        )
        for doc_id, words, removed in reference_substring_dedup(
            load_fixture_texts("sf0.01"), 20
        )
    }
