"""Test repetition metrics against a pure-Python reference implementation."""

import random
from collections import Counter

from redletter.llm import queries
from redletter.llm.repetition import drop_repetitive, evaluate_repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    load_fixture_rows,
    load_fixture_texts,
    assign_doc_ids,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, get_test_data_dir

MEASURES = """
    n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed dup_line_chars
    dup_ngram_chars
""".split()


def reference_measures(text):
    words = words_of(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words_of(line))

    def repeated_positions(n, include_first):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        starts = [i for i in starts if include_first or first_index[ngrams[i]] < i]
        return {i + offset for i in starts for offset in range(n)}

    n_repeat_words = len(repeated_positions(5, True))
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        line_counts.total() - len(line_counts),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
        sum(
            (count - 1) * len("".join(words_of(line)))
            for line, count in line_counts.items()
        ),
        [
            sum(len(words[i]) for i in repeated_positions(n, False))
            for n in range(5, 11)
        ],
    )


def collect_measures(df):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *MEASURES).collect()}


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(w + rng.choice("  \n") for w in random_words(rng, n, 3))
        for n in range(0, 300, 7)
    ]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *repetitive_texts[:9],
            " ".join(random_words(rng, 250_000)),
        ]
    )
    result_df = evaluate_repetition(with_clashing_columns(docs_frame(spark, rows)))
    assert collect_measures(result_df) == {
        doc_id: reference_measures(text) for doc_id, text in rows
    }


def test_query_matches_reference_and_keeps_high_quality_docs_passing_base_rules(spark):
    result_df = queries.repetition_rules(spark, get_test_data_dir("sf0.01"))
    texts = load_fixture_texts("sf0.01")
    assert collect_measures(result_df) == {
        doc_id: reference_measures(text) for doc_id, text in texts
    }
    high_quality_ids = {
        row["doc_id"]
        for row in load_fixture_rows("labels", "sf0.01")
        if row["quality"] == 1
    }
    kept_flags = [
        row.kept
        for row in result_df.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_rules_reject_violations_and_accept_texts_at_threshold(spark):
    def unique_words(n_words):
        return " ".join(f"w{i:03d}" for i in range(n_words))

    phrase = "a b c d e"
    long_phrase = "aaaaaaaaaa bbbbbbbbbb cccccccccc dddddddddd eeeeeeeeee"
    cases = {
        unique_words(9): "too_short",
        unique_words(10): None,
        f"{phrase} {unique_words(40)} {phrase}": None,
        f"{phrase} {unique_words(39)} {phrase}": "repeat_words",
        "".join(
            f"read more\n{word} x{word} y{word}\n" for word in unique_words(20).split()
        ): "dup_lines",
        f"{long_phrase} {unique_words(40)} {long_phrase}": "dup_5grams",
    }
    results = evaluate_repetition(
        docs_frame(spark, assign_doc_ids(list(cases)))
    ).collect()
    assert {row.text: row.failed_rule for row in results} == cases
    assert all(row.kept == (row.failed_rule is None) for row in results)


def test_drop_repetitive_preserves_columns_and_duplicate_rows(spark):
    text = " ".join(random_words(random.Random(2), 30))
    docs_df = with_clashing_columns(
        docs_frame(spark, [(1, text), (1, text), (None, text), (2, None)])
    )
    assert bag(drop_repetitive(docs_df)) == bag(docs_df.filter("text IS NOT NULL"))
    assert drop_repetitive(docs_df.filter("doc_id = 99")).isEmpty()
