"""Test domain classifier accuracy on held-out data and sampling rates against token targets."""

import random

import numpy as np
import pytest

from redletter.llm import queries
from redletter.llm.domains import predict_domain_posteriors, train_domain_classifier
from redletter.llm.mixing import (
    MixTargets,
    apply_sampling_rates,
    fit_sampling_rates,
    tempered_source_weights,
)
from redletter.llm.recipe import (
    DOMAIN_WEIGHTS,
    SOURCE_EXPONENT,
    read_domain_labels,
    domain_targets,
)
from redletter.sources.scratch import materialise
from redletter.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    docs_frame,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import bag, create_df, get_test_data_dir

DOMAINS = ["a", "b", "c"]
SCORED_SCHEMA = "doc_id BIGINT, source STRING, n_tokens BIGINT, posterior ARRAY<DOUBLE>"


@pytest.fixture(scope="module")
def scored(spark):
    """Return synthetic documents with diffuse posteriors, about a third of them from one source."""
    rng = np.random.default_rng(13)
    sources = rng.choice(["hot", "hot", "x", "y", "z", None], 600)
    posteriors = rng.dirichlet([1.0, 0.4, 0.2], 600).tolist()
    rows = zip(range(600), sources, rng.integers(0, 500, 600).tolist(), posteriors)
    return materialise(create_df(spark, rows, SCORED_SCHEMA), "test")


def expected_tokens(rows):
    """Return expected token counts by document and domain at a sampling rate of 1."""
    return np.array([row.posterior for row in rows]) * [[row.n_tokens] for row in rows]


def test_domain_and_source_totals_meet_targets(scored):
    targets = MixTargets(
        {"a": 0.4, "b": 0.35, "c": 0.25}, {"hot": 0.1, "absent": 0.2}, 0.8, 3
    )
    rows = fit_sampling_rates(scored, DOMAINS, targets).collect()
    tokens = expected_tokens(rows)
    rates = np.array([row.rate for row in rows])
    budget = 0.8 * tokens.sum()
    assert rates.min() == 0 and rates.max() <= 3
    assert rates @ tokens / budget == pytest.approx([0.4, 0.35, 0.25], abs=3e-4)
    hot_source_tokens = sum(
        row.rate * row.n_tokens for row in rows if row.source == "hot"
    )
    assert hot_source_tokens / budget == pytest.approx(0.1, abs=3e-4)
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows)
    assert sum(row.n_copies * row.n_tokens for row in rows) == pytest.approx(
        budget, rel=0.08
    )


def test_infeasible_targets_yield_least_squares_mix(scored, caplog):
    targets = MixTargets({"a": 0, "b": 0.1, "c": 0.9}, max_rate=2)
    rows = fit_sampling_rates(scored, DOMAINS, targets).collect()
    tokens = expected_tokens(rows)
    target_tokens = tokens.sum() * np.array([0, 0.1, 0.9])
    available_tokens = tokens.sum(axis=0)
    posteriors = np.array([row.posterior for row in rows])
    optimal_rates = np.ones(len(rows))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors
            @ ((optimal_rates @ tokens - target_tokens) / available_tokens),
            0,
            2,
        )

    def loss(rates):
        return (
            (np.array(rates) @ tokens - target_tokens) ** 2 / available_tokens
        ).sum()

    assert loss([row.rate for row in rows]) == pytest.approx(
        loss(optimal_rates), rel=0.01
    )
    assert "misses a target" in caplog.text


def test_tempered_weights_cover_non_null_sources_and_preserve_total_share(spark):
    rows = [
        (1, "big", 64, None),
        (2, "small", 16, None),
        (3, "tiny", 5, None),
        (4, None, 15, None),
    ]
    weights = dict(
        tempered_source_weights(create_df(spark, rows, SCORED_SCHEMA), 0.5).collect()
    )
    scale = 0.85 / (8 + 4 + 5**0.5)
    assert weights == pytest.approx(
        {"big": 8 * scale, "small": 4 * scale, "tiny": 5**0.5 * scale}
    )


@pytest.mark.parametrize("shuffled", [False, True], ids=["broadcast", "shuffled"])
def test_upsamples_thousands_of_small_sources(spark, settings, monkeypatch, shuffled):
    if shuffled:
        monkeypatch.setattr("redletter.operators.skew.BROADCAST_KEYS", 0)
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    scored_df = spark.range(7500).selectExpr(
        "id AS doc_id",
        "if(id < 5000, string(id), 'hot') AS source",
        "100L AS n_tokens",
        "array(1D, 0D, 0D) AS posterior",
    )
    targets = MixTargets({"a": 1}, tempered_source_weights(scored_df, 0.7))
    rates = [
        row.rate
        for row in fit_sampling_rates(scored_df, DOMAINS, targets)
        .orderBy("doc_id")
        .collect()
    ]
    small_source_rate = 7500 / (5000 + 2500**0.7)
    assert np.allclose(
        rates,
        [small_source_rate] * 5000 + [small_source_rate * 2500**-0.3] * 2500,
        rtol=0,
        atol=1e-3,
    )


@pytest.mark.parametrize(
    "domains, sources, largest",
    [
        ({"a": 0.8, "b": 0.2}, {}, 500),
        ({"a": 0.9, "b": 0.1}, {"x": 0.5, "y": 0.5}, 250),
    ],
    ids=["a scarce domain", "a domain that is scarce in one source"],
)
def test_unset_token_share_yields_largest_feasible_mix(
    spark, domains, sources, largest
):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    scored_df = create_df(
        spark, [(1, "x", 300, a), (2, "y", 100, a), (3, "y", 600, b)], SCORED_SCHEMA
    )
    rows = fit_sampling_rates(
        scored_df, DOMAINS, MixTargets(domains, sources, None, max_rate=1)
    ).collect()
    totals = np.array([row.rate for row in rows]) @ expected_tokens(rows)
    assert totals.sum() == pytest.approx(largest, rel=0.006)
    assert totals[:2] / totals.sum() == pytest.approx([*domains.values()], abs=3e-4)


def test_mix_falls_back_to_initial_size_when_no_size_is_feasible(spark, caplog):
    scored_df = create_df(spark, [(1, "x", 100, [0.5, 0.5, 0.0])], SCORED_SCHEMA)
    targets = MixTargets({"a": 0.8, "b": 0.2}, token_share=None, max_rate=1)
    assert fit_sampling_rates(
        scored_df, DOMAINS, targets
    ).first().rate == pytest.approx(0.5 / 0.8, abs=1e-3)
    assert "misses a target" in caplog.text


def test_unwanted_domain_targets_are_capped_at_available_share(spark):
    targets = domain_targets(
        create_df(spark, [(1, None, 9, [0.79, 0.01, 0.2])], SCORED_SCHEMA)
    )
    assert targets == pytest.approx({"clean": 0.96, "low_quality": 0.01, "toxic": 0.03})


def test_edge_case_rows_get_expected_posteriors(spark):
    rng = random.Random(14)
    texts = [
        " ".join(rng.choices(["y" if n % 4 else "x", "the"], k=40)) for n in range(40)
    ]
    labels = [(n, DOMAINS[n % 4 > 0]) for n in range(40)] + [(0, None), (1, "other")]
    rows = [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, start=100)]
    rows += [(None, "x"), (50, "x"), (50, "x y")]
    docs_df = with_clashing_columns(docs_frame(spark, rows)).selectExpr(
        "*", "text AS source"
    )
    labels = create_df(spark, labels, "doc_id BIGINT, domain STRING")
    classifier = train_domain_classifier(docs_df, labels, DOMAINS, texts_per_domain=12)

    predictions = {
        row.doc_id: row
        for row in predict_domain_posteriors(docs_df, classifier).collect()
    }
    assert [np.argmax(predictions[n].posterior) for n in range(40)] == [
        n % 4 > 0 for n in range(40)
    ]
    assert (predictions[50].n_tokens, predictions[50].source, None in predictions) == (
        3,
        "x",
        False,
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=100):
        assert predictions[doc_id].n_tokens == len(words_of(text))
        assert predictions[doc_id].posterior == pytest.approx([0.25, 0.75, 0])


def test_classifier_is_accurate_on_held_out_labels(spark):
    docs_df = read_table(spark, get_test_data_dir("sf0.1"), "documents")
    labels_df = read_domain_labels(spark, get_test_data_dir("sf0.1"))
    domains = list(DOMAIN_WEIGHTS)
    classifier = train_domain_classifier(
        docs_df, labels_df.where("doc_id % 4 != 0"), domains
    )
    held_out_df = predict_domain_posteriors(docs_df, classifier).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    assert (
        np.mean(
            [domains[np.argmax(r.posterior)] == r.domain for r in held_out_df.collect()]
        )
        > 0.9
    )


def test_classifier_uses_presence_and_absence_of_keywords_at_any_length(spark):
    """Domain b has its own vocabulary, while domain c differs from domain a by a single word."""
    rng = random.Random(16)

    def generate_text(domain, n_words):
        text = " ".join(
            random_words(rng, n_words, 50) + ["telling"] * 5 * (domain == "c")
        )
        return text.upper() if domain == "b" else text

    labels = list(enumerate("aaaabc" * 100))
    held_out = {
        -1: ("a", 20),
        -2: ("a", 20_000),
        -3: ("b", 20),
        -4: ("c", 20),
        -5: ("c", 100),
    }
    rows = [(n, generate_text(domain, 100)) for n, domain in labels]
    docs_df = docs_frame(
        spark, rows + [(n, generate_text(*spec)) for n, spec in held_out.items()]
    )
    labels = create_df(spark, labels, "doc_id BIGINT, domain STRING")
    classifier = train_domain_classifier(docs_df, labels, DOMAINS)
    predictions_df = predict_domain_posteriors(
        docs_df.where("doc_id < 0").selectExpr("*", "'' AS source"), classifier
    )
    true_domain_probs = {
        r.doc_id: r.posterior[DOMAINS.index(held_out[r.doc_id][0])]
        for r in predictions_df.collect()
    }
    assert true_domain_probs == pytest.approx(dict.fromkeys(held_out, 1), abs=0.05)


def test_apply_sampling_rates_replicates_or_drops_full_rows(spark):
    rows = [(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "no rate"), (None, "no id")]
    rates_df = create_df(
        spark, [(1, 0), (2, 1), (3, 2)], "doc_id BIGINT, n_copies BIGINT"
    )
    sampled_df = apply_sampling_rates(
        with_clashing_columns(docs_frame(spark, rows)), rates_df
    )
    assert bag(sampled_df) == bag(
        with_clashing_columns(docs_frame(spark, rows[1:] + rows[2:4]))
    )


def test_soft_mix_query_matches_recipe_weights(spark):
    mix_pdf = queries.soft_mix(spark, get_test_data_dir("sf0.01")).toPandas()
    token_shares = mix_pdf.rate * mix_pdf.n_tokens / mix_pdf.n_tokens.sum()
    assert len(mix_pdf) == 1000 and mix_pdf.rate.min() >= 0
    assert token_shares @ np.stack(mix_pdf.posterior) == pytest.approx(
        [*DOMAIN_WEIGHTS.values()], abs=3e-4
    )
    tempered_weights = mix_pdf.groupby("source").n_tokens.sum() ** SOURCE_EXPONENT
    assert np.allclose(
        token_shares.groupby(mix_pdf.source).sum(),
        tempered_weights / tempered_weights.sum(),
        atol=3e-4,
    )
