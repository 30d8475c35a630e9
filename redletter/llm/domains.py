"""A naive Bayes classifier that estimates each document's posterior probability per domain.

Each domain is compared with the majority domain, and only words that discriminate between the two
are weighted. Otherwise, small weights on common words would accumulate over a long text and
outweigh its few discriminative words. Training and prediction use only DataFrame functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from redletter.functions.planning import constant_array
from redletter.llm.columns import WHITE_SPACE, text_or_empty, deterministic_uniform
from redletter.llm.id_filter import split_by_ids
from redletter.sources.scratch import materialise

# Number of hashed word features. This bounds the row count of the broadcast weights table.
N_FEATURES = 1 << 17

# Critical value of the G-test at p = 0.001 (Dunning, 1993).
_CHI_SQUARED_THRESHOLD = 10.83

# Candidate thresholds for the minimum evidence score that indicates a domain.
_CUTOFFS = (0.25, 0.5, 1.0, 2.0, 4.0)


@dataclass(frozen=True)
class DomainClassifier:
    """The parameters of a trained domain classifier.

    Attributes:
        domains: Domain names, in the order used by the posterior arrays.
        log_priors: Log prior per domain; negative infinity for a domain with no labelled rows.
        weights: One row per ``feature``, with a log likelihood ratio column per domain.
        silences: A ``(cutoff, log_ratio)`` pair per domain: the minimum evidence score that
            indicates the domain, and the log likelihood ratio of scoring below it.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame
    silences: Sequence[tuple[float, float]]


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    texts_per_domain: int = 5000,
) -> DomainClassifier:
    """Train on the full texts of ``docs`` whose ``doc_id`` has a ``domain`` in ``labels``.

    Larger domains are downsampled to about ``texts_per_domain`` labels; priors use the full counts.
    Labels that are null or not in ``domains`` are ignored, and duplicates are counted each time. A
    domain without labels is never predicted. If there are no labels at all, the priors are uniform.
    """
    domain_index = array_position(constant_array(domains), col("domain")) - 1
    labels = labels.select("doc_id", domain_index.alias("domain")).filter(
        col("domain") >= 0
    )
    label_counts = dict(labels.groupBy("domain").count().collect())
    sizes = [
        label_counts.get(domain, 0) if label_counts else 1
        for domain in range(len(domains))
    ]
    log_priors = [math.log(size / sum(sizes)) if size else -math.inf for size in sizes]

    domain_size = get(constant_array(sizes, "BIGINT"), col("domain").cast("int"))
    sampled_labels = labels.filter(
        deterministic_uniform("doc_id") * domain_size < texts_per_domain
    )
    texts, _ = split_by_ids(docs.select("doc_id", "text"), sampled_labels)
    sample = materialise(texts.join(sampled_labels, "doc_id"), "domain-sample")

    majority = sizes.index(max(sizes))
    weights = _fit_word_weights(sample, len(domains), majority)
    return DomainClassifier(
        domains, log_priors, weights, _fit_evidence_cutoffs(sample, weights, majority)
    )


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return the ``source``, word count ``n_tokens`` and ``posterior`` array for each ``doc_id``.

    Words are aggregated map-side, so only one small row per document is shuffled. A text with no
    known words, including a null text, gets the priors. Rows that share an id are merged into one
    document with their combined words and minimum source. Rows with a null id are dropped.
    """
    weight_cols = classifier.weights.columns[1:]
    # Group by source first, because a string aggregate would make Spark sort all the words.
    row_totals = _summed(
        docs.filter(col("doc_id").isNotNull()), classifier.weights, "source"
    )
    doc_totals = row_totals.groupBy("doc_id").agg(
        F.min("source").alias("source"),
        *[F.sum(name).alias(name) for name in ("n_tokens", *weight_cols)],
    )

    def score_domain(
        weight_col: str, cutoff_params: tuple[float, float], log_prior: float
    ) -> Column:
        cutoff, log_ratio = cutoff_params
        low_evidence_term = when(_evidence(weight_col) < cutoff, log_ratio).otherwise(
            0.0
        )
        return zeroifnull(_evidence(weight_col)) + low_evidence_term + log_prior

    scores = array(
        *map(score_domain, weight_cols, classifier.silences, classifier.log_priors)
    )
    odds = transform(scores, lambda score: exp(score - array_max(scores)))
    total_odds = aggregate("odds", lit(0.0), lambda acc, value: acc + value)
    posterior = transform("odds", lambda value: value / total_odds).alias("posterior")
    return doc_totals.withColumn("odds", odds).select(
        "doc_id", "source", "n_tokens", posterior
    )


def _fit_word_weights(sample: DataFrame, n_domains: int, majority: int) -> DataFrame:
    """Compute each feature's log likelihood ratio per domain, relative to the majority domain.

    A word is counted once per text, because repeated occurrences are not independent.
    """
    domain_cols = [f"domain_{domain}" for domain in range(n_domains)]
    doc_freqs = [
        count_if(col("domain") == domain).alias(name)
        for domain, name in enumerate(domain_cols)
    ]
    features = _explode_features(
        sample, array_distinct(_split_words()), "domain"
    ).dropna(subset="feature")
    counts = materialise(features.groupBy("feature").agg(*doc_freqs), "domain-words")

    totals = [total or 1 for total in counts.groupBy().sum(*domain_cols).first()]
    majority_count = col(domain_cols[majority])
    majority_total = totals[majority]
    log_ratios = [
        _log_likelihood_ratio(
            col(name), majority_count, total / (total + majority_total)
        ).alias(name)
        for name, total in zip(domain_cols, totals, strict=True)
    ]
    return counts.select("feature", *log_ratios)


def _log_likelihood_ratio(
    count: Column, majority_count: Column, share: float
) -> Column:
    """Return a word's smoothed log likelihood ratio, or 0 if the G-test is not significant.

    ``share`` is the domain's fraction of the two domains' combined feature count.
    """

    def g_test_term(observed: Column, proportion: float) -> Column:
        return when(
            observed > 0,
            observed * log(observed / ((count + majority_count) * proportion)),
        ).otherwise(0.0)

    is_significant = (
        2 * (g_test_term(count, share) + g_test_term(majority_count, 1 - share))
        > _CHI_SQUARED_THRESHOLD
    )
    return when(
        is_significant, log((count / share + 1) / (majority_count / (1 - share) + 1))
    ).otherwise(0.0)


def _fit_evidence_cutoffs(
    sample: DataFrame, weights: DataFrame, majority: int
) -> list[tuple[float, float]]:
    """Choose the evidence cutoff that best separates each domain from the majority domain.

    Each cutoff is returned with the log likelihood ratio of scoring below it.
    """

    def rates_below_cutoffs(weight_col: str) -> Column:
        counts = [
            count_if(zeroifnull(_evidence(weight_col)) < cutoff) for cutoff in _CUTOFFS
        ]
        return array(*[(count + 1) / (F.count("*") + 1) for count in counts])

    weight_cols = weights.columns[1:]
    by_label = _summed(sample, weights, "domain").groupBy("domain")
    rates = dict(by_label.agg(array(*map(rates_below_cutoffs, weight_cols))).collect())

    def choose_cutoff(domain: int) -> tuple[float, float]:
        if domain not in rates or majority not in rates:
            return 0.0, 0.0
        options = zip(
            _CUTOFFS, rates[domain][domain], rates[majority][domain], strict=True
        )
        cutoff, domain_rate, majority_rate = max(
            options, key=lambda option: option[2] - option[1]
        )
        return cutoff, math.log(domain_rate / majority_rate)

    return [choose_cutoff(domain) for domain in range(len(weight_cols))]


def _summed(docs: DataFrame, weights: DataFrame, group_col: str) -> DataFrame:
    """Return each text's ``n_tokens`` and weight sums. The sums are null if no word is known."""
    features = _explode_features(docs, _split_words(), "doc_id", group_col).join(
        broadcast(weights), "feature", "left"
    )
    weight_sums = [F.sum(name).alias(name) for name in weights.columns[1:]]
    return features.groupBy("doc_id", group_col).agg(
        F.count("feature").alias("n_tokens"), *weight_sums
    )


def _evidence(weight_col: str) -> Column:
    """Return the evidence score: the weight sum divided by the fourth root of the token count.

    Words are not independent, so an unscaled sum would push every posterior to 0 or 1.
    """
    return col(weight_col) / F.pow(greatest("n_tokens", lit(1)), 0.25)


def _split_words() -> Column:
    return split(text_or_empty(), WHITE_SPACE)


def _explode_features(
    docs: DataFrame, words: Column, *passthrough_cols: str
) -> DataFrame:
    """Return one row per word with its hashed ``feature``. Empty texts yield a null feature."""
    feature = when(col("word") != "", pmod(xxhash64("word"), N_FEATURES))
    exploded = docs.select(*passthrough_cols, explode(words).alias("word"))
    return exploded.select(*passthrough_cols, feature.alias("feature"))
