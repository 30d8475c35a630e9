"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and each bit position has a binary classifier over byte n-grams
(Dietterich and Bakiri, 1995). Prediction selects the nearest codeword by loss-weighted decoding,
which weights each classifier by its accuracy on that language (Escalera, Pujol and Radeva, 2010).
This makes predictions robust to a few misclassified bits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from redletter.llm.arrays import segment_ids
from redletter.llm.batches import (
    Batches,
    Columns,
    block_slices,
    map_batches,
    utf8_bytes,
    with_text_columns,
)
from redletter.llm.columns import text_or_empty, deterministic_uniform
from redletter.llm.words import mix64
from redletter.sources.scratch import materialise, scratch_scope
from redletter.sources.tables import literal_rows

UNDETERMINED = "und"
N_FEATURES = 1 << 17
NGRAM_LENGTHS = (1, 2, 3, 4)

# Limits the collected counts to 270 MB and the broadcast model to 42 MB.
MAX_LANGUAGES = 256

_EXHAUSTIVE_CODE_LIMIT = 5
_N_RANDOM_CODE_TRIALS = 200
_BACKGROUND_SHARE = 0.01
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC code matrix and its binary classifiers.

    Attributes:
        languages: Sorted language labels.
        codewords: Code matrix of 1 and -1, indexed by language and bit.
        weights: Feature weights for the positive class, indexed by bit and hashed n-gram.
        trust: Loss weights, indexed by language and bit. Each row sums to 1.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier margins, indexed by text and bit."""
        ngrams = _Ngrams(texts)
        totals = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            context_scores = weights[ngrams.features].mean(axis=0, dtype=np.float64)
            totals[:, bit] = np.add.reduceat(
                context_scores[ngrams.contexts], ngrams.bounds[:-1]
            )
        # Overlapping n-grams are not independent, so scale down their summed scores.
        return totals / np.diff(ngrams.bounds)[:, None] ** 0.25

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted logistic loss of each codeword, indexed by text and language."""
        margins = self.margins(texts)
        return sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )


def train_language_model(
    labelled_df: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Train on the full ``text`` of rows with a non-null ``lang`` and at least one letter.

    Each language is capped at about ``texts_per_language`` rows, sampled by ``doc_id``. Rows are
    not deduplicated. If no rows qualify, the model has no languages. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled_df.select(
        "doc_id", "lang", text_or_empty().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    row_counts = dict(
        valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_LANGUAGES} different values"
        )
    languages = sorted(row_counts)
    codewords = make_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((0, N_FEATURES)), codewords * 0.0
        )

    rates = [
        {"lang": name, "language": index, "rate": texts_per_language / row_counts[name]}
        for index, name in enumerate(languages)
    ]
    rates = literal_rows(
        labelled_df.sparkSession, rates, "lang STRING, language INT, rate DOUBLE"
    )
    sampled_df = valid_df.join(broadcast(rates), "lang").filter(
        deterministic_uniform("doc_id") < col("rate")
    )
    with scratch_scope():
        train_df = materialise(sampled_df.select("language", "text"), "language-sample")
        weights = _fit_bit_classifiers(
            _count_ngrams(train_df, len(languages)), codewords
        )
        model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
        accuracy = _bit_accuracy(train_df, model)
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on each row's full text.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go
    to the label that sorts first. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0, marked ambiguous. Rows are scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        losses = broadcast_model.value.losses(texts) * len(
            broadcast_model.value.weights
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        probabilities = odds / odds.sum(axis=1, keepdims=True) * has_letter[:, None]
        scores = np.pad(probabilities, ((0, 0), (2, 0)))
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
        labels = pa.array(
            [UNDETERMINED, UNDETERMINED, *broadcast_model.value.languages]
        )
        return {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": best_score,
            "ambiguous": best_score - second_score < min_score_gap,
        }

    schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    return with_text_columns(docs, text_or_empty(), predict_batch, schema)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, otherwise the best of several random codes."""
    if n_languages <= _EXHAUSTIVE_CODE_LIMIT:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    signs = np.where(np.arange(n_languages) % 2, 1, -1)
    balanced_code = np.tile(signs[:, None], math.ceil(10 * math.log2(n_languages)))
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_N_RANDOM_CODE_TRIALS)
    )
    pairs = np.triu_indices(n_languages, 1)
    return min(candidates, key=lambda code: (code @ code.T)[pairs].max())


class _Ngrams:
    """Byte n-grams of lower-cased texts, with ASCII digits and punctuation replaced by spaces.

    A context is the four-byte window starting at a position, and its n-grams are its prefixes. A
    block has far fewer distinct contexts than positions, so they are deduplicated before hashing.

    Attributes:
        features: Hashed n-grams, indexed by n-gram length and distinct context.
        contexts: Context index for each position in or immediately before a word.
        bounds: Offsets of the texts into ``contexts``. Each text has at least one position.
    """

    def __init__(self, texts: pa.Array):
        pad = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(pad, pc.utf8_lower(texts), pad, pad, pad)
        data, byte_offsets = utf8_bytes(padded)
        in_word = _IS_WORD_BYTE[data]
        is_context_start = in_word[:-3] | in_word[1:-2]
        is_context_start[byte_offsets[:-1]] = True
        positions = np.flatnonzero(is_context_start)
        normalised = np.where(in_word, data, np.uint8(0x20))
        windows = np.ndarray(len(is_context_start), "<u4", normalised, strides=(1,))
        encoded = pa.array(windows[positions]).dictionary_encode()

        distinct = encoded.dictionary.to_numpy().astype(np.int64)
        ngrams = np.stack(
            [(distinct & (256**n - 1)) | (n << 32) for n in NGRAM_LENGTHS]
        )
        self.features = (mix64(ngrams) % N_FEATURES).astype(np.intp)
        self.contexts = encoded.indices.to_numpy().astype(np.intp)
        self.bounds = np.searchsorted(positions, byte_offsets)


def _iter_labelled_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        for block in block_slices(batch["text"]):
            yield batch["language"][block].to_numpy(), batch["text"][block]


def _count_ngrams(train_df: DataFrame, n_languages: int) -> np.ndarray:
    """Count the occurrences of each hashed n-gram per language."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(N_FEATURES, np.int64))
        for languages, texts in _iter_labelled_blocks(batches):
            ngrams = _Ngrams(texts)
            language_by_position = languages[segment_ids(ngrams.bounds)]
            for language in np.unique(languages):
                context_counts = np.bincount(
                    ngrams.contexts[language_by_position == language]
                )
                for features in ngrams.features:
                    np.add.at(
                        totals[language],
                        features[: len(context_counts)],
                        context_counts,
                    )
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield {
                "language": np.full(len(seen), language),
                "feature": seen,
                "n": total[seen],
            }

    partial_df = map_batches(
        train_df, count_partition, "language INT, feature INT, n BIGINT"
    )
    merged = (
        partial_df.groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((n_languages, N_FEATURES))
    counts[merged["language"].to_numpy(), merged["feature"].to_numpy()] = merged[
        "n"
    ].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit a naive Bayes classifier per bit, weighting the languages within each class equally."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = _BACKGROUND_SHARE * freqs.mean(axis=0) + 1 / max(counts.sum(), 1)
    weights = np.empty((codewords.shape[1], N_FEATURES), np.float32)
    for bit, positive in enumerate(codewords.T > 0):
        positive_freqs = freqs[positive].mean(axis=0)
        negative_freqs = freqs[~positive].mean(axis=0)
        log_ratios = np.log(
            (positive_freqs + background) / (negative_freqs + background)
        )
        # Place the decision boundary midway between the two least separable languages.
        expected = freqs @ log_ratios
        weights[bit] = (
            log_ratios - (expected[positive].min() + expected[~positive].max()) / 2
        )
    return weights * counts.any(axis=0)


def _bit_accuracy(train_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the smoothed accuracy of each bit classifier per language."""
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(model)

    def evaluate_partition(batches: Batches) -> Iterator[Columns]:
        codewords = broadcast_model.value.codewords
        correct, total = np.zeros((2, *codewords.shape), np.int64)
        for labels, texts in _iter_labelled_blocks(batches):
            np.add.at(
                correct,
                labels,
                broadcast_model.value.margins(texts) * codewords[labels] > 0,
            )
            np.add.at(total, labels, 1)
        yield {
            "cell": np.arange(correct.size),
            "right": correct.ravel(),
            "seen": total.ravel(),
        }

    partial_df = map_batches(
        train_df, evaluate_partition, "cell INT, right BIGINT, seen BIGINT"
    )
    accuracy = np.full(model.codewords.shape, 0.5)
    for cell, correct, total in (
        partial_df.groupBy("cell").sum("right", "seen").collect()
    ):
        accuracy.flat[cell] = (correct + 1) / (total + 2)
    return accuracy
