"""Quality filters based on the fraction of a text that is repeated within it.

The default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, try_divide, when

from redletter.llm.arrays import (
    lengths_to_offsets,
    interval_mask,
    duplicate_masks,
    segment_sums,
)
from redletter.llm.batches import Columns, with_text_columns
from redletter.llm.columns import text_or_empty
from redletter.llm.words import RollingHash, Words, hash_spans, mix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    dup_line_chars BIGINT, dup_ngram_chars ARRAY<BIGINT>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text. A text exactly at a threshold is kept.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum ``n_repeat_words`` as a percentage of all words (base rule).
        max_line_share: Maximum fraction of characters in duplicate lines.
        max_ngram_shares: Maximum fraction of characters in duplicate n-grams, by n-gram length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and rule results for each full ``text``, without a shuffle.

    Characters are counted as code points within words. A line or n-gram is a duplicate if it equals
    an earlier one in the same text. The new columns are:

    - ``n_words``, ``word_chars``, and ``n_symbols`` (the count of characters in ``SYMBOLS``);
    - ``n_dup_lines`` and ``dup_line_chars`` for duplicate lines with at least one word;
    - ``n_repeat_words``: words in repeated five-word windows, including the first occurrence;
    - ``dup_ngram_chars``: characters in duplicate n-grams, by ascending n-gram length;
    - ``base_failed``, the first ``failed_rule`` or null, and ``kept``.

    Rows are evaluated independently, including duplicates, and only ``text`` is read. A null or
    blank text scores 0 on every metric and fails the minimum length rule.
    """
    lengths = sorted(rules.max_ngram_shares)
    metrics_fn = partial(_compute_metrics, lengths=lengths)
    metrics_df = with_text_columns(docs, text_or_empty(), metrics_fn, _METRICS_SCHEMA)

    n_words = col("n_words")
    word_chars = col("word_chars")
    failures = {
        "too_short": n_words < rules.min_words,
        "repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "dup_lines": try_divide(col("dup_line_chars"), word_chars)
        > rules.max_line_share,
    }
    for index, length in enumerate(lengths):
        dup_fraction = try_divide(col("dup_ngram_chars")[index], word_chars)
        failures[f"dup_{length}grams"] = dup_fraction > rules.max_ngram_shares[length]
    failed_rule = coalesce(*[when(failed, name) for name, failed in failures.items()])
    return metrics_df.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeat_words"],
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, with the input columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return evaluate_repetition(wrapped, rules).filter("kept").select("row.*")


def _compute_metrics(texts: pa.Array, lengths: Sequence[int]) -> Columns:
    words = Words(texts)
    char_offsets = lengths_to_offsets((words.data & 0xC0) != 0x80)
    word_chars = char_offsets[words.stops] - char_offsets[words.starts]
    symbol_positions = np.flatnonzero(_IS_SYMBOL[words.data])
    line_starts, line_stops = _find_duplicate_lines(words)

    def count_covered_chars(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return segment_sums(
            word_chars * interval_mask(starts, stops, len(words)), words.bounds
        )

    all_lengths = sorted({REPEAT_WINDOW, *lengths})
    ngrams = dict(
        zip(all_lengths, _find_repeated_ngrams(words, all_lengths), strict=True)
    )
    window_starts, _ = ngrams[REPEAT_WINDOW]
    ngram_chars = np.zeros((len(texts), len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        _, dup_starts = ngrams[length]
        ngram_chars[:, index] = count_covered_chars(dup_starts, dup_starts + length)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_chars, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
        "n_dup_lines": np.diff(np.searchsorted(line_starts, words.bounds)),
        "n_repeat_words": segment_sums(
            interval_mask(window_starts, window_starts + REPEAT_WINDOW, len(words)),
            words.bounds,
        ),
        "dup_line_chars": count_covered_chars(line_starts, line_stops),
        "dup_ngram_chars": ngram_chars.tolist(),
    }


def _find_repeated_ngrams(
    words: Words, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions of repeated n-grams per length, with and without first occurrences.

    Lengths must be ascending. An n-gram can repeat only if its prefix does, so each length checks
    only the positions that repeated at the previous length.
    """
    rolling_hash = RollingHash(words.hashes)
    text_keys = mix64(words.text_numbers)
    text_stops = words.bounds[words.text_numbers + 1]
    starts = np.arange(len(words))
    for length in lengths:
        starts = starts[starts + length <= text_stops[starts]]
        is_repeated, is_duplicate = duplicate_masks(
            rolling_hash.of(starts, length) + text_keys[starts]
        )
        yield starts[is_repeated], starts[is_duplicate]
        starts = starts[is_repeated]


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open word ranges of lines that duplicate an earlier line in the same text."""
    after_newlines = np.flatnonzero(words.data == 0x0A) + 1
    byte_offsets = np.union1d(words.byte_bounds, after_newlines)
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    starts = byte_offsets[nonblank_lines]
    stops = byte_offsets[nonblank_lines + 1]
    stops -= words.data[stops - 1] == 0x0A
    text_keys = mix64(words.text_numbers[word_offsets[nonblank_lines]])
    _, is_duplicate = duplicate_masks(hash_spans(words.data, starts, stops) + text_keys)
    return (
        word_offsets[nonblank_lines[is_duplicate]],
        word_offsets[nonblank_lines[is_duplicate] + 1],
    )
