"""Deduplicate substrings across the corpus using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences cover every residue modulo its
period (Burkhardt and Kärkkäinen, 2003). For any two copies of a passage, some shift smaller than the
period puts both at a cover position. So only the anchors at those positions, n-grams nearly a period
shorter than the window, are compared across the corpus: 4 in 13 positions for 20-word windows.

Each duplicate anchor is expanded to all full windows that contain it. These are grouped by a 96-bit
fingerprint, which avoids pairwise comparison regardless of the number of copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    first,
    lit,
    min_by,
    sequence,
    size,
    when,
)

from redletter.llm.arrays import (
    lengths_to_offsets,
    interval_mask,
    concat_ranges,
    duplicate_masks,
    run_start_mask,
    segment_sums,
)
from redletter.llm.batches import (
    Batches,
    Columns,
    binary_array,
    block_slices,
    list_array,
    map_batches,
)
from redletter.llm.columns import select_id_and_text
from redletter.llm.id_filter import deduplicate_by_doc_id, split_by_ids
from redletter.llm.recurring import TextHashes, find_duplicate_hashes
from redletter.llm.words import RollingHash, Words, mix64
from redletter.sources.scratch import materialise

# Shorter anchors would match by chance too often.
MIN_ANCHOR_WORDS = 8

# Planar difference sets of small order, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_WINDOW_SCHEMA = "hash BIGINT, check INT, doc_id BIGINT, start INT"
_RESULT_SCHEMA = """
    doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
    removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>
"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by document id, then start position. Duplicates are detected in the
    original input, not the remaining text. Returns each document's ``doc_id``, remaining ``text``,
    original ``n_words``, ``n_removed``, and ``removed`` word ranges.

    A null text is treated as empty, and a text shorter than the window is unchanged. Rows with the
    same id are deduplicated, keeping the greatest text. Rows with a null id cannot be ordered, so
    they are returned unchanged. Empty input produces no rows.
    """
    anchors = _Anchors.for_window(window)
    grouped_by_doc = find_duplicate_hashes(docs, anchors.draw).groupBy("doc_id")
    all_anchors = sequence(lit(0), F.max("size").cast("int"))
    candidate_anchors = when(count("*") == 1, first("recurring")).otherwise(all_anchors)
    anchors_df = grouped_by_doc.agg(candidate_anchors.alias("anchors")).filter(
        size("anchors") > 0
    )
    anchors_df = materialise(anchors_df, "anchors")

    candidate_docs, passthrough_docs = split_by_ids(
        docs.select("doc_id", "text"), anchors_df
    )
    candidate_docs = deduplicate_by_doc_id(candidate_docs).join(
        anchors_df, "doc_id", "left"
    )
    windows = map_batches(candidate_docs, anchors.extend, _WINDOW_SCHEMA)
    first_occurrences = windows.groupBy("hash", "check").agg(
        F.min("doc_id").alias("doc_id"), min_by("start", "doc_id").alias("start")
    )
    originals = first_occurrences.groupBy("doc_id").agg(
        collect_list("start").alias("originals")
    )

    annotated_docs = candidate_docs.join(originals, "doc_id", "left")
    all_docs = annotated_docs.unionByName(
        select_id_and_text(passthrough_docs), allowMissingColumns=True
    )
    return map_batches(all_docs, anchors.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Anchors:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Anchors":
        if window < 1:
            raise ValueError("a window must hold at least one word")
        max_period = max(window - MIN_ANCHOR_WORDS + 1, 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    def draw(self, texts: pa.Array) -> TextHashes:
        """Hash every anchor in each text."""
        words = Words(texts)
        cover = DIFFERENCE_COVERS[self.period]
        length = self.window - self.period + 1
        periods, remainders = np.divmod(
            np.maximum(words.counts - length + 1, 0), self.period
        )
        counts = periods * len(cover) + np.searchsorted(cover, remainders)
        starts = np.repeat(words.bounds[:-1], counts) + self._positions(
            concat_ranges(0, counts)
        )
        return TextHashes(
            RollingHash(words.hashes).of(starts, length),
            lengths_to_offsets(counts),
            words.counts,
        )

    def extend(self, batches: Batches) -> Iterator[Columns]:
        """Yield the windows containing duplicate anchors, keeping the first occurrence per text."""
        for block, words in _iter_word_blocks(batches):
            starts = np.flatnonzero(self._candidates(block, words))
            hashes = RollingHash(words.hashes).of(starts, self.window)
            _, is_duplicate = duplicate_masks(
                hashes + mix64(words.text_numbers[starts])
            )
            starts, text_indexes = (
                starts[~is_duplicate],
                words.text_numbers[starts[~is_duplicate]],
            )
            check_hashes = RollingHash(mix64(words.hashes)).of(starts, self.window)
            yield {
                "hash": hashes[~is_duplicate].view(np.int64),
                "check": check_hashes.astype(np.int32),
                "doc_id": block["doc_id"].take(text_indexes),
                "start": starts - words.bounds[text_indexes],
            }

    def cut(self, batches: Batches) -> Iterator[Columns]:
        """Remove the windows containing duplicate anchors, except the first occurrence of each."""
        for block, words in _iter_word_blocks(batches):
            is_duplicate = self._candidates(block, words)
            text_indexes, original_starts = _flatten_lists(block["originals"])
            is_duplicate[words.bounds[text_indexes] + original_starts] = False
            starts = np.flatnonzero(is_duplicate)
            is_removed = interval_mask(starts, starts + self.window, len(words))
            yield {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
                **_remove_words(words, is_removed),
            }

    def _candidates(self, block: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the words that start a window containing a duplicate anchor."""
        text_indexes, anchor_indexes = _flatten_lists(block["anchors"])
        positions = self._positions(anchor_indexes)
        stops = np.clip(words.counts[text_indexes] - self.window + 1, 0, positions + 1)
        starts = np.clip(positions - self.period + 1, 0, stops)
        return interval_mask(
            words.bounds[text_indexes] + starts,
            words.bounds[text_indexes] + stops,
            len(words),
        )

    def _positions(self, anchor_indexes: np.ndarray) -> np.ndarray:
        cover = np.array(DIFFERENCE_COVERS[self.period])
        periods, remainders = np.divmod(anchor_indexes, len(cover))
        return self.period * periods + cover[remainders]


def _iter_word_blocks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for block in block_slices(batch["text"]):
            yield batch[block], Words(batch["text"][block])


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into row indexes and values, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy().astype(
        np.int64
    )


def _remove_words(words: Words, is_removed: np.ndarray) -> Columns:
    """Remove masked words and their trailing whitespace; return the texts and removed ranges."""
    run_starts = np.flatnonzero(run_start_mask(is_removed, words.text_numbers))
    starts = run_starts[is_removed[run_starts]]
    stops = np.append(run_starts, len(words))[1:][is_removed[run_starts]]
    text_indexes = words.text_numbers[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indexes], stops - words.bounds[text_indexes]],
        ["start", "stop"],
    )
    span_offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    byte_lengths = (
        np.minimum(next_word_starts, words.byte_bounds[text_indexes + 1]) - byte_starts
    )
    output_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    output_offsets = words.byte_bounds - lengths_to_offsets(byte_lengths)[span_offsets]
    return {
        "text": binary_array(output_bytes, output_offsets),
        "removed": list_array(spans, span_offsets),
    }
