"""Word shingling and exact Jaccard comparison of shingle sets within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redletter.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from redletter.llm.batches import Batches, Columns
from redletter.llm.words import RollingHash, Words


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity criteria for matching two texts.

    Each text is represented by its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text forms a single shingle, and a text with no words has none. Shingles
    are compared by their 64-bit hashes.

    Attributes:
        shingle_words: The number of words per shingle.
        percent: The minimum Jaccard similarity for a match, in percent; must be above 50.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 51 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        shingles = (
            RollingHash(words.hashes)
            .of(starts, np.repeat(lengths, counts))
            .view(np.int64)
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles, segment_ids(offsets))
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def all_links(self, batches: Batches) -> Iterator[Columns]:
        """Yield each matching pair between a row's ``guests`` (probe) and ``hosts`` (build) once."""
        for probe_sets, build_sets in _meetings(batches):
            is_self_join = np.array_equal(probe_sets.ids, build_sets.ids)
            for probe_idx, matches, jaccard in self._compare(probe_sets, build_sets):
                if is_self_join:
                    matches, jaccard = (
                        matches[matches > probe_idx],
                        jaccard[matches > probe_idx],
                    )
                yield {
                    "set_id": np.minimum(
                        build_sets.ids[matches], probe_sets.ids[probe_idx]
                    ),
                    "other_id": np.maximum(
                        build_sets.ids[matches], probe_sets.ids[probe_idx]
                    ),
                    "jaccard": jaccard,
                }

    def connections(self, batches: Batches) -> Iterator[Columns]:
        """Yield edges from each set to the smallest id in its connected component, per input row."""
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for probe_sets, build_sets in _meetings([batch]):
                ids, roots = self._local_roots(probe_sets, build_sets)
                edges.append(np.stack([ids, roots])[:, ids != roots])
            yield dict(
                zip(["node", "other"], np.concatenate(edges, axis=1), strict=True)
            )

    def local_components(self, batches: Batches) -> Iterator[Columns]:
        """Find connected components among each cell's ``members``, which include a ``leader`` copy.

        Each set's ``component`` is the id of a set it is connected to, preferring the leader.
        """
        for batch in batches:
            results = [np.empty((4, 0), np.int64)]
            for leader, cell in zip(
                batch["leader"].to_pylist(), map(_Cell, batch["members"])
            ):
                roots = self._local_roots(cell, cell)[1][: len(cell.ids)]
                leader_idx = np.argmax(cell.ids == leader)
                components = np.where(roots == roots[leader_idx], leader, roots)
                columns = [
                    cell.ids,
                    np.diff(cell.bounds),
                    np.full_like(roots, leader),
                    components,
                ]
                results.append(np.delete(columns, leader_idx, axis=1))
            names = ["set_id", "size", "leader", "component"]
            yield dict(zip(names, np.concatenate(results, axis=1), strict=True))

    def _local_roots(
        self, probe_sets: "_Cell", build_sets: "_Cell"
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([build_sets.ids, probe_sets.ids])
        roots = ids.copy()
        for probe_idx, matches, _ in self._compare(probe_sets, build_sets):
            roots_to_merge = np.unique(
                roots[np.append(matches, len(build_sets.ids) + probe_idx)]
            )
            roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
        return ids, roots

    def _compare(
        self, probe_sets: "_Cell", build_sets: "_Cell"
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, matching build-side indexes and similarities of each matched probe set."""
        index = _InvertedIndex(build_sets)
        sizes = np.diff(build_sets.bounds)
        for probe_idx, (start, stop) in enumerate(pairwise(probe_sets.bounds.tolist())):
            overlaps = index.overlaps(probe_sets.shingles[start:stop])
            union_sizes = sizes + (stop - start) - overlaps
            matches = np.flatnonzero(100 * overlaps >= self.percent * union_sizes)
            if len(matches):
                yield probe_idx, matches, overlaps[matches] / union_sizes[matches]


class _Cell:
    """A group of shingle sets unpacked from an Arrow list of ``set_id``, ``shingles`` structs."""

    def __init__(self, members: pa.ListScalar):
        ids, sets = members.values.flatten()
        self.ids = ids.to_numpy()
        self.shingles = sets.flatten().to_numpy()
        self.bounds = lengths_to_offsets(pc.list_value_length(sets).to_numpy())


class _InvertedIndex:
    """Map each shingle in a cell to the sets containing it, or to their complement if smaller.

    For a cell of near-duplicates, scan cost therefore scales with their differences, not their sizes.
    """

    def __init__(self, cell: _Cell):
        self._n_sets = len(cell.ids)
        self._shingles, codes, counts = np.unique(cell.shingles, False, True, True)
        self._common = 2 * counts > self._n_sets
        set_indexes = segment_ids(cell.bounds)
        is_common = self._common[codes]

        common_codes = np.flatnonzero(self._common)
        is_missing = np.ones((len(common_codes), self._n_sets), bool)
        is_missing[
            np.searchsorted(common_codes, codes[is_common]), set_indexes[is_common]
        ] = False
        missing_shingles, complement_sets = np.nonzero(is_missing)

        posting_codes = np.concatenate(
            [codes[~is_common], common_codes[missing_shingles]]
        )
        order = np.argsort(posting_codes)
        self._sets = np.concatenate([set_indexes[~is_common], complement_sets])[order]
        self._signs = np.where(self._common[posting_codes[order]], -1.0, 1.0)
        self._lengths = np.bincount(posting_codes, minlength=len(self._shingles))
        self._starts = lengths_to_offsets(self._lengths)

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``shingles``."""
        codes = np.minimum(
            np.searchsorted(self._shingles, shingles), len(self._shingles) - 1
        )
        codes = codes[self._shingles[codes] == shingles]
        postings = concat_ranges(self._starts[codes], self._lengths[codes])
        deltas = np.bincount(self._sets[postings], self._signs[postings], self._n_sets)
        return np.count_nonzero(self._common[codes]) + deltas.astype(np.int64)


def _meetings(batches: Batches) -> Iterator[tuple[_Cell, _Cell]]:
    for batch in batches:
        yield from zip(
            map(_Cell, batch["guests"]), map(_Cell, batch["hosts"]), strict=True
        )
