"""An exact Jaccard self-join of shingle sets that scales to very large near-duplicate clusters.

1. Texts with too many unique shingles cannot match any other text and are pruned.
2. Identical sets are deduplicated and identified by their smallest ``doc_id``.
3. Light sets use subset enumeration and heavy sets use an inverted index; see ``set_keys``.
4. Sets with the same leader (the most representative set in their posting lists) are partitioned
   into bounded-size cells. The posting lists yield candidate cell pairs, and each pair is compared
   exactly within a task, so the set pairs in a cluster are never materialised as rows.

For connected components, each cell is first compared with itself and its leader. This connects most
of a cluster at linear cost, so only cell pairs that still span components need to be compared.
"""

from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from redletter.llm.arrays import lengths_to_offsets
from redletter.llm.batches import Columns, list_array, map_batches, with_text_columns
from redletter.llm.columns import text_or_empty
from redletter.llm.id_filter import deduplicate_by_doc_id, split_by_ids
from redletter.llm.recurring import TextHashes, find_duplicate_hashes
from redletter.llm.set_keys import (
    SUBSET_SIZE,
    choose_heavy_threshold,
    generate_join_keys,
    write_prefixes,
)
from redletter.llm.shingles import Similarity
from redletter.operators.components import find_connected_components
from redletter.operators.skew import with_group_aggregates
from redletter.sources import files
from redletter.sources.scratch import materialise, new_scratch_folder

CELL_SHINGLES = 1 << 16

# Oversampling factor, relative to the minimum number of unique shingles needed to prune a text.
_PROBE_FACTOR = 4


class JaccardJoin:
    """A similarity self-join on the full texts of ``docs``, with no cap on candidates or matches.

    Null texts and texts without words match nothing. The similarity threshold is inclusive. Rows
    that share an id are treated as one document, using their maximum text. Rows with a null id
    cannot be referenced in a pair and are excluded. Empty input yields no rows.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        similarity: The criteria for two texts to match.
        heavy_threshold: Minimum size of a heavy set. Defaults to the lowest-cost value.
        cell_shingles: Target shingles per cell. Like ``heavy_threshold``, it does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        heavy_threshold: int | None = None,
        cell_shingles: int = CELL_SHINGLES,
    ):
        self._docs = docs.select("doc_id", "text")
        self._similarity = similarity
        self._boundary = heavy_threshold
        self._cell_shingles = cell_shingles

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and its connected component's smallest id."""
        roots = self._roots().toDF("doc_id", "root")
        labelled = self._candidates.drop("shingles").join(roots, "doc_id", "left")
        return self._per_document(labelled, coalesce("root", "doc_id"), "component_id")

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``set_id``, the smallest id with that set."""
        return self._per_document(
            self._candidates.drop("shingles"), col("doc_id"), "set_id"
        )

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``set_id``, a greater ``other_id`` and ``jaccard``.

        The output can grow quadratically with cluster size; ``components`` avoids computing it.
        """
        assignments = self._placed(
            self._followers.withColumn("component", col("set_id")), ["leader"]
        )
        schema = "set_id BIGINT, other_id BIGINT, jaccard DOUBLE"
        return map_batches(
            self._meetings(assignments), self._similarity.all_links, schema
        )

    @cached_property
    def _screened(self) -> DataFrame:
        """Each ``doc_id`` with its set ``size`` and an ``alone`` flag, true if it cannot match.

        A set must share ``percent`` of its shingles to match. Sampling one hash range usually finds
        enough unique shingles to rule that out.
        """
        similarity = self._similarity
        sample_percent = _PROBE_FACTOR * (101 - similarity.percent)

        def sample_hashes(texts: pa.Array) -> TextHashes:
            shingles, offsets = similarity.sets(texts)
            sample_mask = shingles % 100 < sample_percent
            hashes = shingles[sample_mask].view(np.uint64)
            return TextHashes(
                hashes, lengths_to_offsets(sample_mask)[offsets], np.diff(offsets)
            )

        unique_limit = (100 - similarity.percent) * F.max("size")
        n_unique = F.min(col("n_drawn") - size("recurring"))
        can_prune = (count("*") == 1) & (100 * n_unique > unique_limit) | (
            F.max("size") == 0
        )
        by_id = find_duplicate_hashes(self._docs, sample_hashes).groupBy("doc_id")
        flagged = by_id.agg(F.max("size").alias("size"), can_prune.alias("alone"))
        return materialise(flagged, "screened")

    @cached_property
    def _candidates(self) -> DataFrame:
        """The documents left after pruning, with ``size``, ``shingles`` and the set's ``digest``."""
        similarity = self._similarity

        def compute_shingles(texts: pa.Array) -> Columns:
            shingles, offsets = similarity.sets(texts)
            return {
                "size": np.diff(offsets),
                "shingles": list_array(shingles, offsets),
                "digest": [
                    sha256(hashes).digest()
                    for hashes in np.split(shingles, offsets[1:-1])
                ],
            }

        candidate_ids = self._screened.filter(~col("alone"))
        prefiltered, _ = split_by_ids(self._docs, candidate_ids)
        texts = deduplicate_by_doc_id(prefiltered).join(
            candidate_ids, "doc_id", "left_semi"
        )
        schema = "size BIGINT, shingles ARRAY<BIGINT>, digest BINARY"
        sets = with_text_columns(texts, col("text"), compute_shingles, schema).drop(
            "text"
        )
        fallback_digest = col("doc_id").cast("string").cast("binary")
        digest = when(col("size") > 0, col("digest")).otherwise(fallback_digest)
        return materialise(sets.withColumn("digest", digest), "candidates")

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct shingle sets."""
        canonical_ids = self._candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        prefiltered, _ = split_by_ids(self._candidates, canonical_ids)
        sets = prefiltered.join(canonical_ids, "doc_id", "left_semi")
        return materialise(
            sets.select(col("doc_id").alias("set_id"), "size", "shingles"), "sets"
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """Postings for shared join keys, with each key's most representative set as ``typical``."""
        percent = self._similarity.percent
        path = files.join(
            new_scratch_folder(self._docs.sparkSession, "prefixes"), "rows"
        )
        prefixes = write_prefixes(self._sets, percent, path)
        heavy_threshold = (
            choose_heavy_threshold(prefixes)
            if self._boundary is None
            else self._boundary
        )
        postings = with_group_aggregates(
            generate_join_keys(prefixes, percent, heavy_threshold),
            ["key"],
            [
                count("*").alias("n_sets"),
                F.min(struct("n_unique", "set_id")).alias("typical"),
            ],
            spread_by=["set_id"],
            having=col("n_sets") > 1,
        )
        return materialise(postings.drop("n_sets", "n_unique"), "postings")

    @cached_property
    def _followers(self) -> DataFrame:
        leader = F.min("typical")["set_id"].alias("leader")
        return materialise(
            self._postings.groupBy("set_id", "size").agg(leader), "followers"
        )

    def _roots(self) -> DataFrame:
        """Return each matched set with the smallest set id in its connected component."""
        sets = self._connected_at_home()
        # Leaders have leaders too, so one pointer-jumping step merges most of a large cluster.
        parents = sets.select(col("set_id").alias("via"), "component")
        merged = sets.withColumnRenamed("component", "via").join(parents, "via")
        # Separate the sets not connected to their leader, so the other cells hold one component.
        merged = merged.withColumn("astray", col("via") != col("leader"))
        cell_pairs = self._meetings(self._placed(merged, ["leader", "astray"]))
        edges = map_batches(
            cell_pairs, self._similarity.connections, "node BIGINT, other BIGINT"
        )
        return find_connected_components(
            edges.union(sets.select("set_id", "component"))
        )

    def _connected_at_home(self) -> DataFrame:
        """Return each follower's local ``component``, computed from only its cell and leader."""
        assignments = self._placed(self._followers, ["leader"]).select(
            "set_id", "cell", "leader"
        )
        leaders = assignments.withColumn("set_id", col("leader")).distinct()
        cells = self._cells(assignments.union(leaders), among=self._followers)
        schema = "set_id BIGINT, size BIGINT, leader BIGINT, component BIGINT"
        return materialise(
            map_batches(cells, self._similarity.local_components, schema), "homes"
        )

    def _placed(self, sets: DataFrame, group_cols: list[str]) -> DataFrame:
        """Hash-partition each group's sets into as many cells as their total size requires.

        A ``cell`` is a struct of its expected size and an id, so smaller cells sort first.
        """
        with_load = with_group_aggregates(
            sets, group_cols, [F.sum("size").alias("load")], ["set_id"]
        )
        n_cells = ceil(col("load") / self._cell_shingles)
        cell_id = xxhash64(*group_cols, pmod(xxhash64("set_id"), n_cells))
        cell_size = ceil(col("load") / n_cells)
        return with_load.withColumn(
            "cell", struct(cell_size.alias("weight"), cell_id.alias("number"))
        )

    def _cells(self, assignments: DataFrame, among: DataFrame) -> DataFrame:
        """Collect each cell's sets into ``members``. ``among`` must include every assigned set id."""
        sets, _ = split_by_ids(self._sets, among, "set_id")
        members = sort_array(collect_list(struct("set_id", "shingles"))).alias(
            "members"
        )
        return (
            assignments.join(sets, "set_id")
            .groupBy(assignments.drop("set_id").columns)
            .agg(members)
        )

    def _meetings(self, assignments: DataFrame) -> DataFrame:
        """Return the members (``guests``, ``hosts``) of cell pairs that may connect components."""
        assignments = materialise(
            assignments.select("set_id", "cell", "component"), "placed"
        )
        pairs = materialise(
            _scan_posting_lists(self._postings.join(assignments, "set_id")),
            "cell-pairs",
        )
        paired_cells = pairs.select(
            explode(array("guest", "host")).alias("cell")
        ).distinct()
        paired_sets = assignments.join(paired_cells, "cell").drop("component")
        cells = materialise(self._cells(paired_sets, among=paired_sets), "cells")
        # Join the smaller cell first, so that only it is shuffled once per pair.
        with_smaller_cell = pairs.join(cells.toDF("guest", "guests"), "guest")
        return with_smaller_cell.join(cells.toDF("host", "hosts"), "host").select(
            "guests", "hosts"
        )

    def _per_document(
        self, candidates: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        """Return all documents, each with the minimum ``label`` among those with the same set."""
        labelled = with_group_aggregates(
            candidates, ["digest"], [F.min(label).alias(output_col)], ["doc_id"]
        )
        pruned = self._screened.filter("alone").withColumn(output_col, col("doc_id"))
        columns = ["doc_id", col("size").alias("n_shingles"), output_col]
        return labelled.select(columns).union(pruned.select(columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with its original columns.

    If rows share an id, one with the maximum text is kept. All rows with a null id are kept.
    """
    jaccard_join = JaccardJoin(docs, similarity)
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    row_counts = docs.groupBy(col("doc_id").cast("bigint").alias("doc_id")).count()
    keep_flags = (
        jaccard_join.components()
        .select("doc_id", is_canonical)
        .join(row_counts, "doc_id")
    )
    duplicates = materialise(
        keep_flags.filter(~col("stays") | (col("count") > 1)), "near-copies"
    )
    candidates, unaffected = split_by_ids(docs, duplicates)

    rows = candidates.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    retained = rows.join(duplicates, "doc_id", "left").filter(
        coalesce("stays", lit(True))
    )
    # Sort by content only for duplicate ids, to avoid tripling the size of every other row.
    is_duplicate_id = col("count") > 1
    window = Window.partitionBy("doc_id").orderBy(
        when(is_duplicate_id, text_or_empty("row.text")).desc(),
        when(is_duplicate_id, to_json("row")),
    )
    ranked = retained.withColumn("n", row_number().over(window))
    return unaffected.union(ranked.filter(col("n") == 1).select("row.*"))


def _scan_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the cell pairs that share enough join keys, as ``guest`` (the smaller) and ``host``.

    Each posting list is first aggregated to one entry per cell. Only entries outside its main
    component are then joined against it, so an already connected list of any length adds no work.
    """
    is_single_component = F.min("component") == F.max("component")
    entries = postings.groupBy("key", "cell").agg(
        count("*").alias("n_sets"),
        F.max("n_shingles").alias("n_shingles"),
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
        when(is_single_component, F.min("component")).alias("component"),
    )
    component_by_size = when(
        col("component").isNotNull(), struct("n_sets", "component")
    )
    posting_lists = with_group_aggregates(
        entries,
        ["key"],
        [
            F.max(component_by_size)["component"].alias("main"),
            (is_single_component & (count("component") == count("*"))).alias(
                "connected"
            ),
        ],
        spread_by=["cell"],
        having=~col("connected"),
    )
    in_main_component = coalesce(col("component") == col("main"), lit(False))
    posting_lists = materialise(
        posting_lists.withColumn("inside", in_main_component), "lists"
    )

    left = col("one.cell")
    right = col("other.cell")
    candidates = (
        posting_lists.filter(~col("inside"))
        .alias("one")
        .join(posting_lists.alias("other"), "key")
        .filter(
            (col("other.inside") | (left <= right))
            & coalesce(col("one.component") != col("other.component"), lit(True))
            & (col("one.size") <= col("other.largest_partner"))
            & (col("other.size") <= col("one.largest_partner"))
        )
    )
    by_pair = candidates.groupBy(
        least(left, right).alias("guest"), greatest(left, right).alias("host")
    )
    overlaps = by_pair.agg(F.sum("one.n_shingles").alias("shared"))
    return overlaps.filter(col("shared") >= SUBSET_SIZE).drop("shared")
