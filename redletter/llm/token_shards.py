"""Sharded storage for a tokenised corpus, with token counting and search that need no decoding.

``<path>/shards`` contains one compressed Parquet file per shard. Each file has a single row with
the ids and lengths of the shard's documents and their tokens as a wavelet matrix. Documents never
span shards. ``<path>/starts`` stores the global token offset of each write partition.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from redletter.llm.arrays import lengths_to_offsets
from redletter.llm.batches import (
    Batches,
    Columns,
    binary_array,
    block_slices,
    map_batches,
)
from redletter.llm.columns import select_id_and_text
from redletter.llm.library_encoder import LibraryEncoder
from redletter.llm.wavelet import WaveletMatrix
from redletter.llm.word_cache import TOKEN_ID_DTYPE
from redletter.operators.skew import broadcast_if_small
from redletter.sources import files

SHARD_TOKENS = 1 << 23

_SHARD_SCHEMA = """
    part INT, start_in_part BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>,
    doc_lengths ARRAY<BIGINT>, planes BINARY, ranks BINARY
"""
_PART_OFFSETS_SCHEMA = "part INT, part_start BIGINT"
_ROWS_PER_BATCH = 512
_TOKENS_PER_BATCH = 1 << 16
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_shard_tokens: int = SHARD_TOKENS,
    word_by_word: bool = False,
) -> "TokenShards":
    """Tokenise each document in full, append ``end_id``, and write shards in ``doc_id`` order.

    A null text produces only ``end_id``. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text. An empty input produces a corpus with no shards.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        path: Output directory on any Hadoop file system. Must not already contain shards.
        tokenizer_file: Path to a ``tokenizer.json``. Truncation and padding settings are ignored.
        end_id: End-of-document token id.
        max_shard_tokens: Maximum tokens per shard. A longer document gets its own shard.
        word_by_word: Cache the token ids of each distinct word, which is several times faster.
            Requires a tokenizer that splits on whitespace and punctuation; see ``WordCache``.
    """
    spark = docs.sparkSession
    encoder = LibraryEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8"), word_by_word
    )
    levels = max(encoder.largest_id, end_id, 1).bit_length()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def build_shards(batches: Batches) -> Iterator[Columns]:
        documents = _tokenise_batches(batches, broadcast_encoder.value, end_id)
        start = 0
        for doc_ids, sequences in _group_into_shards(documents, max_shard_tokens):
            matrix = WaveletMatrix.build(np.concatenate(sequences), levels)
            yield {
                "part": [TaskContext.get().partitionId()],
                "start_in_part": [start],
                "n_tokens": [matrix.length],
                "doc_ids": [doc_ids],
                "doc_lengths": [list(map(len, sequences))],
                "planes": binary_array(matrix.planes.ravel(), [0, matrix.planes.size]),
                "ranks": [matrix.ranks.tobytes()],
            }
            start += matrix.length

    partitioned_df = select_id_and_text(docs).repartitionByRange("doc_id")
    writer = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        build_shards,
        _SHARD_SCHEMA,
    ).write
    writer.options(**_WRITE_OPTIONS).parquet(files.join(path, "shards"))

    # Aggregate to one row per write partition. Column pruning avoids reading the bit planes.
    part_sizes_df = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        files.join(path, "starts")
    )
    return TokenShards(spark, path)


class TokenShards:
    """Reader for ``write_token_shards`` output. ``position`` is a corpus-wide token offset."""

    def __init__(self, spark: SparkSession, path: str):
        offsets_df = spark.read.schema(_PART_OFFSETS_SCHEMA).parquet(
            files.join(path, "starts")
        )
        shards_df = _read_shards(spark, path).join(
            broadcast_if_small(offsets_df, offsets_df.count()), "part"
        )
        self._shards = shards_df.withColumn(
            "start", col("part_start") + col("start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and packed ``token_ids``."""

        def decode_documents(batches: Batches) -> Iterator[Columns]:
            for shard in _Shard.read(batches):
                tokens = shard.matrix.decode()
                for batch_start in range(0, len(shard.doc_ids), _ROWS_PER_BATCH):
                    offsets = shard.doc_bounds[
                        batch_start : batch_start + _ROWS_PER_BATCH + 1
                    ]
                    token_ids = tokens[offsets[0] : offsets[-1]].astype(TOKEN_ID_DTYPE)
                    yield {
                        "doc_id": shard.doc_ids[
                            batch_start : batch_start + _ROWS_PER_BATCH
                        ],
                        "start": shard.start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": binary_array(token_ids, offsets - offsets[0]),
                    }

        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
        return map_batches(self._shards, decode_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each existing ``position`` in ``[start, stop)``."""

        def read_tokens(batches: Batches) -> Iterator[Columns]:
            for shard in _Shard.read(batches):
                end = min(stop - shard.start, shard.matrix.length)
                for batch_start in range(
                    max(start - shard.start, 0), end, _TOKENS_PER_BATCH
                ):
                    offsets = np.arange(
                        batch_start, min(batch_start + _TOKENS_PER_BATCH, end)
                    )
                    token_ids = shard.matrix.access(offsets)
                    yield {"position": shard.start + offsets, "token_id": token_ids}

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        matching_df = self._shards.filter(overlaps)
        # Unlike the global position, part is stored in the files, so it enables predicate pushdown.
        part_range = matching_df.agg(F.min("part"), F.max("part")).first()
        matching_df = matching_df.filter(col("part").between(*part_range))
        return map_batches(matching_df, read_tokens, "position BIGINT, token_id BIGINT")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` per requested ``token_id``, or no rows for an empty corpus."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(batches: Batches) -> Iterator[Columns]:
            for shard in _Shard.read(batches):
                yield {
                    "token_id": distinct_ids,
                    "n": list(map(shard.matrix.count, distinct_ids)),
                }

        shard_counts_df = map_batches(
            self._shards, count_tokens, "token_id BIGINT, n BIGINT"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("n").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(batches: Batches) -> Iterator[Columns]:
            for shard in _Shard.read(batches):
                for positions in shard.matrix.locate(token_id):
                    doc_indices = (
                        np.searchsorted(shard.doc_bounds, positions, "right") - 1
                    )
                    yield {
                        "position": shard.start + positions,
                        "doc_id": shard.doc_ids.take(doc_indices),
                        "offset": positions - shard.doc_bounds[doc_indices],
                    }

        return map_batches(
            self._shards,
            find_occurrences,
            "position BIGINT, doc_id BIGINT, offset BIGINT",
        )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def read(cls, batches: Batches) -> Iterator["_Shard"]:
        for batch in batches:
            for row in batch.to_struct_array():
                matrix = WaveletMatrix.from_buffers(
                    row["n_tokens"].as_py(),
                    row["planes"].as_buffer(),
                    row["ranks"].as_buffer(),
                )
                doc_bounds = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                yield cls(
                    row["start"].as_py(), row["doc_ids"].values, doc_bounds, matrix
                )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(files.join(path, "shards"))


def _tokenise_batches(
    batches: Batches, encoder: LibraryEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for block in block_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][block])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            sequences = np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
            yield from zip(batch["doc_id"][block].to_pylist(), sequences, strict=True)


def _group_into_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], max_shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, sequences, n_tokens = [], [], 0
    for doc_id, token_ids in documents:
        if sequences and n_tokens + len(token_ids) > max_shard_tokens:
            yield doc_ids, sequences
            doc_ids, sequences, n_tokens = [], [], 0
        doc_ids.append(doc_id)
        sequences.append(token_ids)
        n_tokens += len(token_ids)
    if sequences:
        yield doc_ids, sequences
