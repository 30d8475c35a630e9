"""Find which of each text's hashes are duplicated anywhere in the corpus.

Most hashes are unique, and shuffling one row per hash would move several times the corpus size.
Instead, each block of texts deduplicates its hashes, packs them at eight bytes each, and partitions
them into buckets. Each bucket returns only the hashes it received more than once. This limits skew:
even a hash found in a third of all texts reaches its bucket only once per block.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from redletter.llm.arrays import lengths_to_offsets, segment_ids, run_start_mask
from redletter.llm.batches import (
    Batches,
    Columns,
    binary_array,
    block_slices,
    list_array,
    map_batches,
    utf8_bytes,
)
from redletter.llm.columns import select_id_and_text

# Bytes of text whose hashes are sorted at once, per map-side block and per reduce-side bucket.
MAP_BLOCK_BYTES = 1 << 24
BUCKET_BYTES = 1 << 25

_BUCKETS_PER_TASK = 4
_MESSAGE_SCHEMA = "block BIGINT, bucket BIGINT, tails BINARY, items BINARY, roll BINARY"
_RESULT_SCHEMA = "doc_id BIGINT, size BIGINT, n_drawn BIGINT, recurring ARRAY<INT>"


class TextHashes(NamedTuple):
    """Flattened hashes for a batch of texts, with per-text offsets and sizes."""

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


def find_duplicate_hashes(
    docs: DataFrame, hash_fn: Callable[[pa.Array], TextHashes]
) -> DataFrame:
    """Find the duplicate hashes of each row with a non-null ``doc_id``.

    Returns its ``size``, hash count (``n_drawn``) and duplicate hash indexes (``recurring``).
    There are no false negatives, within or across texts. Buckets compare only the low 32 bits, so
    up to about one in a thousand unique hashes is a false positive.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_bytes // BUCKET_BYTES + 1, _BUCKETS_PER_TASK * n_partitions)

    def emit_messages(batches: Batches) -> Iterator[Columns]:
        blocks = (
            batch[s]
            for batch in batches
            for s in block_slices(batch["text"], MAP_BLOCK_BYTES)
        )
        for block_id, block in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            yield from _build_bucket_messages(block_id, block, hash_fn, n_buckets)

    # Sort so that a retried task produces the same blocks.
    messages = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), emit_messages, _MESSAGE_SCHEMA
    )
    bucket_results = messages.groupBy("bucket").applyInArrow(
        _reduce_bucket, _MESSAGE_SCHEMA
    )
    return bucket_results.groupBy("block").applyInArrow(
        _merge_bucket_results, _RESULT_SCHEMA
    )


def _hash_in_chunks(
    hash_fn: Callable[[pa.Array], TextHashes], texts: pa.Array
) -> TextHashes:
    chunks = [hash_fn(texts[chunk]) for chunk in block_slices(texts)]
    return TextHashes(
        np.concatenate([chunk.hashes for chunk in chunks]),
        lengths_to_offsets(np.concatenate([np.diff(chunk.bounds) for chunk in chunks])),
        np.concatenate([chunk.sizes for chunk in chunks]),
    )


def _build_bucket_messages(
    block_id: int,
    block: pa.RecordBatch,
    hash_fn: Callable[[pa.Array], TextHashes],
    n_buckets: int,
) -> Iterator[Columns]:
    """Yield a row of document metadata and within-block duplicates, then one message per bucket."""
    hashes, offsets, sizes = _hash_in_chunks(hash_fn, block["text"])
    hash_indexes = np.argsort(hashes).astype(np.uint32)
    hashes = hashes[hash_indexes]
    is_first = run_start_mask(hashes)
    doc_metadata = np.stack([block["doc_id"].to_numpy(), np.diff(offsets), sizes])
    yield {
        "block": [block_id],
        "bucket": [-1 - block_id],
        "tails": [None],
        "items": [hash_indexes[~(is_first & np.roll(is_first, -1))].tobytes()],
        "roll": [doc_metadata.astype(np.int64).tobytes()],
    }

    hashes = hashes[is_first]
    hash_indexes = hash_indexes[is_first]
    buckets = ((hashes >> 32) * n_buckets) >> 32
    starts = np.flatnonzero(run_start_mask(buckets))
    message_offsets = np.append(starts, len(hashes))
    yield {
        "block": np.full(len(starts), block_id),
        "bucket": buckets[starts].astype(np.int64),
        "tails": binary_array(hashes.astype(np.uint32), message_offsets),
        "items": binary_array(hash_indexes, message_offsets),
        "roll": pa.nulls(len(starts), pa.binary()),
    }


def _reduce_bucket(messages: pa.Table) -> pa.Table:
    """Filter a bucket's messages to items with duplicate hashes. Metadata rows pass through."""
    if messages["roll"].null_count == 0:
        return messages
    low_bits, offsets = _unpack_uint32(messages["tails"])
    sorted_entries = np.sort(
        (low_bits.astype(np.uint64) << 32) | np.arange(len(low_bits), dtype=np.uint64)
    )
    is_first = run_start_mask(sorted_entries >> 32)
    dup_positions = np.sort(
        sorted_entries[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
    )
    hash_indexes, _ = _unpack_uint32(messages["items"])
    duplicates = binary_array(
        hash_indexes[dup_positions], np.searchsorted(dup_positions, offsets)
    )
    columns = {name: messages[name] for name in messages.column_names}
    results = pa.table(columns | {"tails": messages["roll"], "items": duplicates})
    return results.filter(pc.greater(pc.binary_length(duplicates), 0))


def _merge_bucket_results(answers: pa.Table) -> pa.Table:
    (doc_metadata,) = answers["roll"].drop_null().to_pylist()
    doc_ids, counts, sizes = np.frombuffer(doc_metadata, np.int64).reshape(3, -1)
    offsets = lengths_to_offsets(counts)
    is_duplicate = np.zeros(offsets[-1], bool)
    is_duplicate[_unpack_uint32(answers["items"])[0]] = True
    dup_indexes = np.flatnonzero(is_duplicate)
    dup_offsets = np.searchsorted(dup_indexes, offsets)
    indexes_in_doc = (dup_indexes - offsets[segment_ids(dup_offsets)]).astype(np.int32)
    duplicates = list_array(indexes_in_doc, dup_offsets)
    return pa.table(
        {"doc_id": doc_ids, "size": sizes, "n_drawn": counts, "recurring": duplicates}
    )


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4
