"""Range-partition records into shards of nearly equal size using size-weighted sampling.

Uses only DataFrame functions. Only splitters and range statistics are collected to the driver: a
few dozen per shard, plus a few per ``max_range_bytes`` of data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from redletter.functions.planning import with_pushdown_barrier, constant_array
from redletter.llm.columns import deterministic_uniform, temp_column_name

RANGES_PER_SHARD = 4
PIECES_PER_SUBDIVISION = 16
SAMPLES_PER_PIECE = 8

_LOWEST_ID = -(1 << 63)
_HIGHEST_ID = (1 << 63) - 1
_BEFORE, _AT, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class Sharding:
    """Sharding configuration.

    Attributes:
        n_shards: The number of shards.
        key: The integer or string column to sort records by.
        size: The column with each record's size in bytes.
        tolerance: The allowed deviation from the mean shard size, as a fraction of the mean. The
            size of the largest record is allowed instead if that is greater.
        max_range_bytes: The maximum bytes one task sorts to assign row numbers.
    """

    n_shards: int
    key: str
    size: str
    tolerance: float = 0.02
    max_range_bytes: int = 1 << 32


def assign_shards(
    records: DataFrame, config: Sharding, keys: DataFrame | None = None
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its consecutive zero-based index in the shard.

    Shards and slots are ordered by key, then ``doc_id``, with nulls first. Records with the same
    key stay in one shard unless that would exceed the tolerance, so a hot key with a third of the
    data spans a third of the shards. Records with the same key and id always share a shard but get
    distinct slots. A size that is null or below 1 counts as 1. Some shards are empty if there are
    too few records.

    The key, id and size are scanned several times, so they should be materialised. If they are not,
    pass ``keys``, a materialised table of those three columns for all records, to scan instead.
    """
    if config.n_shards < 1:
        raise ValueError("there must be at least one shard")
    if not isinstance(records.schema[config.key].dataType, IntegralType | StringType):
        raise TypeError(f"the key {config.key} must be an integer or text")
    splitters, ranges = _refine_ranges(records if keys is None else keys, config)

    shard_ids = [0] * (len(splitters) + 1)
    slot_offsets = [0] * (len(splitters) + 1)
    shard_row_counts = [0] * config.n_shards
    total_bytes = sum(stats.bytes for stats in ranges)
    for stats, start in _with_start_offsets(ranges):
        shard = (2 * start + stats.bytes) * config.n_shards // (2 * total_bytes)
        shard_ids[stats.number], slot_offsets[stats.number] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += stats.rows

    range_col = temp_column_name(records, "range")
    window = Window.partitionBy(range_col).orderBy(config.key, "doc_id")
    ranged_df = records.withColumn(range_col, _range_index(records, config, splitters))
    slot = (
        constant_array(slot_offsets, "BIGINT")[col(range_col)]
        + row_number().over(window)
        - 1
    )
    shard = constant_array(shard_ids, "INT")[col(range_col)]
    return ranged_df.withColumns({"shard": shard, "slot": slot}).drop(range_col)


def write_shards(
    records: DataFrame, config: Sharding, path: str, keys: DataFrame | None = None
) -> DataFrame:
    """Write records to new Parquet partitions ``<path>/shard=N``, each range by a single task.

    Returns the written table. For ``keys``, see ``assign_shards``.
    """
    sharded_df = assign_shards(records, config, keys).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.parquet(path, partitionBy="shard")
    return records.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _refine_ranges(
    records: DataFrame, config: Sharding
) -> tuple[list[dict], list[Row]]:
    """Start from a single range and split until no range is oversized."""
    splitters: list[dict] = []
    iteration = 0
    while True:
        ranged_df = records.select(
            _range_index(records, config, splitters).alias("number"),
            col(config.key).alias("key"),
            _non_null_doc_id().alias("id"),
            greatest(col(config.size).cast("bigint"), lit(1)).alias("size"),
        )
        ranges = _collect_range_sizes(ranged_df)
        split_counts = dict(_find_oversized_ranges(ranges, config))
        if not split_counts:
            return splitters, ranges

        splitters_by_range = [[] for _ in range(len(splitters) + 1)]
        multi_key_ranges = {stats.number for stats in ranges if stats.many_keys}
        for range_id, key, record_id in _sample_quantiles(
            ranged_df, ranges, split_counts, iteration
        ):
            low, high = (
                (_LOWEST_ID, _HIGHEST_ID)
                if range_id in multi_key_ranges
                else (record_id, record_id)
            )
            # Split on both sides to isolate a hot key or large record anywhere in its range.
            splitter_pair = [
                _make_splitter(key, low, _BEFORE),
                _make_splitter(key, high, _AFTER),
            ]
            if splitters_by_range[range_id][-2:] != splitter_pair:
                splitters_by_range[range_id] += splitter_pair
        for range_splitters, upper_bound in zip(splitters_by_range, splitters):
            range_splitters.append(upper_bound)
        splitters = [
            splitter
            for range_splitters in splitters_by_range
            for splitter in range_splitters
        ]
        iteration += 1


def _collect_range_sizes(ranged_df: DataFrame) -> list[Row]:
    """Collect exact size statistics for each non-empty range, in range order."""

    def has_multiple_values(*columns: str) -> Column:
        return F.min(xxhash64(*columns)) != F.max(xxhash64(*columns))

    stats_df = ranged_df.groupBy("number").agg(
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        has_multiple_values("key").alias("many_keys"),
        has_multiple_values("key", "id").alias("divisible"),
    )
    return sorted(stats_df.collect())


def _find_oversized_ranges(
    ranges: Sequence[Row], config: Sharding
) -> Iterator[tuple[int, int]]:
    """Yield the id and subrange count of each splittable range that is oversized.

    A range is oversized if it is too large for one task or pushes a shard boundary out of tolerance.
    """
    total_bytes = sum(stats.bytes for stats in ranges)
    max_record_bytes = max((stats.largest for stats in ranges), default=0)
    target_bytes = total_bytes / config.n_shards
    for stats, start in _with_start_offsets(ranges):
        slack = (
            max(
                config.tolerance * target_bytes,
                0 if stats.many_keys else max_record_bytes,
            )
            / 2
        )
        n_boundaries = (
            math.ceil((start + stats.bytes - slack) / target_bytes)
            - 1
            - (start + slack) // target_bytes
        )
        n_tasks = math.ceil(stats.bytes / config.max_range_bytes)
        if stats.divisible and (n_boundaries > 0 or n_tasks > 1):
            yield stats.number, max(
                PIECES_PER_SUBDIVISION, RANGES_PER_SHARD * n_boundaries, 2 * n_tasks
            )


def _sample_quantiles(
    ranged_df: DataFrame, ranges: Sequence[Row], split_counts: dict[int, int], seed: int
) -> list[Row]:
    """Return sorted split points dividing each range into roughly ``split_counts`` equal parts."""
    rate_per_byte = [0.0] * (ranges[-1].number + 1)
    for stats in ranges:
        n_samples = SAMPLES_PER_PIECE * split_counts.get(stats.number, 0)
        rate_per_byte[stats.number] = n_samples / stats.bytes
    sample_rate = constant_array(rate_per_byte, "DOUBLE")[col("number")] * col("size")
    # A record with a rate of 1 or more is always sampled, so weight it in proportion to its size.
    sampled_df = ranged_df.filter(
        deterministic_uniform("key", "id", lit(seed)) < sample_rate
    )
    weighted_df = sampled_df.groupBy("number", "key", "id").agg(
        F.sum(greatest(sample_rate, lit(1.0)) / SAMPLES_PER_PIECE).alias("weight")
    )
    cum_weight = F.sum("weight").over(Window.partitionBy("number").orderBy("key", "id"))
    flagged_df = weighted_df.withColumn(
        "ends_piece", floor(cum_weight) > floor(cum_weight - col("weight"))
    )
    quantiles = flagged_df.filter("ends_piece").select("number", "key", "id")
    return quantiles.orderBy("number", "key", "id").collect()


def _range_index(
    records: DataFrame, config: Sharding, splitters: Sequence[dict]
) -> Column:
    """Count the splitters that sort before each record, using binary search."""
    key_type = records.schema[config.key].dataType.simpleString()
    splitter_array = constant_array(
        splitters, f"STRUCT<key: {key_type}, id: BIGINT, side: INT>"
    )
    sort_key = struct(
        col(config.key).alias("key"),
        _non_null_doc_id().alias("id"),
        lit(_AT).alias("side"),
    )
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    return with_pushdown_barrier(
        aggregate(constant_array(steps, "INT"), lit(0), advance)
    )


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_LOWEST_ID))


def _make_splitter(key: object, record_id: int, side: int) -> dict:
    return {"key": key, "id": record_id, "side": side}


def _with_start_offsets(ranges: Sequence[Row]) -> Iterator[tuple[Row, int]]:
    return zip(ranges, accumulate((stats.bytes for stats in ranges), initial=0))
