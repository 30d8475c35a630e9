"""Partition sizing and salting to handle skew from uneven input splits and hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from redletter.operators.duplicates import group_by_key
from redletter.sources.splits import rebind_to_session, clone_session

# This many 8-byte keys make a broadcast table of about 100 MB.
BROADCAST_KEYS = 2_000_000

# A task needs about 200 MB to sort or group this many calendar rows.
ROWS_PER_TASK = 1_000_000

_MIN_ROWS_PER_TASK = 10_000
_SALTS_PER_MASK = 64
_PIECES_PER_SPLIT = 8

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_PARALLELISM_FIRST_CONF = "spark.sql.adaptive.coalescePartitions.parallelismFirst"


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it has too few splits to use the cluster's cores.

    The shuffle is worthwhile before expensive per-row work. Large tables are returned unchanged.
    """
    n_splits = scan.rdd.getNumPartitions()
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * n_splits <= n_cores:
        return scan
    return scan.repartition(min(n_cores, n_splits * _PIECES_PER_SPLIT), scan[0])


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for a stage that processes ``n_rows`` rows in total.

    Adaptive query execution (AQE) sizes tasks by compressed input bytes, so it under-partitions
    stages that multiply rows after the shuffle. It does not override an explicit partition count.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(ceil(n_rows / ROWS_PER_TASK), parallelism, 1)


def with_shuffle_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return ``rows`` bound to a session with enough shuffle partitions for ``n_rows``.

    Explicitly repartitioning for an aggregation loses map-side partial aggregation, and AQE
    coalesces partitions by compressed size regardless of row count. If the session has too few
    partitions, or may coalesce to too few, the result is bound to a clone with higher settings.
    The original session is not modified.
    """
    spark = rows.sparkSession
    required = ceil(n_rows / ROWS_PER_TASK)
    configured = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )
    overrides = (
        {_SHUFFLE_PARTITIONS_CONF: required, _INITIAL_PARTITIONS_CONF: required}
        if required > configured
        else {}
    )
    if required > _min_coalesced_partitions(spark):
        overrides[_MIN_PARTITIONS_CONF] = required
    return (
        rebind_to_session(rows, clone_session(spark, overrides)) if overrides else rows
    )


def partition_for_aggregation(scan: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Partition ``scan`` to limit the rows per task on both sides of an aggregation's shuffle.

    Parquet cannot be split within a row group, and aggregating strings sorts a whole split. If any
    split exceeds twice ``ROWS_PER_TASK``, the scan is first repartitioned by ``spread_by``. When
    those columns are nearly unique, a hot key stays distributed and is pre-aggregated in each task.
    """
    split_sizes = (
        scan.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    n_rows, max_split_rows = split_sizes.agg(F.sum("count"), F.max("count")).first()
    if not n_rows:
        return scan
    tuned_scan = with_shuffle_partitions(scan, n_rows)
    if max_split_rows <= 2 * ROWS_PER_TASK:
        return tuned_scan
    return tuned_scan.repartition(
        estimate_partition_count(scan.sparkSession, n_rows), *spread_by
    )


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint if ``n_keys`` is within the safe limit. Assumes a few bytes per row."""
    return broadcast(keys) if n_keys <= BROADCAST_KEYS else keys


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    figures: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the group aggregates ``figures`` to each row without moving a whole group to one task.

    This is equivalent to a window partitioned by ``key``, which must not be null. Rows are salted
    by ``spread_by``, and the aggregation tracks each group's salts in a bitmask, so a large group
    is joined back in 64 buckets while a single-row group is not replicated. AQE splits buckets
    that are still too large.

    ``having`` filters the aggregated groups. Rows of excluded groups are dropped, or get null
    aggregates if ``how`` is ``"left"``.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(_SALTS_PER_MASK)))
    aggregated = group_by_key(salted, key).agg(
        *figures, expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    )
    if having is not None:
        aggregated = aggregated.filter(having)
    replicated = (
        aggregated.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALTS_PER_MASK - 1)))
        )
        .filter(getbit("_salts", "_salt") == 1)
        .drop("_hash", "_salts")
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Inner join on a key that may be hot in ``skewed`` and has a bounded row count in ``lookup``.

    AQE detects skew from a join's input size, so it misses skew caused by fan-out. ``skewed`` is
    salted across all shuffle partitions, and ``lookup`` is replicated for the salts in use.
    Set ``n_partitions`` when the output is much larger than either input.
    """
    partitions = n_partitions or int(
        skewed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = skewed.withColumn("_salt", pmod(xxhash64(spread_by), lit(4 * partitions)))
    replicated = lookup.join(salted.select(key, "_salt").distinct(), key)
    if n_partitions:
        salted, replicated = (
            side.repartition(n_partitions, key, "_salt")
            for side in (salted, replicated)
        )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def _min_coalesced_partitions(spark: SparkSession) -> int:
    if configured := spark.conf.get(_MIN_PARTITIONS_CONF, None):
        return int(configured)
    parallelism_first = spark.conf.get(_PARALLELISM_FIRST_CONF).lower() == "true"
    return spark.sparkContext.defaultParallelism if parallelism_first else 1
