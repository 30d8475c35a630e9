"""Deterministic deduplication that keeps one full row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64


def group_by_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by ``key``, with its hash as a leading ``_hash`` column to speed up sorting.

    Spark uses sort-based aggregation for strings and structs, and compares an 8-byte prefix of the
    first column before the rest. Dates and names often share that prefix, but their hashes do not.
    """
    return rows.groupBy(xxhash64(*key).alias("_hash"), *key)


def keep_first(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order``. Nulls compare equal.

    Unlike ``dropDuplicates``, this is deterministic: ties are broken by the remaining columns,
    which must therefore be sortable. Partial aggregation means each task shuffles at most one row
    per key, regardless of skew. If set, ``count_as`` names an added column with the number of input
    rows for each key.
    """
    return _keep_one_per_key(rows, key, order, F.min, count_as)


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order``; see ``keep_first``."""
    return _keep_one_per_key(rows, key, order, F.max, None)


def _keep_one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*key, *order)]
    aggregated_df = group_by_key(rows, key).agg(
        agg_func(struct(*order, *other_columns)).alias("_kept"),
        count("*").alias("_count"),
    )
    output_columns = [name if name in key else f"_kept.{name}" for name in rows.columns]
    count_columns = [col("_count").alias(count_as)] if count_as else []
    return aggregated_df.select(*output_columns, *count_columns)
