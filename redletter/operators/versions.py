"""Type 2 slowly changing dimension (SCD2) history built from a change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from redletter.sources.scratch import materialise


def build_versions(
    initial: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    hot_key_threshold: int = 100_000,
) -> DataFrame:
    """Build each key's ``state`` history, with ``version_no``, ``valid_from`` and ``valid_to``.

    ``initial`` has at most one row per key, which gets a null ``valid_from``. ``changes`` apply in
    ``time_col`` and ``tiebreak_col`` order; a null ``state`` is a delete. No-op changes, such as
    duplicates, are ignored. Keys with more than ``hot_key_threshold`` changes are distributed
    across multiple tasks, which does not affect the result.
    """
    events = initial.unionByName(changes, allowMissingColumns=True)
    events = events.withColumn("_hash", xxhash64(*key))
    hashed_key = ["_hash", *key]
    change_counts = changes.groupBy(xxhash64(*key).alias("_hash")).count()
    hot_keys = materialise(
        change_counts.filter(col("count") > hot_key_threshold).select("_hash"),
        "hot-keys",
    )
    if hot_keys.isEmpty():
        versions = _build_versions_by_key(events, hashed_key, time_col, tiebreak_col)
    else:
        events = materialise(events, "events")
        versions = _build_versions_by_key(
            events.join(hot_keys, "_hash", "left_anti"),
            hashed_key,
            time_col,
            tiebreak_col,
        )
        versions = versions.unionByName(
            _build_versions_by_slice(
                events.join(hot_keys, "_hash", "left_semi"),
                hashed_key,
                time_col,
                tiebreak_col,
            )
        )
    return versions.select(
        *key,
        "state",
        col("version_no").cast("int"),
        col(time_col).alias("valid_from"),
        "valid_to",
    )


def _build_versions_by_key(
    events: DataFrame, key: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    key_window = Window.partitionBy(*key).orderBy(time_col, tiebreak_col)
    return (
        events.withColumn("_effective", _differs_from_previous("state", key_window))
        .filter("_effective")
        .withColumn("valid_to", lead(time_col).over(key_window))
        .filter(col("state").isNotNull())
        .select(
            *key,
            "state",
            time_col,
            "valid_to",
            row_number().over(key_window).alias("version_no"),
        )
    )


def _build_versions_by_slice(
    events: DataFrame, key: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Range-partition each key's events into slices and build their versions independently.

    Only a slice's first event (its head) depends on earlier slices. A second window, with one row
    per slice, determines whether each head changes the state, the slice's starting version number
    and the end time of its last version.
    """
    slice_events = materialise(
        _resolve_within_slices(events, key, time_col, tiebreak_col), "slices"
    )
    key_window = Window.partitionBy(*key).orderBy("_slice")
    state_changed = _differs_from_previous("_last", key_window)
    heads = slice_events.filter("_is_head").withColumn("_effective", state_changed)
    starts_version = col("_effective") & col("state").isNotNull()
    cumulative_versions = F.sum(
        starts_version.cast("bigint") + col("_opened_in_all")
    ).over(key_window)
    first_change_time = when(col("_effective"), col(time_col)).otherwise(
        col("_next_time")
    )
    slice_boundaries = heads.withColumn("_first_effect", first_change_time).select(
        *key,
        "_slice",
        "_effective",
        (cumulative_versions - col("_opened_in_all")).alias("_head_version"),
        expr("lead(_first_effect) IGNORE NULLS").over(key_window).alias("_later_time"),
    )
    return (
        slice_events.join(slice_boundaries, [*key, "_slice"])
        .filter(col("state").isNotNull() & (col("_effective") | ~col("_is_head")))
        .select(
            *key,
            "state",
            time_col,
            coalesce("_next_time", "_later_time").alias("valid_to"),
            (col("_head_version") + col("_opened")).alias("version_no"),
        )
    )


def _resolve_within_slices(
    events: DataFrame, key: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Return each slice's first event and its subsequent events that change the state."""
    partitioned = events.distinct().repartitionByRange(*key, time_col, tiebreak_col)
    slice_window = Window.partitionBy(*key, "_slice").orderBy(time_col, tiebreak_col)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_head_state = when(~col("_is_head"), col("state"))
    flag_columns = {
        "_is_head": row_number().over(slice_window) == 1,
        "_alters": _differs_from_previous("state", slice_window),
    }
    window_columns = {
        "_next_time": lead(time_col).over(slice_window),
        "_opened": count(non_head_state).over(slice_window),
        "_opened_in_all": count(non_head_state).over(unbounded_window),
        "_last": last("state").over(unbounded_window),
    }
    flagged = partitioned.withColumn("_slice", spark_partition_id()).withColumns(
        flag_columns
    )
    return flagged.filter(col("_is_head") | col("_alters")).withColumns(window_columns)


def _differs_from_previous(previous_state_col: str, window: WindowSpec) -> Column:
    return ~col("state").eqNullSafe(lag(previous_state_col).over(window))
