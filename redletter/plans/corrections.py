"""Validating the change feed of corrections and cancellations and applying it to the calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from redletter.functions.dates import parse_date
from redletter.model import ENTRY_KEY, ENTRY_VALUES, RAW_COLUMNS, SUMMARY_GROUP
from redletter.operators.cleaning import all_present, clean_values, fill_defaults
from redletter.operators.duplicates import keep_last
from redletter.operators.versions import build_versions
from redletter.plans.calendar import RULES

CHANGE_ORDER = ("changed_at", "change_id")


def invalid_reason(feed: DataFrame) -> Column:
    """Return the reason a change record fails validation, or null if it is valid."""
    op = col("op")
    return (
        when(op.isNull() | ~op.isin("upsert", "delete"), "unknown_op")
        .when(col("changed_at").isNull(), "missing_changed_at")
        .when(parse_date(col("date")).isNull(), "bad_date")
        .when(~all_present(feed, ["locale_name"]), "missing_locale_name")
        .when(
            (op == "upsert") & ~all_present(feed, ["type", "locale"]),
            "missing_type_or_locale",
        )
    )


def delay_seconds() -> Column:
    """Return a change's exact arrival delay in seconds, based on the stored wall-clock times."""
    return (col("received_at") - col("changed_at")).cast("decimal(20, 6)")


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid change records, unmodified, with a ``reason`` column."""
    return feed.withColumn("reason", invalid_reason(feed)).filter(
        col("reason").isNotNull()
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return valid changes cleaned with the calendar rules; ``deleted`` flags cancellations."""
    filled = fill_defaults(feed.filter(invalid_reason(feed).isNull()), RULES.defaults)
    is_deleted = (col("op") == "delete").alias("deleted")
    return clean_values(filled, RULES).select(*RAW_COLUMNS, *CHANGE_ORDER, is_deleted)


def diff_entries(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the entries ``added``, ``removed`` or ``altered`` by applying the whole feed.

    Only an entry's latest change matters and untouched entries cannot differ, so the new version
    of the calendar is never built.
    """
    old = entries.select(*ENTRY_KEY, struct(*ENTRY_VALUES).alias("old"))
    latest_changes = keep_last(get_valid_changes(feed), ENTRY_KEY, CHANGE_ORDER)
    new = latest_changes.select(*ENTRY_KEY, _state_after_change().alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("altered")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in ENTRY_VALUES
    ]
    return (
        new.join(old, list(ENTRY_KEY), "left")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*ENTRY_KEY, change_type.alias("difference"), *value_columns)
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``old_count`` and new ``holiday_count`` for every group in either summary."""
    old = before.withColumnRenamed("holiday_count", "old_count")
    return old.join(after, list(SUMMARY_GROUP), "full").fillna(
        0, ["old_count", "holiday_count"]
    )


def build_version_history(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD2 history of every entry.

    ``valid_from`` is null for initial entries, and ``valid_to`` is null for current versions.
    """
    initial = entries.select(*ENTRY_KEY, struct(*ENTRY_VALUES).alias("state"))
    changes = get_valid_changes(feed).select(
        *ENTRY_KEY, *CHANGE_ORDER, _state_after_change().alias("state")
    )
    versions = build_versions(initial, changes, ENTRY_KEY, *CHANGE_ORDER).select(
        "*", "state.*"
    )
    return versions.select(*RAW_COLUMNS, "version_no", "valid_from", "valid_to")


def as_of(versions: DataFrame, timestamp: Column) -> DataFrame:
    """Return the calendar snapshot at ``timestamp`` from ``build_version_history`` output."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("valid_to").isNull() | (col("valid_to") > timestamp)
    return versions.filter(has_started & not_expired)


def _state_after_change() -> Column:
    return when(~col("deleted"), struct(*ENTRY_VALUES))
