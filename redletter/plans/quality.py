"""Detect data quality issues that calendar cleaning cannot fix, and suggest corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from redletter.functions.dates import parse_date, recover_date
from redletter.functions.text import standardise, without_day_offset
from redletter.functions.values import parse_flag
from redletter.model import LOCALES, TYPES
from redletter.operators.cleaning import handle_missing
from redletter.operators.components import find_connected_components
from redletter.operators.duplicates import keep_first
from redletter.operators.skew import with_group_aggregates
from redletter.operators.typos import find_one_edit_matches, build_typo_edges
from redletter.plans.calendar import RULES
from redletter.sources.scratch import materialise


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find duplicate groups whose type, locale or transferred flag still differs after cleaning.

    Most rows are unique, so they are filtered out before those values are cleaned.
    """
    duplicate_key = RULES.duplicate_key
    duplicates = with_group_aggregates(
        handle_missing(raw, RULES),
        duplicate_key,
        figures=[F.min("row_no").alias("first_row_no"), count("*").alias("n_rows")],
        spread_by=RULES.order,
        having=col("n_rows") > 1,
    )
    compared_columns = {
        "n_types": standardise(col("type")),
        "n_locales": standardise(col("locale")),
        "n_flags": parse_flag(col("transferred")),
    }
    groups = duplicates.withColumns(compared_columns).groupBy(
        "first_row_no", *duplicate_key, "n_rows"
    )
    distinct_counts = groups.agg(
        *[count_distinct(name).alias(name) for name in compared_columns]
    )
    return distinct_counts.filter(greatest(*compared_columns) > 1)


def find_unknown_values(cleaned: DataFrame, registered_names: DataFrame) -> DataFrame:
    """Find unknown types, locales and place names, with their row counts and date ranges."""
    candidates = cleaned.select(
        "date",
        when(~col("type").isin(*TYPES), col("type")).alias("type"),
        when(~col("locale").isin(*LOCALES), col("locale")).alias("locale"),
        "locale_name",
    )
    unpivoted = candidates.unpivot(
        "date", ["type", "locale", "locale_name"], "column_name", "value"
    )
    value_stats = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    known_values = registered_names.unpivot([], ["locale_name"], "column_name", "value")
    return value_stats.join(known_values, ["column_name", "value"], "left_anti")


def suggested_names(cleaned: DataFrame, registered_names: DataFrame) -> DataFrame:
    """For each unregistered place name, count registered names one edit away and suggest one."""
    registered_names = materialise(registered_names, "registered-names")
    name_counts = cleaned.groupBy("locale_name").agg(count("*").alias("n_rows"))
    unknown_names = materialise(
        name_counts.join(registered_names, "locale_name", "left_anti"), "unknown-names"
    )
    unknown_names = unknown_names.filter(col("locale_name") != "")
    matches = find_one_edit_matches(unknown_names, registered_names, "locale_name")
    return unknown_names.join(matches, "locale_name", "left").select(
        "locale_name",
        "n_rows",
        zeroifnull("n_near").alias("n_candidates"),
        col("smallest").alias("suggestion"),
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops for an invalid date, with a leniently parsed date.

    The date is part of the deduplication key, so valid dates are filtered out before the shuffle.
    """
    date = col("date")
    invalid_rows = handle_missing(raw, RULES).filter(parse_date(date).isNull())
    deduplicated = keep_first(invalid_rows, RULES.duplicate_key, RULES.order)
    recovered_date = recover_date(date).alias("recovered_date")
    return deduplicated.select("row_no", date.alias("raw_date"), recovered_date)


def find_typo_groups(cleaned: DataFrame) -> DataFrame:
    """Map each place's entry names to the most frequent spelling in their cluster of typos."""
    name = without_day_offset(col("description")).alias("name")
    name_counts = cleaned.groupBy("locale_name", name).agg(count("*").alias("n_rows"))
    with_node_ids = name_counts.withColumn("node", monotonically_increasing_id())
    names = materialise(with_node_ids, "entry-names").filter(col("name") != "")
    clustered = names.join(
        find_connected_components(build_typo_edges(names, ["locale_name"], "name")),
        "node",
    )
    agg_exprs = [
        count("*").alias("group_size"),
        min_by("name", struct(-col("n_rows"), "name")).alias("preferred_name"),
    ]
    groups = with_group_aggregates(clustered, ["root"], agg_exprs, spread_by=["node"])
    return names.join(
        groups.select("node", "group_size", "preferred_name"), "node", "left"
    ).select(
        "locale_name",
        "name",
        "n_rows",
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("preferred_name", "name").alias("preferred_name"),
    )
