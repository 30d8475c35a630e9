"""Audit metrics and rejected-row reporting for the cleaning pipeline."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from redletter.operators.cleaning import (
    CleaningRules,
    all_present,
    clean_values,
    to_date_column,
    fill_defaults,
)
from redletter.operators.duplicates import keep_first
from redletter.operators.skew import with_group_aggregates

MISSING = "missing"
DUPLICATE = "duplicate"
BAD_DATE = "bad_date"
KEPT = "kept"


def classify_duplicate_groups(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each duplicate group's first row, row count (``_copies``) and status (``_fate``).

    Rows missing a required value are collapsed into one extra group, so a single scan and shuffle
    cover the whole input.
    """
    filled_flags = {
        f"_filled_{name}": ~all_present(rows, [name]) for name in rules.defaults
    }
    flagged_df = rows.withColumns(
        filled_flags | {"_complete": all_present(rows, rules.required)}
    )
    keyed_df = fill_defaults(flagged_df, rules.defaults).withColumns(
        {name: when(col("_complete"), col(name)) for name in rules.duplicate_key}
    )
    groups_df = keep_first(
        keyed_df, [*rules.duplicate_key, "_complete"], rules.order, "_copies"
    )
    status = (
        when(~col("_complete"), MISSING)
        .when(to_date_column(groups_df, rules.date).isNull(), BAD_DATE)
        .otherwise(KEPT)
    )
    return groups_df.withColumn("_fate", status)


def audit_metrics(rules: CleaningRules) -> dict[str, Column]:
    """Build aggregate expressions for the output of ``classify_duplicate_groups``.

    Each dropped row is counted once, under the first rule that rejects it.
    """
    status = col("_fate")
    group_size = col("_copies")
    metrics = {
        "rows_read": F.sum(group_size),
        "dropped_missing": F.sum(when(status == MISSING, group_size).otherwise(0)),
        "dropped_duplicate": F.sum(
            when(status != MISSING, group_size - 1).otherwise(0)
        ),
        "dropped_bad_date": count_if(status == BAD_DATE),
        "rows_cleaned": count_if(status == KEPT),
    }
    for name in rules.defaults:
        metrics[f"filled_{name}"] = count_if((status == KEPT) & col(f"_filled_{name}"))
    return metrics


def clean_observed(
    rows: DataFrame, rules: CleaningRules, audit: Observation
) -> DataFrame:
    """Return the same rows as ``clean``; the first action records ``audit_metrics`` in ``audit``.

    Metrics are observed after the shuffle so that stage retries are not double-counted.
    """
    metrics = [metric.alias(name) for name, metric in audit_metrics(rules).items()]
    groups_df = classify_duplicate_groups(rows, rules).observe(audit, *metrics)
    return clean_values(groups_df.filter("_complete").select(*rows.columns), rules)


def rejected_rows(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows dropped by cleaning, with their original values and a ``reason`` column.

    For duplicates, the ``displaced_by`` struct holds the order columns of the group's first row.
    """
    is_complete = all_present(rows, rules.required)
    incomplete_df = rows.filter(~is_complete).withColumn("reason", lit(MISSING))

    filled_df = fill_defaults(
        rows.filter(is_complete).withColumn("_raw", struct("*")), rules.defaults
    )
    candidates_df = filled_df.select(
        "_raw.*",
        struct(*rules.duplicate_key).alias("_key"),
        to_date_column(filled_df, rules.date).isNull().alias("_bad_date"),
    )
    sort_key = struct(*rules.order)
    with_stats_df = with_group_aggregates(
        candidates_df,
        key=["_key"],
        figures=[F.min(sort_key).alias("_first"), count("*").alias("_copies")],
        spread_by=rules.order,
        having=col("_copies") > 1,
        how="left",
    )
    is_duplicate = sort_key > col("_first")
    rejected_df = with_stats_df.filter(is_duplicate | col("_bad_date")).select(
        *rows.columns,
        when(is_duplicate, DUPLICATE).otherwise(BAD_DATE).alias("reason"),
        when(is_duplicate, col("_first")).alias("displaced_by"),
    )
    return rejected_df.unionByName(incomplete_df, allowMissingColumns=True)
