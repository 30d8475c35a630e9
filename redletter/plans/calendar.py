"""Holiday calendar cleaning and the summary and audit tables derived from it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trunc, when, zeroifnull

from redletter.functions.dates import parse_date
from redletter.functions.text import standardise
from redletter.model import ENTRY_KEY, RAW_COLUMNS, TEXT_COLUMNS
from redletter.operators.audit import (
    KEPT,
    audit_metrics,
    classify_duplicate_groups,
    rejected_rows,
)
from redletter.operators.cleaning import (
    CleaningRules,
    clean,
    clean_values,
    handle_missing,
)
from redletter.operators.counting import count_by_month
from redletter.operators.duplicates import keep_first
from redletter.plans.deliveries import STATUS_OK, RECORD_ORDER, ValidatedFiles

RULES = CleaningRules(
    date="date",
    required=("date", "type", "locale", "locale_name"),
    duplicate_key=("date", "description", "locale_name"),
    order=("row_no",),
    defaults={"description": "Unknown", "transferred": "False"},
    flags=("transferred",),
    text=TEXT_COLUMNS,
)
RECORD_RULES = replace(RULES, order=RECORD_ORDER)


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Return the cleaned calendar, preserving ``row_no``."""
    return clean(raw, RULES)


def summarise(cleaned: DataFrame) -> DataFrame:
    """Build the dashboard fact table: row counts (``holiday_count``) by month, type and locale."""
    return count_by_month(cleaned, ["type", "locale"], "holiday_count")


def in_calendar_order(summary: DataFrame) -> DataFrame:
    """Sort a summary by year, month, type and locale."""
    return summary.orderBy("year", "month", "type", "locale")


def deduplicate_entries(cleaned: DataFrame) -> DataFrame:
    """Keep the first cleaned row per entry key, with the key's row count in ``n_rows``."""
    return keep_first(
        cleaned.select(*RAW_COLUMNS, "row_no"), ENTRY_KEY, RULES.order, "n_rows"
    )


def clean_without_deduplication(
    raw: DataFrame, order_cols: Sequence[str] = RULES.order
) -> DataFrame:
    """Apply every cleaning rule except deduplication."""
    return clean_values(handle_missing(raw, RULES), RULES).select(
        *RAW_COLUMNS, *order_cols
    )


def entries(raw: DataFrame) -> DataFrame:
    """Build the same entries as ``deduplicate_entries`` from raw rows, with one shuffle, not two.

    Raw duplicates share an entry key, so removing them beforehand would not change the first row.
    """
    return keep_first(clean_without_deduplication(raw), ENTRY_KEY, RULES.order).drop(
        "row_no"
    )


def audit(raw: DataFrame) -> DataFrame:
    """Return one row of audit metrics covering every raw row, plus the summary's row count."""
    groups = classify_duplicate_groups(raw.select(*RULES.order, *RAW_COLUMNS), RULES)
    summary_group = struct(
        trunc(parse_date(col("date")), "month"),
        standardise(col("type")),
        standardise(col("locale")),
    )
    metrics = audit_metrics(RULES)
    by_group = groups.groupBy(
        when(col("_fate") == KEPT, summary_group).alias("group")
    ).agg(*[metric.alias(name) for name, metric in metrics.items()])
    return by_group.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metrics],
        count("group").alias("summary_rows"),
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rejected raw rows with the reason and, for duplicates, the first row's number."""
    return rejected_rows(raw.select("row_no", *RAW_COLUMNS), RULES).select(
        "row_no",
        "reason",
        col("displaced_by.row_no").alias("first_row_no"),
        *RAW_COLUMNS,
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Count kept records, and dropped records by reason, for each readable file.

    Only the file containing each duplicate group's first record needs to be found. A file's
    remaining complete records are duplicates of earlier files, so no join back to the records is
    required.
    """
    key = RULES.duplicate_key
    record_count = col("count")
    date = col("date")
    validated = ValidatedFiles(files)
    complete = handle_missing(validated.records(), RULES)
    key_counts = complete.groupingSets(
        [[*key, "file_id"], ["file_id"]], *key, "file_id"
    ).count()

    # File totals have a null key. Key them by file so they are not deduplicated across files.
    is_total = date.isNull()
    key_counts = key_counts.withColumn("total_of", when(is_total, col("file_id")))
    first_occurrences = keep_first(key_counts, [*key, "total_of"], ["file_id"])
    per_file = first_occurrences.groupBy("file_id").agg(
        F.sum(when(is_total, record_count)).alias("n_complete"),
        F.sum(when(~is_total, record_count)).alias("in_own_groups"),
        F.sum(when(~is_total, record_count - 1)).alias("duplicate_in_file"),
        (count(date) - count(parse_date(date))).alias("dropped_bad_date"),
        count(parse_date(date)).alias("kept"),
    )
    readable = validated.report.filter(col("status") == STATUS_OK).select(
        "file_id", "n_records"
    )
    counts = readable.join(per_file, "file_id", "left").fillna(0)
    return counts.select(
        "file_id",
        "n_records",
        (col("n_records") - col("n_complete")).alias("dropped_missing"),
        "duplicate_in_file",
        (col("n_complete") - col("in_own_groups")).alias("duplicate_of_earlier"),
        "dropped_bad_date",
        "kept",
    )
