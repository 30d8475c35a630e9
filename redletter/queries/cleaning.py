"""Calendar cleaning queries: the full ETL job, its individual steps and audit reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from redletter.jobs import etl, side_tables, single_step
from redletter.model import CLEANED_COLUMNS, CLEANED_TABLE, DATE_PARTS, TEXT_COLUMNS
from redletter.operators import cleaning
from redletter.operators.duplicates import keep_first
from redletter.operators.skew import partition_for_aggregation
from redletter.plans import calendar
from redletter.plans.calendar import RULES
from redletter.queries.inputs import (
    EVENTS,
    read_cleaned_rows,
    read_raw_rows,
    read_raw_rows_for_aggregation,
    read_raw_rows_repartitioned,
)
from redletter.sources import processed_csv
from redletter.sources.lake import PROCESSED, Lake
from redletter.sources.tables import table_path


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the raw calendar and return the cleaned table as published."""
    lake = Lake.transient(spark, with_store=True)
    return etl.run(spark, lake, table_path(data_dir, EVENTS)).cleaned


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows per year, month, type and locale, sorted by those columns."""
    return calendar.in_calendar_order(
        calendar.summarise(read_cleaned_rows(spark, data_dir))
    )


def handle_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a required value and fill other missing values with defaults."""
    step = partial(cleaning.handle_missing, rules=RULES)
    return single_step.run(
        read_raw_rows(spark, data_dir), step, Lake.transient(spark), "complete"
    ).rows


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on raw date, description and place, keeping all columns of the first row."""

    def deduplicate(raw_df: DataFrame) -> DataFrame:
        return keep_first(
            partition_for_aggregation(raw_df, RULES.order),
            RULES.duplicate_key,
            RULES.order,
        )

    return single_step.run(
        read_raw_rows(spark, data_dir), deduplicate, Lake.transient(spark), "unique"
    ).rows


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and flags, drop rows with unparseable dates and derive the date parts."""
    raw_df = read_raw_rows(spark, data_dir).select("row_no", RULES.date, *RULES.flags)
    step = partial(cleaning.convert_types, date=RULES.date, flags=RULES.flags)
    typed_df = single_step.run(raw_df, step, Lake.transient(spark), "typed").rows
    date_text = col("date").cast("string").alias("date_text")
    return typed_df.select("row_no", "date", date_text, *DATE_PARTS, *RULES.flags)


def standardise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and title-case the four text columns."""
    text_df = read_raw_rows_repartitioned(spark, data_dir).select(
        "row_no", *TEXT_COLUMNS
    )
    return cleaning.standardise_columns(text_df, TEXT_COLUMNS)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned calendar as CSV and return the raw text of each written record."""
    path = Lake.transient(spark).path(PROCESSED, CLEANED_TABLE)
    processed_csv.write_csv(
        read_cleaned_rows(spark, data_dir).select(*CLEANED_COLUMNS), path
    )
    return processed_csv.read_record_texts(spark, path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes or repairs."""
    return calendar.audit(read_raw_rows_for_aggregation(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected row with its rejection reason, for publishers to correct."""
    return side_tables.write_rejected_rows(
        read_raw_rows(spark, data_dir), Lake.transient(spark)
    )


def dedup_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned rows whose keys match only after standardisation."""
    return calendar.deduplicate_entries(read_cleaned_rows(spark, data_dir))
