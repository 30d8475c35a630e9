"""Data quality checks and suggested fixes for the calendar."""

from pyspark.sql import DataFrame, SparkSession

from redletter.model import RAW_COLUMNS, TEXT_COLUMNS
from redletter.operators import profiling
from redletter.plans import quality
from redletter.plans.places import get_registered_names
from redletter.queries.inputs import read_cleaned_rows, read_raw_rows, register


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, whitespace padding, cardinality and length for each raw column."""
    return profiling.profile_columns(read_raw_rows(spark, data_dir), RAW_COLUMNS)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw spellings that standardise to the same value."""
    return profiling.find_merged_spellings(read_raw_rows(spark, data_dir), TEXT_COLUMNS)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates, where keep-first deduplication affects the reports."""
    return quality.find_conflicting_duplicates(read_raw_rows(spark, data_dir))


def unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown types and locales, and unregistered place names, in the cleaned data."""
    registered_names = get_registered_names(*register(spark, data_dir))
    return quality.find_unknown_values(
        read_cleaned_rows(spark, data_dir), registered_names
    )


def suggest_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the registered name for each misspelled place."""
    registered_names = get_registered_names(*register(spark, data_dir))
    return quality.suggested_names(read_cleaned_rows(spark, data_dir), registered_names)


def recover_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates that cleaning rejects only because of their format."""
    return quality.recover_dates(read_raw_rows(spark, data_dir))


def group_description_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled variants of each entry name per place and choose a canonical spelling."""
    return quality.find_typo_groups(read_cleaned_rows(spark, data_dir))
