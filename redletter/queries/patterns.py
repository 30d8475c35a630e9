"""Calendar pattern queries: recurrences, missing years, multi-day spans and holiday transfers."""

from pyspark.sql import DataFrame, SparkSession

from redletter.plans import calendar, patterns
from redletter.queries.inputs import read_cleaned_rows, read_raw_rows_repartitioned


def missing_recurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual holidays that are missing for a single year."""
    return patterns.find_missing_years(read_cleaned_rows(spark, data_dir))


def recurring_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each annual holiday as a fixed date, a fixed weekday of the month, or movable."""
    return patterns.classify_recurrence(read_cleaned_rows(spark, data_dir))


def multi_day_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily rows of festivals and other multi-day entries into date ranges."""
    return patterns.find_multi_day_spans(read_cleaned_rows(spark, data_dir))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transferred holiday to its observed date, retaining unmatched holidays."""
    return patterns.find_observed_dates(
        calendar.entries(read_raw_rows_repartitioned(spark, data_dir))
    )
