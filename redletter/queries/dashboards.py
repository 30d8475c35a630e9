"""Exact and approximate aggregations for the calendar dashboard."""

from pyspark.sql import DataFrame, SparkSession

from redletter.jobs import side_tables
from redletter.plans import calendar, dashboards, estimates
from redletter.queries.inputs import (
    CHANGES,
    read_cleaned_rows,
    read_raw_rows_for_aggregation,
)
from redletter.sources.lake import Lake
from redletter.sources.tables import read_table


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over year, type and locale, with exact distinct counts of dates and places."""
    return dashboards.build_cube(read_cleaned_rows(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled monthly series with year-to-date totals and year-over-year growth."""
    return dashboards.build_monthly_trend(
        calendar.summarise(read_cleaned_rows(spark, data_dir))
    )


def place_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per place and year, with one column per type."""
    return dashboards.build_type_crosstab(read_cleaned_rows(spark, data_dir))


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week distribution for each entry type."""
    return dashboards.compute_weekday_shares(read_cleaned_rows(spark, data_dir))


def top_places_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten places by distinct date count for each year and locale."""
    return dashboards.rank_top_places(read_cleaned_rows(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's gap-filled date dimension, with date parts and entry counts."""
    return side_tables.write_date_dimension(
        read_raw_rows_for_aggregation(spark, data_dir), Lake.transient(spark)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of places and descriptions, per year and overall."""
    return estimates.estimate_distinct_counts(read_cleaned_rows(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent descriptions, with approximate counts."""
    return estimates.estimate_frequent_descriptions(read_cleaned_rows(spark, data_dir))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of corrections, to decide when a report can be treated as final."""
    return estimates.estimate_feed_delay(read_table(spark, data_dir, CHANGES))
