"""Auxiliary tables outside the main pipeline. Each is fully rebuilt, so the jobs are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from redletter.plans import calendar, corrections, dashboards
from redletter.sources.lake import PROCESSED, QUARANTINE, Lake
from redletter.sources.tables import read_parquet
from redletter.sources.warehouse import Warehouse

HISTORY = "calendar_history"
DATE_DIMENSION = "date_dimension"


def write_rejected_rows(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return the quarantine table of rows rejected during cleaning."""
    return lake.write(calendar.get_rejected_rows(raw_df), QUARANTINE, "rejected_rows")


def write_history(raw_df: DataFrame, feed_df: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild and return the version history table from the complete corrections feed."""
    history_df = corrections.build_version_history(calendar.entries(raw_df), feed_df)
    return lake.write(history_df.sortWithinPartitions("valid_from"), PROCESSED, HISTORY)


def recall(spark: SparkSession, lake: Lake, timestamp: str) -> DataFrame:
    """Return the calendar as of an ISO ``timestamp`` by scanning the stored history."""
    history_df = read_parquet(spark, lake.path(PROCESSED, HISTORY), "history")
    return corrections.as_of(history_df, lit(timestamp).cast("timestamp_ntz"))


def write_date_dimension(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild and return the warehouse's date dimension."""
    dates_df = dashboards.build_date_dimension(calendar.cleaned_rows(raw_df))
    warehouse = Warehouse(raw_df.sparkSession, lake)
    warehouse.replace(DATE_DIMENSION, {DATE_DIMENSION: dates_df})
    return warehouse.table(DATE_DIMENSION)
