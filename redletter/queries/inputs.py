"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from redletter.operators.skew import (
    partition_for_aggregation,
    repartition_small_scan,
    with_shuffle_partitions,
)
from redletter.plans import calendar
from redletter.sources.tables import read_dense_parquet, read_table, table_path

EVENTS = "holiday_events"
FILES = "source_files"
BLOBS = "source_blobs"
CHANGES = "calendar_changes"


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw calendar."""
    return _read_dense_table(spark, data_dir, EVENTS)


def read_raw_rows_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw calendar, repartitioned for plans that process text before the first shuffle."""
    raw_df = read_raw_rows(spark, data_dir)
    return repartition_small_scan(with_shuffle_partitions(raw_df, raw_df.count()))


def read_raw_rows_for_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw calendar, partitioned for plans that start with deduplication."""
    return partition_for_aggregation(
        read_raw_rows(spark, data_dir), calendar.RULES.order
    )


def read_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned calendar as a lazy plan, so each query can prune unused columns."""
    return calendar.cleaned_rows(read_raw_rows_for_aggregation(spark, data_dir))


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files delivered by publishers, one file per row."""
    return repartition_small_scan(_read_dense_table(spark, data_dir, FILES))


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of calendar corrections."""
    return repartition_small_scan(_read_dense_table(spark, data_dir, CHANGES))


def register(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the places and countries reference tables."""
    return read_table(spark, data_dir, "places"), read_table(
        spark, data_dir, "countries"
    )


def _read_dense_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dense_parquet(spark, table_path(data_dir, name), f"table {name}")
