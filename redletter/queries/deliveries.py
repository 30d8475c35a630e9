"""Queries that ingest, validate and parse delivered CSV files and build reports from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from redletter.jobs import etl, full_refresh, ingest, load
from redletter.jobs.append import IncrementalCalendar
from redletter.plans import calendar, deliveries
from redletter.queries.inputs import (
    BLOBS,
    FILES,
    read_delivered_files,
    read_raw_rows_repartitioned,
)
from redletter.sources.lake import QUARANTINE, Lake
from redletter.sources.tables import read_table, table_path
from redletter.sources.warehouse import Warehouse


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish every delivered file; return each published copy's size and digest."""
    lake = Lake.transient(spark, with_store=True)
    return ingest.build_manifest(ingest.run(spark, table_path(data_dir, FILES), lake))


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status, including the reason for any failure."""
    validated_df = deliveries.validate_files(read_delivered_files(spark, data_dir))
    return validated_df.select(
        "file_id", "status", "n_records", "n_short", "n_extra_columns"
    )


def read_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into one ordered raw calendar and quarantine invalid files."""
    validated_files = deliveries.ValidatedFiles(read_delivered_files(spark, data_dir))
    Lake.transient(spark).write(
        validated_files.rejected(), QUARANTINE, etl.REJECTED_FILES
    )
    return validated_files.records()


def audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's retained records and its dropped records by reason."""
    return calendar.audit_files(read_delivered_files(spark, data_dir))


def source_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, ETL and the warehouse load on the delivered files; return the four reports."""
    lake = Lake.transient(spark, with_store=True)
    full_refresh.run(spark, table_path(data_dir, FILES), lake)
    return load.read_stored_reports(spark, lake)


def source_to_reports_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from both source file tables; return the warehouse's extra columns."""
    lake = Lake.transient(spark, with_store=True)
    source_df = ingest.union_deliveries(
        [read_table(spark, data_dir, name) for name in (FILES, BLOBS)]
    )
    full_refresh.run(spark, source_df, lake)
    return load.extra_values(Warehouse(spark, lake))


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the stored cleaned calendar and return the inserted rows."""
    table = IncrementalCalendar(spark, Lake.transient(spark))
    table.start_from(read_raw_rows_repartitioned(spark, data_dir))
    table.load(read_delivered_files(spark, data_dir))
    return table.read().filter(col("file_id").isNotNull())
