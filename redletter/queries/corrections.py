"""Batch queries that apply corrections from the change feed to the calendar."""

from pyspark.sql import DataFrame, SparkSession

from redletter.jobs import side_tables
from redletter.jobs.corrections import CorrectedCalendar
from redletter.jobs.updates import IncrementalWarehouse
from redletter.model import CLEANED_TABLE, SUMMARY_TABLE
from redletter.plans import calendar, corrections, reports
from redletter.queries.inputs import (
    read_change_feed,
    read_delivered_files,
    read_raw_rows_repartitioned,
)
from redletter.sources.lake import Lake

MID_YEAR = "2025-07-01 00:00:00"


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into the stored calendar, applying the latest change per entry."""
    table = CorrectedCalendar(spark, Lake.transient(spark))
    table.start_from(read_raw_rows_repartitioned(spark, data_dir))
    table.apply(read_change_feed(spark, data_dir))
    return table.read()


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored summary with the corrections and return the counts before and after."""
    table = CorrectedCalendar(spark, Lake.transient(spark))
    table.start_from(read_raw_rows_repartitioned(spark, data_dir))
    table.summary.refresh()
    old_summary_df = table.summary.read()
    table.apply(read_change_feed(spark, data_dir))
    table.summary.refresh()
    return corrections.compare_summaries(old_summary_df, table.summary.read())


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that the corrections insert, delete or update."""
    entries_df = calendar.entries(read_raw_rows_repartitioned(spark, data_dir))
    return corrections.diff_entries(entries_df, read_change_feed(spark, data_dir))


def calendar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each entry with its validity period (SCD Type 2)."""
    raw_df = read_raw_rows_repartitioned(spark, data_dir)
    changes_df = read_change_feed(spark, data_dir)
    return side_tables.write_history(raw_df, changes_df, Lake.transient(spark))


def calendar_as_of(
    spark: SparkSession, data_dir: str, moment: str = MID_YEAR
) -> DataFrame:
    """Return a snapshot of the calendar as of ``moment``, to reproduce historical reports."""
    lake = Lake.transient(spark)
    side_tables.write_history(
        read_raw_rows_repartitioned(spark, data_dir),
        read_change_feed(spark, data_dir),
        lake,
    )
    return side_tables.recall(spark, lake, moment)


def updates_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load files, then corrections, into the warehouse; return the four reports."""
    loader = IncrementalWarehouse(spark, Lake.transient(spark))
    loader.start_from(read_raw_rows_repartitioned(spark, data_dir))
    loader.load(files=read_delivered_files(spark, data_dir))
    loader.load(feed=read_change_feed(spark, data_dir))
    return reports.reconcile_reports(
        *map(loader.warehouse.table, (CLEANED_TABLE, SUMMARY_TABLE))
    )
