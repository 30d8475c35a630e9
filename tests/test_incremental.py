"""Test that incremental jobs match a full refresh despite failures and out-of-order input."""

import re
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr

from redletter.jobs.append import IncrementalCalendar
from redletter.jobs.corrections import CorrectedCalendar
from redletter.jobs.updates import IncrementalWarehouse
from redletter.model import (
    CHANGES_SCHEMA,
    CLEANED_TABLE,
    EVENTS_SCHEMA,
    RAW_COLUMNS,
    SUMMARY_TABLE,
)
from redletter.plans import calendar, corrections, deliveries
from redletter.queries import (
    cleaning_sql,
    corrections_sql,
    deliveries_sql,
    streams_sql,
    warehouse_sql,
)
from redletter.queries.inputs import (
    CHANGES,
    EVENTS,
    FILES,
    read_change_feed,
    read_delivered_files,
    read_raw_rows,
)
from redletter.sources import files
from redletter.sources.keyed_table import KeyedTable
from redletter.sources.warehouse import Warehouse
from redletter.streaming.cleaning import LiveCalendar
from redletter.streaming.corrections import CorrectionStream, FeedMonitor
from redletter.streaming.landing import FileLanding
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    bag,
    create_df,
    collect_tuples,
    write_table,
)

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def odd(data_dirs):
    return data_dirs["odd"]


@contextmanager
def stopping_before_commit(table, error):
    """Inject a failure between a table's write and its commit, and expect ``error``."""
    write_text = files.write_text
    write_parquet = DataFrameWriter.parquet

    def fail_if_commit_path(path):
        if path.endswith(f"/{table}") or re.search(f"/{table}/(state-|batch=)", path):
            raise OSError("stopped on purpose")

    def patched_write_text(spark, path, text):
        fail_if_commit_path(path)
        write_text(spark, path, text)

    def patched_write_parquet(writer, path, **options):
        fail_if_commit_path(path)
        write_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped on purpose"
    ):
        patch.setattr(files, "write_text", patched_write_text)
        patch.setattr(DataFrameWriter, "parquet", patched_write_parquet)
        yield


def run_stream_with_restarts(job_factory, table, input_dir, dies_at):
    """Stream an edge-case table in three batches, each with a new job, failing the second run."""
    make_rows, schema = odd_tables.TABLES[table]
    rows = make_rows(Random(odd_tables.SEED))
    for batch_index in range(3):
        write_table(input_dir / f"{batch_index}.parquet", rows[batch_index::3], schema)
        if batch_index == 1:
            with stopping_before_commit(dies_at, StreamingQueryException):
                job_factory().follow(str(input_dir)).awaitTermination()
        else:
            job_factory().follow(str(input_dir)).awaitTermination()
    return job_factory()


def test_file_append_recovers_from_failure_and_is_idempotent(spark, odd, lake):
    files_df = read_delivered_files(spark, odd)
    table = IncrementalCalendar(spark, lake)
    table.start_from(read_raw_rows(spark, odd))
    table.load(files_df.filter("file_id < 80"))
    with stopping_before_commit("appended_files", OSError):
        table.load(files_df)
    table.load(files_df)
    table.load(files_df)

    stored_df = table.read()
    is_from_file = col("file_id").isNotNull()
    assert_matches_sql(
        stored_df.filter(is_from_file), deliveries_sql.APPENDED_ROWS, odd
    )
    initial_df = stored_df.filter(~is_from_file).drop(*deliveries.RECORD_ORDER)
    assert_matches_sql(initial_df, cleaning_sql.CLEANED_CALENDAR, odd)
    assert bag(table.ledger.read().select("file_id")) == bag(files_df.select("file_id"))


def test_corrections_handle_out_of_order_and_replayed_changes(spark, odd, lake):
    changes_df = read_change_feed(spark, odd)
    table = CorrectedCalendar(spark, lake)
    table.start_from(read_raw_rows(spark, odd))
    table.summary.refresh()
    initial_summary_df = table.summary.read()
    table.apply(changes_df.filter("change_id > 300"))
    table.apply(changes_df)
    table.summary.refresh()
    table.apply(changes_df)
    table.summary.refresh()

    assert_matches_sql(table.read(), corrections_sql.CORRECTED_ENTRIES, odd)
    comparison_df = corrections.compare_summaries(
        initial_summary_df, table.summary.read()
    )
    assert_matches_sql(comparison_df, corrections_sql.SUMMARY_BEFORE_AND_AFTER, odd)
    invalid_changes_sql = f"SELECT DISTINCT * FROM calendar_changes WHERE NOT {corrections_sql.IS_VALID_CHANGE}"
    assert_matches_sql(
        table.invalid.read().select(*changes_df.columns), invalid_changes_sql, odd
    )


@pytest.mark.parametrize("far_behind", [False, True])
def test_summary_refresh_writes_only_affected_months(
    spark, monkeypatch, lake, far_behind
):
    rows = [
        (month, f"2020-{month}-1", "Event", "Local", "Ash", "Fair", "0")
        for month in (1, 2, 3)
    ]
    delete_change = (
        1,
        "delete",
        NOON,
        NOON,
        "2020-02-01",
        None,
        None,
        "ash ",
        "FAIR",
        None,
    )
    table = CorrectedCalendar(spark, lake)
    table.start_from(create_df(spark, rows, EVENTS_SCHEMA))
    table.summary.refresh()
    table.apply(create_df(spark, [delete_change], CHANGES_SCHEMA))
    with monkeypatch.context() as patch:
        if far_behind:
            patch.setattr(KeyedTable, "movements", lambda *_: None)
        table.summary.refresh()
    table.summary.refresh()

    written_df = table.summary.totals.table.movements(after=0).filter("sign = 1")
    assert collect_tuples(written_df.select("month")) == [(2,)]
    assert bag(table.summary.read().select("month", "holiday_count")) == {
        (1, 1): 1,
        (3, 1): 1,
    }


def test_warehouse_updates_are_atomic_and_order_independent(spark, odd, lake):
    files_df = read_delivered_files(spark, odd)
    changes_df = read_change_feed(spark, odd)
    warehouse = IncrementalWarehouse(spark, lake)
    warehouse.start_from(read_raw_rows(spark, odd))
    warehouse.load(
        files_df.filter("file_id < 80"), changes_df.filter("change_id > 300")
    )

    def read_from_new_catalog():
        spark.sql(f"DROP DATABASE {lake.database} CASCADE")
        return map(Warehouse.open(spark, lake).table, (CLEANED_TABLE, SUMMARY_TABLE))

    rows_before_failure = list(map(bag, read_from_new_catalog()))
    with stopping_before_commit("entries_summary", OSError):
        warehouse.load(feed=changes_df)
    assert list(map(bag, read_from_new_catalog())) == rows_before_failure

    warehouse.load(files_df, changes_df)
    cleaned_df, summary_df = read_from_new_catalog()
    entries_sql = corrections_sql.UPDATED_ENTRIES
    assert_matches_sql(cleaned_df, warehouse_sql.loaded_rows_sql(entries_sql), odd)
    summary_sql = cleaning_sql.monthly_summary_sql(f"({entries_sql})")
    assert_matches_sql(
        summary_df, warehouse_sql.loaded_rows_sql(summary_sql, ("type", "locale")), odd
    )


def test_version_history_reproduces_point_in_time_snapshot(spark, odd, lake):
    raw_df = read_raw_rows(spark, odd)
    changes_df = read_change_feed(spark, odd)
    as_of_time = expr("TIMESTAMP_NTZ '2018-11-04 00:00:00'")
    expected_calendar = CorrectedCalendar(spark, lake)
    expected_calendar.start_from(raw_df)
    expected_calendar.apply(changes_df.filter(col("changed_at") <= as_of_time))
    snapshot_df = corrections.as_of(
        corrections.build_version_history(calendar.entries(raw_df), changes_df),
        as_of_time,
    )
    assert bag(snapshot_df.select(*RAW_COLUMNS)) == bag(
        expected_calendar.read().select(*RAW_COLUMNS)
    )


def test_landing_stream_resumes_without_data_loss_or_duplicates(
    spark, odd, lake, tmp_path
):
    job_factory = partial(FileLanding, spark, lake)
    job = run_stream_with_restarts(job_factory, FILES, tmp_path, dies_at="landed_files")
    published_df = Warehouse.open(spark, lake).table("landed_files")
    assert published_df.select("batch").distinct().count() == 3
    assert_matches_sql(job.ledger.read(), streams_sql.LANDING_LEDGER, odd)
    assert_matches_sql(job.records.read(), deliveries_sql.RECORDS, odd)
    validated_files = deliveries.ValidatedFiles(read_delivered_files(spark, odd))
    assert bag(job.rejected.read()) == bag(validated_files.rejected())


def test_cleaning_stream_resumes_without_data_loss_or_duplicates(
    spark, odd, lake, tmp_path
):
    job_factory = partial(LiveCalendar, spark, lake)
    job = run_stream_with_restarts(
        job_factory, EVENTS, tmp_path, dies_at="holidays_summary"
    )
    assert_matches_sql(job.read(), cleaning_sql.CLEANED_ROWS, odd)
    assert_matches_sql(job.summary.read(), cleaning_sql.MONTHLY_SUMMARY, odd)
    published_df = Warehouse.open(spark, lake).table("streamed_calendar")
    assert_matches_sql(published_df, warehouse_sql.LOADED_ROWS, odd)


def test_correction_stream_resumes_without_data_loss_or_duplicates(
    spark, odd, lake, tmp_path
):
    CorrectedCalendar(spark, lake).start_from(read_raw_rows(spark, odd))
    job_factory = partial(CorrectionStream, spark, lake)
    job = run_stream_with_restarts(job_factory, CHANGES, tmp_path, dies_at="entries")
    assert_matches_sql(job.calendar.read(), corrections_sql.CORRECTED_ENTRIES, odd)


def test_feed_monitor_resumes_without_data_loss_or_duplicates(
    spark, odd, lake, tmp_path
):
    job_factory = partial(FeedMonitor, spark, lake)
    job = run_stream_with_restarts(
        job_factory, CHANGES, tmp_path, dies_at="feed_quality"
    )
    assert_matches_sql(job.read(), streams_sql.DAILY_FEED_QUALITY, odd)


def test_batch_labels_include_streaming_query_id(spark, odd, lake):
    landing = FileLanding(spark, lake)
    stream = landing.follow(f"{odd}/{FILES}.parquet")
    stream.awaitTermination()
    assert spark.sql(landing.ledger.query()).first().batch == f"{stream.id}-0"
