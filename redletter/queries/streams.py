"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from redletter.queries.inputs import CHANGES, EVENTS, FILES, read_raw_rows_repartitioned
from redletter.sources.lake import Lake
from redletter.sources.tables import table_path
from redletter.streaming.cleaning import LiveCalendar
from redletter.streaming.corrections import CorrectionStream, FeedMonitor
from redletter.streaming.landing import FileLanding


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files as a stream and return the ingestion ledger."""
    landing = FileLanding(spark, Lake.transient(spark))
    landing.follow(table_path(data_dir, FILES)).awaitTermination()
    return landing.ledger.read()


def stream_clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw calendar as a stream and return the stored cleaned table."""
    live_calendar = LiveCalendar(spark, Lake.transient(spark), summarise=False)
    live_calendar.follow(table_path(data_dir, EVENTS)).awaitTermination()
    return live_calendar.read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw calendar as a stream and return the stored monthly summary."""
    live_calendar = LiveCalendar(spark, Lake.transient(spark))
    live_calendar.follow(table_path(data_dir, EVENTS)).awaitTermination()
    return live_calendar.summary.read()


def stream_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections as a stream and return the stored calendar."""
    stream = CorrectionStream(spark, Lake.transient(spark))
    stream.start_from(read_raw_rows_repartitioned(spark, data_dir))
    stream.follow(table_path(data_dir, CHANGES)).awaitTermination()
    return stream.calendar.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the change feed and return daily volume and counts of invalid and late changes."""
    monitor = FeedMonitor(spark, Lake.transient(spark))
    monitor.follow(table_path(data_dir, CHANGES)).awaitTermination()
    return monitor.read()
