"""Incrementally update the cleaned table and its monthly summary as raw rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from redletter.jobs.append import cleaned_layout, clean_with_raw_key
from redletter.jobs.live_summary import LiveSummary, calendar_view_sql
from redletter.model import CLEANED_COLUMNS, CLEANED_TABLE, EVENTS_SCHEMA, SUMMARY_TABLE
from redletter.sources.keyed_table import KeyedTable
from redletter.sources.lake import LIVE, Lake
from redletter.sources.tables import stream_parquet
from redletter.sources.warehouse import Warehouse
from redletter.streaming.runner import start_stream


class LiveCalendar:
    """The cleaned calendar built from all raw rows received so far, regardless of arrival order.

    A duplicate may arrive years late and must still replace the stored row if its ``row_no`` is
    lower. Watermarks cannot handle unbounded lateness, so the table itself serves as the
    deduplication state and executors are stateless.

    Attributes:
        summary: The monthly summary, updated only when ``summarise`` is true.
    """

    def __init__(self, spark: SparkSession, lake: Lake, summarise: bool = True):
        self._spark = spark
        self._lake = lake
        self._summarise = summarise
        self._table = KeyedTable(
            spark, lake.path(LIVE, CLEANED_TABLE), cleaned_layout(["row_no"])
        )
        self.summary = LiveSummary(spark, lake.path(LIVE, SUMMARY_TABLE), self._table)

    def follow(self, source: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume streaming the raw calendar from ``source``."""
        stream = stream_parquet(self._spark, source, EVENTS_SCHEMA)
        return start_stream(stream, self.absorb, self._lake, "cleaning", interval)

    def absorb(self, raw_batch: DataFrame, label: str) -> None:
        """Upsert and publish one micro-batch, subtracting replaced rows from the summary."""
        self._table.merge(clean_with_raw_key(raw_batch), label)
        if self._summarise:
            views = self.summary.views("streamed_calendar", "streamed_summary")
        else:
            views = {"streamed_calendar": calendar_view_sql(self._table.query())}
        Warehouse(self._spark, self._lake).replace_by_views("streamed", views)

    def read(self) -> DataFrame:
        """Return the cleaned rows with their ``row_no``."""
        return self._table.read().select("row_no", *CLEANED_COLUMNS)
