"""Streaming consumers of the corrections feed: calendar updates and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if
from pyspark.sql.streaming import StreamingQuery

from redletter.jobs.corrections import CorrectedCalendar
from redletter.model import CHANGES_SCHEMA
from redletter.plans.corrections import delay_seconds, invalid_reason
from redletter.sources.keyed_table import KeyedTableSpec, KeyedTable
from redletter.sources.lake import LIVE, Lake
from redletter.sources.running_totals import RunningTotals
from redletter.sources.tables import stream_parquet
from redletter.sources.warehouse import Warehouse
from redletter.streaming.runner import start_stream

LATE_AFTER_SECONDS = 24 * 60 * 60

_DAILY_SCHEMA = (
    "day DATE, n_messages BIGINT, n_changes BIGINT, n_invalid BIGINT, n_late BIGINT"
)
_SEEN_CHANGES = KeyedTableSpec(
    schema="change_id BIGINT, day DATE, invalid BOOLEAN, late BOOLEAN",
    key=("change_id",),
    rank=("day",),
    keep_highest=False,
    day="day",
)


class CorrectionStream:
    """Merges streamed corrections into the stored calendar, handling late and duplicate messages.

    Attributes:
        calendar: The stored calendar, shared with batch correction jobs on the same lake.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self.calendar = CorrectedCalendar(spark, lake)

    def follow(
        self, source_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the corrections feed at ``source_path``."""
        stream_df = stream_parquet(self._spark, source_path, CHANGES_SCHEMA)
        return start_stream(
            stream_df, self._absorb, self._lake, "corrections", trigger_interval
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Initialise the calendar with its base entries, unless it is already initialised."""
        self.calendar.start_from(raw_df)

    def _absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        self.calendar.apply(batch_df, batch_label)
        self.calendar.publish()


class FeedMonitor:
    """Tracks daily counts of messages, distinct changes, invalid changes and late changes.

    A message is counted under its event date, however late it arrives. Its duplicates share that
    date, so deduplication only needs to read the dates present in a batch.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._seen = KeyedTable(spark, lake.path(LIVE, "seen_changes"), _SEEN_CHANGES)
        self._daily = RunningTotals(
            spark, lake.path(LIVE, "feed_quality"), _DAILY_SCHEMA, ["day"]
        )

    def follow(
        self, source_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the corrections feed at ``source_path``."""
        stream_df = stream_parquet(self._spark, source_path, CHANGES_SCHEMA)
        return start_stream(
            stream_df, self.count, self._lake, "feed_quality", trigger_interval
        )

    def count(self, batch_df: DataFrame, batch_label: str) -> None:
        """Add one micro-batch of messages to the daily counts."""
        event_date = coalesce("changed_at", "received_at").cast("date")
        messages_df = batch_df.select(
            "change_id",
            event_date.alias("day"),
            invalid_reason(batch_df).isNotNull().alias("invalid"),
            (delay_seconds() > LATE_AFTER_SECONDS).alias("late"),
        )
        new_changes_df = self._seen.movements(
            after=self._seen.merge(messages_df, batch_label) - 1
        )
        change_counts_df = new_changes_df.groupBy("day").agg(
            F.count("*").alias("n_changes"),
            count_if("invalid").alias("n_invalid"),
            count_if("late").alias("n_late"),
        )
        message_counts_df = messages_df.groupBy("day").agg(
            F.count("*").alias("n_messages")
        )
        self._daily.add(
            message_counts_df.unionByName(
                change_counts_df, allowMissingColumns=True
            ).fillna(0),
            batch_label,
        )
        views = {"feed_quality": self._daily.query()}
        Warehouse(self._spark, self._lake).replace_by_views("feed", views)

    def read(self) -> DataFrame:
        """Return the feed quality metrics, one row per day."""
        return self._daily.read()
