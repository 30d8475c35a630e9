"""Incrementally update the warehouse tables from new files and corrections."""

from pyspark.sql import DataFrame, SparkSession

from redletter.jobs.corrections import CorrectedCalendar
from redletter.jobs.file_ledger import FileLedger
from redletter.jobs.load import CALENDAR_GROUP
from redletter.model import CLEANED_TABLE, SUMMARY_TABLE
from redletter.sources.lake import Lake
from redletter.sources.warehouse import Warehouse


class IncrementalWarehouse:
    """Maintains ``holidays_cleaned`` (one row per entry) and its summary without full refreshes.

    Corrections take precedence, then initial entries, then delivered records, regardless of arrival
    order. Loads can therefore be split, reordered and replayed safely. Both tables are swapped
    atomically as the last step of a load, and are unchanged if it fails.

    Attributes:
        warehouse: The warehouse that exposes the published tables.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._calendar = CorrectedCalendar(spark, lake)
        self._ledger = FileLedger(spark, lake, "merged_files")
        self.warehouse = Warehouse(spark, lake)

    def start_from(self, raw_df: DataFrame) -> None:
        """Load and publish the initial entries from a raw calendar."""
        self._calendar.start_from(raw_df)
        self._publish()

    def load(
        self, files: DataFrame | None = None, feed: DataFrame | None = None
    ) -> None:
        """Merge delivered files and corrections, quarantine invalid input, and publish."""
        if not self.warehouse.holds_views(CALENDAR_GROUP):
            # Publishing would overwrite a fully refreshed calendar with only the updates.
            raise ValueError(
                "updates need a calendar to start from, also after a full refresh"
            )
        if files is not None:
            self._ledger.load_new(
                files, lambda batch: self._calendar.add_records(batch.records())
            )
        if feed is not None:
            self._calendar.apply(feed)
        self._publish()

    def _publish(self) -> None:
        views = self._calendar.summary.views(CLEANED_TABLE, SUMMARY_TABLE)
        self.warehouse.replace_by_views(CALENDAR_GROUP, views)
