"""Maintain the stored calendar by merging in the corrections change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bitwise_not, col, lit, to_date

from redletter.jobs.live_summary import LiveSummary
from redletter.model import CHANGES_SCHEMA, ENTRY_KEY, ENTRY_SCHEMA, RAW_COLUMNS
from redletter.plans import calendar, corrections
from redletter.plans.deliveries import RECORD_ORDER
from redletter.sources.keyed_table import KeyedTableSpec, KeyedTable
from redletter.sources.lake import LIVE, QUARANTINE, Lake
from redletter.sources.warehouse import Warehouse

_ENTRIES_LAYOUT = KeyedTableSpec(
    schema=(
        f"{ENTRY_SCHEMA}, deleted BOOLEAN, changed_at TIMESTAMP_NTZ, change_id BIGINT, "
        "seniority ARRAY<BIGINT>"
    ),
    key=ENTRY_KEY,
    rank=(*corrections.CHANGE_ORDER, "seniority"),
    keep_highest=True,
    day="date",
)
_INVALID_CHANGES_LAYOUT = KeyedTableSpec(
    schema=f"{CHANGES_SCHEMA}, reason STRING, received_on DATE",
    key=("change_id",),
    rank=("received_at",),
    keep_highest=False,
    day="received_on",
)


class CorrectedCalendar:
    """A calendar table with one row per entry, reflecting its latest change.

    Deleted entries are kept as tombstones. This prevents an older change from restoring them, so
    changes can safely be applied late, out of order or more than once.

    Attributes:
        summary: The monthly summary of the entries; call its ``refresh`` after changes.
        invalid: The quarantined changes, deduplicated, with their rejection ``reason``.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._entries = KeyedTable(spark, lake.path(LIVE, "entries"), _ENTRIES_LAYOUT)
        self.invalid = KeyedTable(
            spark, lake.path(QUARANTINE, "changes"), _INVALID_CHANGES_LAYOUT
        )
        self.summary = LiveSummary(
            spark, lake.path(LIVE, "entries_summary"), self._entries, "NOT deleted"
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Bootstrap the table from a raw calendar; a no-op if already done.

        Any change takes precedence over these rows. If an entry has duplicates, the first is kept.
        """
        self._add(raw_df, ["row_no"], tier=1, label="start")

    def add_records(self, records_df: DataFrame) -> None:
        """Merge records from delivered files; bootstrap rows and changes take precedence."""
        self._add(records_df, RECORD_ORDER, tier=0, label=None)

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Merge the valid changes in ``changes_df`` and quarantine the invalid ones."""
        invalid_df = corrections.get_invalid_changes(changes_df)
        self.invalid.merge(
            invalid_df.withColumn("received_on", to_date("received_at")), label
        )
        null_seniority = lit(None).cast("array<bigint>")
        valid_df = corrections.get_valid_changes(changes_df)
        self._entries.merge(valid_df.withColumn("seniority", null_seniority), label)

    def publish(self) -> None:
        """Refresh the summary and publish current snapshots of both tables as warehouse views."""
        views = self.summary.views("corrected_calendar", "corrected_summary")
        Warehouse(self._spark, self._lake).replace_by_views("corrected", views)

    def read(self) -> DataFrame:
        """Return the current entries; ``change_id`` is the latest change, or null if unchanged."""
        return (
            self._entries.read()
            .filter(~col("deleted"))
            .select(*RAW_COLUMNS, "change_id")
        )

    def _add(
        self, raw_df: DataFrame, order_cols: Sequence[str], tier: int, label: str | None
    ) -> None:
        metadata_cols = {
            "seniority": array(lit(tier), *map(bitwise_not, order_cols)).cast(
                "array<bigint>"
            ),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        self._entries.merge(
            calendar.clean_without_deduplication(raw_df, order_cols).withColumns(
                metadata_cols
            ),
            label,
        )
