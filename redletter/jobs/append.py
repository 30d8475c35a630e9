"""Incrementally load files into the cleaned table instead of running a full refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from redletter.jobs.file_ledger import FileLedger
from redletter.jobs.live_summary import calendar_view_sql
from redletter.model import CLEANED_COLUMNS, CLEANED_SCHEMA, EXTRAS, EXTRAS_TYPE
from redletter.operators.cleaning import clean_values, handle_missing
from redletter.plans.calendar import RULES
from redletter.plans.deliveries import RECORD_ORDER, ValidatedFiles
from redletter.sources.keyed_table import KeyedTableSpec, KeyedTable
from redletter.sources.lake import LIVE, Lake
from redletter.sources.warehouse import Warehouse

APPENDED_TABLE = "appended_calendar"

_RAW_KEY = {f"raw_{name}": name for name in RULES.duplicate_key}


def cleaned_layout(
    order_cols: Sequence[str], *extra_column_defs: str
) -> KeyedTableSpec:
    """Build a cleaned table spec that keeps the first row per key by the integer ``order_cols``.

    Deduplication compares raw text, so the raw values are stored as the key.
    """
    column_defs = [f"{name} BIGINT" for name in order_cols] + [
        f"{name} STRING" for name in _RAW_KEY
    ]
    schema = ", ".join([*column_defs, CLEANED_SCHEMA, *extra_column_defs])
    return KeyedTableSpec(
        schema, tuple(_RAW_KEY), order_cols, keep_highest=False, day="date"
    )


def clean_with_raw_key(df: DataFrame) -> DataFrame:
    """Add the raw key columns and clean the rows, leaving deduplication to the keyed table."""
    keyed_df = handle_missing(df, RULES).withColumns(
        {k: col(v) for k, v in _RAW_KEY.items()}
    )
    return clean_values(keyed_df, RULES)


class IncrementalCalendar:
    """A cleaned table that always matches a full refresh of its bootstrap rows and loaded files.

    Bootstrap rows have a null ``file_id``, so they take precedence over every file. Existing rows
    are unchanged as long as files are loaded in ``file_id`` order; a file loaded out of order
    overwrites matching rows from files with higher IDs.

    Attributes:
        ledger: The loaded files, with their status and record count.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        spec = cleaned_layout([*RECORD_ORDER, "row_no"], f"{EXTRAS} STRING")
        self._spark = spark
        self._lake = lake
        self._table = KeyedTable(spark, lake.path(LIVE, APPENDED_TABLE), spec)
        self.ledger = FileLedger(spark, lake, "appended_files")

    def start_from(self, raw_df: DataFrame) -> None:
        """Bootstrap the table with the cleaned rows of a raw calendar; a no-op if already done."""
        null_file_cols = {name: lit(None).cast("bigint") for name in RECORD_ORDER}
        null_file_cols[EXTRAS] = lit(None).cast("string")
        self._table.merge(
            clean_with_raw_key(raw_df.withColumns(null_file_cols)), "start"
        )

    def load(self, files: DataFrame) -> None:
        """Insert new entries from files that are not yet in the ledger.

        Loads are idempotent: after a partial failure, the next load reprocesses the same records
        without inserting duplicates.
        """
        self.ledger.load_new(files, self._insert)

    def publish(self) -> None:
        """Publish the current snapshot as a warehouse view, including the files' extra columns."""
        extras_sql = f"from_json({EXTRAS}, '{EXTRAS_TYPE}') AS {EXTRAS}"
        view_sql = calendar_view_sql(self._table.query(), extras_sql, *RECORD_ORDER)
        Warehouse(self._spark, self._lake).replace_by_views(
            "appended", {APPENDED_TABLE: view_sql}
        )

    def read(self) -> DataFrame:
        """Return the cleaned rows; ``file_id`` and ``record_no`` are null for bootstrap rows."""
        return self._table.read().select(*RECORD_ORDER, *CLEANED_COLUMNS)

    def _insert(self, validated_files: ValidatedFiles) -> None:
        records_df = validated_files.records(with_extras=True)
        self._table.merge(
            clean_with_raw_key(
                records_df.withColumn("row_no", lit(None).cast("bigint"))
            )
        )
