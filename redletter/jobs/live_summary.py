"""An incrementally maintained monthly summary of a keyed table, with SQL views of both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from redletter.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, date_parts
from redletter.functions.values import marker_to_null_sql
from redletter.model import SUMMARY_GROUP, SUMMARY_SCHEMA, TEXT_COLUMNS
from redletter.sources.keyed_table import KeyedTable
from redletter.sources.running_totals import RunningTotals


class LiveSummary:
    """Maintains ``holiday_count`` per month, type and locale for ``table``.

    ``filter_sql`` is a SQL predicate; non-matching rows are excluded from the summary and views.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: KeyedTable,
        filter_sql: str = "true",
    ):
        self._table = table
        self._counted = filter_sql
        self.totals = RunningTotals(
            spark,
            path,
            f"first_day DATE, {SUMMARY_SCHEMA}",
            ["first_day", *SUMMARY_GROUP],
        )

    def refresh(self) -> None:
        """Apply the changes merged into the table since the last refresh.

        Only affected months are rewritten, and the table is scanned only if the summary is so stale
        that those changes are no longer retained. The processed version is committed with the
        counts, so a refresh is idempotent.
        """
        applied_version = int(self.totals.table.latest_merge()[1] or -1)
        latest_version, _ = self._table.latest_merge()
        if applied_version == latest_version:
            return
        changes_df = self._table.movements(applied_version)
        if changes_df is None:
            retractions = self.totals.read().withColumn(
                "holiday_count", -col("holiday_count")
            )
            deltas = self._amounts(self._table.read().withColumn("sign", lit(1))).union(
                retractions
            )
        else:
            deltas = self._amounts(changes_df)
        self.totals.add(deltas, str(latest_version))

    def read(self) -> DataFrame:
        """Return the summary as of the latest refresh."""
        return self.totals.read().drop("first_day")

    def views(self, table_name: str, summary_name: str) -> dict[str, str]:
        """Refresh, then return view SQL for the table and summary using the warehouse schemas."""
        self.refresh()
        summary_sql = f"""
            SELECT year, month, month_name, {_null_normalised_columns_sql(["type", "locale"])}, holiday_count
            FROM ({self.totals.query()})
        """
        source_sql = f"SELECT * FROM ({self._table.query()}) WHERE {self._counted}"
        return {table_name: calendar_view_sql(source_sql), summary_name: summary_sql}

    def _amounts(self, changes_df: DataFrame) -> DataFrame:
        filtered_df = changes_df.filter(self._counted).withColumns(
            date_parts(col("date"))
        )
        return filtered_df.select(
            trunc("date", "month").alias("first_day"),
            *SUMMARY_GROUP,
            col("sign").alias("holiday_count"),
        )


def calendar_view_sql(source_sql: str, *additional_columns: str) -> str:
    """Build SQL that gives cleaned rows the ten columns and null handling of a loaded table."""
    return f"""
        SELECT date, {_null_normalised_columns_sql(TEXT_COLUMNS)}, transferred, year(date) AS year,
               month(date) AS month, array{tuple(MONTH_NAMES)}[month(date) - 1] AS month_name,
               array{tuple(WEEKDAY_NAMES)}[weekday(date)] AS day_of_week
               {"".join(f", {column}" for column in additional_columns)}
        FROM ({source_sql})
    """


def _null_normalised_columns_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"{marker_to_null_sql(name)} AS {name}" for name in columns)
