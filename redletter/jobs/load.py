"""Step three: load, validate and publish the warehouse tables, then build the reports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, from_json, lit, zeroifnull

from redletter.model import (
    CLEANED_SCHEMA,
    CLEANED_TABLE,
    ENTRY_KEY,
    EXTRA_COLUMNS_SCHEMA,
    EXTRA_COLUMNS_TABLE,
    EXTRAS,
    EXTRAS_TYPE,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
)
from redletter.operators.cleaning import markers_to_null
from redletter.plans import reports
from redletter.sources import processed_csv
from redletter.sources.lake import PROCESSED, REPORTS, Lake
from redletter.sources.tables import literal_rows
from redletter.sources.warehouse import LoadError, Warehouse

log = logging.getLogger(__name__)

CALENDAR_GROUP = "calendar"
REPORTS_TABLE = "standard_reports"


def run(spark: SparkSession, lake: Lake) -> Warehouse:
    """Load the warehouse from the processed zone and write the four standard reports."""
    warehouse = load_tables(spark, lake)
    lake.write(
        reports.build_all_reports(warehouse.table(CLEANED_TABLE)),
        REPORTS,
        REPORTS_TABLE,
    )
    return warehouse


def load_tables(spark: SparkSession, lake: Lake) -> Warehouse:
    """Replace the calendar tables with typed data from the processed zone.

    Null markers apply as in every CSV read, so text that cleaning emptied or turned into a marker
    (``none`` to ``None``) loads as null. Extra columns become a map, with a table of its keys.
    """

    def read_processed(table_name: str, declared_schema: str) -> DataFrame:
        path = lake.path(PROCESSED, table_name)
        schema = processed_csv.stored_schema(spark, path, declared_schema)
        return processed_csv.read_csv(spark, path, schema)

    cleaned_df = markers_to_null(read_processed(CLEANED_TABLE, CLEANED_SCHEMA))
    summary_df = markers_to_null(read_processed(SUMMARY_TABLE, SUMMARY_SCHEMA))
    tables = {CLEANED_TABLE: cleaned_df, SUMMARY_TABLE: summary_df}
    if EXTRAS in cleaned_df.columns:
        tables[CLEANED_TABLE] = cleaned_df.withColumn(
            EXTRAS, from_json(EXTRAS, EXTRAS_TYPE)
        )
        tables[EXTRA_COLUMNS_TABLE] = read_processed(
            EXTRA_COLUMNS_TABLE, EXTRA_COLUMNS_SCHEMA
        )
    return replace_tables(spark, lake, tables)


def replace_tables(
    spark: SparkSession, lake: Lake, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Atomically replace the calendar tables if all of them pass validation."""
    warehouse = Warehouse(spark, lake)
    row_counts = warehouse.replace(CALENDAR_GROUP, tables, _validate_staged_consistency)
    log.info(
        "warehouse tables %s, rows confirmed: %s", warehouse.table_names(), row_counts
    )
    return warehouse


def read_stored_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the reports from the latest load, in display order."""
    return reports.sort_reports(spark.read.parquet(lake.path(REPORTS, REPORTS_TABLE)))


def extra_values(warehouse: Warehouse) -> DataFrame:
    """Return one row per extra column value, with its entry key; unused columns get a null row."""
    cleaned_df = warehouse.table(CLEANED_TABLE)
    if EXTRAS in cleaned_df.columns:
        names_df = warehouse.table(EXTRA_COLUMNS_TABLE)
    else:
        cleaned_df = cleaned_df.withColumn(EXTRAS, lit(None).cast(EXTRAS_TYPE))
        names_df = literal_rows(cleaned_df.sparkSession, [], EXTRA_COLUMNS_SCHEMA)
    values_df = cleaned_df.select(
        *ENTRY_KEY, explode(EXTRAS).alias("column_name", "value")
    )
    # Unlike an outer join, an inner join can split partitions skewed towards one column name.
    unused_df = names_df.join(
        values_df.select("column_name").distinct(), "column_name", "left_anti"
    )
    result_df = values_df.join(names_df, "column_name").unionByName(
        unused_df, allowMissingColumns=True
    )
    return result_df.select(*ENTRY_KEY, "position", "column_name", "value")


def _validate_staged_consistency(staged: Mapping[str, DataFrame]) -> None:
    if SUMMARY_TABLE in staged:
        summary_total = (
            staged[SUMMARY_TABLE].agg(zeroifnull(F.sum("holiday_count"))).first()[0]
        )
        if summary_total != (n_rows := staged[CLEANED_TABLE].count()):
            raise LoadError(f"the summary counts {summary_total} rows, not {n_rows}")
