"""Queries that load the warehouse from the raw calendar and report on its tables."""

from pyspark.sql import DataFrame, SparkSession

from redletter.jobs import etl, load
from redletter.model import CLEANED_COLUMNS, CLEANED_TABLE
from redletter.operators.cleaning import markers_to_null
from redletter.plans import reports
from redletter.queries.inputs import EVENTS, read_cleaned_rows
from redletter.sources.lake import Lake
from redletter.sources.tables import table_path
from redletter.sources.warehouse import Warehouse


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL and load jobs and return the warehouse's cleaned table."""
    lake = Lake.transient(spark, with_store=True)
    etl.run(spark, Lake(lake.root), table_path(data_dir, EVENTS))
    return load.run(spark, lake).table(CLEANED_TABLE)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return the row count of each table."""
    return _load_warehouse(spark, data_dir).row_counts()


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = reports.RECONCILIATION_SQL
) -> DataFrame:
    """Run SQL against a freshly loaded warehouse; by default, reconcile its two tables."""
    return _load_warehouse(spark, data_dir).sql(statement)


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse entries by type, ordered by descending count."""
    return reports.by_type(_load_cleaned_table(spark, data_dir))


def count_by_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse entries by locale (national, regional, local), highest count first."""
    return reports.by_locale(_load_cleaned_table(spark, data_dir))


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse entries by year, in chronological order."""
    return reports.by_year(_load_cleaned_table(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five months with the most warehouse entries across all years."""
    return reports.top_months(_load_cleaned_table(spark, data_dir))


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    lake = Lake.transient(spark)
    etl.run(spark, lake, table_path(data_dir, EVENTS))
    return load.load_tables(spark, lake)


def _load_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the table used by reports, nulling missing-value markers like a CSV round trip."""
    cleaned_df = markers_to_null(
        read_cleaned_rows(spark, data_dir).select(*CLEANED_COLUMNS)
    )
    warehouse = load.replace_tables(
        spark, Lake.transient(spark), {CLEANED_TABLE: cleaned_df}
    )
    return warehouse.table(CLEANED_TABLE)
