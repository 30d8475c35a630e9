"""Per-place calendar queries over the hierarchy of towns, regions and countries."""

from pyspark.sql import DataFrame, SparkSession

from redletter.plans import places
from redletter.queries.inputs import read_cleaned_rows, register
from redletter.sources.tables import read_table


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll calendar entries up the hierarchy of towns and regions, to any depth."""
    return places.rollup(
        read_cleaned_rows(spark, data_dir), read_table(spark, data_dir, "places")
    )


def place_days_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place's days off, including those inherited from its regions and country."""
    return places.get_days_off(
        read_cleaned_rows(spark, data_dir), *register(spark, data_dir)
    )


def working_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count working days per place and month, adjusted for days off and make-up days."""
    return places.working_days(
        read_cleaned_rows(spark, data_dir), *register(spark, data_dir)
    )


def long_weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks of three or more consecutive non-working days for each place."""
    return places.find_long_breaks(
        read_cleaned_rows(spark, data_dir), *register(spark, data_dir)
    )
