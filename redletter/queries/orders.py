"""Queries that apply the cleaning steps to orders and compute calendar-based order metrics."""

from pyspark.sql import DataFrame, SparkSession

from redletter.plans import orders
from redletter.queries.inputs import read_cleaned_rows
from redletter.sources.tables import read_table

HOME_COUNTRY = "Velmoria"


def clean_and_summarise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the orders using order-specific rules and build their monthly summary."""
    return orders.summarise_orders(read_table(spark, data_dir, "orders"))


def orders_holiday_distance(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Flag orders placed on a country's days off; count days since the last and until the next."""
    orders_df = read_table(spark, data_dir, "orders")
    return orders.distance_to_days_off(
        orders_df, read_cleaned_rows(spark, data_dir), country
    )


def shipping_working_days(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Count a country's working days between each order and its last shipment."""
    orders_df = read_table(spark, data_dir, "orders")
    line_items_df = read_table(spark, data_dir, "lineitem")
    return orders.working_days_to_ship(
        orders_df, line_items_df, read_cleaned_rows(spark, data_dir), country
    )
