"""Prediction queries: type imputation, next-year forecasts and place clustering."""

from pyspark.sql import DataFrame, SparkSession

from redletter.plans import calendar, drafting, seasons, type_model
from redletter.queries.inputs import read_cleaned_rows, read_raw_rows_repartitioned


def predict_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing entry types with a model trained on the other columns."""
    return type_model.predict_types(read_raw_rows_repartitioned(spark, data_dir))


def forecast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly entry counts per type and locale from trend and seasonality."""
    return seasons.forecast(calendar.summarise(read_cleaned_rows(spark, data_dir)))


def cluster_places_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places by the seasonal distribution of their entries."""
    return seasons.cluster_by_seasonality(read_cleaned_rows(spark, data_dir))


def draft_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft next year's calendar, with movable feasts, transfers, bridges and make-up days."""
    return drafting.draft_next_year(
        calendar.entries(read_raw_rows_repartitioned(spark, data_dir))
    )


def backtest_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest draft accuracy by predicting the latest known year from the earlier years."""
    return drafting.backtest(
        calendar.entries(read_raw_rows_repartitioned(spark, data_dir))
    )
