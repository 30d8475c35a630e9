"""Seasonality analysis: monthly forecasts and clustering of places by monthly distribution."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from redletter.operators.clustering import k_means
from redletter.operators.counting import collect_distinct_years
from redletter.plans.dashboards import SERIES_KEY
from redletter.sources.scratch import materialise

_MIN_FORECAST = 1e-6


def history_years(df: DataFrame) -> list[int]:
    """Return the longest run of consecutive years (latest on ties) to exclude placeholder dates."""
    grouped = groupby(
        enumerate(collect_distinct_years(df)), key=lambda pair: pair[1] - pair[0]
    )
    runs = [[year for _, year in run] for _, run in grouped]
    return max(reversed(runs), key=len, default=[])


def forecast(summary_df: DataFrame) -> DataFrame:
    """Forecast next year's monthly counts per series using monthly intercepts and a shared slope.

    Missing months in the history count as zero, so least squares has a closed-form solution: the
    intercepts are the monthly means, and the slope is the covariance of count and year divided by
    the variance of year.
    """
    summary_df = materialise(summary_df, "summary")
    years = history_years(summary_df) or [0]
    mean_year = (years[0] + years[-1]) / 2
    next_year = years[-1] + 1
    sum_of_squares = 12 * sum((year - mean_year) ** 2 for year in years)

    count = col("holiday_count")
    mean = col("history_mean")
    slope = zeroifnull(
        try_divide(F.sum((col("year") - mean_year) * count), lit(sum_of_squares))
    )
    fitted_df = (
        summary_df.filter(col("year").between(years[0], years[-1]))
        .groupBy(*SERIES_KEY)
        .agg(slope.alias("slope"), _sums_by_month("holiday_count").alias("sums"))
        .select(*SERIES_KEY, "slope", posexplode("sums").alias("index", "sum"))
        .withColumn("history_mean", col("sum") / len(years))
    )
    prediction = mean + col("slope") * (next_year - mean_year)
    return fitted_df.select(
        *SERIES_KEY,
        lit(next_year).alias("year"),
        (col("index") + 1).alias("month"),
        mean,
        when(prediction < _MIN_FORECAST, 0.0).otherwise(prediction).alias("forecast"),
    )


def cluster_by_seasonality(cleaned_df: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster place names by the monthly distribution of their rows, using k-means."""
    counts_df = (
        cleaned_df.withColumn("one", lit(1))
        .groupBy("locale_name")
        .agg(F.count("*").alias("n_rows"), _sums_by_month("one").alias("counts"))
    )
    profiles_df = counts_df.select(
        "locale_name",
        "n_rows",
        array_position("counts", array_max("counts")).cast("int").alias("peak_month"),
        transform("counts", lambda count: count / col("n_rows")).alias("profile"),
    )
    return k_means(materialise(profiles_df, "profiles"), "profile", n_clusters).drop(
        "profile"
    )


def _sums_by_month(value_col: str) -> Column:
    sums = [f"sum(if(month = {month}, {value_col}, 0))" for month in range(1, 13)]
    return expr(f"array({', '.join(sums)})")
