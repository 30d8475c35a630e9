"""Dashboard subtotals, time series and drill-downs built from the cleaned calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    getbit,
    lag,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from redletter.functions.dates import date_parts, is_weekend, weekday_name
from redletter.model import LOCALES, TYPES
from redletter.operators.counting import explode_years, collect_distinct_years
from redletter.operators.skew import estimate_partition_count
from redletter.sources.scratch import materialise

SERIES_KEY = ("type", "locale")


def build_cube(cleaned: DataFrame) -> DataFrame:
    """Build a cube over year, type and locale, with exact distinct counts of days and places.

    Rows are pre-aggregated per day and per place at the finest grain. Only those aggregates are
    replicated for the eight grouping levels, then deduplicated by a second aggregation per level.
    They are repartitioned by day and place first, so the replicated rows are never shuffled.
    """
    dimensions = ["year", "type", "locale"]
    base_counts = cleaned.groupingSets(
        [[*dimensions, "date"], [*dimensions, "locale_name"]],
        *dimensions,
        "date",
        "locale_name",
    ).agg(F.count("*").alias("n_rows"), count_if("transferred").alias("n_moved"))
    base_counts = materialise(base_counts, "cube-members", small_splits=True)
    n_partitions = estimate_partition_count(
        cleaned.sparkSession, base_counts.count() * 2 ** len(dimensions)
    )
    base_counts = base_counts.repartition(n_partitions, "date", "locale_name")
    expanded = base_counts.withColumn(
        "level", explode(sequence(lit(0), lit(7)))
    ).withColumns(
        {
            name: when(getbit("level", lit(i)) == 1, col(name))
            for i, name in enumerate(dimensions)
        }
    )
    deduplicated = expanded.groupBy(*dimensions, "date", "locale_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_moved").alias("n_moved")
    )
    is_day = col("date").isNotNull()
    return deduplicated.groupBy(*dimensions).agg(
        F.sum(when(is_day, col("n_rows"))).alias("total"),
        F.count("date").alias("n_days"),
        F.count("locale_name").alias("n_places"),
        F.sum(when(is_day, col("n_moved"))).alias("n_transferred"),
    )


def build_monthly_trend(summary: DataFrame) -> DataFrame:
    """Build zero-filled monthly series with year-to-date totals and year-over-year growth."""
    summary = materialise(summary, "summary")
    grid = explode_years(
        summary.select(*SERIES_KEY).distinct(), collect_distinct_years(summary)
    )
    grid = grid.withColumn("month", explode(sequence(lit(1), lit(12))))
    filled = grid.join(summary, grid.columns, "left").fillna({"holiday_count": 0})

    count = col("holiday_count")
    prior_count = col("prior_year_count")
    ytd_window = Window.partitionBy(*SERIES_KEY, "year").orderBy("month")
    yoy_window = Window.partitionBy(*SERIES_KEY, "month").orderBy("year")
    has_prior_year = lag("year").over(yoy_window) == col("year") - 1
    return filled.select(
        *grid.columns,
        count,
        F.sum(count).over(ytd_window).alias("year_to_date"),
        when(has_prior_year, lag(count).over(yoy_window)).alias("prior_year_count"),
    ).withColumn("growth", try_divide(count - prior_count, prior_count))


def build_type_crosstab(cleaned: DataFrame) -> DataFrame:
    """Count rows per place and year, with a column for each known type and one for all others."""
    return cleaned.groupBy("locale_name", "year").agg(
        *[_count_matching("type", entry_type) for entry_type in TYPES],
        count_if(~col("type").isin(*TYPES)).alias("n_other"),
        F.count("*").alias("total"),
    )


def compute_weekday_shares(cleaned: DataFrame) -> DataFrame:
    """Compute each type's row count and share for all seven days of the week."""
    counts = cleaned.groupBy("type", weekday("date").alias("weekday")).agg(
        struct(
            F.count("*").alias("total"), count_if("transferred").alias("moved")
        ).alias("n")
    )
    per_type = counts.groupBy("type").agg(
        _collect_daily_map("weekday", "n").alias("week"),
        F.sum("n.total").alias("all_days"),
    )
    days = per_type.withColumn("weekday", explode(sequence(lit(0), lit(6))))
    day_counts = col("week")[col("weekday")]
    return days.select(
        "type",
        weekday_name(col("weekday")).alias("day_of_week"),
        zeroifnull(day_counts["total"]).alias("total"),
        zeroifnull(day_counts["moved"]).alias("n_transferred"),
        (zeroifnull(day_counts["total"]) / col("all_days")).alias("share"),
    )


def rank_top_places(cleaned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` places by distinct calendar days for each year and locale.

    Spark applies the rank limit in every task before the shuffle, so no group is shuffled in full.
    """
    places = cleaned.groupBy("year", "locale", "locale_name").agg(
        count_distinct("date").alias("n_days"), F.count("*").alias("total")
    )
    rank_window = Window.partitionBy("year", "locale").orderBy(
        desc("n_days"), desc("total"), "locale_name"
    )
    position = row_number().over(rank_window).alias("position")
    ranked = places.select("year", "locale", position, "locale_name", "n_days", "total")
    return ranked.filter(col("position") <= top_n)


def build_date_dimension(cleaned: DataFrame) -> DataFrame:
    """A date dimension: every day of every year that occurs, with its parts and entry counts."""
    per_place = cleaned.groupBy("date", "locale_name").agg(
        F.count("*").alias("total"),
        *[_count_matching("locale", locale) for locale in LOCALES],
    )
    sums = [F.sum(name).alias(name) for name in per_place.columns[2:]]
    per_day = per_place.groupBy("date").agg(*sums, F.count("*").alias("n_places"))
    count_cols = per_day.columns[1:]

    years = (
        per_day.select("date", struct(*count_cols).alias("n"))
        .groupBy(trunc("date", "year").alias("new_year"))
        .agg(_collect_daily_map("date", "n").alias("busy_days"))
    )
    year_start = col("new_year")
    date = col("date")
    days_in_year = datediff(add_months(year_start, 12), year_start)
    days = years.withColumn("offset", explode(sequence(lit(0), days_in_year - 1)))
    return days.withColumn("date", year_start + col("offset")).select(
        date,
        *[part.alias(name) for name, part in date_parts(date).items()],
        is_weekend(date).alias("is_weekend"),
        *[zeroifnull(col("busy_days")[date][name]).alias(name) for name in count_cols],
    )


def _count_matching(column: str, value: str) -> Column:
    return count_if(col(column) == value).alias(f"n_{value.lower().replace(' ', '_')}")


def _collect_daily_map(day_col: str, metrics_col: str) -> Column:
    """Collect a day-to-metrics map. Each group spans one week or year, so has at most 366 rows."""
    return map_from_entries(collect_list(struct(day_col, metrics_col)))
