"""Resolve calendars across the hierarchy of towns, regions and countries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    bool_or,
    col,
    count,
    datediff,
    expr,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    unix_date,
    when,
    zeroifnull,
)

from redletter.functions import day_sets
from redletter.functions.dates import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    SUNDAY,
    weekday_index,
    weekdays_through,
)
from redletter.functions.text import standardise
from redletter.model import DAY_OFF_TYPES
from redletter.operators.counting import explode_years, collect_distinct_years
from redletter.operators.hierarchy import build_ancestor_closure
from redletter.operators.skew import (
    salted_join,
    estimate_partition_count,
    with_shuffle_partitions,
)
from redletter.sources.scratch import materialise

# Approximate size, in calendar rows, of one place's inherited day sets and breaks for one year.
_ROWS_PER_PLACE_AND_YEAR = 6


def grants_day_off() -> Column:
    """Return whether a cleaned row grants a day off. A transferred holiday does not."""
    return col("type").isin(*DAY_OFF_TYPES) & ~col("transferred")


def get_registered_names(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct standardised place and country names as ``locale_name``."""
    names = places.select(_to_locale_name("place_name")).union(
        countries.select(_to_locale_name("country_name"))
    )
    return names.distinct()


def rollup(cleaned: DataFrame, places: DataFrame) -> DataFrame:
    """For each place, count the places in its subtree, its own rows and the subtree's rows.

    Rows are pre-aggregated by name before the hierarchy join. If several places share a name, its
    rows count once per subtree.
    """
    rows_per_name = cleaned.groupBy("locale_name").agg(count("*").alias("n_rows"))
    place_names = places.select("place_id", _to_locale_name("place_name"))
    rows_per_place = place_names.join(rows_per_name, "locale_name", "left").fillna(
        {"n_rows": 0}
    )
    is_self = col("place_id") == col("ancestor")
    subtree_names = (
        build_ancestor_closure(places, "place_id", "parent_id")
        .join(rows_per_place, "place_id")
        .groupBy("ancestor", "locale_name", "n_rows")
        .agg(count("*").alias("namesakes"), bool_or(is_self).alias("is_own"))
    )
    return subtree_names.groupBy(col("ancestor").alias("place_id")).agg(
        F.sum("namesakes").alias("n_places"),
        F.sum(when(col("is_own"), col("n_rows"))).alias("own_rows"),
        F.sum("n_rows").alias("area_rows"),
    )


def get_days_off(
    cleaned: DataFrame, places: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each place's days off, flagged ``inherited`` unless granted under its own name."""
    by_place = _days_by_place(cleaned.filter(grants_day_off()), places, countries)
    days = day_sets.explode_days(by_place, "off", "own_off")
    return days.select("place_id", "date", (~col("own_off")).alias("inherited"))


def working_days(
    cleaned: DataFrame, places: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count working days per place and month for every year the calendar covers."""
    by_place = _days_by_place(cleaned, places, countries, every_year=True)
    first_day = col("first_day")
    off_mask = col("off")
    work_mask = col("work")
    months = day_sets.explode_months(by_place, "off", "work")
    months = months.withColumn("first_day", make_date("year", "month", lit(1)))

    weekend_mask = day_sets.weekend_mask(first_day)
    weekdays_off = bit_count(off_mask.bitwiseAND(bitwise_not(weekend_mask)))
    make_up_days = bit_count(
        work_mask.bitwiseAND(weekend_mask).bitwiseAND(bitwise_not(off_mask))
    )
    weekdays = weekdays_through(last_day(first_day)) - weekdays_through(first_day - 1)
    return months.select(
        "place_id",
        "year",
        "month",
        weekdays_off.alias("weekdays_off"),
        make_up_days.alias("make_up_days"),
        (weekdays - weekdays_off + make_up_days).cast("int").alias("working_days"),
    )


def find_long_breaks(
    cleaned: DataFrame, places: DataFrame, countries: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find each place's runs of at least ``min_days`` non-working days that include a day off.

    Runs are extracted from monthly bitmasks, which avoids exploding to one row per day. They are
    then merged as gaps and islands: two runs belong to the same break if and only if they are
    preceded by the same number of days outside any run.
    """
    overrides = cleaned.filter(grants_day_off() | (col("type") == "Work Day"))
    runs = _find_non_working_runs(
        _days_by_place(overrides, places, countries), min_days
    )
    date_window = Window.partitionBy("place_id").orderBy("start_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    length = datediff("end_date", "start_date") + 1
    breaks = (
        runs.withColumn(
            "other_days_before",
            unix_date("end_date") - F.sum(length).over(cumulative_window),
        )
        .groupBy("place_id", "other_days_before")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum(length).cast("int").alias("n_days"),
            F.sum("n_days_off").cast("int").alias("n_days_off"),
        )
    )
    is_long_break = (col("n_days") >= min_days) & (col("n_days_off") > 0)
    return breaks.filter(is_long_break).drop("other_days_before")


def _find_non_working_runs(by_place: DataFrame, min_days: int) -> DataFrame:
    """Find each month's runs of non-working days that reach ``min_days`` or a month boundary.

    A year with no row for a place still has weekends, so adjacent runs are extended to cover them.
    """
    year = col("year")
    first_day = col("first_day")
    day = col("day")
    year_window = Window.partitionBy("place_id").orderBy(year)
    years = by_place.withColumns(
        {
            "blank_before": ~lag(year).over(year_window).eqNullSafe(year - 1),
            "blank_after": ~lead(year).over(year_window).eqNullSafe(year + 1),
        }
    )
    weekend_off_mask = day_sets.weekend_mask(first_day).bitwiseAND(bitwise_not("work"))
    month_mask = expr("shiftleft(2L, month_length) - 2")
    months = (
        day_sets.explode_months(years, "off", "work")
        .withColumn("first_day", make_date(year, "month", lit(1)))
        .withColumn("month_length", datediff(last_day(first_day), first_day) + 1)
        .withColumn(
            "free", col("off").bitwiseOR(weekend_off_mask).bitwiseAND(month_mask)
        )
    )

    length = bit_count("run")
    start = first_day + (day - 1)
    end = first_day + (day + length - 2)
    at_month_start = day == 1
    at_month_end = day + length > col("month_length")
    weekend_before = when(weekday_index(start) == MONDAY, 2).when(
        weekday_index(start) == SUNDAY, 1
    )
    weekend_after = when(weekday_index(end) == FRIDAY, 2).when(
        weekday_index(end) == SATURDAY, 1
    )
    days_before = when(
        col("blank_before") & (col("month") == 1) & at_month_start, weekend_before
    )
    days_after = when(
        col("blank_after") & (col("month") == 12) & at_month_end, weekend_after
    )
    runs = day_sets.explode_runs(months, "free")
    return runs.filter((length >= min_days) | at_month_start | at_month_end).select(
        "place_id",
        (start - zeroifnull(days_before)).alias("start_date"),
        (end + zeroifnull(days_after)).alias("end_date"),
        bit_count(col("run").bitwiseAND(col("off"))).alias("n_days_off"),
    )


def _to_locale_name(name_column: str) -> Column:
    return standardise(col(name_column)).alias("locale_name")


def _days_by_name(cleaned: DataFrame) -> DataFrame:
    """Aggregate entries into ``off`` and ``work`` day bitsets per ``locale_name`` and ``year``."""
    day = col("day")
    bitsets = cleaned.withColumn(
        "day", day_sets.date_to_bitset(col("date"))
    ).withColumns(
        {
            "off": when(grants_day_off(), day),
            "work": when(col("type") == "Work Day", day),
        }
    )
    return bitsets.groupBy("locale_name", "year").agg(
        *map(day_sets.union_days, ["off", "work"])
    )


def _days_by_place(
    cleaned: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    every_year: bool = False,
) -> DataFrame:
    """Resolve the ``off``, ``own_off`` and ``work`` day bitsets per ``place_id`` and ``year``.

    ``every_year`` adds empty bitsets for the calendar's other years. The result is partitioned by
    place, and the partition count scales with the number of places and years.
    """
    by_name = materialise(_days_by_name(cleaned), "days-by-name", small_splits=True)
    years = collect_distinct_years(by_name)
    n_rows = places.count() * len(years) * _ROWS_PER_PLACE_AND_YEAR
    n_partitions = estimate_partition_count(places.sparkSession, n_rows)
    bitsets = _inherit_day_sets(
        by_name, with_shuffle_partitions(places, n_rows), countries, n_partitions
    )
    if every_year:
        year_spine = explode_years(
            places.select("place_id").repartition(n_partitions, "place_id"), years
        )
        bitsets = bitsets.unionByName(year_spine, allowMissingColumns=True)
    return _union_day_sets(bitsets.repartition(n_partitions, "place_id"))


def _inherit_day_sets(
    by_name: DataFrame, places: DataFrame, countries: DataFrame, n_partitions: int
) -> DataFrame:
    """Join each place by name to its own day bitsets and those of its ancestors and country."""
    ancestor_names = places.select(
        col("place_id").alias("ancestor"), _to_locale_name("place_name")
    )
    is_own = (col("place_id") == col("ancestor")).alias("is_own")
    ancestors = build_ancestor_closure(places, "place_id", "parent_id")
    place_ancestors = salted_join(ancestors, ancestor_names, "ancestor", "place_id")
    place_countries = places.join(countries, "country_id")
    applicable_names = place_ancestors.select("place_id", "locale_name", is_own).union(
        place_countries.select("place_id", _to_locale_name("country_name"), lit(False))
    )
    applicable_names = materialise(applicable_names, "names", small_splits=True)
    joined = salted_join(
        applicable_names, by_name, "locale_name", "place_id", n_partitions
    )
    return joined.withColumn("own_off", when(col("is_own"), col("off")))


def _union_day_sets(bitsets: DataFrame) -> DataFrame:
    unions = map(day_sets.union_days, ["off", "own_off", "work"])
    return bitsets.groupBy("place_id", "year").agg(*unions)
