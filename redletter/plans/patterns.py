"""Detect patterns in calendar entries across days and years.

Rows are reduced to distinct days or years before any window function, so the calendar's date range
bounds the size of every window partition, no matter how many duplicates an entry has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    lead,
    left,
    length,
    lit,
    right,
    sequence,
    struct,
    transform,
    unix_date,
    weekday,
    when,
    xxhash64,
    year,
)

from redletter.functions.planning import constant_array
from redletter.functions.text import without_day_offset
from redletter.operators.skew import salted_join
from redletter.sources.scratch import materialise

HOLIDAY_KEY = ("locale_name", "description")
MAX_SHIFT_DAYS = 45


def find_missing_years(cleaned: DataFrame) -> DataFrame:
    """Find years in which a holiday is missing despite appearing the year before and after."""
    holiday_years = (
        cleaned.filter(col("type") == "Holiday")
        .groupBy(*HOLIDAY_KEY, "year")
        .agg(F.min("date").alias("earliest"), F.max("date").alias("previous_date"))
    )
    year_window = Window.partitionBy(xxhash64(*HOLIDAY_KEY), *HOLIDAY_KEY).orderBy(
        "year"
    )
    return (
        holiday_years.withColumn("next_date", lead("earliest").over(year_window))
        .filter(year("next_date") == col("year") + 2)
        .select(
            *HOLIDAY_KEY, (col("year") + 1).alias("year"), "previous_date", "next_date"
        )
    )


def classify_recurrence(cleaned: DataFrame) -> DataFrame:
    """Classify holidays seen in at least three years as fixed date, nth weekday or movable."""
    dates = (
        cleaned.filter(col("type") == "Holiday").select(*HOLIDAY_KEY, "date").distinct()
    )
    group_keys = ["_hash", *HOLIDAY_KEY]
    month, day = F.month("date"), F.day("date")

    def count_matching_dates(*date_parts: Column) -> Column:
        return count("*").over(Window.partitionBy(*group_keys, *date_parts))

    def meets_match_threshold(count_column: str) -> Column:
        return 5 * F.max(count_column) >= 4 * count("*")

    match_counts = (
        dates.withColumn("_hash", xxhash64(*HOLIDAY_KEY))
        .repartition("_hash")
        .select(
            *group_keys,
            year("date").alias("year"),
            count_matching_dates(month, day).alias("same_date"),
            count_matching_dates(month, weekday("date"), ceil(day / 7)).alias(
                "same_weekday"
            ),
        )
    )
    pattern = (
        when(meets_match_threshold("same_date"), "fixed_date")
        .when(meets_match_threshold("same_weekday"), "nth_weekday")
        .otherwise("movable")
    )
    holidays = match_counts.groupBy(*group_keys).agg(
        count_distinct("year").cast("int").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        pattern.alias("pattern"),
    )
    return holidays.filter(col("n_years") >= 3).drop("_hash")


def find_multi_day_spans(cleaned: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive days with the same entry name and place."""
    name = without_day_offset(col("description")).alias("name")
    daily_counts = cleaned.groupBy("locale_name", name, "date").agg(
        count("*").alias("n_rows")
    )
    group_keys = ["_hash", "locale_name", "name"]
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("date"))
    runs = (
        daily_counts.withColumn("_hash", xxhash64("locale_name", "name"))
        .withColumn("run", unix_date("date") - row_number)
        .groupBy(*group_keys, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return runs.filter(col("n_days") >= 2).drop("_hash", "run")


def find_observed_dates(entries: DataFrame) -> DataFrame:
    """Match each transferred holiday to the nearest in-range Transfer entry naming it, if any."""
    is_transfer = col("type") == "Transfer"
    relevant_entries = entries.filter(is_transfer | col("transferred"))
    relevant_entries = materialise(
        relevant_entries.select("date", *HOLIDAY_KEY, "type"), "transfers"
    )
    holidays = relevant_entries.filter(~is_transfer)
    transfers = relevant_entries.filter(is_transfer)
    observed_date = (col("date") + col("shift_days")).alias("observed_date")
    matched = with_nearest_mention(holidays, transfers, ["Transfer"])
    return matched.select("date", *HOLIDAY_KEY, observed_date, "shift_days")


def with_nearest_mention(
    holidays: DataFrame, mentions: DataFrame, types: Sequence[str]
) -> DataFrame:
    """For each holiday and ``type``, find the nearest entry of that type that ends in its name.

    ``shift_days`` is the offset to that entry, with ties going to the later one, and ``prefix`` is
    the part of its description before the name. Both are null if there is no match between 1 and
    ``MAX_SHIFT_DAYS`` days away. Mentions are grouped by each candidate name and each date bucket
    in range, so a holiday joins at most one row, which holds a bounded number of dates. Types are
    exploded after the join, so each holiday is shuffled and sorted only once.
    """
    date_bucket = floor(unix_date("date") / MAX_SHIFT_DAYS)
    daily_mentions = (
        _explode_name_suffixes(mentions, holidays)
        .groupBy(*HOLIDAY_KEY, "type", "date")
        .agg(F.min("prefix").alias("prefix"))
    )
    candidates_by_bucket = (
        daily_mentions.withColumn(
            "block", explode(sequence(date_bucket - 1, date_bucket + 1))
        )
        .groupBy(*HOLIDAY_KEY, "block")
        .agg(collect_list(struct("type", "date", "prefix")).alias("candidates"))
    )

    def rank_candidate(candidate: Column) -> Column:
        shift = datediff(candidate["date"], col("date"))
        sort_key = struct(
            -F.abs(shift), shift.alias("days"), candidate["prefix"].alias("prefix")
        )
        type_matches = candidate["type"] == col("type")
        return when(type_matches & F.abs(shift).between(1, MAX_SHIFT_DAYS), sort_key)

    nearest = array_max(transform("candidates", rank_candidate))
    return (
        holidays.withColumn("block", date_bucket)
        .join(candidates_by_bucket, [*HOLIDAY_KEY, "block"], "left")
        .withColumn("type", explode(constant_array(types)))
        .withColumns({"shift_days": nearest["days"], "prefix": nearest["prefix"]})
        .drop("block", "candidates")
    )


def _explode_name_suffixes(mentions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Explode descriptions into suffixes that could be holiday names, each with its ``prefix``.

    A suffix starts at the beginning or after a space. Only suffixes with the length of a holiday
    name in the same place are extracted, which avoids copying long pasted notices once per word.
    """
    name_lengths = holidays.groupBy("locale_name").agg(
        collect_set(length("description")).alias("lengths")
    )
    padded = concat(lit(" "), "description")
    suffix_lengths = F.filter(
        "lengths", lambda n: (n < length(padded)) & right(padded, n + 1).startswith(" ")
    )
    with_lengths = salted_join(mentions, name_lengths, "locale_name", spread_by="date")
    return with_lengths.withColumn("length", explode(suffix_lengths)).select(
        "date",
        "type",
        "locale_name",
        left("description", length("description") - col("length")).alias("prefix"),
        right("description", "length").alias("description"),
    )
