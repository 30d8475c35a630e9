"""Predicting holiday transfers, bridge days and make-up work days from the holiday's weekday.

A single holiday has few observations per weekday, so its estimate is shrunk towards that of its
place, which is in turn shrunk towards the global estimate. The shrinkage is also learned from the
history (empirical Bayes): weak where places are consistent, and complete where moves are random.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    grouping,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    struct,
    transform,
    when,
    zeroifnull,
)

from redletter.functions.dates import weekday_index
from redletter.model import ENTRY_KEY
from redletter.plans.patterns import HOLIDAY_KEY, with_nearest_mention
from redletter.sources.scratch import materialise
from redletter.sources.tables import literal_rows

ARRANGED_TYPES = ("Transfer", "Bridge", "Work Day")

# Grouping columns for each level of the hierarchy, from coarsest to finest.
_LEVEL_KEYS = {"everywhere": [], "place": ["locale_name"], "series": list(HOLIDAY_KEY)}
_OCCASION_KEY = ["type", "weekday"]

# Minimum and maximum weight of the parent level's prior, in pseudo-observations.
_PRIOR_STRENGTH_BOUNDS = (0.5, 1000.0)


def predict_arrangements(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Predict the likeliest entry and its ``confidence`` per upcoming holiday and arranged type."""
    is_holiday = col("type") == "Holiday"
    weekday = weekday_index(col("date")).alias("weekday")
    past_holidays = history.filter(is_holiday).select(*HOLIDAY_KEY, weekday, "date")
    mentions = history.filter(col("type").isin(*ARRANGED_TYPES))
    observations = with_nearest_mention(past_holidays, mentions, ARRANGED_TYPES)
    shift_counts = observations.groupBy(
        *HOLIDAY_KEY, *_OCCASION_KEY, "shift_days", "prefix"
    ).count()
    shift_counts = materialise(shift_counts, "occasions", small_splits=True)
    shift_stats = materialise(
        _count_shifts_by_level(shift_counts), "customs", small_splits=True
    )

    holiday = struct(*ENTRY_KEY).alias("holiday")
    features = upcoming.filter(is_holiday).select(
        *HOLIDAY_KEY, weekday, holiday, "locale"
    )
    for level, key in _LEVEL_KEYS.items():
        stats_struct = struct("occasions", "times").alias(level)
        level_stats = shift_stats.filter(col("level") == level).select(
            *key, *_OCCASION_KEY, stats_struct
        )
        if key:
            features = features.join(level_stats, [*key, *_OCCASION_KEY], "left")
        else:
            features = features.join(broadcast(level_stats), "weekday")
    features = _with_prefix(
        features.join(broadcast(_estimate_prior_strengths(shift_stats)), "type"),
        shift_counts,
    )

    candidates = transform(
        map_keys("everywhere.times"),
        lambda shift: struct(
            _shift_probability(shift).alias("chance"), shift.alias("shift")
        ),
    )
    predictions = features.withColumn("best", array_max(candidates)).filter(
        col("best").isNotNull()
    )
    return predictions.select(
        (col("holiday.date") + col("best.shift")).alias("date"),
        "type",
        "locale",
        "locale_name",
        concat("prefix", "description").alias("description"),
        (col("best.chance") * col("prefix_chance")).alias("confidence"),
        "holiday",
    )


def _count_shifts_by_level(shift_counts: DataFrame) -> DataFrame:
    """Count observations in total (``occasions``) and per shift (``times``) at each ``level``."""
    shift = col("shift_days")
    level = (
        when(grouping("locale_name") == 1, "everywhere")
        .when(grouping("description") == 1, "place")
        .otherwise("series")
    )
    grouping_sets = [
        [*key, *_OCCASION_KEY, "shift_days"] for key in _LEVEL_KEYS.values()
    ]
    by_shift = shift_counts.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        level.alias("level"), F.sum("count").alias("n")
    )
    histogram = map_from_entries(
        collect_list(when(shift.isNotNull(), struct(shift, "n")))
    )
    return by_shift.groupBy("level", *HOLIDAY_KEY, *_OCCASION_KEY).agg(
        F.sum("n").alias("occasions"), histogram.alias("times")
    )


def _estimate_prior_strengths(shift_stats: DataFrame) -> DataFrame:
    """Estimate each type's prior strength, in pseudo-observations, at the place and series levels.

    Uses the method of moments, measuring how much more often two observations in the same group
    have the same shift than two that share only the parent group.
    """

    def sum_over_shifts(count_pairs: Callable[[Column], Column]) -> Column:
        frequencies = map_values("times")
        return F.sum(
            aggregate(frequencies, lit(0.0), lambda acc, n: acc + count_pairs(n * 1.0))
        )

    pair_counts = shift_stats.groupBy("type", "level").agg(
        sum_over_shifts(lambda n: n * (n - 1)),
        sum_over_shifts(lambda n: n * (col("occasions") - 1)),
    )
    counts = {
        (entry_type, level): (matches, pairs)
        for entry_type, level, matches, pairs in pair_counts.collect()
    }

    def agreement_rate(
        entry_type: str, level: str, excluded_level: str | None
    ) -> float:
        matches, pairs = counts.get((entry_type, level), (0, 0))
        excluded_matches, excluded_pairs = counts.get(
            (entry_type, excluded_level), (0, 0)
        )
        return (matches - excluded_matches) / (pairs - excluded_pairs + 1)

    def estimate_strength(group_rate: float, parent_rate: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max((1 - group_rate) / (group_rate - parent_rate), lower), upper)
            if group_rate > parent_rate
            else upper
        )

    rows = []
    for entry_type in ARRANGED_TYPES:
        place_rate = agreement_rate(entry_type, "place", "series")
        place_strength = estimate_strength(
            place_rate, agreement_rate(entry_type, "everywhere", "place")
        )
        series_strength = estimate_strength(
            agreement_rate(entry_type, "series", None), place_rate
        )
        rows.append(
            {
                "type": entry_type,
                "place_strength": place_strength,
                "series_strength": series_strength,
            }
        )
    schema = "type STRING, place_strength DOUBLE, series_strength DOUBLE"
    return literal_rows(shift_stats.sparkSession, rows, schema)


def _shift_probability(shift: Column) -> Column:
    probability = col("everywhere.times")[shift] / (col("everywhere.occasions") + 2)
    for level in ("place", "series"):
        shift_count = col(level)["times"][shift]
        n_observations = col(level)["occasions"]
        strength = col(f"{level}_strength")
        probability = (zeroifnull(shift_count) + strength * probability) / (
            zeroifnull(n_observations) + strength
        )
    return probability


def _with_prefix(df: DataFrame, shift_counts: DataFrame) -> DataFrame:
    """Add the place's most frequent description ``prefix``, falling back to the global mode."""
    prefixed = shift_counts.dropna(subset="prefix")

    def get_top_prefix(*key: str) -> DataFrame:
        prefix_counts = prefixed.groupBy(*key, "prefix").agg(F.sum("count").alias("n"))
        return prefix_counts.groupBy(*key).agg(F.max(struct("n", "prefix")), F.sum("n"))

    df = df.join(
        broadcast(get_top_prefix("type").toDF("type", "common", "n_common")), "type"
    )
    place_prefixes = get_top_prefix("locale_name", "type").toDF(
        "locale_name", "type", "own", "n_own"
    )
    global_share = col("common.n") / col("n_common")
    return df.join(place_prefixes, ["locale_name", "type"], "left").withColumns(
        {
            "prefix": coalesce("own.prefix", "common.prefix"),
            "prefix_chance": (zeroifnull("own.n") + global_share)
            / (zeroifnull("n_own") + 1),
        }
    )
