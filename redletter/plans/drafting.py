"""Draft a year of the calendar by forecasting its entries from previous years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    mode,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from redletter.functions import recurrence
from redletter.functions.text import day_offset, without_day_offset
from redletter.model import ENTRY_KEY, RAW_COLUMNS
from redletter.operators.duplicates import keep_last
from redletter.operators.skew import estimate_partition_count
from redletter.plans.calendar import RULES
from redletter.plans.customs import predict_arrangements
from redletter.plans.patterns import HOLIDAY_KEY, MAX_SHIFT_DAYS
from redletter.plans.seasons import history_years
from redletter.sources.scratch import materialise

_YEARLY_TYPES = ("Holiday", "Event", "Additional")

# An entry absent for this many years is treated as discontinued.
_MAX_INACTIVE_YEARS = 3
# Minimum historical frequency for an entry to be expected to recur.
_MIN_RECURRENCE_SHARE = 0.5
# Arrangements below this confidence are excluded, even as proposals.
_MIN_PROPOSAL_CONFIDENCE = 0.03
# Maximum number of candidate recurrence rules for one date.
_RULES_PER_ENTRY = 10


def draft_next_year(entries: DataFrame) -> DataFrame:
    """Run ``draft_year`` for the year after the last year of history."""
    entries = materialise(entries, "entries", small_splits=True)
    first_year, last_year = _first_and_last_year(entries)
    return draft_year(entries, last_year + 1, since=first_year)


def draft_year(entries: DataFrame, year: int, since: int) -> DataFrame:
    """Predict each place's entries for ``year`` from the history starting in year ``since``.

    Annual holidays and events follow the recurrence rule that fits their past dates, and the days
    around them keep their offsets. Transfers, bridges and make-up days follow the usual pattern for
    the holiday's weekday. ``basis`` is the rule name or ``custom``, and ``confidence`` is the
    estimated probability that the row is correct. An unlikely arrangement is flagged as a
    ``proposal`` and does not mark its holiday as transferred.
    """
    history = entries.filter(F.year("date").between(since, year - 1))
    recurring = materialise(_project_recurring_entries(history, year), "yearly-entries")
    confidence = col("confidence")
    arrangements = predict_arrangements(history, recurring).filter(
        confidence >= _MIN_PROPOSAL_CONFIDENCE
    )
    label_columns = {
        "basis": lit("custom"),
        "proposal": confidence < _MIN_RECURRENCE_SHARE,
    }
    arrangements = materialise(arrangements.withColumns(label_columns), "arrangements")

    transferred = arrangements.filter(
        (col("type") == "Transfer") & ~col("proposal")
    ).select("holiday.*", lit(True).alias("transferred"))
    draft = recurring.join(transferred, list(ENTRY_KEY), "left").unionByName(
        arrangements, True
    )
    draft = draft.filter(F.year("date") == year).fillna(
        False, ["transferred", "proposal"]
    )
    draft = draft.select(*RAW_COLUMNS, "basis", "confidence", "proposal")
    return keep_last(draft, ENTRY_KEY, ["confidence", "type", "locale"])


def backtest(entries: DataFrame) -> DataFrame:
    """Hold out the last year of history, draft it from earlier years and score the draft per type.

    ``precision`` is the fraction of drafted entries, including proposals, that match an actual entry
    on the exact date; it should be close to their mean ``confidence``. ``recall`` is the fraction of
    the year's actual entries that were drafted.
    """
    entries = materialise(entries, "entries", small_splits=True)
    first_year, holdout_year = _first_and_last_year(entries)
    join_keys = [*ENTRY_KEY, "type"]
    draft = draft_year(entries, holdout_year, since=first_year).select(
        *join_keys, "confidence", "proposal"
    )
    actual = entries.filter(F.year("date") == holdout_year).select(
        *join_keys, lit(True).alias("actual")
    )
    counts = (
        draft.join(actual, join_keys, "full")
        .groupBy("type")
        .agg(
            count("confidence").alias("n_drafted"),
            count_if("proposal").alias("n_proposals"),
            count("actual").alias("n_actual"),
            count_if(col("confidence").isNotNull() & col("actual")).alias("n_right"),
            F.round(avg("confidence"), 6).alias("confidence"),
        )
    )
    denominators = {"precision": "n_drafted", "recall": "n_actual"}
    return counts.withColumns(
        {name: try_divide("n_right", total) for name, total in denominators.items()}
    )


def _first_and_last_year(entries: DataFrame) -> tuple[int, int]:
    years = history_years(entries.select(F.year("date").alias("year"))) or [0]
    return years[0], years[-1]


def _project_recurring_entries(history: DataFrame, year: int) -> DataFrame:
    """Project into ``year`` the entries that follow a rule in most years and are still active."""
    rule, n_years = col("rule"), col("n_years")
    series_keys = ["festival", *HOLIDAY_KEY, "offset", "rule", "season", "phase"]
    with_rule = _with_best_rule(history)
    series_stats = with_rule.groupBy(*series_keys).agg(
        count("*").alias("n_years"),
        (year - F.min(F.year("date"))).alias("years_since_first"),
        (year - F.max(F.year("date"))).alias("years_since_last"),
        *[mode(name, deterministic=True).alias(name) for name in ("type", "locale")],
    )
    active_series = series_stats.filter(
        (n_years >= when(rule["kind"] >= recurrence.LUNAR, 3).otherwise(2))
        & (n_years >= _MIN_RECURRENCE_SHARE * col("years_since_first"))
        & (col("years_since_last") <= _MAX_INACTIVE_YEARS)
    )

    # Include adjacent cycles, because a festival around New Year can cross the year boundary.
    cycles = active_series.withColumn("turn", explode(sequence(lit(-1), lit(1))))
    main_day = recurrence.date_by_rule(
        rule, lit(year), *map(col, ("turn", "season", "phase"))
    )
    projected = cycles.select(
        (main_day + col("offset")).alias("date"),
        "type",
        "locale",
        *HOLIDAY_KEY,
        recurrence.kind_name(rule).alias("basis"),
        (n_years / (greatest("years_since_first", n_years) + 1)).alias("confidence"),
    )
    in_target_year = projected.filter(F.year("date") == year)
    return keep_last(
        in_target_year, ENTRY_KEY, ["confidence", "basis", "type", "locale"]
    )


def _with_best_rule(history: DataFrame) -> DataFrame:
    """Add the recurrence rule for each entry's main day that fits the most entries with its name.

    Rules are selected per entry, so one name can have several rules and an outlier date does not
    affect them. The sort sees one row per entry and candidate rule, so the partition count is based
    on that exploded size.
    """
    description = col("description")
    rule = col("rule")
    main_day = col("main_day")
    has_name = ~description.isin("", RULES.defaults["description"])
    offset = col("offset")
    near_main_day = offset.between(-MAX_SHIFT_DAYS, MAX_SHIFT_DAYS)
    festival_name = when(near_main_day, without_day_offset(description)).otherwise(
        description
    )
    named_entries = history.filter(col("type").isin(*_YEARLY_TYPES) & has_name)
    n_partitions = estimate_partition_count(
        history.sparkSession, named_entries.count() * _RULES_PER_ENTRY
    )
    repeated_entries = (
        named_entries.withColumn("offset", day_offset(description))
        .withColumn("festival", xxhash64("locale_name", festival_name))
        .withColumn("offset", when(near_main_day, offset).otherwise(0))
        .repartition(n_partitions, "festival")
        .withColumn("n_entries", count("*").over(Window.partitionBy("festival")))
        .filter(col("n_entries") > 1)
        .withColumn("main_day", col("date") - offset)
    )
    rule_window = Window.partitionBy("festival", rule)
    entry_window = Window.partitionBy("festival", "date", xxhash64(description))
    best_matches = (
        repeated_entries.withColumn(
            "rule", explode(recurrence.candidate_rules(main_day))
        )
        .filter(rule.isNotNull())
        .withColumn("support", count("*").over(rule_window))
        .withColumn(
            "choice", row_number().over(entry_window.orderBy(desc("support"), rule))
        )
        .filter(col("choice") == 1)
    )
    lunar_midpoints = {
        name: (F.min(position).over(rule_window) + F.max(position).over(rule_window))
        / 2
        for name, position in recurrence.lunar_position(rule, main_day).items()
    }
    return best_matches.withColumns(lunar_midpoints)
