"""Recurrence rules that determine the dates of annual events.

A rule is a struct of ``kind``, ``month`` and ``day``; the kind determines what the other two mean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    datediff,
    floor,
    get,
    last_day,
    lit,
    make_date,
    next_day,
    pmod,
    struct,
    unix_date,
    when,
)

from redletter.functions.dates import weekday_index
from redletter.functions.planning import constant_array

# Ordered from the simplest rule kind to the most complex.
RULE_KINDS = (
    "fixed_date",
    "nth_weekday",
    "last_weekday",
    "easter",
    "lunar",
    "twelve_moons",
)
FIXED_DATE, NTH_WEEKDAY, LAST_WEEKDAY, EASTER, LUNAR, TWELVE_MOONS = range(
    len(RULE_KINDS)
)

# Mean lengths in days.
_LUNAR_MONTH_DAYS = 29.530589
_LUNAR_YEAR_DAYS = 12 * _LUNAR_MONTH_DAYS
_SOLAR_YEAR_DAYS = 365.2425
_MEAN_MONTH_DAYS = _SOLAR_YEAR_DAYS / 12

_DAYS_AROUND_EASTER = 70


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter: the Sunday after the paschal full moon, derived from the epact."""
    metonic_index = year % 19
    century = floor(year / 100)
    century_correction = century - floor(century / 4) - floor((8 * century + 13) / 25)
    offset_days = ((19 * metonic_index + 15 + century_correction) % 30).cast("int")
    needs_adjustment = (offset_days == 29) | (
        (offset_days == 28) & (metonic_index > 10)
    )
    full_moon = make_date(year, lit(3), lit(21)) + (
        offset_days - needs_adjustment.cast("int")
    )
    return next_day(full_moon, "Sunday")


def candidate_rules(date: Column) -> Column:
    """Return an array of all rules that could produce ``date``, with nulls for inapplicable ones.

    A ``lunar`` rule specifies a two-month window and a two-day range of the lunar phase. The
    windows overlap, so all dates of a lunar holiday share at least one rule. A ``twelve_moons``
    rule likewise specifies a two-day range of the lunar year, and drifts against the solar year.
    """
    month = F.month(date)
    weekday = weekday_index(date)
    easter_offset = datediff(date, easter_sunday(F.year(date)))
    epoch_month = floor(unix_date(date) / _MEAN_MONTH_DAYS)
    rules = [
        _rule_struct(FIXED_DATE, month, F.day(date)),
        _rule_struct(NTH_WEEKDAY, month, floor((F.day(date) - 1) / 7) * 7 + weekday),
        when(F.month(date + 7) != month, _rule_struct(LAST_WEEKDAY, month, weekday)),
        when(
            F.abs(easter_offset) <= _DAYS_AROUND_EASTER,
            _rule_struct(EASTER, lit(0), easter_offset),
        ),
        *[
            _rule_struct(
                LUNAR,
                pmod(epoch_month - month_offset, 12),
                pmod(unix_date(date) - day_offset, _LUNAR_MONTH_DAYS),
            )
            for month_offset in (0, 1)
            for day_offset in (0, 1)
        ],
        *[
            _rule_struct(
                TWELVE_MOONS,
                lit(0),
                pmod(unix_date(date) - day_offset, _LUNAR_YEAR_DAYS),
            )
            for day_offset in (0, 1)
        ],
    ]
    return array(*rules)


def lunar_position(rule: Column, date: Column) -> dict[str, Column]:
    """Return a date's ``season`` and ``phase`` offsets, in days, relative to its lunar rule."""
    epoch_day = unix_date(date)
    return {
        "season": pmod(epoch_day - rule["month"] * _MEAN_MONTH_DAYS, _SOLAR_YEAR_DAYS),
        "phase": pmod(epoch_day - rule["day"], _LUNAR_MONTH_DAYS),
    }


def date_by_rule(
    rule: Column, year: Column, offset: Column, season: Column, phase: Column
) -> Column:
    """Return a rule's date ``offset`` occurrences after the one in ``year``, or null if none.

    A lunar rule resolves to the day with the typical ``phase`` nearest to the typical ``season``.
    It uses the mean lunar month, so holidays based on the actual moon may differ by a day.
    """
    kind, day = rule["kind"], rule["day"]
    lunar_years = (
        F.round(((year - 1969.5) * _SOLAR_YEAR_DAYS - day - phase) / _LUNAR_YEAR_DAYS)
        + offset
    )
    year = year + offset
    month_start = make_date(year, rule["month"], lit(1))
    month_end = last_day(month_start)

    def null_if_past_month_end(date: Column) -> Column:
        return when(date <= month_end, date)

    nth_weekday_date = month_start + (
        day - day % 7 + pmod(day - weekday_index(month_start), 7)
    )
    season_midpoint = (
        (year - 1970) * _SOLAR_YEAR_DAYS + rule["month"] * _MEAN_MONTH_DAYS + season
    )
    lunar_months = when(kind == TWELVE_MOONS, 12 * lunar_years).otherwise(
        F.round((season_midpoint - day - phase) / _LUNAR_MONTH_DAYS)
    )
    return (
        when(kind == FIXED_DATE, null_if_past_month_end(month_start + (day - 1)))
        .when(kind == NTH_WEEKDAY, null_if_past_month_end(nth_weekday_date))
        .when(kind == LAST_WEEKDAY, month_end - pmod(weekday_index(month_end) - day, 7))
        .when(kind == EASTER, easter_sunday(year) + day)
        .otherwise(
            date_from_unix_date(
                F.round(day + phase + lunar_months * _LUNAR_MONTH_DAYS).cast("int")
            )
        )
    )


def kind_name(rule: Column) -> Column:
    """Return the name of a rule's kind."""
    return get(constant_array(RULE_KINDS), rule["kind"])


def _rule_struct(kind: int, month: Column, day: Column) -> Column:
    fields = {"kind": lit(kind), "month": month, "day": day}
    return struct(*[field.cast("int").alias(name) for name, field in fields.items()])
