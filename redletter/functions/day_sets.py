"""Bitsets that represent sets of days within one year.

A month's bitmask has bit d set for day d, and a bitset is an array of six 64-bit words with two
months each. Its size is independent of the input row count, and union is a bitwise OR. Calendars
can therefore be propagated down a hierarchy with one row per year instead of one row per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    expr,
    getbit,
    lit,
    make_date,
    month,
    shiftleft,
    shiftright,
)

from redletter.functions.dates import weekday_index

_WORD_INDICES = range(6)
_MONTH_MASK = (1 << 32) - 1

# Bitmask of the Saturdays and Sundays in six weeks, starting with a Monday at bit 1.
_WEEKEND_BITS = sum(2 << day for day in range(42) if day % 7 >= 5)


def date_to_bitset(date: Column) -> Column:
    """Return a bitset containing only ``date``, or an empty bitset if it is null."""
    month_index = month(date) - 1
    bit = call_function(
        "shiftleft", lit(1).cast("long"), month_index % 2 * 32 + F.day(date)
    )
    word_index = shiftright(month_index, 1)
    return array(*[bit * (word_index == i).cast("long") for i in _WORD_INDICES])


def union_days(days: str) -> Column:
    """Aggregate the bitsets in the ``days`` column into their union, treating null as empty."""
    word_exprs = [f"bit_or(coalesce({days}[{i}], 0))" for i in _WORD_INDICES]
    return expr(f"array({', '.join(word_exprs)})").alias(days)


def explode_months(df: DataFrame, *days: str) -> DataFrame:
    """Explode to one row per ``month``, replacing each ``days`` bitset with that month's mask."""
    word_index = "shiftright(month - 1, 1)"
    shift = "(month - 1) % 2 * 32"
    masks = {
        name: expr(f"shiftright({name}[{word_index}], {shift}) & {_MONTH_MASK}")
        for name in days
    }
    return df.withColumn("month", expr("explode(sequence(1, 12))")).withColumns(masks)


def explode_days(df: DataFrame, *days: str) -> DataFrame:
    """Explode to one row per ``date`` of the row's ``year`` that is set in any ``days`` bitset.

    Each bitset column is replaced by a boolean indicating whether it contains the date.
    """
    union_mask = expr(" | ".join(days))
    membership_flags = {name: getbit(name, "day") == 1 for name in days}
    return (
        explode_months(df, *days)
        .filter(union_mask != 0)
        .withColumn("day", expr("explode(sequence(1, 31))"))
        .filter(getbit(union_mask, "day") == 1)
        .withColumns(membership_flags | {"date": make_date("year", "month", "day")})
    )


def explode_runs(months_df: DataFrame, mask_col: str) -> DataFrame:
    """Explode to one row per run of consecutive days in the month bitmask ``mask_col``.

    ``day`` is the first day of the run, and ``run`` is its bitmask.
    """
    mask = col(mask_col)
    # Adding a run's lowest bit propagates a carry through the run and clears it.
    run_cleared = mask + expr("shiftleft(1L, day)")
    return (
        months_df.withColumn(
            "_starts", mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
        )
        .withColumn("day", expr("explode(sequence(1, 31))"))
        .filter(getbit("_starts", "day") == 1)
        .withColumn("run", mask.bitwiseAND(bitwise_not(run_cleared)))
        .drop("_starts")
    )


def weekend_mask(first_of_month: Column) -> Column:
    """Return the bitmask of a month's Saturdays and Sundays; bits past month end may be set."""
    return call_function(
        "shiftright", lit(_WEEKEND_BITS), weekday_index(first_of_month)
    )
