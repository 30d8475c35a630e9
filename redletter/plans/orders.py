"""Apply the calendar and its cleaning rules to a large orders table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from redletter.functions.dates import is_weekend, weekdays_through
from redletter.operators.cleaning import CleaningRules, clean
from redletter.operators.counting import count_by_month
from redletter.operators.skew import broadcast_if_small
from redletter.plans.places import grants_day_off
from redletter.sources.scratch import materialise

ORDER_RULES = CleaningRules(
    date="order_date",
    required=("order_date", "o_custkey", "status"),
    duplicate_key=("order_date", "o_custkey", "priority"),
    order=("o_orderkey",),
    defaults={"priority": "Unknown"},
    text=("status", "priority"),
)


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Clean orders with the calendar pipeline and count them by month, status and priority."""
    projected = orders.select(
        "o_orderkey",
        "o_custkey",
        _order_date(),
        col("o_orderstatus").alias("status"),
        col("o_orderpriority").alias("priority"),
    )
    return count_by_month(
        clean(projected, ORDER_RULES), ["status", "priority"], "order_count"
    )


def distance_to_days_off(
    orders: DataFrame, cleaned: DataFrame, country: str
) -> DataFrame:
    """Flag orders placed on a day off, and count the days since the last and until the next one."""
    order_date = col("order_date")
    facts = col("facts")
    dated_orders = orders.select("o_orderkey", _order_date())
    days_since = datediff(order_date, facts["previous_off"])
    return (
        _DayLookup(cleaned, country)
        .attach(dated_orders, "order_date", "facts")
        .select(
            "o_orderkey",
            order_date,
            when(order_date.isNotNull(), days_since.eqNullSafe(0)).alias("is_day_off"),
            days_since.alias("days_since"),
            datediff(facts["next_off"], order_date).alias("days_until"),
        )
    )


def working_days_to_ship(
    orders: DataFrame, line_items: DataFrame, cleaned: DataFrame, country: str
) -> DataFrame:
    """Count the working days after each order date, up to and including its last ship date.

    Subtracts the cumulative counts at the two dates, which avoids exploding date ranges.
    """
    shipments = line_items.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        F.max("l_shipdate").cast("date").alias("last_ship_date")
    )
    periods = orders.select("o_orderkey", _order_date()).join(
        shipments, "o_orderkey", "left"
    )
    lookup = _DayLookup(cleaned, country)
    with_start = lookup.attach(periods, "order_date", "start")
    with_start_and_end = lookup.attach(with_start, "last_ship_date", "end")

    def working_days_through(date: Column, facts_column: str) -> Column:
        return weekdays_through(date) + zeroifnull(
            col(facts_column)["working_days_gained"]
        )

    order_date = col("order_date")
    ship_date = col("last_ship_date")
    elapsed = working_days_through(ship_date, "end") - working_days_through(
        order_date, "start"
    )
    working_days = when(ship_date >= order_date, elapsed).cast("int")
    return with_start_and_end.select(
        *periods.columns, working_days.alias("working_days")
    )


class _DayLookup:
    """Daily lookup table from the day before a place's first entry to the day after its last.

    Dates have four-digit years, so the table has fewer than 3.7 million small rows regardless of
    calendar size and can usually be broadcast. Out-of-range dates are clamped to the nearest bound.
    """

    def __init__(self, cleaned: DataFrame, locale_name: str):
        overrides = materialise(_get_day_overrides(cleaned, locale_name), "marked-days")
        first, last = overrides.agg(
            unix_date(F.min("date")), unix_date(F.max("date"))
        ).first()
        self._first, self._last = (0, 0) if first is None else (first - 1, last + 1)
        self._days = _build_daily_facts(overrides)

    def attach(self, df: DataFrame, date: str, output_column: str) -> DataFrame:
        """Add a struct of ``previous_off``, ``next_off`` and ``working_days_gained`` by date."""
        clamped_day = least(
            greatest(unix_date(date), lit(self._first)), lit(self._last)
        )
        lookup = self._days.withColumnRenamed("facts", output_column)
        lookup = broadcast_if_small(lookup, self._last - self._first + 1)
        return df.withColumn("day", clamped_day).join(lookup, "day", "left").drop("day")


def _order_date() -> Column:
    return col("o_orderdate").cast("date").alias("order_date")


def _get_day_overrides(cleaned: DataFrame, locale_name: str) -> DataFrame:
    """Return the place's distinct days off and working weekend days."""
    is_working_weekend = (col("type") == "Work Day") & is_weekend(col("date"))
    overrides = cleaned.filter(
        (col("locale_name") == locale_name) & (grants_day_off() | is_working_weekend)
    )
    return overrides.groupBy("locale_name", "date").agg(
        bool_or(grants_day_off()).alias("is_off")
    )


def _build_daily_facts(overrides: DataFrame) -> DataFrame:
    date, day = col("date"), col("day")
    date_window = Window.partitionBy("locale_name").orderBy(date)
    working_day_delta = when(~col("is_off"), 1).when(is_weekend(date), 0).otherwise(-1)
    intervals = overrides.withColumn("off", when(col("is_off"), date)).select(
        unix_date(date).alias("start"),
        unix_date(coalesce(lead(date).over(date_window) - 1, date + 1)).alias("end"),
        lag(date).over(date_window).isNull().cast("int").alias("days_ahead"),
        "off",
        F.max("off").over(date_window).alias("previous_off"),
        expr("lead(off) IGNORE NULLS").over(date_window).alias("later_off"),
        F.sum(working_day_delta).over(date_window).alias("gained"),
    )
    start = col("start")
    facts = struct(
        when(day >= start, col("previous_off")).alias("previous_off"),
        coalesce(when(day <= start, col("off")), "later_off").alias("next_off"),
        when(day >= start, col("gained")).alias("working_days_gained"),
    )
    days = intervals.withColumn(
        "day", explode(sequence(start - col("days_ahead"), "end"))
    )
    return days.select(day, facts.alias("facts"))
