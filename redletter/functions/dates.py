"""Date parsing and date part expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_replace,
    unix_date,
    when,
    year,
)

from redletter.functions.planning import constant_array
from redletter.functions.text import strip

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Other unambiguous date formats, each mapped to the regex replacement that gives year-month-day.
_OTHER_DATE_FORMS = {
    r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z": "$1-$2-$3",
    r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z": "$3-$2-$1",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
}
_TIME_OF_DAY = r"(?s)[ T].*"


def parse_date(text: Column) -> Column:
    """Strictly parse year-month-day with a four-digit year, returning null for invalid input.

    The regex guards the cast, which alone would accept ``2020``, padding and trailing times.
    """
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def recover_date(text: Column) -> Column:
    """Parse a date leniently, accepting padding, a trailing time, 2020/3/2, 2.3.2020 or 20200302.

    Invalid dates return null; they are never rolled over, and month and day are never swapped.
    """
    date_text = regexp_replace(strip(text), _TIME_OF_DAY, "")
    for pattern, replacement in _OTHER_DATE_FORMS.items():
        date_text = regexp_replace(date_text, pattern, replacement)
    return parse_date(date_text)


def month_name(month: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return element_at(constant_array(MONTH_NAMES), month)


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for a weekday index from 0 (Monday) to 6."""
    return get(constant_array(WEEKDAY_NAMES), weekday)


def weekday_index(date: Column) -> Column:
    """Compute the weekday from 0 (Monday) to 6 arithmetically; the Unix epoch was a Thursday."""
    return pmod(unix_date(date) + THURSDAY, 7)


def is_weekend(date: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday_index(date) >= SATURDAY


def date_parts(date: Column) -> dict[str, Column]:
    """Return the year, month, month_name and day_of_week columns that reports group by."""
    return {
        "year": year(date),
        "month": F.month(date),
        "month_name": month_name(F.month(date)),
        "day_of_week": weekday_name(weekday_index(date)),
    }


def weekdays_through(date: Column) -> Column:
    """Return a cumulative Monday-to-Friday count; subtract two to count weekdays between dates."""
    weekday = weekday_index(date)
    weeks = floor((unix_date(date) - weekday) / 7)
    return weeks * 5 + least(weekday, lit(FRIDAY))
