"""A cleaning pipeline and its individual steps, for any table with a date column."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from redletter.functions.dates import date_parts, parse_date
from redletter.functions.planning import with_pushdown_barrier
from redletter.functions.text import standardise
from redletter.functions.values import is_missing_marker, marker_to_null, parse_flag
from redletter.operators.duplicates import keep_first


@dataclass(frozen=True)
class CleaningRules:
    """Column-level cleaning configuration. Unlisted columns pass through unchanged.

    Attributes:
        date: The date column. Rows with an unparseable date are dropped.
        required: Required columns. Rows missing a value in any of them are dropped.
        duplicate_key: Deduplication key columns, compared on their raw values.
        order: A unique, non-null sort key. The duplicate with the lowest value is kept.
        defaults: Fill values for missing data, keyed by column name.
        flags: Columns to parse as booleans.
        text: Columns to trim and title-case.
    """

    date: str
    required: Sequence[str]
    duplicate_key: Sequence[str]
    order: Sequence[str]
    defaults: Mapping[str, object] = field(default_factory=dict)
    flags: Sequence[str] = ()
    text: Sequence[str] = ()


def clean(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Handle missing values, deduplicate, convert types and standardise text, with one shuffle.

    Step order matters. Defaults are filled first, so a missing value and its default count as the
    same key. Deduplication compares raw text, so rows that differ only in formatting are kept and
    may be identical after standardisation.
    """
    deduplicated_df = keep_first(
        handle_missing(rows, rules), rules.duplicate_key, rules.order
    )
    return clean_values(deduplicated_df, rules)


def handle_missing(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop rows missing a required value and fill other missing values with their defaults."""
    return fill_defaults(rows.filter(all_present(rows, rules.required)), rules.defaults)


def clean_values(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Convert types and standardise text. Runs after missing-value handling and deduplication."""
    cleaned_df = standardise_columns(
        convert_types(rows, rules.date, rules.flags), rules.text
    )
    # Mark these columns non-nullable, or a join on one would evaluate it again for the null check.
    non_null_columns = [
        name for name in rules.text if name in (*rules.required, *rules.defaults)
    ]
    return cleaned_df.fillna("", non_null_columns)


def all_present(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null predicate that is true if no given column is null or a missing marker."""
    conditions = [col(name).isNotNull() for name in columns]
    conditions += [
        ~is_missing_marker(name) for name in columns if _is_string_column(rows, name)
    ]
    return reduce(and_, conditions, lit(True))


def markers_to_null(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing markers with null in the given string columns (all by default)."""
    columns = rows.columns if columns is None else columns
    return rows.withColumns({name: _value_or_null(rows, name) for name in columns})


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls and missing markers with each column's default."""
    return rows.withColumns(
        {
            name: coalesce(_value_or_null(rows, name), lit(value))
            for name, value in defaults.items()
        }
    )


def to_date_column(rows: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column to a date. Unparseable strings become null."""
    return (
        parse_date(col(column))
        if _is_string_column(rows, column)
        else col(column).cast("date")
    )


def convert_types(rows: DataFrame, date: str, flags: Sequence[str] = ()) -> DataFrame:
    """Parse the date and flag columns, drop rows without a valid date and add date part columns."""
    valid_df = rows.withColumn(
        date, with_pushdown_barrier(to_date_column(rows, date))
    ).filter(col(date).isNotNull())
    parsed_flags = {name: parse_flag(col(name)) for name in flags}
    return valid_df.withColumns(parsed_flags | date_parts(col(date)))


def standardise_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and title-case the given columns."""
    return rows.withColumns(
        {name: standardise(col(name).cast("string")) for name in columns}
    )


def _is_string_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, StringType)


def _value_or_null(rows: DataFrame, column: str) -> Column:
    return marker_to_null(column) if _is_string_column(rows, column) else col(column)
