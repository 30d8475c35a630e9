"""Parse missing-value markers and boolean flags in source data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, lower, when

# Strings that spreadsheets and DataFrame libraries write to CSV files for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Lowercase strings that parse as true.
TRUE_VALUES = ("true", "1")

_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


def is_missing_marker(column: str) -> Column:
    """Check whether a string column is a missing-value marker (case- and whitespace-sensitive)."""
    quoted_col = f"`{column}`"
    return expr(
        f"octet_length({quoted_col}) <= {_MAX_MARKER_LENGTH} AND {quoted_col} IN ({_MARKERS_SQL})"
    )


def marker_to_null(column: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return when(~is_missing_marker(column), col(column))


def marker_to_null_sql(column: str) -> str:
    """Return the SQL expression equivalent to ``marker_to_null``."""
    return f"IF({column} IN ({_MARKERS_SQL}), NULL, {column})"


def parse_flag(value: Column) -> Column:
    """Parse ``1`` and ``true`` (any case) as true; all else is false, even null and ``yes``."""
    return coalesce(lower(value.cast("string")).isin(*TRUE_VALUES), lit(False))
