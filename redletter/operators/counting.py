"""Monthly summaries and ranked counts for any cleaned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, desc, explode

from redletter.functions.planning import constant_array


def count_by_month(
    cleaned_df: DataFrame, group_cols: Sequence[str], count_as: str
) -> DataFrame:
    """Count rows by month and ``group_cols``, omitting empty groups and rows with a null key."""
    group_key = ["year", "month", "month_name", *group_cols]
    # A null filter on the grouping columns would be pushed down and re-evaluate their cleaning.
    non_null_count = call_function("count", *group_key).alias(count_as)
    return cleaned_df.groupBy(*group_key).agg(non_null_count).filter(col(count_as) > 0)


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of ``column`` as ``total``. Nulls form one group."""
    return df.groupBy(column).agg(count("*").alias("total"))


def count_by_descending(df: DataFrame, column: str) -> DataFrame:
    """Return ``count_by`` sorted by ``total`` descending, then by ``column`` ascending."""
    return count_by(df, column).orderBy(desc("total"), column)


def collect_distinct_years(df: DataFrame) -> list[int]:
    """Collect the sorted distinct ``year`` values. Four-digit years limit this to 9,999 rows."""
    return sorted(row.year for row in df.select("year").distinct().collect())


def explode_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Repeat each row once per value in ``years``, adding that value as a ``year`` column."""
    return df.withColumn("year", explode(constant_array(years, "INT")))
