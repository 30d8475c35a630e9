"""Data profiling for raw text columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, min_by, struct, when

from redletter.functions.text import standardise, strip
from redletter.functions.values import is_missing_marker
from redletter.sources.tables import literal_rows


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) of each ``raw`` value per ``column_name`` in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw")
    return unpivoted.groupBy("column_name", "raw").agg(count("*").alias("n"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing, padded and distinct value counts and the maximum length for each column.

    Values are counted first, so each distinct value is examined once.
    """
    raw, stripped = col("raw"), col("stripped")
    is_present = ~is_missing_marker("raw")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    placeholder_rows = literal_rows(
        df.sparkSession,
        [{"column_name": name, "n": 0} for name in columns],
        "column_name STRING, raw STRING, n BIGINT",
    )
    counts = value_counts(df, columns).union(placeholder_rows)
    return (
        counts.withColumn("stripped", strip(raw))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            count_rows_where(raw.isNull()).alias("n_null"),
            count_rows_where(~is_present).alias("n_marker"),
            count_rows_where(is_present & (stripped == "")).alias("n_blank"),
            count_rows_where((stripped != "") & (stripped != raw)).alias("n_padded"),
            count_if(is_present).alias("n_distinct"),
            F.max(when(is_present, length(raw))).alias("max_length"),
        )
    )


def find_merged_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find standardised values with multiple raw spellings, and the most frequent one for each."""
    raw = col("raw")
    non_missing = value_counts(df, columns).filter(~is_missing_marker("raw"))
    return (
        non_missing.groupBy("column_name", standardise(raw).alias("value"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n_rows"),
            min_by(raw, struct(-col("n"), raw)).alias("top_spelling"),
            F.max("n").alias("top_rows"),
        )
        .filter(col("n_spellings") > 1)
    )
