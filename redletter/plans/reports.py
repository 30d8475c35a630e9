"""The four standard reports on the cleaned table."""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    row_number,
    when,
    zeroifnull,
)

from redletter.operators.counting import count_by, count_by_descending

REPORTED_COLUMNS = {
    "by_type": "type",
    "by_locale": "locale",
    "by_year": "year",
    "top_months": "month_name",
}
TOP_MONTHS = 5

# Compares the two warehouse tables; after a correct load, total equals summary_total in every row.
RECONCILIATION_SQL = """
WITH cleaned AS (
    SELECT year, locale, count(*) AS total, count(DISTINCT date) AS n_days,
           count_if(transferred) AS n_transferred
    FROM holidays_cleaned
    GROUP BY year, locale
), summary AS (
    SELECT year, locale, count(*) AS summary_rows, sum(holiday_count) AS summary_total
    FROM holidays_summary
    GROUP BY year, locale
)
SELECT coalesce(c.year, s.year) AS year,
       coalesce(c.locale, s.locale) AS locale,
       coalesce(total, 0) AS total,
       coalesce(n_days, 0) AS n_days,
       coalesce(n_transferred, 0) AS n_transferred,
       coalesce(summary_rows, 0) AS summary_rows,
       coalesce(summary_total, 0) AS summary_total
FROM cleaned c
FULL JOIN summary s ON c.year = s.year AND c.locale IS NOT DISTINCT FROM s.locale
"""


def by_type(cleaned_df: DataFrame) -> DataFrame:
    """Count rows per type, sorted by descending count."""
    return count_by_descending(cleaned_df, "type")


def by_locale(cleaned_df: DataFrame) -> DataFrame:
    """Count rows per locale (national, regional or local), sorted by descending count."""
    return count_by_descending(cleaned_df, "locale")


def by_year(cleaned_df: DataFrame) -> DataFrame:
    """Count rows per year, sorted by ascending year."""
    return count_by(cleaned_df, "year").orderBy("year")


def top_months(cleaned_df: DataFrame, limit: int = TOP_MONTHS) -> DataFrame:
    """Return the months with the most rows across all years, breaking ties alphabetically."""
    return count_by_descending(cleaned_df, "month_name").limit(limit)


def build_all_reports(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Build all four reports in one scan, as unordered rows of ``report``, ``label`` and ``total``.

    Counts rows by default. Pass ``weight_col`` to sum that column instead, which produces the same
    reports from the summary table.
    """
    columns = list(REPORTED_COLUMNS.values())
    report_name = coalesce(
        *[when(grouping(c) == 0, n) for n, c in REPORTED_COLUMNS.items()]
    )
    total = F.sum(weight_col) if weight_col else count("*")
    grouped = df.groupingSets([[column] for column in columns], *columns)
    totals_df = grouped.agg(report_name.alias("report"), total.alias("total"))
    label = coalesce(*[col(column).cast("string") for column in columns]).alias("label")

    # Only month rows share a window partition, so the top-N filter does not affect other reports.
    rank_window = Window.partitionBy("report", "type", "locale", "year")
    rank = row_number().over(rank_window.orderBy(desc("total"), "month_name"))
    ranked_df = totals_df.withColumn("rank", rank).filter(col("rank") <= TOP_MONTHS)
    return ranked_df.select("report", label, "total")


def sort_reports(reports_df: DataFrame) -> DataFrame:
    """Sort ``build_all_reports`` output: ``by_year`` by year, other reports by descending total."""
    year = when(col("report") == "by_year", col("label").try_cast("bigint"))
    return reports_df.orderBy("report", year.otherwise(-col("total")), "label")


def print_reports(reports_df: DataFrame) -> None:
    """Print ``build_all_reports`` output grouped by report, fetching one partition at a time."""
    for name, rows in groupby(
        sort_reports(reports_df).toLocalIterator(), attrgetter("report")
    ):
        print(name)
        for row in rows:
            print(f"{row.total:>14}  {'(missing)' if row.label is None else row.label}")


def reconcile_reports(cleaned_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Build the reports from both tables; each ``summary_total`` should equal its ``total``."""
    summary_reports_df = build_all_reports(
        summary_df, "holiday_count"
    ).withColumnRenamed("total", "summary_total")
    combined_df = build_all_reports(cleaned_df).unionByName(
        summary_reports_df, allowMissingColumns=True
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("total", "summary_total")
    ]
    return combined_df.groupBy("report", "label").agg(*totals)
