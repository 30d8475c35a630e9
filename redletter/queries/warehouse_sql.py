"""DuckDB reference SQL for the warehouse queries."""

from redletter.model import TEXT_COLUMNS
from redletter.queries.cleaning_sql import (
    CLEANED_CALENDAR,
    MISSING_MARKERS_SQL,
    MONTHLY_SUMMARY,
)


def loaded_rows_sql(
    processed_sql: str, text_columns: tuple[str, ...] = TEXT_COLUMNS
) -> str:
    """Build SQL for a processed table after loading, with missing-value markers read as null."""
    replacements = ", ".join(
        f"if({name} IN {MISSING_MARKERS_SQL}, NULL, {name}) AS {name}"
        for name in text_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({processed_sql})"


def reports_sql(cleaned_sql: str) -> str:
    """Build SQL for the four reports on a cleaned table as loaded into the warehouse."""
    return f"""
    WITH loaded AS ({loaded_rows_sql(cleaned_sql)})
    SELECT 'by_type' AS report, type AS label, count(*) AS total FROM loaded GROUP BY type
    UNION ALL SELECT 'by_locale', locale, count(*) FROM loaded GROUP BY locale
    UNION ALL SELECT 'by_year', year::VARCHAR, count(*) FROM loaded GROUP BY year
    UNION ALL (
        SELECT 'top_months', month_name, count(*) FROM loaded
        GROUP BY month_name ORDER BY count(*) DESC, month_name LIMIT 5
    )
    """


LOADED_ROWS = loaded_rows_sql(CLEANED_CALENDAR)

TABLE_SIZES = f"""
SELECT 'holidays_cleaned' AS table_name, count(*) AS row_count FROM ({CLEANED_CALENDAR})
UNION ALL SELECT 'holidays_summary', count(*) FROM ({MONTHLY_SUMMARY})
"""

RECONCILED_TOTALS = f"""
SELECT year, locale, count(date) AS total, count(DISTINCT date) AS n_days,
       count(*) FILTER (transferred) AS n_transferred, count(holiday_count) AS summary_rows,
       coalesce(sum(holiday_count), 0)::BIGINT AS summary_total
FROM (({LOADED_ROWS}) UNION ALL BY NAME ({loaded_rows_sql(MONTHLY_SUMMARY, ("type", "locale"))}))
GROUP BY year, locale
"""

TOTALS_BY_TYPE = f"""
SELECT type, count(*) AS total FROM ({LOADED_ROWS}) GROUP BY type ORDER BY total DESC
"""

TOTALS_BY_LOCALE = f"""
SELECT locale, count(*) AS total FROM ({LOADED_ROWS}) GROUP BY locale ORDER BY total DESC
"""

TOTALS_BY_YEAR = (
    f"SELECT year, count(*) AS total FROM ({LOADED_ROWS}) GROUP BY year ORDER BY year"
)

BUSIEST_MONTHS = f"""
SELECT month_name, count(*) AS total FROM ({LOADED_ROWS})
GROUP BY month_name ORDER BY total DESC, month_name LIMIT 5
"""
