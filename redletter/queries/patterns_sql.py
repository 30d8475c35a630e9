"""DuckDB reference SQL for the calendar pattern queries."""

from redletter.queries.cleaning_sql import CLEANED_ROWS, ENTRIES
from redletter.queries.quality_sql import NAME_WITHOUT_OFFSET

MISSING_YEARS = f"""
WITH years AS (
    SELECT locale_name, description, year, min(date) AS earliest, max(date) AS latest
    FROM ({CLEANED_ROWS}) WHERE type = 'Holiday' GROUP BY ALL
)
SELECT *
FROM (SELECT locale_name, description, year + 1 AS year, latest AS previous_date FROM years)
JOIN (SELECT locale_name, description, year - 1 AS year, earliest AS next_date FROM years)
    USING (locale_name, description, year)
ANTI JOIN years USING (locale_name, description, year)
"""

RECURRENCE_PATTERNS = f"""
SELECT locale_name, description, count(DISTINCT year)::INT AS n_years,
       min(year) AS first_year, max(year) AS last_year,
       CASE WHEN 5 * max(same_date) >= 4 * count(*) THEN 'fixed_date'
            WHEN 5 * max(same_weekday) >= 4 * count(*) THEN 'nth_weekday'
            ELSE 'movable' END AS pattern
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY locale_name, description, month, day(date)) AS same_date,
           count(*) OVER (
               PARTITION BY locale_name, description, month, isodow(date), (day(date) - 1) // 7
           ) AS same_weekday
    FROM (SELECT DISTINCT locale_name, description, date, year, month
          FROM ({CLEANED_ROWS}) WHERE type = 'Holiday')
)
GROUP BY locale_name, description HAVING n_years >= 3
"""

SPANS = f"""
SELECT locale_name, name, min(date) AS start_date, max(date) AS end_date,
       count(DISTINCT date)::INT AS n_days, count(*) AS n_rows
FROM (
    SELECT *, date - (dense_rank() OVER (PARTITION BY locale_name, name ORDER BY date))::INT AS run
    FROM (SELECT locale_name, {NAME_WITHOUT_OFFSET} AS name, date FROM ({CLEANED_ROWS}))
)
GROUP BY locale_name, name, run HAVING n_days >= 2
"""

OBSERVED_DATES = f"""
WITH entries AS ({ENTRIES})
SELECT h.date, h.locale_name, h.description, t.date AS observed_date,
       (t.date - h.date)::INT AS shift_days
FROM (SELECT * FROM entries WHERE transferred AND type <> 'Transfer') h
LEFT JOIN (SELECT * FROM entries WHERE type = 'Transfer') t
    ON t.locale_name = h.locale_name AND abs(t.date - h.date) BETWEEN 1 AND 45
    AND ends_with(' ' || t.description, ' ' || h.description)
QUALIFY row_number() OVER (
    PARTITION BY h.date, h.locale_name, h.description ORDER BY abs(t.date - h.date), t.date DESC
) = 1
"""
