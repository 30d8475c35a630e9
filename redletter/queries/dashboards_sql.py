"""DuckDB reference SQL for the exact dashboard queries."""

from redletter.queries.cleaning_sql import CLEANED_ROWS, MONTHLY_SUMMARY, date_parts_sql

DAYS_OF_COVERED_YEARS = f"""
SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE
           AS date
FROM (SELECT DISTINCT year FROM ({CLEANED_ROWS}))
"""

SUBTOTALS = f"""
SELECT year, type, locale, count(*) AS total, count(DISTINCT date) AS n_days,
       count(DISTINCT locale_name) AS n_places, count(*) FILTER (transferred) AS n_transferred
FROM ({CLEANED_ROWS}) GROUP BY CUBE (year, type, locale) HAVING count(*) > 0
"""

MONTHLY_SERIES = f"""
WITH summary AS ({MONTHLY_SUMMARY}), years AS (
    SELECT type, locale, unnest((SELECT list(DISTINCT year) FROM summary)) AS year
    FROM (SELECT DISTINCT type, locale FROM summary)
), filled AS (
    SELECT type, locale, year, month, coalesce(holiday_count, 0) AS holiday_count
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM years)
    LEFT JOIN summary USING (type, locale, year, month)
)
SELECT f.*,
       (sum(f.holiday_count) OVER (PARTITION BY f.type, f.locale, f.year ORDER BY f.month))::BIGINT
           AS year_to_date,
       p.holiday_count AS prior_year_count,
       (f.holiday_count - p.holiday_count) / nullif(p.holiday_count, 0) AS growth
FROM filled f
LEFT JOIN filled p ON (p.type, p.locale, p.year + 1, p.month) = (f.type, f.locale, f.year, f.month)
"""

TYPES_PER_PLACE_AND_YEAR = f"""
SELECT locale_name, year,
       count(*) FILTER (type = 'Holiday') AS n_holiday,
       count(*) FILTER (type = 'Event') AS n_event,
       count(*) FILTER (type = 'Additional') AS n_additional,
       count(*) FILTER (type = 'Transfer') AS n_transfer,
       count(*) FILTER (type = 'Bridge') AS n_bridge,
       count(*) FILTER (type = 'Work Day') AS n_work_day,
       count(*) - n_holiday - n_event - n_additional - n_transfer - n_bridge - n_work_day
           AS n_other,
       count(*) AS total
FROM ({CLEANED_ROWS}) GROUP BY locale_name, year
"""

WEEKDAY_SHARES = f"""
WITH cleaned AS ({CLEANED_ROWS}), grid AS (
    SELECT type, dayname(DATE '2024-01-01' + unnest(range(7))::INT) AS day_of_week, all_days
    FROM (SELECT type, count(*) AS all_days FROM cleaned GROUP BY type)
)
SELECT type, day_of_week, count(date) AS total, count(*) FILTER (transferred) AS n_transferred,
       count(date) / all_days AS share
FROM grid LEFT JOIN cleaned USING (type, day_of_week) GROUP BY type, day_of_week, all_days
"""

TOP_PLACES = f"""
SELECT year, locale,
       (row_number() OVER (PARTITION BY year, locale ORDER BY n_days DESC, total DESC, locale_name))
           ::INT AS position,
       locale_name, n_days, total
FROM (SELECT year, locale, locale_name, count(DISTINCT date) AS n_days, count(*) AS total
      FROM ({CLEANED_ROWS}) GROUP BY ALL)
QUALIFY position <= 10
"""

DAILY_TABLE = f"""
SELECT date, {date_parts_sql("date")}, isodow(date) > 5 AS is_weekend, count(row_no) AS total,
       count(*) FILTER (locale = 'National') AS n_national,
       count(*) FILTER (locale = 'Regional') AS n_regional,
       count(*) FILTER (locale = 'Local') AS n_local,
       count(DISTINCT locale_name) AS n_places
FROM ({DAYS_OF_COVERED_YEARS}) LEFT JOIN ({CLEANED_ROWS}) USING (date) GROUP BY date
"""
