"""DuckDB reference SQL for the monthly forecast."""

from redletter.queries.cleaning_sql import MONTHLY_SUMMARY

MONTHLY_FORECAST = f"""
WITH summary AS ({MONTHLY_SUMMARY}), history AS (
    SELECT list(year) AS years
    FROM (SELECT year, year - row_number() OVER (ORDER BY year) AS run FROM summary GROUP BY year)
    GROUP BY run ORDER BY count(*) DESC, run DESC LIMIT 1
), series_years AS (
    SELECT DISTINCT type, locale, unnest((SELECT years FROM history)) AS year
    FROM summary s WHERE s.year IN (SELECT unnest(years) FROM history)
), filled AS (
    SELECT type, locale, year, month, coalesce(holiday_count, 0) AS n,
           regr_slope(coalesce(holiday_count, 0), year) OVER (PARTITION BY type, locale) AS slope
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM series_years)
    LEFT JOIN summary USING (type, locale, year, month)
), fitted AS (
    SELECT type, locale, max(year) + 1 AS next_year, month, avg(n) AS history_mean,
           avg(n) + if(count(*) > 1, min(slope), 0) * (max(year) + 1 - avg(year)) AS value
    FROM filled GROUP BY type, locale, month
)
SELECT type, locale, next_year AS year, month, history_mean,
       if(value < 0.000001, 0, value) AS forecast
FROM fitted
"""
