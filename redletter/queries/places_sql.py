"""DuckDB reference SQL for the place hierarchy queries, computed at daily granularity."""

from redletter.queries.cleaning_sql import CLEANED_ROWS, standardise_sql
from redletter.queries.dashboards_sql import DAYS_OF_COVERED_YEARS

GRANTS_DAY_OFF = (
    "(type IN ('Holiday', 'Additional', 'Transfer', 'Bridge') AND NOT transferred)"
)

_ANCESTORS = f"""
WITH RECURSIVE chain(place_id, ancestor) AS (
    SELECT place_id, place_id FROM places
    UNION SELECT c.place_id, p.parent_id FROM chain c JOIN places p ON p.place_id = c.ancestor
)
SELECT c.place_id, c.ancestor, {standardise_sql("p.place_name")} AS locale_name
FROM chain c JOIN places p ON p.place_id = c.ancestor
"""

_DAY_OVERRIDES = f"""
SELECT place_id, date, bool_or({GRANTS_DAY_OFF}) AS is_off,
       bool_or({GRANTS_DAY_OFF} AND is_own) AS is_own_off, bool_or(type = 'Work Day') AS is_work
FROM (
    SELECT place_id, locale_name, place_id = ancestor AS is_own FROM ({_ANCESTORS})
    UNION ALL
    SELECT place_id, {standardise_sql("country_name")}, false
    FROM places JOIN countries USING (country_id)
) JOIN ({CLEANED_ROWS}) USING (locale_name)
GROUP BY place_id, date
"""

AREA_TOTALS = f"""
WITH ancestors AS ({_ANCESTORS}), members AS (
    SELECT a.ancestor AS place_id, own.locale_name, count(*) AS n_places,
           bool_or(a.ancestor = a.place_id) AS is_own
    FROM ancestors a JOIN ancestors own ON own.place_id = a.place_id AND own.ancestor = a.place_id
    GROUP BY ALL
)
SELECT place_id, sum(n_places)::BIGINT AS n_places,
       coalesce(sum(n_rows) FILTER (is_own), 0)::BIGINT AS own_rows,
       coalesce(sum(n_rows), 0)::BIGINT AS area_rows
FROM members
LEFT JOIN (SELECT locale_name, count(*) AS n_rows FROM ({CLEANED_ROWS}) GROUP BY ALL)
    USING (locale_name)
GROUP BY place_id
"""

DAYS_OFF = f"SELECT place_id, date, NOT is_own_off AS inherited FROM ({_DAY_OVERRIDES}) WHERE is_off"

WORKING_DAYS = f"""
WITH months AS (
    SELECT year(date)::INT AS year, month(date)::INT AS month,
           count(*) FILTER (isodow(date) <= 5) AS weekdays
    FROM ({DAYS_OF_COVERED_YEARS}) GROUP BY ALL
), marked AS (
    SELECT place_id, year(date) AS year, month(date) AS month,
           count(*) FILTER (is_off AND isodow(date) <= 5) AS n_off,
           count(*) FILTER (is_work AND NOT is_off AND isodow(date) > 5) AS n_made_up
    FROM ({_DAY_OVERRIDES}) GROUP BY ALL
)
SELECT place_id, year, month, coalesce(n_off, 0)::INT AS weekdays_off,
       coalesce(n_made_up, 0)::INT AS make_up_days,
       (weekdays - weekdays_off + make_up_days)::INT AS working_days
FROM (SELECT place_id, unnest((SELECT list(months) FROM months), recursive := true) FROM places)
LEFT JOIN marked USING (place_id, year, month)
"""

LONG_BREAKS = f"""
WITH marked AS ({_DAY_OVERRIDES}), nearby AS (
    SELECT DISTINCT place_id, date + unnest([-2, -1, 0, 1, 2]) AS date FROM marked WHERE is_off
), free AS (
    SELECT place_id, date, is_off,
           date - (row_number() OVER (PARTITION BY place_id ORDER BY date))::INT AS run
    FROM nearby LEFT JOIN marked USING (place_id, date)
    WHERE is_off OR (isodow(date) > 5 AND is_work IS NOT TRUE)
)
SELECT place_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
       (count(*) FILTER (is_off))::INT AS n_days_off
FROM free GROUP BY place_id, run HAVING count(*) >= 3
"""
