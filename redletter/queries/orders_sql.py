"""DuckDB reference SQL for the order queries."""

from redletter.queries.cleaning_sql import CLEANED_ROWS, is_missing_sql, standardise_sql
from redletter.queries.orders import HOME_COUNTRY
from redletter.queries.places_sql import GRANTS_DAY_OFF

_HOME_DAYS = f"""
SELECT date, bool_or({GRANTS_DAY_OFF}) AS is_off, bool_or(type = 'Work Day') AS is_work
FROM ({CLEANED_ROWS}) WHERE locale_name = '{HOME_COUNTRY}' GROUP BY date
"""

ORDERS_PER_MONTH = f"""
WITH complete AS (
    SELECT *, o_orderdate::DATE AS day,
           if({is_missing_sql("o_orderpriority")}, 'Unknown', o_orderpriority) AS filled_priority
    FROM orders
    WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL AND NOT {is_missing_sql("o_orderstatus")}
), firsts AS (
    SELECT * FROM complete
    QUALIFY o_orderkey = min(o_orderkey) OVER (PARTITION BY day, o_custkey, filled_priority)
)
SELECT year(day)::INT AS year, month(day)::INT AS month, monthname(day) AS month_name,
       {standardise_sql("o_orderstatus")} AS status, {standardise_sql("filled_priority")} AS priority,
       count(*) AS order_count
FROM firsts GROUP BY ALL
"""

DISTANCE_TO_DAYS_OFF = f"""
WITH days_off AS (SELECT date FROM ({_HOME_DAYS}) WHERE is_off)
SELECT o_orderkey, order_date,
       if(order_date IS NULL, NULL, order_date IN (SELECT date FROM days_off)) AS is_day_off,
       (order_date - (SELECT max(date) FROM days_off WHERE date <= order_date))::INT AS days_since,
       ((SELECT min(date) FROM days_off WHERE date >= order_date) - order_date)::INT AS days_until
FROM (SELECT o_orderkey, o_orderdate::DATE AS order_date FROM orders)
"""

WORKING_DAYS_TO_SHIP = f"""
WITH periods AS (
    SELECT o_orderkey, o_orderdate::DATE AS order_date, max(l_shipdate)::DATE AS last_ship_date
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
), working AS (
    SELECT date
    FROM (SELECT unnest(generate_series(min(order_date), max(last_ship_date), INTERVAL 1 DAY))::DATE
                     AS date
          FROM periods)
    LEFT JOIN ({_HOME_DAYS}) USING (date)
    WHERE is_off IS NOT TRUE AND (isodow(date) <= 5 OR is_work)
)
SELECT *, CASE WHEN last_ship_date >= order_date THEN (
              SELECT count(*) FROM working WHERE date > order_date AND date <= last_ship_date
          )::INT END AS working_days
FROM periods
"""
