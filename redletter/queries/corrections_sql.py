"""DuckDB reference SQL for the queries that apply corrections from the change feed."""

from redletter.queries.cleaning_sql import (
    ENTRIES,
    RAW_COLUMNS_SQL,
    cleaned_values_sql,
    is_missing_sql,
    parse_date_sql,
    date_parts_sql,
)
from redletter.queries.corrections import MID_YEAR
from redletter.queries.deliveries_sql import APPENDED_ROWS
from redletter.queries.warehouse_sql import reports_sql

IS_VALID_CHANGE = f"""coalesce(
    changed_at IS NOT NULL AND {parse_date_sql("date")} IS NOT NULL AND NOT {is_missing_sql("locale_name")}
    AND (op = 'delete' OR (op = 'upsert' AND NOT {is_missing_sql("type")} AND NOT {is_missing_sql("locale")})),
    false)"""

_VALID_CHANGES = cleaned_values_sql(f"""
SELECT DISTINCT * REPLACE (if({is_missing_sql("description")}, 'Unknown', description) AS description)
FROM calendar_changes WHERE {IS_VALID_CHANGE}
""")

_EVENTS = f"""
SELECT {RAW_COLUMNS_SQL}, 'upsert' AS op, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id
FROM ({ENTRIES})
UNION ALL SELECT {RAW_COLUMNS_SQL}, op, changed_at, change_id FROM ({_VALID_CHANGES})
"""

_ENTRY_WINDOW = "PARTITION BY date, locale_name, description ORDER BY changed_at NULLS FIRST, change_id"

CORRECTED_ENTRIES = f"""
SELECT {RAW_COLUMNS_SQL}, change_id FROM ({_EVENTS})
QUALIFY lead(op) OVER ({_ENTRY_WINDOW}) IS NULL AND op = 'upsert'
"""

SUMMARY_BEFORE_AND_AFTER = f"""
SELECT year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
       type, locale, count(*) FILTER (was) AS old_count, count(*) FILTER (NOT was) AS holiday_count
FROM (SELECT {RAW_COLUMNS_SQL}, true AS was FROM ({ENTRIES})
      UNION ALL SELECT {RAW_COLUMNS_SQL}, false FROM ({CORRECTED_ENTRIES}))
GROUP BY ALL
"""

DIFFERENCES = f"""
SELECT date, locale_name, description,
       CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'altered' END
           AS difference,
       o.type AS old_type, o.locale AS old_locale, o.transferred AS old_transferred,
       n.type AS new_type, n.locale AS new_locale, n.transferred AS new_transferred
FROM ({ENTRIES}) o FULL JOIN ({CORRECTED_ENTRIES}) n USING (date, locale_name, description)
WHERE (o.type, o.locale, o.transferred) IS DISTINCT FROM (n.type, n.locale, n.transferred)
"""

VERSIONS = f"""
WITH states AS (
    SELECT *, if(op = 'upsert', [type, locale, transferred::VARCHAR], NULL) AS state
    FROM ({_EVENTS})
), effective AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER ({_ENTRY_WINDOW})
), closed AS (
    SELECT *, lead(changed_at) OVER ({_ENTRY_WINDOW}) AS valid_to FROM effective
)
SELECT {RAW_COLUMNS_SQL}, (row_number() OVER ({_ENTRY_WINDOW}))::INT AS version_no,
       changed_at AS valid_from, valid_to
FROM closed WHERE op = 'upsert'
"""

VERSIONS_AT_MID_YEAR = f"""
SELECT * FROM ({VERSIONS})
WHERE coalesce(valid_from <= '{MID_YEAR}', true) AND coalesce(valid_to > '{MID_YEAR}', true)
"""

UPDATED_ENTRIES = f"""
SELECT {RAW_COLUMNS_SQL}, {date_parts_sql("date")}
FROM (({_EVENTS}) UNION ALL BY NAME SELECT {RAW_COLUMNS_SQL}, 'upsert' AS op, file_id, record_no
                                    FROM ({APPENDED_ROWS}))
QUALIFY op = 'upsert' AND 1 = row_number() OVER (
    PARTITION BY date, locale_name, description
    ORDER BY changed_at DESC NULLS LAST, change_id DESC, file_id NULLS FIRST, record_no
)
"""

REPORTS_AFTER_UPDATES = (
    f"SELECT *, total AS summary_total FROM ({reports_sql(UPDATED_ENTRIES)})"
)
