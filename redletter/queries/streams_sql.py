"""DuckDB reference SQL for the final output of streams that have no batch equivalent."""

from redletter.queries.corrections_sql import IS_VALID_CHANGE
from redletter.queries.deliveries_sql import FILE_CHECKS, RECORDS

LANDING_LEDGER = f"""
SELECT file_id, delivered_at, status, count(record_no) AS n_landed,
       count(date || type || locale || locale_name) AS n_complete
FROM source_files JOIN ({FILE_CHECKS}) USING (file_id) LEFT JOIN ({RECORDS}) USING (file_id)
GROUP BY ALL
"""

DAILY_FEED_QUALITY = f"""
SELECT coalesce(changed_at, received_at)::DATE AS day, count(*) AS n_messages,
       count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (NOT {IS_VALID_CHANGE}) AS n_invalid,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late
FROM calendar_changes GROUP BY 1
"""
