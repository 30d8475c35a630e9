"""DuckDB reference SQL for the queries on delivered files."""

from redletter.model import RAW_COLUMNS
from redletter.queries.cleaning_sql import (
    MISSING_MARKERS_SQL,
    RAW_COLUMNS_SQL,
    CLEANED_COLUMNS_SQL,
    cleaned_rows_sql,
    complete_rows_sql,
    parse_date_sql,
)
from redletter.queries.warehouse_sql import reports_sql

_QUOTED = r'"((?:[^"]|"")*)"'
_FIELD = rf'(?:{_QUOTED})?(?:[^",\r\n][^,\r\n]*)?'

_PARSED_FILES = rf"""
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{{feff}}', '') || chr(10) AS body FROM source_files
), cut AS (
    SELECT file_id,
           regexp_full_match(body, '(?:{_FIELD}[,\r\n])*') AS closed,
           list_transform(
               list_filter(regexp_extract_all(body, '({_FIELD}(?:,{_FIELD})*)[\r\n]', 1),
                           lambda line: NOT regexp_full_match(line, '[ \t]*')),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '({_FIELD}),', 1),
                   lambda field: replace(regexp_extract(field, '^{_QUOTED}', 1), '""', '"')
                                 || regexp_replace(field, '^{_QUOTED}', ''))) AS lines
    FROM texts
)
SELECT file_id, lines[1] AS header, lines[2:] AS records,
       CASE WHEN NOT closed THEN 'open_quote'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN NOT list_has_all(lines[1], {list(RAW_COLUMNS)}) THEN 'missing_column'
            WHEN list_max(list_transform(lines, lambda line: len(line))) > len(lines[1])
                THEN 'long_record'
            ELSE 'ok' END AS status
FROM cut
"""

FILE_DIGESTS = """
SELECT file_id, file_name, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM source_files
"""

FILE_CHECKS = f"""
SELECT file_id, status,
       if(status = 'ok', len(records), NULL) AS n_records,
       if(status = 'ok', len(list_filter(records, lambda r: len(r) < len(header))), NULL)
           AS n_short,
       if(status = 'ok', len(header) - 6, NULL)::INT AS n_extra_columns
FROM ({_PARSED_FILES})
"""

_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in RAW_COLUMNS
)
_MARKERS_TO_NULL = ", ".join(
    f"if({name} IN {MISSING_MARKERS_SQL}, NULL, {name}) AS {name}"
    for name in RAW_COLUMNS
)

RECORDS = f"""
SELECT file_id, record_no, {_MARKERS_TO_NULL}
FROM (
    SELECT file_id, record_no, {_FIELDS_BY_HEADER}
    FROM (
        SELECT file_id, header, unnest(records) AS fields,
               generate_subscripts(records, 1) AS record_no
        FROM ({_PARSED_FILES}) WHERE status = 'ok'
    )
)
"""

CLEANED_RECORDS = cleaned_rows_sql(f"({RECORDS})", "file_id, record_no")

FILE_AUDIT_COUNTS = f"""
WITH fates AS (
    SELECT file_id,
           CASE WHEN first_value(file_id) OVER copies < file_id THEN 'earlier'
                WHEN row_number() OVER copies > 1 THEN 'in_file'
                WHEN {parse_date_sql("date")} IS NULL THEN 'bad_date'
                ELSE 'kept' END AS fate
    FROM ({complete_rows_sql(f"({RECORDS})")})
    WINDOW copies AS (PARTITION BY date, description, locale_name ORDER BY file_id, record_no)
)
SELECT file_id, n_records, n_records - count(fate) AS dropped_missing,
       count(*) FILTER (fate = 'in_file') AS duplicate_in_file,
       count(*) FILTER (fate = 'earlier') AS duplicate_of_earlier,
       count(*) FILTER (fate = 'bad_date') AS dropped_bad_date,
       count(*) FILTER (fate = 'kept') AS kept
FROM ({FILE_CHECKS}) LEFT JOIN fates USING (file_id)
WHERE status = 'ok'
GROUP BY file_id, n_records
"""

REPORTS_FROM_FILES = reports_sql(CLEANED_RECORDS)

_ROWS_THEN_RECORDS = f"""(
    SELECT row_no, NULL AS file_id, NULL AS record_no, {RAW_COLUMNS_SQL} FROM holiday_events
    UNION ALL SELECT NULL, file_id, record_no, {RAW_COLUMNS_SQL} FROM ({RECORDS})
)"""

APPENDED_ROWS = f"""
SELECT file_id, record_no, {CLEANED_COLUMNS_SQL}
FROM ({cleaned_rows_sql(_ROWS_THEN_RECORDS, "row_no NULLS LAST, file_id, record_no")})
WHERE file_id IS NOT NULL
"""
