"""DuckDB reference SQL for the cleaning queries, plus fragments shared with other modules."""

from redletter.functions.values import MISSING_MARKERS

MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
RAW_COLUMNS_SQL = "date, type, locale, locale_name, description, transferred"
CLEANED_COLUMNS_SQL = f"{RAW_COLUMNS_SQL}, year, month, month_name, day_of_week"

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def is_missing_sql(expr: str) -> str:
    """Return a SQL predicate that checks for null or a missing-value marker."""
    return f"({expr} IS NULL OR {expr} IN {MISSING_MARKERS_SQL})"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def standardise_sql(expr: str) -> str:
    """Return SQL that strips and title-cases a value.

    DuckDB lacks full case mappings, so ß is handled explicitly.
    """
    segments = f"regexp_extract_all({strip_sql(expr)}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    title_case = "lambda run: if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])"
    return f"array_to_string(list_transform({segments}, {title_case}), '')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a year-month-day string to a date, or null if it is invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    )
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def parse_flag_sql(expr: str) -> str:
    """Return SQL that parses a boolean flag, treating null as false."""
    return f"coalesce(lower({expr}) IN ('true', '1'), false)"


def date_parts_sql(date_expr: str) -> str:
    """Return a select list that derives the four date parts."""
    return (
        f"year({date_expr})::INT AS year, month({date_expr})::INT AS month, "
        f"monthname({date_expr}) AS month_name, dayname({date_expr}) AS day_of_week"
    )


def complete_rows_sql(raw_table: str) -> str:
    """Return a query that drops rows missing a required value and fills in defaults."""
    return f"""
    SELECT * REPLACE (if({is_missing_sql("description")}, 'Unknown', description) AS description,
                      if({is_missing_sql("transferred")}, 'False', transferred) AS transferred)
    FROM {raw_table}
    WHERE NOT ({is_missing_sql("date")} OR {is_missing_sql("type")}
               OR {is_missing_sql("locale")} OR {is_missing_sql("locale_name")})
    """


def cleaned_values_sql(subquery: str) -> str:
    """Return a query that converts types, standardises text and drops rows with invalid dates."""
    return f"""
    SELECT * EXCLUDE (day) REPLACE (
               day AS date,
               {standardise_sql("type")} AS type,
               {standardise_sql("locale")} AS locale,
               {standardise_sql("locale_name")} AS locale_name,
               {standardise_sql("description")} AS description,
               {parse_flag_sql("transferred")} AS transferred),
           {date_parts_sql("day")}
    FROM (SELECT *, {parse_date_sql("date")} AS day FROM ({subquery}))
    WHERE day IS NOT NULL
    """


def cleaned_rows_sql(raw_table: str, order_by: str) -> str:
    """Return a query that applies all cleaning rules to a raw table."""
    return cleaned_values_sql(f"""
    SELECT * FROM ({complete_rows_sql(raw_table)})
    QUALIFY row_number() OVER (PARTITION BY date, description, locale_name ORDER BY {order_by}) = 1
    """)


def monthly_summary_sql(cleaned_table: str) -> str:
    """Return a query that aggregates a cleaned table into the monthly summary."""
    return f"""
    SELECT year, month, month_name, type, locale, count(*) AS holiday_count
    FROM {cleaned_table} GROUP BY ALL ORDER BY year, month, type, locale
    """


COMPLETE_ROWS = complete_rows_sql("holiday_events")
CLEANED_ROWS = cleaned_rows_sql("holiday_events", "row_no")
CLEANED_CALENDAR = f"SELECT {CLEANED_COLUMNS_SQL} FROM ({CLEANED_ROWS})"
MONTHLY_SUMMARY = monthly_summary_sql(f"({CLEANED_ROWS})")

DEDUPLICATED_ROWS = """
SELECT * FROM holiday_events
QUALIFY row_number() OVER (PARTITION BY date, description, locale_name ORDER BY row_no) = 1
"""

TYPED_ROWS = f"""
SELECT row_no, day AS date, day::VARCHAR AS date_text, {date_parts_sql("day")},
       {parse_flag_sql("transferred")} AS transferred
FROM (SELECT *, {parse_date_sql("date")} AS day FROM holiday_events)
WHERE day IS NOT NULL
"""

STANDARDISED_TEXT = f"""
SELECT row_no, {standardise_sql("type")} AS type, {standardise_sql("locale")} AS locale,
       {standardise_sql("locale_name")} AS locale_name, {standardise_sql("description")} AS description
FROM holiday_events
"""

CSV_RECORDS = rf"""
SELECT array_to_string(list_transform(
           [date::VARCHAR, type, locale, locale_name, description, if(transferred, 'True', 'False'),
            year::VARCHAR, month::VARCHAR, month_name, day_of_week],
           lambda v: if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', v)
       ), ',') AS record
FROM ({CLEANED_ROWS})
"""

_ROW_OUTCOMES = f"""
SELECT raw.*,
       CASE WHEN first_row_no IS NULL THEN 'missing'
            WHEN first_row_no < row_no THEN 'duplicate'
            WHEN {parse_date_sql("date")} IS NULL THEN 'bad_date'
            ELSE 'kept' END AS fate,
       nullif(first_row_no, row_no) AS displaced_by
FROM holiday_events raw
LEFT JOIN (
    SELECT row_no, min(row_no) OVER (PARTITION BY date, description, locale_name) AS first_row_no
    FROM ({COMPLETE_ROWS})
) USING (row_no)
"""

ROW_AUDIT_COUNTS = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (fate = 'missing') AS dropped_missing,
       count(*) FILTER (fate = 'duplicate') AS dropped_duplicate,
       count(*) FILTER (fate = 'bad_date') AS dropped_bad_date,
       count(*) FILTER (fate = 'kept') AS rows_cleaned,
       count(*) FILTER (fate = 'kept' AND {is_missing_sql("description")}) AS filled_description,
       count(*) FILTER (fate = 'kept' AND {is_missing_sql("transferred")}) AS filled_transferred,
       (SELECT count(*) FROM ({MONTHLY_SUMMARY})) AS summary_rows
FROM ({_ROW_OUTCOMES})
"""

REJECTED_ROWS = f"""
SELECT row_no, fate AS reason, displaced_by AS first_row_no, {RAW_COLUMNS_SQL}
FROM ({_ROW_OUTCOMES}) WHERE fate <> 'kept'
"""

ENTRIES = f"""
SELECT {RAW_COLUMNS_SQL}, row_no, count(*) OVER entry AS n_rows
FROM ({CLEANED_ROWS})
WINDOW entry AS (PARTITION BY date, locale_name, description)
QUALIFY row_no = min(row_no) OVER entry
"""
