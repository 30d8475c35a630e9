"""Brute-force DuckDB reference SQL for the data quality queries."""

from redletter.queries.cleaning_sql import (
    CLEANED_ROWS,
    COMPLETE_ROWS,
    MISSING_MARKERS_SQL,
    REJECTED_ROWS,
    RAW_COLUMNS_SQL,
    is_missing_sql,
    parse_date_sql,
    parse_flag_sql,
    standardise_sql,
    strip_sql,
)

NAME_WITHOUT_OFFSET = "regexp_replace(description, '[+-][0-9]+$', '')"

_CELLS = (
    f"holiday_events UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({RAW_COLUMNS_SQL}))"
)

_REGISTERED = f"""
SELECT {standardise_sql("place_name")} AS name FROM places
UNION SELECT {standardise_sql("country_name")} FROM countries
"""


def _one_edit_apart_sql(a: str, b: str) -> str:
    """Build a SQL predicate for an edit distance of exactly one code point.

    DuckDB's ``levenshtein`` counts bytes, so it is used only as a prefilter.
    """
    edit_at_i = f"""{a}[:i - 1] = {b}[:i - 1]
        AND ({a}[i + 1:] = {b}[i + 1:] OR {a}[i + 1:] = {b}[i:] OR {a}[i:] = {b}[i + 1:])"""
    return f"""CASE
        WHEN {a} = {b} OR abs(length({a}) - length({b})) > 1 THEN false
        WHEN levenshtein({a}, {b}) > 4 THEN false
        ELSE list_bool_or(list_transform(range(1, length({a}) + 2), lambda i: {edit_at_i})) END"""


COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT column_name, raw, NOT {is_missing_sql("raw")} AS present, {strip_sql("raw")} AS bare
    FROM {_CELLS}
)
SELECT column_name, count(present) AS n_rows, count(present) - count(raw) AS n_null,
       count(*) FILTER (raw IN {MISSING_MARKERS_SQL}) AS n_marker,
       count(*) FILTER (present AND bare = '') AS n_blank,
       count(*) FILTER (present AND bare <> '' AND bare <> raw) AS n_padded,
       count(DISTINCT raw) FILTER (present) AS n_distinct,
       (max(length(raw)) FILTER (present))::INT AS max_length
FROM (SELECT unnest(string_split('{RAW_COLUMNS_SQL}', ', ')) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

MERGED_SPELLINGS = f"""
SELECT column_name, {standardise_sql("raw")} AS value, count(*) AS n_spellings,
       sum(n)::BIGINT AS n_rows, first(raw ORDER BY n DESC, raw) AS top_spelling, max(n) AS top_rows
FROM (SELECT column_name, raw, count(*) AS n FROM {_CELLS} GROUP BY ALL)
WHERE NOT {is_missing_sql("raw")} AND column_name NOT IN ('date', 'transferred')
GROUP BY 1, 2 HAVING count(*) > 1
"""

CONFLICTING_DUPLICATES = f"""
SELECT min(row_no) AS first_row_no, date, description, locale_name, count(*) AS n_rows,
       count(DISTINCT {standardise_sql("type")}) AS n_types,
       count(DISTINCT {standardise_sql("locale")}) AS n_locales,
       count(DISTINCT {parse_flag_sql("transferred")}) AS n_flags
FROM ({COMPLETE_ROWS})
GROUP BY date, description, locale_name HAVING greatest(n_types, n_locales, n_flags) > 1
"""

UNKNOWN_VALUES = f"""
SELECT column_name, value, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM ({CLEANED_ROWS}) UNPIVOT (value FOR column_name IN (type, locale, locale_name))
WHERE CASE column_name
    WHEN 'type'
        THEN value NOT IN ('Holiday', 'Event', 'Additional', 'Transfer', 'Bridge', 'Work Day')
    WHEN 'locale' THEN value NOT IN ('National', 'Regional', 'Local')
    ELSE value NOT IN ({_REGISTERED}) END
GROUP BY column_name, value
"""

SUGGESTED_NAMES = f"""
WITH registered AS ({_REGISTERED}), unregistered AS (
    SELECT locale_name, count(*) AS n_rows FROM ({CLEANED_ROWS})
    WHERE locale_name <> '' AND locale_name NOT IN (SELECT name FROM registered)
    GROUP BY locale_name
), near AS (
    SELECT locale_name, name
    FROM unregistered JOIN registered ON {_one_edit_apart_sql("locale_name", "name")}
)
SELECT locale_name, n_rows, count(name) AS n_candidates, min(name) AS suggestion
FROM unregistered LEFT JOIN near USING (locale_name)
GROUP BY locale_name, n_rows
"""

RECOVERED_DATES = rf"""
WITH bare AS (
    SELECT row_no, date AS raw_date, regexp_extract({strip_sql("date")}, '^[^ T]*') AS day
    FROM ({REJECTED_ROWS}) WHERE reason = 'bad_date'
), rewritten AS (
    SELECT *, CASE
        WHEN regexp_full_match(day, '\d+/\d+/\d+') THEN replace(day, '/', '-')
        WHEN regexp_full_match(day, '\d+\.\d+\.\d+')
            THEN array_to_string(list_reverse(string_split(day, '.')), '-')
        WHEN regexp_full_match(day, '\d{{8}}') THEN concat_ws('-', day[:4], day[5:6], day[7:])
        ELSE day END AS iso
    FROM bare
)
SELECT row_no, raw_date, {parse_date_sql("iso")} AS recovered_date FROM rewritten
"""

TYPO_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT locale_name, {NAME_WITHOUT_OFFSET} AS name, count(*) AS n_rows
    FROM ({CLEANED_ROWS}) WHERE name <> '' GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.locale_name, a.name AS member, b.name AS other
    FROM spellings a JOIN spellings b USING (locale_name)
    WHERE {_one_edit_apart_sql("a.name", "b.name")}
), reached(locale_name, name, member) AS (
    SELECT locale_name, name, name FROM spellings
    UNION SELECT locale_name, name, other FROM reached JOIN links USING (locale_name, member)
)
SELECT r.locale_name, r.name, max(m.n_rows) FILTER (m.name = r.name) AS n_rows,
       count(*) AS group_size, first(m.name ORDER BY m.n_rows DESC, m.name) AS preferred_name
FROM reached r JOIN spellings m ON m.locale_name = r.locale_name AND m.name = r.member
GROUP BY r.locale_name, r.name
"""
