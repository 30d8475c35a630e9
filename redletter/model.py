"""Column names, schemas and category values for the holiday calendar."""

RAW_COLUMNS = ("date", "type", "locale", "locale_name", "description", "transferred")
TEXT_COLUMNS = ("type", "locale", "locale_name", "description")
DATE_PARTS = ("year", "month", "month_name", "day_of_week")
CLEANED_COLUMNS = RAW_COLUMNS + DATE_PARTS
SUMMARY_GROUP = ("year", "month", "month_name", "type", "locale")

# The natural key identifies a named day in one location. Corrections only update value columns.
ENTRY_KEY = ("date", "locale_name", "description")
ENTRY_VALUES = ("type", "locale", "transferred")

TYPES = ("Holiday", "Event", "Additional", "Transfer", "Bridge", "Work Day")
DAY_OFF_TYPES = ("Holiday", "Additional", "Transfer", "Bridge")
LOCALES = ("National", "Regional", "Local")

CLEANED_TABLE = "holidays_cleaned"
SUMMARY_TABLE = "holidays_summary"

# Publisher-specific columns are stored in one map column. A separate table lists their names.
EXTRAS = "extras"
EXTRAS_TYPE = "MAP<STRING, STRING>"
EXTRA_COLUMNS_TABLE = "holidays_extra_columns"
EXTRA_COLUMNS_SCHEMA = "position INT, column_name STRING"

RAW_SCHEMA = ", ".join(f"{name} STRING" for name in RAW_COLUMNS)
EVENTS_SCHEMA = f"row_no BIGINT, {RAW_SCHEMA}"
RECORDS_SCHEMA = f"file_id BIGINT, record_no BIGINT, {RAW_SCHEMA}"
FILES_SCHEMA = (
    "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, content STRING"
)
CHANGES_SCHEMA = (
    "change_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    f"{RAW_SCHEMA}"
)
ENTRY_SCHEMA = (
    "date DATE, type STRING, locale STRING, locale_name STRING, description STRING, "
    "transferred BOOLEAN"
)
CLEANED_SCHEMA = (
    f"{ENTRY_SCHEMA}, year INT, month INT, month_name STRING, day_of_week STRING"
)
SUMMARY_SCHEMA = "year INT, month INT, month_name STRING, type STRING, locale STRING, holiday_count BIGINT"
