"""Map each query that can be expressed in SQL to its reference SQL."""

from redletter.queries import (
    cleaning,
    cleaning_sql,
    corrections,
    corrections_sql,
    dashboards,
    dashboards_sql,
    deliveries,
    deliveries_sql,
    orders,
    orders_sql,
    patterns,
    patterns_sql,
    places,
    places_sql,
    predictions,
    predictions_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

EXPECTED_SQL = {
    cleaning.clean_calendar: cleaning_sql.CLEANED_CALENDAR,
    cleaning.monthly_summary: cleaning_sql.MONTHLY_SUMMARY,
    cleaning.handle_missing_values: cleaning_sql.COMPLETE_ROWS,
    cleaning.dedup_keep_first: cleaning_sql.DEDUPLICATED_ROWS,
    cleaning.convert_types: cleaning_sql.TYPED_ROWS,
    cleaning.standardise_text: cleaning_sql.STANDARDISED_TEXT,
    cleaning.export_cleaned_csv: cleaning_sql.CSV_RECORDS,
    cleaning.cleaning_audit: cleaning_sql.ROW_AUDIT_COUNTS,
    cleaning.quarantine_rejects: cleaning_sql.REJECTED_ROWS,
    cleaning.dedup_after_cleaning: cleaning_sql.ENTRIES,
    corrections.upsert_changes: corrections_sql.CORRECTED_ENTRIES,
    corrections.refresh_summary: corrections_sql.SUMMARY_BEFORE_AND_AFTER,
    corrections.refresh_diff: corrections_sql.DIFFERENCES,
    corrections.calendar_history: corrections_sql.VERSIONS,
    corrections.calendar_as_of: corrections_sql.VERSIONS_AT_MID_YEAR,
    corrections.updates_to_reports: corrections_sql.REPORTS_AFTER_UPDATES,
    dashboards.summary_cube: dashboards_sql.SUBTOTALS,
    dashboards.monthly_trend: dashboards_sql.MONTHLY_SERIES,
    dashboards.place_year_crosstab: dashboards_sql.TYPES_PER_PLACE_AND_YEAR,
    dashboards.weekday_share: dashboards_sql.WEEKDAY_SHARES,
    dashboards.top_places_per_year: dashboards_sql.TOP_PLACES,
    dashboards.date_dimension: dashboards_sql.DAILY_TABLE,
    deliveries.ingest_raw_zone: deliveries_sql.FILE_DIGESTS,
    deliveries.source_to_reports: deliveries_sql.REPORTS_FROM_FILES,
    deliveries.validate_source_files: deliveries_sql.FILE_CHECKS,
    deliveries.read_source_csv: deliveries_sql.RECORDS,
    deliveries.audit_by_file: deliveries_sql.FILE_AUDIT_COUNTS,
    deliveries.append_new_files: deliveries_sql.APPENDED_ROWS,
    orders.clean_and_summarise_orders: orders_sql.ORDERS_PER_MONTH,
    orders.orders_holiday_distance: orders_sql.DISTANCE_TO_DAYS_OFF,
    orders.shipping_working_days: orders_sql.WORKING_DAYS_TO_SHIP,
    patterns.missing_recurrences: patterns_sql.MISSING_YEARS,
    patterns.transfer_pairs: patterns_sql.OBSERVED_DATES,
    patterns.multi_day_spans: patterns_sql.SPANS,
    patterns.recurring_holidays: patterns_sql.RECURRENCE_PATTERNS,
    places.place_rollup: places_sql.AREA_TOTALS,
    places.place_days_off: places_sql.DAYS_OFF,
    places.working_days_per_month: places_sql.WORKING_DAYS,
    places.long_weekends: places_sql.LONG_BREAKS,
    predictions.forecast_monthly_counts: predictions_sql.MONTHLY_FORECAST,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.duplicate_conflicts: quality_sql.CONFLICTING_DUPLICATES,
    quality.spelling_variants: quality_sql.MERGED_SPELLINGS,
    quality.unknown_values: quality_sql.UNKNOWN_VALUES,
    quality.suggest_place_names: quality_sql.SUGGESTED_NAMES,
    quality.recover_bad_dates: quality_sql.RECOVERED_DATES,
    quality.group_description_typos: quality_sql.TYPO_GROUPS,
    streams.stream_ingest_files: streams_sql.LANDING_LEDGER,
    streams.stream_clean_calendar: cleaning_sql.CLEANED_ROWS,
    streams.stream_monthly_summary: cleaning_sql.MONTHLY_SUMMARY,
    streams.stream_upsert_changes: corrections_sql.CORRECTED_ENTRIES,
    streams.stream_feed_quality: streams_sql.DAILY_FEED_QUALITY,
    warehouse.load_warehouse: warehouse_sql.LOADED_ROWS,
    warehouse.verify_warehouse: warehouse_sql.TABLE_SIZES,
    warehouse.count_by_type: warehouse_sql.TOTALS_BY_TYPE,
    warehouse.count_by_locale: warehouse_sql.TOTALS_BY_LOCALE,
    warehouse.count_by_year: warehouse_sql.TOTALS_BY_YEAR,
    warehouse.top_months: warehouse_sql.BUSIEST_MONTHS,
    warehouse.warehouse_sql: warehouse_sql.RECONCILED_TOTALS,
}
