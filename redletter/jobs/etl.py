"""Step two: clean the raw calendar, summarise it by month, and write and publish both as CSV."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count

from redletter.functions.planning import constant_array
from redletter.jobs.ingest import RAW_TABLE, is_file_table, build_manifest
from redletter.model import (
    CLEANED_COLUMNS,
    CLEANED_TABLE,
    EXTRA_COLUMNS_SCHEMA,
    EXTRA_COLUMNS_TABLE,
    EXTRAS,
    RAW_COLUMNS,
    SUMMARY_TABLE,
)
from redletter.operators.audit import audit_metrics, clean_observed
from redletter.operators.skew import (
    partition_for_aggregation,
    repartition_small_scan,
    with_shuffle_partitions,
)
from redletter.plans import calendar, deliveries
from redletter.session import run_concurrently
from redletter.sources import files, processed_csv
from redletter.sources.lake import LOGS, PROCESSED, QUARANTINE, RAW, Lake
from redletter.sources.scratch import materialise
from redletter.sources.tables import (
    literal_rows,
    read_dense_parquet,
    read_parquet,
    require_columns,
)

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"
FILE_AUDIT_TABLE = "file_accounts"


@dataclass(frozen=True)
class EtlResult:
    """Output of an ETL run: both published tables, and counts of rows read, dropped and written."""

    cleaned: DataFrame
    summary: DataFrame
    audit: dict[str, int]


def run(
    spark: SparkSession,
    lake: Lake,
    raw_path: str | None = None,
    account_files: bool = False,
) -> EtlResult:
    """Rebuild the processed zone from the lake's raw zone, or from the table at ``raw_path``.

    The raw rows are scanned and shuffled once; very large row groups need one extra shuffle. Audit
    metrics are collected in the same pass, and the summary is aggregated from the written files,
    so the two tables are always consistent. ``account_files`` also writes a per-file audit table;
    see ``file_accounts``.
    """
    raw_df = read_dense_parquet(
        spark, raw_path or lake.path(RAW, RAW_TABLE), "raw calendar"
    )
    source = _RawFileSource(raw_df) if is_file_table(raw_df) else _RawRowSource(raw_df)
    observation = Observation()
    cleaned_df = clean_observed(source.rows(), source.rules, observation)
    if account_files and isinstance(source, _RawFileSource):
        cleaned_df = materialise(cleaned_df, "cleaned")
        lake.write(source.accounts(cleaned_df), LOGS, FILE_AUDIT_TABLE)

    tables = {}

    def overwrite_table(table: str, df: DataFrame) -> DataFrame:
        processed_csv.write_csv(df, lake.path(PROCESSED, table))
        tables[table] = processed_csv.read_csv(
            spark, lake.path(PROCESSED, table), df.schema
        )
        return tables[table]

    def write_calendar() -> int:
        columns = [
            name for name in (*CLEANED_COLUMNS, EXTRAS) if name in cleaned_df.columns
        ]
        summary_df = calendar.summarise(
            overwrite_table(CLEANED_TABLE, cleaned_df.select(columns))
        )
        return overwrite_table(
            SUMMARY_TABLE, calendar.in_calendar_order(summary_df)
        ).count()

    def write_side_tables() -> None:
        # Overwrite stale output from earlier runs even if this source has no rows for these tables.
        if isinstance(source, _RawFileSource) or files.exists(
            spark, lake.path(QUARANTINE, REJECTED_FILES)
        ):
            lake.write(source.rejected(), QUARANTINE, REJECTED_FILES)
        if source.has_extras or files.exists(
            spark, lake.path(PROCESSED, EXTRA_COLUMNS_TABLE)
        ):
            overwrite_table(EXTRA_COLUMNS_TABLE, source.extra_columns())

    def publish_table(table: str) -> DataFrame:
        published_path = lake.published_path(PROCESSED, table)
        processed_csv.copy_csv(spark, lake.path(PROCESSED, table), published_path)
        return processed_csv.read_csv(spark, published_path, tables[table].schema)

    write_results = run_concurrently(
        spark, {"calendar": write_calendar, "side tables": write_side_tables}
    )
    observed_metrics = observation.get
    metrics = {
        name: observed_metrics.get(name) or 0 for name in audit_metrics(source.rules)
    }
    metrics["summary_rows"] = write_results["calendar"]
    log.info("cleaned the calendar: %s", metrics)

    if lake.has_store:
        tables = run_concurrently(
            spark, {table: partial(publish_table, table) for table in tables}
        )
    return EtlResult(tables[CLEANED_TABLE], tables[SUMMARY_TABLE], metrics)


def file_accounts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read each file's digest, status and loaded record count from the last audited run."""
    return read_parquet(spark, lake.path(LOGS, FILE_AUDIT_TABLE), "accounts of files")


class _RawFileSource(deliveries.ValidatedFiles):
    """Source for a raw zone that contains delivered files."""

    rules = calendar.RECORD_RULES

    def __init__(self, raw: DataFrame):
        super().__init__(repartition_small_scan(raw))

    def rows(self) -> DataFrame:
        return with_shuffle_partitions(
            self.records(with_extras=self.has_extras), self.n_records
        )

    def accounts(self, cleaned_df: DataFrame) -> DataFrame:
        loaded_counts_df = cleaned_df.groupBy("file_id").agg(
            count("*").alias("n_loaded")
        )
        file_metadata_df = self.report.join(
            build_manifest(self._files).drop("file_name"), "file_id"
        )
        audit_df = file_metadata_df.join(loaded_counts_df, "file_id", "left").drop(
            "is_large"
        )
        return audit_df.fillna(0, ["n_records", "n_loaded"])


class _RawRowSource:
    """Source for a raw zone that contains calendar rows."""

    rules = calendar.RULES

    def __init__(self, raw: DataFrame):
        require_columns(raw, ["row_no", *RAW_COLUMNS], "the raw calendar")
        self._raw = raw
        self._names = [
            name for name in raw.columns if name not in ("row_no", *CLEANED_COLUMNS)
        ]
        self.has_extras = bool(self._names)

    def rows(self) -> DataFrame:
        extra_values = [
            col("`" + name.replace("`", "``") + "`").cast("string")
            for name in self._names
        ]
        extras_json = deliveries.extra_columns_to_json(
            constant_array(self._names), array(*extra_values)
        )
        df = self._raw.select(
            "row_no", *RAW_COLUMNS, *([extras_json] if self.has_extras else [])
        )
        return partition_for_aggregation(df, self.rules.order)

    def rejected(self) -> DataFrame:
        return literal_rows(self._raw.sparkSession, [], "file_id BIGINT, reason STRING")

    def extra_columns(self) -> DataFrame:
        rows = [
            {"position": n, "column_name": name}
            for n, name in enumerate(self._names, 1)
        ]
        return literal_rows(self._raw.sparkSession, rows, EXTRA_COLUMNS_SCHEMA)
