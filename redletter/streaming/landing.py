"""Exactly-once streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from redletter.model import FILES_SCHEMA, RECORDS_SCHEMA
from redletter.operators.cleaning import all_present
from redletter.plans.calendar import RULES
from redletter.plans.deliveries import ValidatedFiles
from redletter.sources.batch_table import BatchTable
from redletter.sources.lake import LIVE, QUARANTINE, Lake
from redletter.sources.tables import stream_parquet
from redletter.sources.warehouse import Warehouse
from redletter.streaming.runner import start_stream

_LEDGER_SCHEMA = "file_id BIGINT, delivered_at TIMESTAMP_NTZ, status STRING, n_landed BIGINT, n_complete BIGINT"


class FileLanding:
    """Appends records from readable files to a raw table. Ingestion is stateless across batches.

    Attributes:
        records: The raw table.
        rejected: Quarantine table of unreadable files, stored in full with a rejection ``reason``.
        ledger: Audit table with one row per file, holding its landed and complete record counts.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._is_published = False
        self.records = BatchTable(spark, lake.path(LIVE, "raw_records"), RECORDS_SCHEMA)
        self.ledger = BatchTable(spark, lake.path(LIVE, "landed_files"), _LEDGER_SCHEMA)
        self.rejected = BatchTable(
            spark,
            lake.path(QUARANTINE, "streamed_files"),
            f"{FILES_SCHEMA}, reason STRING",
        )

    def follow(
        self, source_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the table of delivered files at ``source_path``."""
        stream_df = stream_parquet(self._spark, source_path, FILES_SCHEMA)
        return start_stream(
            stream_df, self.land, self._lake, "landing", trigger_interval
        )

    def land(self, files_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch. Audit counts come from the rows written, not from the input."""
        validated_files = ValidatedFiles(files_df)
        self.rejected.write(validated_files.rejected(), batch_label)
        landed_df = self.records.write(validated_files.records(), batch_label)
        counts_df = landed_df.groupBy("file_id").agg(
            count("*").alias("n_landed"),
            count_if(all_present(landed_df, RULES.required)).alias("n_complete"),
        )
        audit_df = validated_files.report.join(counts_df, "file_id", "left").fillna(
            0, ["n_landed", "n_complete"]
        )
        self.ledger.write(audit_df, batch_label)
        if not self._is_published:
            views = {
                "landed_records": self.records.query(),
                "landed_files": self.ledger.query(),
            }
            Warehouse(self._spark, self._lake).replace_by_views("landed", views)
            self._is_published = True
