"""Track processed files so that each delivered file is loaded once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from redletter.operators.skew import broadcast_if_small
from redletter.plans.deliveries import ValidatedFiles
from redletter.sources import files
from redletter.sources.lake import LIVE, QUARANTINE, Lake
from redletter.sources.scratch import materialise
from redletter.sources.tables import literal_rows

_SCHEMA = "file_id BIGINT, file_name STRING, status STRING, n_records BIGINT"


class FileLedger:
    """A table ``name`` of loaded files, with a quarantine table of the same name for rejects."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str):
        self._spark = spark
        self._path = lake.path(LIVE, name)
        self._quarantine = lake.path(QUARANTINE, name)

    def load_new(
        self, files_df: DataFrame, load_fn: Callable[[ValidatedFiles], None]
    ) -> None:
        """Pass files that are not yet in the ledger to ``load_fn``, then record them.

        If a load fails before they are recorded, the next load retries them and may quarantine an
        unreadable file a second time.
        """
        new_ids_df = files_df.select("file_id").join(
            self.read(), "file_id", "left_anti"
        )
        new_ids_df = materialise(new_ids_df, "new-files")
        if new_file_count := new_ids_df.count():
            new_files_df = files_df.join(
                broadcast_if_small(new_ids_df, new_file_count), "file_id", "left_semi"
            )
            validated_files = ValidatedFiles(new_files_df)
            load_fn(validated_files)
            validated_files.rejected().write.mode("append").parquet(self._quarantine)
            validated_files.report.select(self.read().columns).write.mode(
                "append"
            ).parquet(self._path)

    def read(self) -> DataFrame:
        """Return the loaded files with their status and record count."""
        if not files.exists(self._spark, self._path):
            return literal_rows(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(self._path)
