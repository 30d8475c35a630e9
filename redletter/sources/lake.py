"""Data lake layout: the working and published table paths for each zone."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from redletter.sources import files
from redletter.sources.scratch import new_scratch_folder

RAW = "raw"
PROCESSED = "processed"
WAREHOUSE = "warehouse"
REPORTS = "reports"
QUARANTINE = "quarantine"
LIVE = "live"
CATALOG = "catalog"
LOGS = "logs"
CHECKPOINTS = "checkpoints"


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at ``<root>/<zone>/<table>`` on any Hadoop file system.

    Attributes:
        root: The base path where jobs write their output and read that of upstream jobs.
        store: Where finished raw, processed and warehouse tables are published for consumers,
            such as an ``s3a://`` bucket. If unset, consumers read directly from ``root`` and
            nothing is copied.
        database: The catalog database in which the warehouse tables are registered.
    """

    root: str
    store: str | None = None
    database: str = "holidays"

    @classmethod
    def transient(cls, spark: SparkSession, with_store: bool = False) -> "Lake":
        """Create an empty lake in the shared scratch folder for the application's lifetime."""
        folder = new_scratch_folder(spark, "lake")
        store = files.join(folder, "store") if with_store else None
        return cls(files.join(folder, "zones"), store, f"holidays_{uuid.uuid4().hex}")

    @property
    def has_store(self) -> bool:
        """Whether a store separate from ``root`` is configured, so publishing requires a copy."""
        return self.store is not None and files.join(self.store) != files.join(
            self.root
        )

    def path(self, zone: str, *parts: str) -> str:
        """Return the working path of a zone or one of its tables."""
        return files.join(self.root, zone, *parts)

    def published_path(self, zone: str, *parts: str) -> str:
        """Return the consumer-facing path of a zone or one of its tables."""
        return files.join(self.store or self.root, zone, *parts)

    def write(
        self, rows: DataFrame, zone: str, table: str, **options: str
    ) -> DataFrame:
        """Overwrite a Parquet table with ``rows`` and read it back."""
        return _overwrite_parquet(rows, self.path(zone, table), options)

    def publish(
        self, rows: DataFrame, zone: str, table: str, **options: str
    ) -> DataFrame:
        """Overwrite the published copy of a table returned by ``write``, and return that copy."""
        if not self.has_store:
            return rows
        return _overwrite_parquet(rows, self.published_path(zone, table), options)


def _overwrite_parquet(
    rows: DataFrame, path: str, options: dict[str, str]
) -> DataFrame:
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
