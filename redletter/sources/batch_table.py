"""A plain Parquet table partitioned by streaming micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redletter.sources import files
from redletter.sources.tables import literal_rows, parquet_sql


class BatchTable:
    """Idempotent Parquet sink: each batch overwrites its partition without listing the others."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def write(self, rows: DataFrame, label: str) -> DataFrame:
        """Write a batch to its partition and read it back."""
        partition_path = files.join(self._path, f"batch={label}")
        rows.select(self._columns).write.mode("overwrite").parquet(partition_path)
        return self._spark.read.schema(self._schema).parquet(partition_path)

    def read(self) -> DataFrame:
        """Read all batches, or return an empty DataFrame if the table does not exist."""
        if not files.exists(self._spark, self._path):
            return literal_rows(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(self._columns)
        )

    def query(self) -> str:
        """Return SQL selecting all rows and their ``batch``, including batches written later.

        At least one batch must have been written.
        """
        return f"SELECT * FROM {parquet_sql(self._spark, self._path)}"
