"""Input tables stored at ``<data folder>/<name>.parquet``, as a single file or a folder."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from redletter.functions.planning import constant_array
from redletter.sources import files
from redletter.sources.splits import read_with_small_splits


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``; raise ``FileNotFoundError`` if it is missing."""
    return read_parquet(spark, table_path(data_dir, name), f"table {name}")


def read_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read a Parquet file or folder; if missing, raise ``FileNotFoundError`` naming ``what``."""
    files.require_exists(spark, path, what)
    return spark.read.parquet(path)


def read_dense_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read Parquet with small splits, for data that is much larger in memory than on disk."""
    return read_with_small_splits(
        spark, lambda session: read_parquet(session, path, what)
    )


def parquet_sql(spark: SparkSession, path: str) -> str:
    """Return a SQL table reference for the Parquet files at ``path``, valid in any session."""
    return "parquet.`" + files.qualify_path(spark, path).replace("`", "``") + "`"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet file or folder as a stream with an explicit schema.

    ``files_per_batch`` only limits the micro-batch size; remaining files go into the next batch.
    """
    files.require_exists(spark, path, "stream source")
    if not files.is_folder(spark, path):
        path = _single_file_glob(path)

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Include late-arriving files; by default Spark ignores any a week older than the newest.
        return reader.option("maxFileAge", "36500d").parquet(path)

    return read_with_small_splits(spark, read_stream)


def require_columns(rows: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise ``ValueError`` naming ``what`` if ``rows`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"{what} lacks the columns {', '.join(missing)}")


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    values = constant_array(rows, f"STRUCT<{schema}>")
    return spark.range(1, numPartitions=1).select(inline(values))


def _single_file_glob(path: str) -> str:
    """Return a glob matching one file, since file streams accept only folders or patterns."""
    folder, slash, name = path.rpartition("/")
    return folder + slash + "{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) + "}"
