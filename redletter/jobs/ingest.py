"""Step one: ingest a source unchanged into the raw zone and publish it."""

import hashlib
import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from redletter.operators.numbering import with_row_number
from redletter.session import expose_package_to_workers
from redletter.sources import csv_files, files, splits
from redletter.sources.lake import RAW, Lake
from redletter.sources.tables import read_parquet

log = logging.getLogger(__name__)

RAW_TABLE = "calendar_source"

SOURCE_READERS = {
    "parquet": partial(read_parquet, what="source"),
    "csv": csv_files.read_as_deliveries,
}

# A row may contain an entire file, so check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def run(
    spark: SparkSession,
    source: str | DataFrame,
    lake: Lake,
    source_format: str = "parquet",
) -> DataFrame:
    """Overwrite the raw zone with ``source`` and return the published copy.

    A table holds either delivered files, with ``file_id`` and ``content``, or calendar rows with
    ``row_no``. Nothing is parsed or validated here, so cleaning can always be rerun from the
    original data. A source that is missing or contains no files fails before any write.
    """
    df = source
    if not isinstance(source, DataFrame):
        for target in (lake.path(RAW, RAW_TABLE), lake.published_path(RAW, RAW_TABLE)):
            if files.is_within(spark, source, target):
                raise ValueError(
                    f"the source {source} would be lost when {target} is replaced"
                )
            if files.is_within(spark, target, source):
                raise ValueError(f"the source {source} holds the raw zone {target}")
        df = SOURCE_READERS[source_format](spark, source)
    # A split cannot be smaller than a row group, and cleaning sorts each split in one task.
    options = {"parquet.block.size": str(splits.SPLIT_BYTES)}
    if is_file_table(df):
        df = df.withColumn("content", col("content").cast("binary"))
        options |= _LARGE_ROW_WRITE_OPTIONS
    published = lake.publish(
        lake.write(df, RAW, RAW_TABLE, **options), RAW, RAW_TABLE, **options
    )
    log.info("landed %s at %s", source, lake.published_path(RAW, RAW_TABLE))
    return published


def is_file_table(raw_df: DataFrame) -> bool:
    """Return whether a raw table has one row per delivered file rather than per calendar row."""
    return {"file_id", "content"} <= set(
        raw_df.columns
    ) and "row_no" not in raw_df.columns


def union_deliveries(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Union tables of delivered files, reassigning ``file_id`` in delivery order."""
    content = col("content").cast("binary")
    indexed_dfs = [
        df.select(lit(delivery_index).alias("turn"), "file_id", "file_name", content)
        for delivery_index, df in enumerate(deliveries)
    ]
    combined_df = reduce(DataFrame.union, indexed_dfs).withColumnRenamed(
        "file_id", "own_id"
    )
    return with_row_number(combined_df, ["turn", "own_id"], "file_id")


def build_manifest(files_df: DataFrame) -> DataFrame:
    """Return each ingested file's size and SHA-256 digest, for reconciliation with the sender."""
    columns = [
        "file_id",
        "file_name",
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    ]
    if "piece_no" not in files_df.columns:
        return files_df.select(columns)
    unchunked_df = files_df.filter(col("piece_no").isNull()).select(columns)
    chunks_df = files_df.filter(col("piece_no").isNotNull()).repartition("file_id")
    sorted_df = chunks_df.sortWithinPartitions("file_id", "piece_no")
    expose_package_to_workers()
    digests_df = sorted_df.select("file_id", "file_name", "content").mapInArrow(
        _compute_digests, unchunked_df.schema
    )
    return unchunked_df.union(digests_df)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each file incrementally. A file's chunks must be contiguous and in order."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for (file_id, file_name), file_chunks in groupby(
        chunks, itemgetter("file_id", "file_name")
    ):
        digest, n_bytes = hashlib.sha256(), 0
        for chunk in file_chunks:
            digest.update(chunk["content"])
            n_bytes += len(chunk["content"])
        values = [[file_id], [file_name], [n_bytes], [digest.hexdigest()]]
        yield pa.record_batch(values, ["file_id", "file_name", "n_bytes", "sha256"])
