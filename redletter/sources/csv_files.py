"""Read a delivered file or directory into a DataFrame of binary content.

Spark's built-in readers ignore names starting with ``_`` or ``.``, skip empty files and limit each
value to 2 GB, so tasks list and read the files through PyArrow file systems instead.
"""

from collections.abc import Iterator
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    split,
    struct,
    substr,
    substring_index,
    timestamp_seconds,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from redletter.functions.csv_text import (
    FIRST_RECORD_BYTES_RE,
    COMPLETE_RECORDS_BYTES_RE,
)
from redletter.operators.numbering import with_row_number
from redletter.session import expose_package_to_workers
from redletter.sources import files
from redletter.sources.scratch import materialise

CHUNK_BYTES = 2 << 20

_MAX_CHUNK_BYTES = 1 << 29
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "modified": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "modified": pa.int64(),
        "piece_no": pa.int32(),
        "header": pa.binary(),
        "content": pa.binary(),
    }
)


def read_as_deliveries(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every file at or under ``path``, regardless of name, into a binary ``content`` column.

    ``file_id`` is assigned in order of the relative ``file_path``, with numeric path segments
    compared as numbers. Files larger than ``piece_bytes`` are split at record boundaries into one
    row per chunk, numbered by ``piece_no``. Chunks after the first carry a copy of the CSV header
    in ``header``. Both columns are null for unsplit files.

    Raises ``FileNotFoundError`` if the source is missing or contains no files.
    """
    files.require_exists(spark, path, "source")
    filesystem, root = files.get_pyarrow_filesystem(spark, path)
    expose_package_to_workers()
    listing_df = materialise(_list_files(spark, filesystem, root), "listing")
    if listing_df.isEmpty():
        raise FileNotFoundError(f"the source {path} holds no file")

    path_parts = split("path", "/")
    natural_order = transform(
        path_parts, lambda part: struct(part.try_cast("bigint"), part)
    )
    numbered_df = with_row_number(listing_df, [natural_order], "file_id")

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_stream(
                entry["path"], compression=None
            ) as stream:
                for chunk in _enumerate_chunks(stream, piece_bytes):
                    yield pa.RecordBatch.from_pylist([entry | chunk], _CHUNK_SCHEMA)

    chunks_df = _repartition_by(numbered_df, "file_id").mapInArrow(
        read_chunks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    base_dir = (
        root.rstrip("/") if files.is_folder(spark, path) else root.rpartition("/")[0]
    )
    return chunks_df.select(
        "file_id",
        substring_index("path", "/", -1).alias("file_name"),
        substr("path", lit(len(base_dir) + 2)).alias("file_path"),
        timestamp_seconds("modified").cast("timestamp_ntz").alias("delivered_at"),
        "piece_no",
        "header",
        "content",
    )


def _list_files(spark: SparkSession, filesystem: fs.FileSystem, root: str) -> DataFrame:
    """List the root in a single task, then recursively list its subdirectories in parallel."""

    def to_record_batch(file_infos: list[fs.FileInfo]) -> pa.RecordBatch:
        columns = [
            [info.path for info in file_infos],
            [info.type == fs.FileType.Directory for info in file_infos],
            [(info.mtime_ns or 0) // 10**9 for info in file_infos],
        ]
        return pa.record_batch(columns, _LISTING_SCHEMA)

    def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_info = filesystem.get_file_info(root)
        yield to_record_batch(
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root))
        )

    def list_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for subdir in batch["path"].filter(batch["is_folder"]).to_pylist():
                yield to_record_batch(
                    filesystem.get_file_info(fs.FileSelector(subdir, recursive=True))
                )

    schema = from_arrow_schema(_LISTING_SCHEMA)
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(list_root, schema)
    return (
        _repartition_by(top_level_df, "path")
        .mapInArrow(list_subdirs, schema)
        .where(~col("is_folder"))
    )


def _repartition_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column
    )


def _enumerate_chunks(stream: BinaryIO, piece_bytes: int) -> Iterator[dict]:
    chunks = _split_at_record_boundaries(stream, piece_bytes)
    first_chunk, *lookahead = islice(chunks, 2)
    yield {"piece_no": 0 if lookahead else None, "content": first_chunk}
    if lookahead:
        header = FIRST_RECORD_BYTES_RE.match(first_chunk)
        for chunk_no, content in zip(count(1), chain(lookahead, chunks)):
            yield {
                "piece_no": chunk_no,
                "header": header and header[0],
                "content": content,
            }


def _split_at_record_boundaries(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Yield one or more chunks split at record boundaries; the first includes the header."""
    buffer, is_first = stream.read(piece_bytes), True
    while next_block := stream.read(max(piece_bytes, len(buffer) // 2)):
        header = FIRST_RECORD_BYTES_RE.match(buffer) if is_first else None
        split_offset = 0
        if header or not is_first:
            split_offset = COMPLETE_RECORDS_BYTES_RE.match(
                buffer, header.end() if header else 0
            ).end()
        if not split_offset and len(buffer) >= _MAX_CHUNK_BYTES:
            # Unterminated quote: split inside the quoted field, so the file is quarantined.
            split_offset = buffer.rfind(b"\n") + 1 or len(buffer)
        if split_offset:
            yield buffer[:split_offset]
            is_first = False
        buffer = buffer[split_offset:] + next_block
    yield buffer
