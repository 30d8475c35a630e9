"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from redletter.sources import files
from redletter.sources.splits import read_with_small_splits

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access for the application's lifetime."""
    path = files.join(_shared_folder(spark), f"redletter-{purpose}-{uuid.uuid4().hex}")
    cleanup = files.create_transient_folder(spark, path)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders when it exits. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialise(rows: DataFrame, purpose: str, small_splits: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back.

    This truncates the lineage of a result that is reused or built iteratively. Unlike a cache, it
    survives executor loss and gives the planner accurate size statistics.
    Use ``small_splits`` for many narrow rows that are sorted, grouped or exploded downstream. Such
    a table is often a copy of the whole input, so it also uses stronger compression (zstd).
    """
    spark = rows.sparkSession
    path = files.join(new_scratch_folder(spark, purpose), "rows")
    rows.write.parquet(path, compression="zstd" if small_splits else None)

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(rows.schema).parquet(path)

    return read_with_small_splits(spark, read) if small_splits else read(spark)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs in a single process, so any folder is shared.
    return Path(tempfile.gettempdir()).as_uri()
