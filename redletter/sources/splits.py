"""Scans with small input splits, to limit rows per task on highly compressed Parquet tables."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# A calendar row takes ~15 bytes in Parquet and ~200 in a sort, so sorting a split takes ~100 MB.
SPLIT_BYTES = 8 << 20

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the file scan or stream built by ``read``, with splits of at most ``SPLIT_BYTES``.

    A scan takes its split size from the session that created it. It is therefore built in a
    separate session and passed back as a view, leaving the configuration of ``spark`` unchanged.
    """
    session = clone_session(
        spark, {_SPLIT_SIZE_CONF: min(_split_bytes(spark), SPLIT_BYTES)}
    )
    return rebind_to_session(read(session), spark)


def clone_session(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    """Create a session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value:
            # Spark rejects changes to application-wide settings, which sessions share anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Return the plan of ``rows`` as a DataFrame in another session of the same application."""
    view = f"scan_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _split_bytes(spark: SparkSession) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(_SPLIT_SIZE_CONF))
