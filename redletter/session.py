"""Spark session setup, with the configuration the jobs are tuned for."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Many query plans repeat the same stages, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def open_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from ``spark-submit``."""
    settings = SETTINGS | (overrides or {})
    return SparkSession.builder.appName("redletter").config(map=settings).getOrCreate()


def expose_package_to_workers() -> None:
    """Add the package to the workers' ``PYTHONPATH`` so it is importable without installation.

    The workers must share the driver's file system.
    """
    environment = SparkContext.getOrCreate().environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    project_root = str(Path(__file__).resolve().parents[1])
    if project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error in job order.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
