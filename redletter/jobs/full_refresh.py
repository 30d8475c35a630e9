"""Run the full pipeline, from source to reports, as one Spark application."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now

from redletter.jobs import etl, ingest, load
from redletter.sources.lake import LOGS, Lake
from redletter.sources.tables import literal_rows

log = logging.getLogger(__name__)

STEP_LOG = "steps"

_OUTCOME_SCHEMA = (
    "run_id STRING, step STRING, passed BOOLEAN, seconds DOUBLE, error STRING"
)


@dataclass(frozen=True)
class StepOutcome:
    """The status and duration of one attempted pipeline step."""

    run_id: str
    step: str
    passed: bool
    seconds: float
    error: str | None


class RefreshFailed(RuntimeError):
    """Raised when a step fails. ``outcomes`` ends with that step; later steps are not run."""

    def __init__(self, outcomes: list[StepOutcome]):
        super().__init__(f"step {outcomes[-1].step} failed: {outcomes[-1].error}")
        self.outcomes = outcomes


def run(
    spark: SparkSession,
    source: str | DataFrame,
    lake: Lake,
    source_format: str = "parquet",
    after_step: Callable[[StepOutcome], None] | None = None,
    account_files: bool = False,
) -> list[StepOutcome]:
    """Run the ingest, etl and warehouse steps in order, each on the previous step's output.

    Every step overwrites its zone, so it is safe to rerun after ``RefreshFailed``. Each outcome
    is appended to the lake's step log and passed to the ``after_step`` callback. For
    ``account_files``, see ``etl.run``.
    """
    steps = {
        "ingest": lambda: ingest.run(spark, source, lake, source_format),
        "etl": lambda: etl.run(spark, lake, account_files=account_files),
        "warehouse": lambda: load.run(spark, lake),
    }
    run_id, outcomes = uuid.uuid4().hex, []

    def record_outcome(step: str, start_time: float, error: str | None) -> None:
        outcome = StepOutcome(
            run_id, step, error is None, time.monotonic() - start_time, error
        )
        log.info(
            "%s %s after %.1f s", step, "failed" if error else "passed", outcome.seconds
        )
        outcomes.append(outcome)
        _append_to_step_log(spark, lake, outcome)
        if after_step:
            after_step(outcome)

    for step, run_step in steps.items():
        start_time = time.monotonic()
        try:
            run_step()
        except Exception as error:
            record_outcome(step, start_time, f"{type(error).__name__}: {error}")
            raise RefreshFailed(outcomes) from error
        record_outcome(step, start_time, None)
    return outcomes


def read_step_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the log of all step attempts in this lake."""
    return spark.read.parquet(lake.path(LOGS, STEP_LOG))


def _append_to_step_log(spark: SparkSession, lake: Lake, outcome: StepOutcome) -> None:
    log_df = literal_rows(spark, [asdict(outcome)], _OUTCOME_SCHEMA)
    log_df.withColumn("ended_at", now()).write.mode("append").parquet(
        lake.path(LOGS, STEP_LOG)
    )
