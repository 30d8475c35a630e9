"""Run one cleaning step in isolation to inspect its effect on a table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from redletter.sources.lake import PROCESSED, Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """The stored output of a step, with its removed and remaining row counts."""

    rows: DataFrame
    removed: int
    remaining: int


def run(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], lake: Lake, table_name: str
) -> StepResult:
    """Write ``step(df)`` to ``table_name`` in the processed zone and report the row counts.

    The step runs once; for Parquet tables both counts come from the file footers.
    """
    output_df = lake.write(step(df), PROCESSED, table_name)
    n_remaining = output_df.count()
    result = StepResult(output_df, df.count() - n_remaining, n_remaining)
    log.info(
        "%s: %d rows removed, %d remaining",
        table_name,
        result.removed,
        result.remaining,
    )
    return result
