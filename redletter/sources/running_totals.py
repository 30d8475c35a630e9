"""An incrementally maintained table of counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from redletter.sources.keyed_table import COMPACT_AFTER, KeyedTableSpec, KeyedTable
from redletter.sources.scratch import materialise


class RunningTotals:
    """Running counts per group. Each update writes only the groups whose counts change.

    ``group`` lists the key columns of ``schema``, which must be non-null and start with a date
    column. The remaining columns are counts. Groups whose counts are all zero are hidden on read.

    Attributes:
        table: The underlying keyed table, including groups whose counts are all zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        layout = KeyedTableSpec(
            f"{schema}, _update INT", group, ["_update"], True, day=group[0]
        )
        self.table = KeyedTable(spark, path, layout, compact_after)
        self._spark = spark
        self._group = list(group)
        self._counts = [
            name for name in StructType.fromDDL(schema).names if name not in group
        ]
        self._any_count = " OR ".join(f"{name} != 0" for name in self._counts)

    def add(self, deltas: DataFrame, label: str) -> None:
        """Add ``deltas`` to the totals, unless ``label`` matches the latest merge.

        Deltas may be negative and may contain several rows per group.
        """
        version, last_label = self.table.latest_merge()
        if label == last_label:
            return
        sums = [F.sum(name).alias(name) for name in self._counts]
        totals = deltas.groupBy(*self._group).agg(*sums).filter(self._any_count)
        if version >= 0:
            totals = materialise(totals, "amounts")
            counts = struct(*self._counts).alias("before")
            existing = self.table.on_days_of(totals).select(*self._group, counts)
            totals = totals.join(existing, self._group, "left").withColumns(
                {
                    name: col(name) + zeroifnull(f"before.{name}")
                    for name in self._counts
                }
            )
        self.table.merge(totals.withColumn("_update", lit(version + 1)), label)

    def read(self) -> DataFrame:
        """Return a snapshot of the current counts, unaffected by the next updates."""
        return self._spark.sql(self.query())

    def query(self) -> str:
        """Return SQL for a snapshot of the current counts."""
        return f"SELECT * EXCEPT (_update) FROM ({self.table.query()}) WHERE {self._any_count}"
