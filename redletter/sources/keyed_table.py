"""A table with one row per key, whose upsert cost scales with batch size rather than table size.

It consists of two partitioned Parquet tables, both sorted by day: ``base``, partitioned by year,
and ``changes``, which holds recent merges. A state file lists the active partitions, so partial
writes are never visible. Inactive partitions are reused in rotation, which bounds storage.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from redletter.operators.duplicates import keep_first, keep_last
from redletter.operators.key_filter import anti_join_sql, apply_bloom_filter
from redletter.operators.skew import estimate_partition_count, with_shuffle_partitions
from redletter.sources import files
from redletter.sources.scratch import materialise
from redletter.sources.splits import read_with_small_splits
from redletter.sources.state_file import StateFile
from redletter.sources.tables import parquet_sql

# Compaction rewrites a base year once its changes reach this fraction of its row count.
REWRITE_SHARE = 0.05
COMPACT_AFTER = 50
# Skew threshold: a day with more rows may have a key with too many duplicates for one task.
CROWDED_DAY = 250_000
# Up to this many changes, rely on Spark to broadcast the join keys.
SMALL_MERGE_THRESHOLD = 10_000

_SLOTS = 2 * COMPACT_AFTER + 3

# Predicate pushdown rebases any date between these two to the first Gregorian day.
_LAST_JULIAN_DAY = "1582-10-04"
_FIRST_GREGORIAN_DAY = "1582-10-15"


@dataclass(frozen=True)
class KeyedTableSpec:
    """The schema and deduplication rules of a keyed table.

    Attributes:
        schema: The table schema, as DDL.
        key: Primary key columns; never null.
        rank: Columns that order rows with the same key; nulls rank lowest.
        keep_highest: Whether to keep the highest-ranked row rather than the lowest.
        day: A date column determined by the key; never null.
    """

    schema: str
    key: Sequence[str]
    rank: Sequence[str]
    keep_highest: bool
    day: str


@dataclass(frozen=True)
class _State:
    """Commit metadata that identifies the active files.

    Attributes:
        version: The version of the latest merge or compaction.
        sides: For each base year, which of its two partitions is active.
        changes: The versions whose changes have not been compacted into the base.
        first_years: The years that the initial merge wrote directly to the base.
        recent_merges: The version and label of each merge whose change history is retained.
        forgotten: The version of the latest merge whose change history has expired.
        n_replacing: The number of changes that replaced an existing row.
    """

    version: int = -1
    sides: dict[str, int] = field(default_factory=dict)
    changes: list[int] = field(default_factory=list)
    first_years: list[str] = field(default_factory=list)
    recent_merges: list[tuple[int, str | None]] = field(default_factory=list)
    forgotten: int = -1
    n_replacing: int = 0


class KeyedTable:
    """Stores the best-ranked row per key, so merges are idempotent and order-independent.

    A merge scans only the days in its batch and writes only inserted or updated rows. After
    ``compact_after`` merges, heavily changed years are rewritten and the remaining changes are
    compacted into one partition. Snapshots from ``read`` or ``query`` stay valid for that many
    merges. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: KeyedTableSpec,
        compact_after: int = COMPACT_AFTER,
    ):
        if not 1 <= compact_after <= COMPACT_AFTER:
            raise ValueError(f"compact_after must be from 1 to {COMPACT_AFTER}")
        self._spark = spark
        self._layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._values = [name for name in self._schema.names if name not in layout.key]
        self._base = files.join(path, "base")
        self._changes = files.join(path, "changes")
        self._state_file = StateFile(spark, path)
        self._compact_after = compact_after

    def merge(self, rows: DataFrame, label: str | None = None) -> int:
        """Upsert ``rows``, replacing only the rows they outrank, and return the new version.

        If ``label`` matches a recent merge, skip the batch and return that merge's version.
        """
        state = self._state()
        for version, merged_label in state.recent_merges:
            if label is not None and label == merged_label:
                return version
        if len(state.changes) >= self._compact_after:
            state = self._compact(state)

        batch = materialise(
            rows.select(*self._schema.names), "merge", small_splits=True
        )
        day_counts = self._rows_per_day(batch)
        version = state.version + 1
        if version == 0:
            self._write_base(
                self._winners(batch, day_counts), side=lit(0), mode="static"
            )
            folders = files.list_names(self._spark, files.join(self._base, "_side=0"))
            years = [folder.removeprefix("_year=") for folder in folders]
            state = replace(state, sides=dict.fromkeys(years, 0), first_years=years)
        else:
            # Materialise to scan the table only once: matches are counted, sampled and shuffled.
            existing = materialise(
                self._on_days(batch, day_counts), "matches", small_splits=True
            )
            upserts = self._winners(batch, day_counts, existing)
            self._write_changes(upserts.withColumn("_merge", lit(version)), version)
            n_replacing = state.n_replacing + self._count_replacing(version)
            state = replace(
                state, changes=[*state.changes, version], n_replacing=n_replacing
            )

        merges = [*state.recent_merges, (version, label)]
        recent = [
            merge for merge in merges if merge[0] >= version - self._compact_after
        ]
        last_expired = max(
            [state.forgotten, *(m[0] for m in merges if m not in recent)]
        )
        self._commit(
            replace(
                state, version=version, recent_merges=recent, forgotten=last_expired
            )
        )
        return version

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._scan(self.query())

    def query(self) -> str:
        """Return SQL for the current snapshot, runnable in any session."""
        return f"SELECT * EXCEPT (_year) FROM ({self._current_sql(self._state())})"

    def latest_merge(self) -> tuple[int, str | None]:
        """Return the version and label of the latest merge, or ``(-1, None)`` if there is none."""
        return tuple([(-1, None), *self._state().recent_merges][-1])

    def movements(self, after: int) -> DataFrame | None:
        """Return the change feed since version ``after``; ``sign`` is 1 if added, -1 if removed.

        Return None if part of the requested history has expired.
        """
        state = self._state()
        if after < state.forgotten:
            return None
        versions = [version for version, _ in state.recent_merges if version > after]
        initial_sides = dict.fromkeys(state.first_years if 0 in versions else [], 0)
        rows = self._spark.sql(self._base_sql(initial_sides)).withColumn("sign", lit(1))
        if change_versions := [version for version in versions if version]:
            added = self._spark.sql(self._changes_sql(change_versions))
            removed = added.filter(col("replaced").isNotNull())
            removed = removed.select(
                *self._layout.key, "replaced.*", lit(-1).alias("sign")
            )
            for signed_rows in (added.withColumn("sign", lit(1)), removed):
                rows = rows.unionByName(signed_rows, allowMissingColumns=True)
        return rows.select(*self._schema.names, "sign")

    def on_days_of(self, rows: DataFrame) -> DataFrame:
        """Return current rows that may share a key with ``rows``, scanning only matching days."""
        return self._on_days(rows, self._rows_per_day(rows))

    def _rows_per_day(self, rows: DataFrame) -> list[tuple[int, str, int]]:
        """Return the year, date string and row count for each day."""
        day_col = self._layout.day
        counts = rows.groupBy(day_col).count()
        return counts.select(
            F.year(day_col), col(day_col).cast("string"), "count"
        ).collect()

    def _on_days(
        self, rows: DataFrame, day_counts: list[tuple[int, str, int]]
    ) -> DataFrame:
        state, day_col = self._state(), self._layout.day
        years = ", ".join(sorted({str(year) for year, _, _ in day_counts})) or "NULL"
        dates = ", ".join(f"DATE '{day}'" for _, day, _ in day_counts) or "NULL"
        day_filter = f"{day_col} IN ({dates})"
        if any(
            _LAST_JULIAN_DAY < day < _FIRST_GREGORIAN_DAY for _, day, _ in day_counts
        ):
            day_filter += f" OR {day_col} BETWEEN '{_LAST_JULIAN_DAY}' AND '{_FIRST_GREGORIAN_DAY}'"
        scan_filter = expr(f"_year IN ({years}) AND ({day_filter})")

        def scan_candidates(sql: str) -> DataFrame:
            df = self._scan(sql).filter(scan_filter)
            return apply_bloom_filter(
                df, rows, self._layout.key, sum(n for *_, n in day_counts)
            )

        current = scan_candidates(self._base_sql(state.sides))
        if state.changes:
            updates = self._scan(self._replacing_sql(state.changes)).filter(scan_filter)
            unchanged = current.join(updates, self._identity(), "left_anti")
            changed = scan_candidates(self._latest_changes_sql(state))
            current = unchanged.unionByName(changed.select(unchanged.columns))
        return current.select(*self._schema.names)

    def _winners(
        self,
        batch: DataFrame,
        day_counts: list[tuple[int, str, int]],
        existing: DataFrame | None = None,
    ) -> DataFrame:
        """Return the best batch row per key if it is new or outranks the ``existing`` row.

        The ``replaced`` column holds the previous values. A single shuffle both co-locates rows
        by key and partitions them for writing.
        """
        layout = self._layout
        n_rows = sum(n for *_, n in day_counts)
        is_existing = col("_stored")
        rows = self._thinned(batch, day_counts).withColumn("_stored", lit(False))
        if existing is not None:
            rows = rows.unionByName(existing.withColumn("_stored", lit(True)))
            n_rows += existing.count()

        payload_cols = [name for name in self._values if name not in layout.rank]
        agg_fn = F.max if layout.keep_highest else F.min
        group_cols = list(dict.fromkeys(["_hash", *layout.key, layout.day]))
        # Each task sorts its rows twice: by key for the comparison, and by day for the write.
        by_key = self._ranges(
            rows, estimate_partition_count(self._spark, 2 * n_rows)
        ).groupBy(group_cols)
        compared = by_key.agg(
            agg_fn(when(~is_existing, struct(*layout.rank, *payload_cols))).alias(
                "_best"
            ),
            F.max(when(is_existing, struct(*self._values))).alias("replaced"),
        )
        if existing is not None:
            new_rank = self._rank("_best.")
            old_rank = self._rank("replaced.")
            outranks = (
                new_rank > old_rank if layout.keep_highest else new_rank < old_rank
            )
            is_new = col("replaced").isNull()
            compared = compared.filter(col("_best").isNotNull() & (is_new | outranks))
        columns = [
            name if name in group_cols else f"_best.{name}"
            for name in self._schema.names
        ]
        return compared.select(*columns, "replaced", F.year(layout.day).alias("_year"))

    def _thinned(
        self, batch: DataFrame, day_counts: list[tuple[int, str, int]]
    ) -> DataFrame:
        """Deduplicate skewed days up front so that a hot key cannot overload a single task."""
        layout = self._layout
        skewed_days = {
            day: n_rows for _, day, n_rows in day_counts if n_rows > CROWDED_DAY
        }
        if not skewed_days:
            return batch
        batch = with_shuffle_partitions(batch, sum(skewed_days.values()))
        is_skewed = col(layout.day).cast("string").isin(list(skewed_days))
        deduplicate = keep_last if layout.keep_highest else keep_first
        deduplicated = deduplicate(batch.filter(is_skewed), layout.key, layout.rank)
        return batch.filter(~is_skewed).unionByName(deduplicated)

    def _compact(self, state: _State) -> _State:
        changes = self._spark.sql(self._latest_changes_sql(state))
        base = self._spark.sql(self._base_sql(state.sides))
        base_counts = dict(base.groupBy("_year").count().collect())
        new_sides = {
            year: 1 - state.sides.get(str(year), 0)
            for year, n_changes in changes.groupBy("_year").count().collect()
            if n_changes >= REWRITE_SHARE * base_counts.get(year, 0)
        }
        needs_rewrite = col("_year").isin(list(new_sides))
        if new_sides:
            side = (
                col("_year")
                .isin([year for year in new_sides if new_sides[year]])
                .cast("int")
            )
            current = self._spark.sql(self._current_sql(state))
            self._write_base(
                self._ranges(current.filter(needs_rewrite)), side, mode="dynamic"
            )
        version = state.version + 1
        self._write_changes(self._ranges(changes.filter(~needs_rewrite)), version)
        sides = state.sides | {str(year): side for year, side in new_sides.items()}
        state = replace(
            state, changes=[version], n_replacing=self._count_replacing(version)
        )
        return self._commit(replace(state, version=version, sides=sides))

    def _count_replacing(self, version: int) -> int:
        return self._spark.sql(self._replacing_sql([version])).count()

    def _write_base(self, rows: DataFrame, side: Column, mode: str) -> None:
        output = rows.select(*self._schema.names, "_year", side.alias("_side"))
        writer = output.sortWithinPartitions("_side", "_year", self._layout.day).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.parquet(self._base, partitionBy=["_side", "_year"], compression="zstd")

    def _write_changes(self, rows: DataFrame, version: int) -> None:
        folder = files.join(self._changes, f"_slot={version % _SLOTS}")
        sorted_rows = rows.sortWithinPartitions(self._layout.day)
        columns = [*self._schema.names, "replaced", "_merge", "_year"]
        sorted_rows.select(columns).write.mode("overwrite").parquet(
            folder, compression="zstd"
        )

    def _ranges(self, rows: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Range-partition by day and key ``_hash``, spreading skewed days across partitions."""
        hashed = rows.withColumn("_hash", F.hash(*self._layout.key))
        return hashed.repartitionByRange(
            *([n_partitions] if n_partitions else []), self._layout.day, "_hash"
        )

    def _scan(self, sql: str) -> DataFrame:
        return read_with_small_splits(self._spark, lambda session: session.sql(sql))

    def _current_sql(self, state: _State) -> str:
        base = self._base_sql(state.sides)
        if not state.changes:
            return base
        columns = ", ".join([*self._schema.names, "_year"])
        updates = self._replacing_sql(state.changes)
        join_keys = self._identity()
        if state.n_replacing > SMALL_MERGE_THRESHOLD:
            unchanged = anti_join_sql(
                base, updates, join_keys, state.n_replacing, columns
            )
        else:
            keys_sql = ", ".join(join_keys)
            unchanged = f"SELECT {columns} FROM ({base}) ANTI JOIN ({updates}) USING ({keys_sql})"
        return f"{unchanged} UNION ALL SELECT {columns} FROM ({self._latest_changes_sql(state)})"

    def _base_sql(self, sides: dict[str, int]) -> str:
        if not sides:
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            ]
            return f"SELECT {', '.join(nulls)}, 0 AS _year WHERE false"
        partitions = ", ".join(
            str(2 * int(year) + side) for year, side in sides.items()
        )
        return f"""
            SELECT {", ".join(self._schema.names)}, _year
            FROM {parquet_sql(self._spark, self._base)} WHERE 2 * _year + _side IN ({partitions})
        """

    def _changes_sql(self, versions: Sequence[int]) -> str:
        slots = ", ".join(str(version % _SLOTS) for version in versions)
        return f"SELECT * FROM {parquet_sql(self._spark, self._changes)} WHERE _slot IN ({slots})"

    def _replacing_sql(self, versions: Sequence[int]) -> str:
        """Return SQL for the updates, which may supersede a base row; inserts never do."""
        return f"{self._changes_sql(versions)} AND replaced IS NOT NULL"

    def _latest_changes_sql(self, state: _State) -> str:
        if len(state.changes) == 1:
            return self._changes_sql(state.changes)
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self._identity())} ORDER BY _merge DESC)"
        ranked = (
            f"SELECT *, {row_num} AS _age FROM ({self._changes_sql(state.changes)})"
        )
        return f"SELECT * FROM ({ranked}) WHERE _age = 1"

    def _identity(self) -> list[str]:
        """Return the key columns plus day and year, so filters on those can be pushed down."""
        return list(dict.fromkeys([*self._layout.key, self._layout.day, "_year"]))

    def _rank(self, prefix: str = "") -> Column:
        return struct(*[col(prefix + name).alias(name) for name in self._layout.rank])

    def _state(self) -> _State:
        return _State(**(self._state_file.read() or {}))

    def _commit(self, state: _State) -> _State:
        self._state_file.write(asdict(state))
        return state
