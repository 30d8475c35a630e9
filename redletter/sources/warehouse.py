"""The warehouse: lake tables and views registered in the catalog.

Tables that must stay consistent form a group, stored in ``warehouse/<group>``. Each group has two
sides for blue-green loading. A load writes and validates the inactive side, then switches all its
tables atomically with one state file write. The previous side still serves in-flight queries.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from redletter.session import run_concurrently
from redletter.sources import files
from redletter.sources.lake import CATALOG, WAREHOUSE, Lake
from redletter.sources.state_file import StateFile
from redletter.sources.tables import literal_rows

# The current database is shared by all threads in a session.
_CURRENT_DATABASE_LOCK = Lock()

_EMPTY_STATE = {"side": "b", "tables": {}, "views": {}}


class LoadError(RuntimeError):
    """Raised when loaded tables are inconsistent with their source or with each other."""


class Warehouse:
    """The catalog database of a lake. Dropping it or its tables does not delete the data files."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        params = {"location": files.qualify_path(spark, lake.path(CATALOG))}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{lake.database}` LOCATION :location",
            params,
        )

    @classmethod
    def open(cls, spark: SparkSession, lake: Lake) -> "Warehouse":
        """Open the warehouse and register the tables and views any application last published."""
        files.require_exists(spark, lake.published_path(WAREHOUSE), "warehouse")
        warehouse = cls(spark, lake)
        for group in files.list_names(spark, lake.published_path(WAREHOUSE)):
            warehouse._register(group, warehouse._state(group).read() or _EMPTY_STATE)
        return warehouse

    def replace(
        self,
        group: str,
        tables: Mapping[str, DataFrame],
        validate: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> dict[str, int]:
        """Replace a group with ``tables`` and return their row counts.

        Each staged table must match its source row count. All are then passed to ``validate``,
        which may raise. If anything fails before the switch, readers still see the old tables.
        """
        old_state = self._state(group).read() or _EMPTY_STATE
        side = "a" if old_state["side"] == "b" else "b"
        folders = {name: files.join(group, side, name) for name in tables}
        stage_tasks = {
            name: partial(self._stage, folders[name], tables[name]) for name in tables
        }
        results = run_concurrently(self._spark, stage_tasks)
        staged = {name: rows for name, (rows, _) in results.items()}
        if validate:
            validate(staged)
        publish_tasks = {
            n: partial(self._lake.publish, staged[n], WAREHOUSE, folders[n])
            for n in staged
        }
        run_concurrently(self._spark, publish_tasks)
        schemas = {name: rows.schema.jsonValue() for name, rows in staged.items()}
        self._switch(group, old_state, {"side": side, "tables": schemas, "views": {}})
        return {name: n_rows for name, (_, n_rows) in results.items()}

    def replace_by_views(self, group: str, views: Mapping[str, str]) -> None:
        """Replace a group with views, each defined by a SQL query over fully written files."""
        old_state = self._state(group).read() or _EMPTY_STATE
        self._switch(group, old_state, old_state | {"tables": {}, "views": dict(views)})

    def holds_views(self, group: str) -> bool:
        """Return whether the group currently consists of views."""
        return bool((self._state(group).read() or _EMPTY_STATE)["views"])

    def table(self, name: str) -> DataFrame:
        """Read a warehouse table by name."""
        return self._spark.table(self._full_name(name))

    def table_names(self) -> Sequence[str]:
        """Return the table names in the catalog, excluding the session's temporary views."""
        tables = self._spark.sql(f"SHOW TABLES IN `{self._lake.database}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each table."""
        counts = [
            self.table(name).agg(lit(name), count("*")) for name in self.table_names()
        ]
        empty_df = literal_rows(self._spark, [], "table_name STRING, row_count BIGINT")
        return reduce(DataFrame.union, counts, empty_df)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against the warehouse database."""
        catalog = self._spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self._lake.database)
            try:
                return self._spark.sql(query)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _stage(self, folder: str, rows: DataFrame) -> tuple[DataFrame, int]:
        obs = Observation()
        staged = self._lake.write(
            rows.observe(obs, count("*").alias("rows")), WAREHOUSE, folder
        )
        rows_read = obs.get.get("rows", 0)
        rows_stored = staged.count()
        if rows_stored != rows_read:
            raise LoadError(
                f"{folder} holds {rows_stored} rows, but {rows_read} were read"
            )
        return staged, rows_stored

    def _switch(self, group: str, before: dict, after: dict) -> None:
        self._state(group).write(after)
        self._register(group, after)
        for name in {*before["tables"], *before["views"]} - {
            *after["tables"],
            *after["views"],
        }:
            self._drop(name)

    def _register(self, group: str, state: dict) -> None:
        for name, schema in state["tables"].items():
            folder = self._lake.published_path(WAREHOUSE, group, state["side"], name)
            self._drop(name)
            self._spark.catalog.createTable(
                self._full_name(name),
                files.qualify_path(self._spark, folder),
                "parquet",
                StructType.fromJson(schema),
            )
        for name, query in state["views"].items():
            self._drop(name, unless="VIEW")
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self._full_name(name)} AS {query}"
            )

    def _drop(self, name: str, unless: str | None = None) -> None:
        catalog = self._spark.catalog
        full_name = self._full_name(name)
        if catalog.tableExists(full_name):
            object_type = (
                "VIEW" if catalog.getTable(full_name).tableType == "VIEW" else "TABLE"
            )
            if object_type != unless:
                self._spark.sql(f"DROP {object_type} {full_name}")

    def _state(self, group: str) -> StateFile:
        return StateFile(self._spark, self._lake.published_path(WAREHOUSE, group))

    def _full_name(self, name: str) -> str:
        return f"`{self._lake.database}`.`{name}`"
