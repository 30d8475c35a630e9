"""Test helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADER = "date,type,locale,locale_name,description,transferred"


def get_test_data_dir(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(path: Path, rows, schema: str) -> str:
    """Write tuples to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(rows))


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, with a tolerance for doubles."""
    connection = connect_duckdb(data_dir)
    connection.register("from_spark", result_df.toArrow())
    connection.execute("CREATE TABLE actual AS SELECT * FROM from_spark")
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def fetch(statement: str) -> list[tuple]:
        return connection.execute(statement).fetchall()

    columns = [column[:2] for column in fetch("DESCRIBE actual")]
    assert columns == [column[:2] for column in fetch("DESCRIBE expected")]

    exact_cols = ", ".join(
        f'"{name}"::VARCHAR' for name, dtype in columns if dtype != "DOUBLE"
    )
    for left, right in [("actual", "expected"), ("expected", "actual")]:
        diff = fetch(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right}"
        )
        assert (
            not diff
        ), f"{data_dir}: {len(diff)} rows only in {left}, such as {diff[:3]}"

    for name in [name for name, dtype in columns if dtype == "DOUBLE"]:
        tables = ("actual", "expected")
        values = [
            fetch(f'SELECT "{name}" FROM {table} ORDER BY {exact_cols}')
            for table in tables
        ]
        for (actual,), (expected,) in zip(*values, strict=True):
            assert actual == expected or math.isclose(
                actual, expected, rel_tol=1e-9, abs_tol=1e-9
            ), name
