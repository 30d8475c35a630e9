"""Test that each CLI command runs its job and writes its tables to the lake."""

from pathlib import Path

import pytest

from redletter import cli
from redletter.jobs import side_tables
from redletter.model import FILES_SCHEMA
from redletter.queries import corrections_sql
from redletter.queries.cleaning_sql import REJECTED_ROWS
from redletter.queries.dashboards_sql import DAILY_TABLE
from redletter.queries.deliveries_sql import APPENDED_ROWS
from redletter.queries.index import all_queries
from redletter.queries.inputs import CHANGES, EVENTS, FILES
from redletter.queries.streams_sql import DAILY_FEED_QUALITY
from redletter.queries.warehouse_sql import TOTALS_BY_YEAR
from redletter.sources.lake import Lake
from redletter.sources.tables import table_path
from tests.support import HEADER, assert_matches_sql, physical_plan, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "it's a lake"


@pytest.fixture
def run(root, lake, data_dirs):
    """Return a function that runs CLI commands on the test lake, resolving table names to paths."""
    paths = {
        name: table_path(data_dirs["given"], name) for name in (EVENTS, FILES, CHANGES)
    }
    lake_args = ["--root", str(root), "--database", lake.database]
    return lambda *args: cli.main([paths.get(arg, arg) for arg in args] + lake_args)


def test_steps_run_individually_and_output_is_queryable_in_new_catalog(
    spark, run, root, lake, data_dirs
):
    assert run("etl") == 1
    assert [run("ingest", "--source", EVENTS), run("etl"), run("warehouse")] == [
        0,
        0,
        0,
    ]
    assert run("update", "--feed", CHANGES) == 1

    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    query = (
        "SELECT year, sum(holiday_count) AS total FROM holidays_summary GROUP BY year"
    )
    assert run("sql", query, "--output", str(root / "answer")) == 0
    assert_matches_sql(
        spark.read.parquet(str(root / "answer")), TOTALS_BY_YEAR, data_dirs["given"]
    )


@pytest.mark.parametrize(
    ("command", "question", "answer"),
    [
        (
            f"append --start {EVENTS} --source {FILES}",
            "SELECT file_id, record_no FROM appended_calendar WHERE file_id IS NOT NULL",
            f"SELECT file_id, record_no FROM ({APPENDED_ROWS})",
        ),
        (
            f"correct --start {EVENTS} --source {CHANGES}",
            "SELECT sum(holiday_count) AS n FROM corrected_summary",
            f"SELECT count(*) AS n FROM ({corrections_sql.CORRECTED_ENTRIES})",
        ),
        (
            f"stream corrections --start {EVENTS} --source {CHANGES}",
            "SELECT date, transferred FROM corrected_calendar",
            f"SELECT date, transferred FROM ({corrections_sql.CORRECTED_ENTRIES})",
        ),
        (
            f"update --start {EVENTS} --files {FILES} --feed {CHANGES}",
            "SELECT date, transferred FROM holidays_cleaned",
            f"SELECT date, transferred FROM ({corrections_sql.UPDATED_ENTRIES})",
        ),
        (
            f"stream feed-quality --source {CHANGES}",
            "TABLE feed_quality",
            DAILY_FEED_QUALITY,
        ),
        (f"date-dimension --source {EVENTS}", "TABLE date_dimension", DAILY_TABLE),
    ],
    ids=[
        "append",
        "correct",
        "stream corrections",
        "update",
        "feed quality",
        "date dimension",
    ],
)
def test_job_output_is_queryable_in_new_catalog(
    spark, run, root, lake, data_dirs, command, question, answer
):
    assert run(*command.split()) == 0
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    assert run("sql", question, "--output", str(root / "answer")) == 0
    assert_matches_sql(
        spark.read.parquet(str(root / "answer")), answer, data_dirs["given"]
    )


def test_append_preserves_extra_columns(spark, run, tmp_path):
    source_files = [(1, "a.csv", None, f"{HEADER},desk\n2020-1-1,a,b,c,d,0,seven")]
    assert (
        run(
            "append",
            "--source",
            write_table(tmp_path / "files", source_files, FILES_SCHEMA),
        )
        == 0
    )
    assert (
        run("sql", "TABLE appended_calendar", "--output", str(tmp_path / "answer")) == 0
    )
    assert spark.read.parquet(str(tmp_path / "answer")).first().extras == {
        "desk": "seven"
    }


def test_quarantine_writes_rejected_rows(spark, run, root, data_dirs):
    assert run("quarantine", "--source", EVENTS) == 0
    rejected_df = spark.read.parquet(str(root / "quarantine" / "rejected_rows"))
    assert_matches_sql(rejected_df, REJECTED_ROWS, data_dirs["given"])


def test_as_of_reads_snapshot_from_history_with_predicate_pushdown(
    spark, run, root, data_dirs
):
    as_of_args = [
        "as-of",
        "--moment",
        corrections_sql.MID_YEAR,
        "--output",
        str(root / "then"),
    ]
    assert run(*as_of_args) == 1
    assert [
        run("history", "--source", EVENTS, "--feed", CHANGES),
        run(*as_of_args),
    ] == [0, 0]
    snapshot_df = spark.read.parquet(str(root / "then"))
    assert_matches_sql(
        snapshot_df, corrections_sql.VERSIONS_AT_MID_YEAR, data_dirs["given"]
    )
    plan = physical_plan(side_tables.recall(spark, Lake(str(root)), "2025-03-01"))
    assert "PushedFilters: [Or(IsNull(valid_from),LessThanOrEqual(valid_from" in plan


def test_reports_are_printed_without_truncation(run, tmp_path, capsys):
    records = [f"2020-3-1,kind {n},Local,Ash,day {n},0" for n in range(150)]
    (tmp_path / "many.csv").write_text("\n".join([HEADER, *records]))
    assert run("run", "--source", str(tmp_path / "many.csv"), "--format", "csv") == 0
    lines = [" ".join(line.split()) for line in capsys.readouterr().out.splitlines()]
    assert {f"1 Kind {n}" for n in range(150)} < set(lines)
    assert lines[-2:] == ["top_months", "150 March"]


def test_query_command_prints_result(data_dirs, capsys):
    assert cli.main(["query", "cleaning_audit", "--data", data_dirs["given"]]) == 0
    assert "rows_read" in capsys.readouterr().out


def test_all_queries_are_listed_and_documented_in_readme(capsys):
    assert cli.main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert query_names == list(all_queries())
    assert [name for name in query_names if f"`{name}`" not in readme] == []
