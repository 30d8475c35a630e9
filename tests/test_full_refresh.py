"""Test the ingest, ETL and warehouse load jobs, individually and end to end."""

from collections import Counter
from dataclasses import replace
from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest

from redletter.jobs import etl, full_refresh, ingest, load, single_step
from redletter.model import (
    CLEANED_COLUMNS,
    CLEANED_TABLE,
    EVENTS_SCHEMA,
    EXTRA_COLUMNS_TABLE,
    SUMMARY_TABLE,
)
from redletter.plans import calendar, deliveries, reports
from redletter.queries.deliveries_sql import RECORDS
from redletter.queries.inputs import read_delivered_files
from redletter.sources import csv_files, processed_csv
from redletter.sources.lake import PROCESSED, QUARANTINE, RAW, Lake
from redletter.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    assert_matches_sql,
    bag,
    create_df,
    collect_tuples,
    write_table,
)

# Synthetic calendar data with one kind of data quality issue per row.
DIRTY_CSV = f'''{HEADER}
2021-01-01,Holiday,National,Norland,new year,False
2021-01-01,Event,Local,Norland,new year,True
2021-01-01,Holiday,National,Norland,NEW YEAR,False
,Holiday,Local,Port Ash,fair,False
2021-03-02,NA,Local,Port Ash,fair,False
2021-03-02, HOLIDAY ,local,Port Ash,fair,1
2021-3-2,Holiday,Local,Port Ash,fair,0
2021-02-30,Holiday,Local,Port Ash,fair,False
2021-02-30,Holiday,Local,Port Ash,fair,False
2021-05-09,Event,Regional,east-vale,,TRUE
2021-05-09,Event,Regional,east-vale,Unknown,False
2020-02-29,work day,National,Norland,"o'neil's 3rd, ""late""",yes
2021-12-31,Bridge,National,Norland,  ,
'''
SUMMARY_CSV = """year,month,month_name,type,locale,holiday_count
2020,2,February,Work Day,National,1
2021,1,January,Holiday,National,2
2021,3,March,Holiday,Local,2
2021,5,May,Event,Regional,1
2021,12,December,Bridge,National,1
"""
ONE_ROW = (1, "1999-9-9", "event", "local", "elsewhere", "market", None)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "source" / "calendar.csv"
    path.parent.mkdir()
    path.write_text(DIRTY_CSV)
    return str(path)


def is_untouched(lake):
    return not Path(lake.root).exists() and not Path(lake.store).exists()


@pytest.mark.parametrize("piece_bytes", [csv_files.CHUNK_BYTES, 100])
def test_dirty_file_is_cleaned_audited_and_published(spark, source, lake, piece_bytes):
    ingest.run(spark, csv_files.read_as_deliveries(spark, source, piece_bytes), lake)
    etl_result = etl.run(spark, lake)

    new_year = (date(2021, 1, 1), "Holiday", "National", "Norland", "New Year", False)
    assert bag(etl_result.cleaned.select(*CLEANED_COLUMNS[:6])) == Counter(
        [
            new_year,
            new_year,
            (date(2021, 3, 2), "Holiday", "Local", "Port Ash", "Fair", True),
            (date(2021, 3, 2), "Holiday", "Local", "Port Ash", "Fair", False),
            (date(2021, 5, 9), "Event", "Regional", "East-Vale", "Unknown", True),
            (
                date(2020, 2, 29),
                "Work Day",
                "National",
                "Norland",
                "O'Neil'S 3Rd, \"Late\"",
                False,
            ),
            (date(2021, 12, 31), "Bridge", "National", "Norland", "", False),
        ]
    )
    assert etl_result.audit == {
        "rows_read": 13,
        "dropped_missing": 2,
        "dropped_duplicate": 3,
        "dropped_bad_date": 1,
        "rows_cleaned": 7,
        "filled_description": 1,
        "filled_transferred": 1,
        "summary_rows": 5,
    }
    (published_file,) = Path(lake.published_path(PROCESSED, SUMMARY_TABLE)).glob(
        "*.csv"
    )
    assert published_file.read_text() == SUMMARY_CSV


def test_reports_are_sorted_and_empty_strings_load_as_null(spark, source, lake):
    outcomes = full_refresh.run(spark, source, lake, "csv")
    assert [o.step for o in outcomes if o.passed] == ["ingest", "etl", "warehouse"]

    warehouse = Warehouse(spark, lake)
    cleaned_df = warehouse.table(CLEANED_TABLE)
    assert all(lake.store in path for path in cleaned_df.inputFiles())
    assert collect_tuples(reports.by_type(cleaned_df))[:2] == [
        ("Holiday", 4),
        ("Bridge", 1),
    ]
    assert collect_tuples(reports.by_locale(cleaned_df)) == [
        ("National", 4),
        ("Local", 2),
        ("Regional", 1),
    ]
    assert collect_tuples(reports.by_year(cleaned_df)) == [(2020, 1), (2021, 6)]
    assert collect_tuples(reports.top_months(cleaned_df, 3)) == [
        ("January", 2),
        ("March", 2),
        ("December", 1),
    ]
    null_description_df = warehouse.sql(
        "SELECT type FROM holidays_cleaned WHERE description IS NULL"
    )
    assert collect_tuples(null_description_df) == [("Bridge",)]
    assert spark.catalog.currentDatabase() == "default"


def test_extra_columns_are_loaded_and_invalid_files_are_quarantined(
    spark, tmp_path, lake
):
    # The last two files are intentionally malformed.
    contents = {
        "1.csv": f"remarks,{HEADER},Year,\nhi,2020-1-1,a,b,c,one,0,MMXX,x".encode(),
        "2.csv": f'{HEADER},desk no.\n2020-1-1,a,b,c,two,0," 7,\n8"'.encode(),
        "3.csv": f"{HEADER}\n2020-1-1,a,b,c,fête,0".encode("latin-1"),
        "4.csv": b"DATE,lost\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    full_refresh.run(spark, str(tmp_path), lake, "csv")

    warehouse = Warehouse(spark, lake)
    cleaned_df = warehouse.table(CLEANED_TABLE)
    assert cleaned_df.columns == [*CLEANED_COLUMNS, "extras"]
    assert dict(collect_tuples(cleaned_df.select("description", "extras"))) == {
        "One": {"remarks": "hi", "Year": "MMXX", "Unnamed: 8": "x"},
        "Two": {"desk no.": " 7,\n8"},
    }
    extra_columns = ["remarks", "Year", "Unnamed: 8", "desk no."]
    assert sorted(collect_tuples(warehouse.table(EXTRA_COLUMNS_TABLE))) == list(
        enumerate(extra_columns, start=1)
    )
    rejected_df = spark.read.parquet(lake.path(QUARANTINE, etl.REJECTED_FILES))
    assert sorted(collect_tuples(rejected_df.select("reason", "content"))) == [
        ("bad_encoding", contents["3.csv"]),
        ("missing_column", contents["4.csv"]),
    ]


def test_extras_map_handles_wide_files_and_duplicate_column_names(
    spark, tmp_path, lake
):
    extra_columns = {f"c{n}": "NA" if n % 100 == 1 else str(n) for n in range(250)}
    header = ",".join(
        [HEADER, "note,note,type,note.1,NA,year,file_id", *extra_columns, "absent"]
    )
    record = ",".join(
        ["2020-1-1,a,b,c,d,0", "x,y,z,w,v,1999,7", *extra_columns.values()]
    )
    (tmp_path / "b.txt").write_text(f"{header}\n{record}")
    full_refresh.run(spark, str(tmp_path / "b.txt"), lake, "csv")

    expected = {
        "note": "x",
        "note.2": "y",
        "type.1": "z",
        "note.1": "w",
        "NA": "v",
        "file_id": "7",
    }
    expected |= {
        name: None if value == "NA" else value for name, value in extra_columns.items()
    }
    extras_df = load.extra_values(Warehouse(spark, lake)).orderBy("position")
    assert collect_tuples(extras_df.select("column_name", "value")) == [
        *expected.items(),
        ("absent", None),
    ]

    full_refresh.run(spark, create_df(spark, [ONE_ROW], EVENTS_SCHEMA), lake)
    assert Warehouse(spark, lake).table_names() == [CLEANED_TABLE, SUMMARY_TABLE]


def test_dataframe_source_stores_extra_columns_in_extras_map(spark, lake):
    df = create_df(
        spark, [(*ONE_ROW, 5, "NA")], f"{EVENTS_SCHEMA}, `a.b` INT, note STRING"
    )
    full_refresh.run(spark, df, lake)
    assert Warehouse(spark, lake).table(CLEANED_TABLE).first().extras == {"a.b": "5"}


@pytest.mark.parametrize("piece_bytes", [csv_files.CHUNK_BYTES, 50])
def test_every_file_is_loaded_or_quarantined_regardless_of_name_or_size(
    spark, tmp_path, lake, piece_bytes
):
    def build_records(name):
        return "".join(
            f'2020-1-{n},a,b,c,"{name}\r\n""{n}""",True\r\n' for n in range(1, 10)
        )

    # The defects in these files are intentional.
    files = {
        "2/b.txt": (f"\ufeff\n{HEADER}\r\n{build_records('one')}".encode(), "ok", 9, 9),
        "10/_c [1]%20.csv": (
            f"{HEADER}\n{build_records('one')}{build_records('é')}".encode(),
            "ok",
            18,
            9,
        ),
        ".hidden": (
            f'{HEADER}\n{build_records("x")}1,"open\n{"2," * 99}'.encode(),
            "open_quote",
            0,
            0,
        ),
        "d.csv.gz": (
            f"{HEADER}\n{build_records('y')}".encode() + b"\x8b\n",
            "bad_encoding",
            0,
            0,
        ),
        "e": (
            f"{HEADER}\n{build_records('z')},,,,,,\n{build_records('w')}".encode(),
            "long_record",
            0,
            0,
        ),
        "f.csv": (b"", "empty", 0, 0),
    }
    for name, (content, *_) in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    source = csv_files.read_as_deliveries(spark, str(tmp_path), piece_bytes)
    full_refresh.run(spark, source, lake, account_files=True)

    columns = ["file_path", "n_bytes", "sha256", "status", "n_records", "n_loaded"]
    assert set(collect_tuples(etl.file_accounts(spark, lake).select(columns))) == {
        (name, len(content), sha256(content).hexdigest(), *expected_audit)
        for name, (content, *expected_audit) in files.items()
    }
    loaded_df = (
        Warehouse(spark, lake).table(CLEANED_TABLE).select("description", "transferred")
    )
    assert bag(loaded_df) == {
        (f'{s}\r\n"{n}"', True): 1 for s in ("One", "É") for n in range(1, 10)
    }
    rejected_df = spark.read.parquet(lake.path(QUARANTINE, etl.REJECTED_FILES))
    chunks = rejected_df.filter("file_path = 'e'").orderBy("piece_no").collect()
    assert b"".join(chunk.content for chunk in chunks) == files["e"][0]
    assert (len(chunks) > 1) == (piece_bytes == 50)


def test_repartitioning_large_files_preserves_records(spark, data_dirs):
    files_df = read_delivered_files(spark, data_dirs["odd"])
    validated_files = deliveries.ValidatedFiles(files_df, large_file_bytes=900)
    assert_matches_sql(validated_files.records(), RECORDS, data_dirs["odd"])


def test_jobs_fail_before_writing_when_input_is_missing(spark, tmp_path, lake):
    with pytest.raises(FileNotFoundError):
        ingest.run(spark, str(tmp_path / "absent"), lake)
    (tmp_path / "inbox" / "only a folder").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="holds no file"):
        ingest.run(spark, str(tmp_path / "inbox"), lake, "csv")
    with pytest.raises(FileNotFoundError):
        etl.run(spark, lake)
    missing_columns_path = write_table(
        tmp_path / "narrow.parquet", [(1, "2020-1-1")], "row_no INT, date STRING"
    )
    with pytest.raises(ValueError, match="lacks the columns type, locale"):
        etl.run(spark, lake, missing_columns_path)
    with pytest.raises(FileNotFoundError):
        load.run(spark, lake)
    assert is_untouched(lake)


def test_ingest_rejects_source_it_would_overwrite(spark, lake):
    source_path = Path(lake.path(RAW, ingest.RAW_TABLE, "inbox", "rows.parquet"))
    with pytest.raises(ValueError, match="would be lost"):
        ingest.run(spark, write_table(source_path, [ONE_ROW], EVENTS_SCHEMA), lake)
    assert source_path.exists()


def test_failed_refresh_leaves_warehouse_unchanged_and_next_run_recovers(
    spark, tmp_path, source, lake
):
    full_refresh.run(spark, source, lake, "csv")
    warehouse = Warehouse(spark, lake)
    missing_columns_path = write_table(
        tmp_path / "narrow.parquet", [(1,)], "row_no INT"
    )
    with pytest.raises(full_refresh.RefreshFailed) as exc_info:
        full_refresh.run(spark, missing_columns_path, lake)
    assert {o.step: o.passed for o in exc_info.value.outcomes} == {
        "ingest": True,
        "etl": False,
    }
    assert collect_tuples(warehouse.row_counts()) == [
        (CLEANED_TABLE, 7),
        (SUMMARY_TABLE, 5),
    ]

    full_refresh.run(
        spark, write_table(tmp_path / "new.parquet", [ONE_ROW], EVENTS_SCHEMA), lake
    )
    assert collect_tuples(warehouse.row_counts()) == [
        (CLEANED_TABLE, 1),
        (SUMMARY_TABLE, 1),
    ]
    assert bag(full_refresh.read_step_log(spark, lake).select("passed")) == {
        (True,): 7,
        (False,): 1,
    }


@pytest.mark.parametrize("with_store", [True, False])
def test_failed_load_preserves_previous_tables_in_existing_and_new_catalogs(
    spark, tmp_path, monkeypatch, lake, with_store
):
    lake = lake if with_store else replace(lake, store=None)
    raw_path = write_table(tmp_path / "raw.parquet", [ONE_ROW], EVENTS_SCHEMA)
    etl_result = etl.run(spark, lake, raw_path)
    warehouse = load.load_tables(spark, lake)

    def assert_row_counts(n_rows):
        query_prefix = (
            "SELECT count(*), (SELECT sum(holiday_count) FROM holidays_summary) FROM "
        )
        assert collect_tuples(warehouse.sql(query_prefix + CLEANED_TABLE)) == [
            (n_rows, n_rows)
        ]
        spark.sql(f"DROP DATABASE {lake.database} CASCADE")
        reopened = Warehouse.open(spark, lake)
        assert collect_tuples(reopened.sql(query_prefix + CLEANED_TABLE)) == [
            (n_rows, n_rows)
        ]

    duplicated_df = spark.createDataFrame(
        etl_result.cleaned.collect() * 2, etl_result.cleaned.schema
    )
    processed_csv.write_csv(duplicated_df, lake.path(PROCESSED, CLEANED_TABLE))
    with pytest.raises(load.LoadError):
        load.load_tables(spark, lake)
    assert_row_counts(1)

    processed_csv.write_csv(
        calendar.summarise(duplicated_df), lake.path(PROCESSED, SUMMARY_TABLE)
    )
    for method_name in ("write", "publish"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
            patch.setattr(
                Lake, method_name, fail_on_summary(getattr(Lake, method_name))
            )
            load.load_tables(spark, lake)
        assert_row_counts(1)
    load.load_tables(spark, lake)
    assert_row_counts(2)


def fail_on_summary(method):
    def wrapper(lake, df, zone, table):
        if table.endswith(SUMMARY_TABLE):
            raise OSError("stopped on purpose")
        return method(lake, df, zone, table)

    return wrapper


def test_single_step_reports_removed_and_remaining_row_counts(spark, lake):
    result = single_step.run(
        spark.range(10), lambda df: df.filter("id < 3"), lake, "small"
    )
    assert (result.removed, result.remaining, result.rows.count()) == (7, 3, 3)
