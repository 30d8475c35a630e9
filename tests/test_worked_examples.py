"""Check queries against results derived without the reference SQL. Inline tables are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from redletter.model import CLEANED_COLUMNS
from redletter.queries import deliveries, orders, patterns, places
from tests import odd_tables, plain_csv
from tests.support import HEADER, bag, get_test_data_dir, collect_tuples, write_table


@pytest.fixture
def data_of(tmp_path):
    """Provide a factory that writes tables (numbering calendar rows) and returns their directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            if name == "holiday_events":
                rows = [(row_no, *row.split(",")) for row_no, row in enumerate(rows)]
            write_table(tmp_path / f"{name}.parquet", rows, odd_tables.TABLES[name][1])
        return str(tmp_path)

    return write_tables


def test_long_weekends(spark, data_of):
    data_dir = data_of(
        countries=[(1, "norland")],
        places=[(10, "Vale", "Regional", None, 1), (11, "Ash", "Local", 10, 1)],
        holiday_events=[
            "2021-12-31,Holiday,National,Norland,Friday,False",
            "2022-01-03,Bridge,Local,Ash,Monday,False",
            "2022-01-01,Holiday,Regional,Vale,Saturday,False",
            "2022-03-04,Holiday,Regional,Vale,Friday,False",
            "2022-03-05,Work Day,Local,Ash,Saturday,False",
            "2022-04-01,Holiday,National,Norland,moved Friday,True",
            "2022-05-06,Event,National,Norland,Friday,False",
        ],
    )
    assert sorted(collect_tuples(places.long_weekends(spark, data_dir))) == [
        (10, date(2021, 12, 31), date(2022, 1, 2), 3, 2),
        (10, date(2022, 3, 4), date(2022, 3, 6), 3, 1),
        (11, date(2021, 12, 31), date(2022, 1, 3), 4, 3),
    ]


def test_transfer_pairs(spark, data_of):
    data_dir = data_of(
        holiday_events=[
            "2022-03-10,Holiday,Local,Ash,Fair,True",
            "2022-03-08,Transfer,Local,Ash,Moved Fair,False",
            "2022-03-12,Transfer,Local,Ash,fair,True",
            "2022-03-11,Transfer,Local,Ash,Unfair,False",
            "2022-03-11,Transfer,Local,Elm,Fair,False",
            "2022-04-26,Holiday,Local,Ash,Fair,True",
            "2022-04-27,Holiday,Local,Ash,Fair,True",
        ]
    )
    assert sorted(collect_tuples(patterns.transfer_pairs(spark, data_dir))) == [
        (date(2022, 3, 10), "Ash", "Fair", date(2022, 3, 12), 2),
        (date(2022, 4, 26), "Ash", "Fair", date(2022, 3, 12), -45),
        (date(2022, 4, 27), "Ash", "Fair", None, None),
    ]


def test_shipping_working_days(spark, data_of):
    thursday = datetime(2022, 3, 3, 23)
    tuesday = datetime(2022, 3, 8, 1)
    data_dir = data_of(
        holiday_events=[
            "2022-03-04,Holiday,National,Velmoria,Friday,False",
            "2022-03-05,Work Day,National,Velmoria,Saturday,False",
            "2022-03-07,Holiday,National,Velmoria,moved Monday,True",
            "2022-03-08,Holiday,National,Norland,Tuesday,False",
        ],
        orders=[(key, 1, "F", thursday, "1-URGENT") for key in range(4)],
        lineitem=[
            (0, thursday),
            (0, tuesday),
            (0, None),
            (1, thursday),
            (2, datetime(2022, 3, 1)),
        ],
    )
    result_df = orders.shipping_working_days(spark, data_dir).select(
        "o_orderkey", "working_days"
    )
    assert dict(collect_tuples(result_df)) == {0: 3, 1: 0, 2: None, 3: None}


def test_audit_by_file(spark, data_of):
    valid = "2022-3-1,a,b,Ash,Fair,0"
    invalid_date = "2022-2-30,a,b,Ash,Fair,0"
    missing_date = ",a,b,Ash,Fair,0"
    files = {
        1: [HEADER, valid, valid, invalid_date, invalid_date, missing_date],
        2: [HEADER, valid, valid, invalid_date, valid.upper()],
        3: [HEADER],
        4: ["date", valid],
    }
    data_dir = data_of(
        source_files=[(n, "f", None, "\n".join(lines)) for n, lines in files.items()]
    )
    assert sorted(collect_tuples(deliveries.audit_by_file(spark, data_dir))) == [
        (1, 5, 1, 2, 0, 1, 1),
        (2, 4, 0, 0, 3, 0, 1),
        (3, 0, 0, 0, 0, 0, 0),
    ]


def test_extra_columns_in_sample_files(spark):
    data_dir = get_test_data_dir("sf0.01")
    parsed_files = {
        (table, file_id): plain_csv.parse(content)
        for table in ("source_files", "source_blobs")
        for file_id, content in plain_csv.read_file_contents(data_dir, table).items()
    }
    extra_columns = [
        name
        for _, header, _ in parsed_files.values()
        for name in header
        if name not in CLEANED_COLUMNS
    ]
    positions = {
        name: n for n, name in enumerate(dict.fromkeys(extra_columns), start=1)
    }
    expected = [
        (*entry, positions[name], name, value)
        for _, (entry, record) in plain_csv.iter_retained_records(parsed_files)
        for name, value in record.items()
        if name in positions
    ]
    unused_columns = set(positions) - {row[4] for row in expected}
    expected += [
        (None, None, None, positions[name], name, None) for name in unused_columns
    ]
    assert bag(deliveries.source_to_reports_extra_columns(spark, data_dir)) == Counter(
        expected
    )
