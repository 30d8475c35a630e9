"""Check that task count, not task size, scales with input and that stored rows are not shuffled.

The calendars in this module are synthetic test data.
"""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from redletter.jobs import etl, ingest
from redletter.jobs.corrections import CorrectedCalendar
from redletter.model import CHANGES_SCHEMA, ENTRY_SCHEMA, EVENTS_SCHEMA, FILES_SCHEMA
from redletter.operators import key_filter, skew
from redletter.plans import dashboards, drafting, patterns, places
from redletter.queries import cleaning, inputs, predictions, streams, warehouse
from redletter.queries.dashboards import date_dimension
from redletter.sources import keyed_table, processed_csv, splits
from redletter.sources.keyed_table import KeyedTableSpec, KeyedTable
from redletter.sources.lake import RAW
from redletter.sources.tables import read_dense_parquet
from redletter.streaming.cleaning import LiveCalendar
from redletter.streaming.corrections import CorrectionStream
from tests.support import (
    HEADER,
    bag,
    create_df,
    physical_plan,
    collect_tuples,
    write_table,
)

N_FILES = 24
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.fixture
def many_splits(monkeypatch, tmp_path):
    """Return a data directory with ``N_FILES`` raw calendar files, one per input split."""
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1 << 20)
    for n in range(N_FILES):
        row = (n, f"2020-1-{n + 1}", "Event", "Local", "Ash", "Fair", "0")
        write_table(
            tmp_path / "holiday_events.parquet" / f"{n}.parquet", [row], EVENTS_SCHEMA
        )
    return str(tmp_path)


def yearly_holidays(spark):
    """Create a DataFrame of ten annual holidays over seven years."""
    days = [
        date(year, month, 9) for year in range(2010, 2017) for month in range(1, 11)
    ]
    rows = [
        (day, "Holiday", "Local", "Ash", f"Fair {day.month}", False) for day in days
    ]
    return create_df(spark, rows, ENTRY_SCHEMA)


def explicit_partition_counts(column, *plans):
    """Return the partition counts of explicit repartitions whose first key is ``column``."""
    shuffle_pattern = rf"hashpartitioning\({column}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return {int(count) for count in re.findall(shuffle_pattern, "\n".join(plans))}


def test_raw_calendar_is_read_in_small_splits_without_changing_config(
    spark, many_splits
):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    assert inputs.read_raw_rows(spark, many_splits).rdd.getNumPartitions() == N_FILES
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


def test_draft_partition_count_scales_with_candidate_rules(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    assert drafting.draft_next_year(yearly_holidays(spark)).count() == 10
    assert explicit_partition_counts("festival", *written_plans) == {7}


def test_backtest_partition_count_scales_with_training_years(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    assert collect_tuples(
        drafting.backtest(yearly_holidays(spark)).select("n_drafted", "n_right")
    ) == [(10, 10)]
    assert explicit_partition_counts("festival", *written_plans) == {6}


def create_single_place_tables(spark, types_by_date):
    """Create the cleaned calendar, places and countries DataFrames for a single place."""
    rows = [
        (day, day.year, entry_type, "Ash", False)
        for day, entry_type in types_by_date.items()
    ]
    schema = "date DATE, year INT, type STRING, locale_name STRING, transferred BOOLEAN"
    place_schema = (
        "place_id BIGINT, place_name STRING, parent_id BIGINT, country_id BIGINT"
    )
    return (
        create_df(spark, rows, schema),
        create_df(spark, [(1, "Ash", None, 1)], place_schema),
        create_df(spark, [(1, "Norland")], "country_id BIGINT, country_name STRING"),
    )


def test_breaks_span_months_and_empty_years_and_partitions_scale_with_years(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    holiday_dates = [
        date(2017, 1, 2),
        date(2019, 5, 31),
        date(2019, 6, 7),
        date(2021, 12, 31),
    ]
    types_by_date = dict.fromkeys(holiday_dates, "Holiday") | {
        date(2019, 6, 9): "Work Day"
    }
    breaks_df = places.find_long_breaks(
        *create_single_place_tables(spark, types_by_date)
    )
    assert explicit_partition_counts("place_id", physical_plan(breaks_df)) == {6}
    assert sorted(collect_tuples(breaks_df)) == [
        (1, date(2016, 12, 31), date(2017, 1, 2), 3, 1),
        (1, date(2019, 5, 31), date(2019, 6, 2), 3, 1),
        (1, date(2021, 12, 31), date(2022, 1, 2), 3, 1),
    ]


SCORES_SCHEMA = "name STRING, day DATE, score INT"
HIGHEST_SCORE_LAYOUT = KeyedTableSpec(
    SCORES_SCHEMA, ["name", "day"], ["score"], keep_highest=True, day="day"
)
DAY = date(2020, 3, 1)


def create_scores_df(spark, keys, score):
    return create_df(spark, [(str(key), DAY, score) for key in keys], SCORES_SCHEMA)


def test_merge_shuffles_batch_once(
    spark, monkeypatch, settings, tmp_path, written_plans
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT)
    table.merge(create_scores_df(spark, range(20), 1))
    table.merge(create_scores_df(spark, range(10, 30), 2))
    plans = "\n".join(written_plans)
    assert plans.count("Exchange rangepartitioning") == 2
    assert not re.search(r"hashpartitioning\((name|_hash)#", plans)
    assert bag(table.read().select("score")) == {(1,): 10, (2,): 20}


def test_duplicates_on_skewed_date_are_aggregated_before_shuffle(
    spark, monkeypatch, tmp_path, written_plans
):
    monkeypatch.setattr(keyed_table, "CROWDED_DAY", 10)
    unskewed_row = ("b", date(1, 1, 1), 0)
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT)
    table.merge(
        create_df(
            spark, [unskewed_row, *[("a", DAY, n) for n in range(50)]], SCORES_SCHEMA
        )
    )
    assert written_plans[-1].rindex("Exchange") < written_plans[-1].rindex(
        "partial_max"
    )
    assert sorted(collect_tuples(table.read())) == [("a", DAY, 49), unskewed_row]


def test_batch_over_broadcast_limit_does_not_shuffle_table(
    spark, monkeypatch, settings, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 20)
    monkeypatch.setattr(key_filter, "MAX_WORDS", 20)
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT)
    table.merge(create_scores_df(spark, range(2000), 1))
    candidates_df = table.on_days_of(create_scores_df(spark, range(100), 2))
    assert not re.search("SortMergeJoin|ShuffledHashJoin", physical_plan(candidates_df))
    keys = [int(row.name) for row in candidates_df.collect()]
    assert set(range(100)) <= set(keys) and len(keys) < 200


def test_working_days_partition_count_scales_with_places_and_years(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    types_by_date = {date(2019, 5, 31): "Holiday", date(2020, 1, 1): "Event"}
    monthly_df = places.working_days(*create_single_place_tables(spark, types_by_date))
    plan = physical_plan(monthly_df)
    assert (
        explicit_partition_counts("place_id", plan)
        == explicit_partition_counts("locale_name", plan)
        == {6}
    )
    assert bag(monthly_df.select("weekdays_off")) == {(0,): 23, (1,): 1}


def test_cube_partition_count_scales_with_rows_across_grouping_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    cube_df = dashboards.build_cube(
        yearly_holidays(spark).selectExpr("*", "year(date) AS year")
    )
    assert explicit_partition_counts("date", physical_plan(cube_df)) == {7}
    assert (None, None, None, 70, 70, 1, 0) in collect_tuples(cube_df)


def count_splits_per_batch(query, spark, monkeypatch, data_dir):
    """Run a streaming query and return the input split count of each raw micro-batch."""
    split_counts = []
    monkeypatch.setattr(
        LiveCalendar,
        "absorb",
        lambda _, batch_df, batch_id: split_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    query(spark, data_dir)
    return split_counts


def test_cleaning_stream_reads_small_splits(spark, monkeypatch, many_splits):
    query = streams.stream_clean_calendar
    assert count_splits_per_batch(query, spark, monkeypatch, many_splits) == [N_FILES]


def test_small_split_read_tolerates_uncopyable_config(spark):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.extraJavaOptions", ""
    )
    assert (
        splits.read_with_small_splits(
            session, lambda scan_session: scan_session.range(3)
        ).count()
        == 3
    )


def test_summary_stream_reads_small_splits(spark, monkeypatch, many_splits):
    query = streams.stream_monthly_summary
    assert count_splits_per_batch(query, spark, monkeypatch, many_splits) == [N_FILES]


NOON = datetime(2025, 1, 1, 12)
FAIR = (1, "2020-3-1", "Event", "Local", "Ash", "Fair", "0")
FAIR_HOLIDAY_UPSERT = (
    7,
    "upsert",
    NOON,
    NOON,
    "2020-3-1",
    "Holiday",
    "Local",
    "Ash",
    "Fair",
    "0",
)


def test_single_corrections_batch_is_read_without_window_ranking(spark, lake):
    calendar = CorrectedCalendar(spark, lake)
    calendar.start_from(create_df(spark, [FAIR], EVENTS_SCHEMA))
    calendar.apply(create_df(spark, [FAIR_HOLIDAY_UPSERT] * 2, CHANGES_SCHEMA))
    assert "Window" not in physical_plan(calendar.read())
    assert collect_tuples(calendar.read().select("type", "change_id")) == [
        ("Holiday", 7)
    ]


def test_correction_stream_reads_small_splits(spark, monkeypatch, lake, tmp_path):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1 << 20)
    for n in range(N_FILES):
        write_table(tmp_path / f"{n}.parquet", [FAIR_HOLIDAY_UPSERT], CHANGES_SCHEMA)
    split_counts = []
    monkeypatch.setattr(
        CorrectionStream,
        "_absorb",
        lambda _, batch_df, batch_id: split_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    CorrectionStream(spark, lake).follow(str(tmp_path)).awaitTermination()
    assert split_counts == [N_FILES]


@pytest.fixture
def cleaned_splits(monkeypatch):
    """Capture the raw input split count of every ETL run during the test."""
    split_counts = []
    original_clean = etl.clean_observed

    def spy_clean(df, *args):
        split_counts.append(df.rdd.getNumPartitions())
        return original_clean(df, *args)

    monkeypatch.setattr(etl, "clean_observed", spy_clean)
    return split_counts


def test_etl_job_sorts_small_splits(spark, many_splits, cleaned_splits):
    assert cleaning.clean_calendar(spark, many_splits).count() == N_FILES
    assert cleaned_splits == [N_FILES]


def test_warehouse_load_sorts_small_splits(spark, many_splits, cleaned_splits):
    assert warehouse.load_warehouse(spark, many_splits).count() == N_FILES
    assert cleaned_splits == [N_FILES]


def test_verified_load_sorts_small_splits(spark, many_splits, cleaned_splits):
    row_counts = dict(collect_tuples(warehouse.verify_warehouse(spark, many_splits)))
    assert row_counts == {"holidays_cleaned": N_FILES, "holidays_summary": 1}
    assert cleaned_splits == [N_FILES]


def test_warehouse_sql_load_sorts_small_splits(spark, many_splits, cleaned_splits):
    result_df = warehouse.warehouse_sql(
        spark, many_splits, "SELECT count(*) FROM holidays_cleaned"
    )
    assert collect_tuples(result_df) == [(N_FILES,)]
    assert cleaned_splits == [N_FILES]


@pytest.fixture
def outgrown(monkeypatch, tmp_path):
    """Return a data directory whose raw calendar (one holiday, seven years) needs seven tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    rows = [
        (n, f"{2010 + n}-3-9", "Holiday", "Local", "Ash", "Fair", "0") for n in range(7)
    ]
    write_table(tmp_path / "holiday_events.parquet", rows, EVENTS_SCHEMA)
    return str(tmp_path)


def planned_partition_counts(*plans):
    """Return the partition counts of the shuffles Spark inserts for joins and aggregations."""
    return {
        int(n) for n in re.findall(r", (\d+)\), ENSURE_REQUIREMENTS", "\n".join(plans))
    }


def test_all_backtest_shuffles_scale_with_input_size(spark, outgrown, written_plans):
    metrics_df = predictions.backtest_draft(spark, outgrown)
    assert planned_partition_counts(physical_plan(metrics_df), *written_plans) == {7}
    assert collect_tuples(metrics_df.select("n_drafted", "n_right")) == [(1, 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_nearest_mention_uses_single_join_for_all_types(spark):
    holidays_df = yearly_holidays(spark).filter("date = '2010-03-09'")
    bridge = (date(2010, 3, 8), "Bridge", "Local", "Ash", "Eve Of Fair 3", False)
    transfer = (date(2010, 3, 12), "Transfer", "Local", "Ash", "Moved Fair 3", False)
    mentions_df = create_df(spark, [bridge, transfer], ENTRY_SCHEMA)
    result_df = patterns.with_nearest_mention(
        holidays_df, mentions_df, ["Bridge", "Transfer", "Work Day"]
    )
    plan = physical_plan(result_df)
    assert plan.index("explode([Bridge") < plan.index("LeftOuter")
    assert sorted(collect_tuples(result_df.select("type", "shift_days", "prefix"))) == [
        ("Bridge", -1, "Eve Of "),
        ("Transfer", 3, "Moved "),
        ("Work Day", None, None),
    ]


def count_shuffled_rows(df):
    """Execute ``df`` and return the total shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_read_after_large_merge_shuffles_few_unchanged_rows(spark, settings, tmp_path):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT)
    table.merge(create_scores_df(spark, range(60_000), 1))
    table.merge(create_scores_df(spark, range(49_000, 60_500), 2))
    current_df = spark.sql(table.query())
    assert count_shuffled_rows(current_df) < 40_000
    assert bag(current_df) == {
        (str(n), DAY, 1 + (n >= 49_000)): 1 for n in range(60_500)
    }


def test_all_working_days_shuffles_scale_with_input_size(
    spark, outgrown, written_plans
):
    monthly_df = places.working_days(
        inputs.read_cleaned_rows(spark, outgrown),
        *create_single_place_tables(spark, {})[1:],
    )
    assert planned_partition_counts(written_plans[0]) == {7}
    assert planned_partition_counts(physical_plan(monthly_df)) == {42}
    assert bag(monthly_df.select("weekdays_off")) == {(0,): 79, (1,): 5}


def test_stream_aggregates_skewed_dates_with_enough_partitions(
    spark, monkeypatch, outgrown, written_plans
):
    monkeypatch.setattr(keyed_table, "CROWDED_DAY", 0)
    summary_df = streams.stream_monthly_summary(spark, outgrown)
    assert planned_partition_counts(
        *[plan for plan in written_plans if "partial_min" in plan]
    ) == {7}
    assert bag(summary_df.select("month", "holiday_count")) == {(3, 1): 7}


def test_ingested_calendar_can_be_read_in_small_splits(spark, monkeypatch, lake):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1 << 18)
    source_df = spark.range(50_000, numPartitions=1)
    ingest.run(
        spark,
        source_df.selectExpr("id AS row_no", "sha1(string(id)) AS description"),
        lake,
    )
    ingested_df = read_dense_parquet(
        spark, lake.path(RAW, ingest.RAW_TABLE), "raw calendar"
    )
    rows_per_split = bag(ingested_df.selectExpr("spark_partition_id()"))
    assert rows_per_split.total() == 50_000
    assert max(rows_per_split.values()) < 15_000


def test_staged_merge_batch_uses_table_compression_codec(spark, lake, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        CHECKPOINT_DIR_KEY, str(tmp_path)
    )
    CorrectedCalendar(session, lake).start_from(
        create_df(session, [FAIR], EVENTS_SCHEMA)
    )
    assert {part.suffixes[-2] for part in tmp_path.rglob("part-*.parquet")} == {".zstd"}


def test_corrections_batch_performs_single_table_lookup(
    spark, lake, tmp_path, written_plans
):
    stream = CorrectionStream(spark, lake)
    stream.start_from(create_df(spark, [FAIR], EVENTS_SCHEMA))
    write_table(tmp_path / "feed.parquet", [FAIR_HOLIDAY_UPSERT], CHANGES_SCHEMA)
    stream.follow(str(tmp_path)).awaitTermination()
    (lookup_plan,) = [plan for plan in written_plans if "bit_or" in plan]
    assert "rangepartitioning" not in lookup_plan
    assert "SortAggregate" not in lookup_plan
    assert collect_tuples(stream.calendar.read().select("type", "change_id")) == [
        ("Holiday", 7)
    ]


@pytest.fixture
def csv_plans(monkeypatch):
    """Capture the physical plan of every CSV write during the test."""
    plans, original_write = [], DataFrameWriter.csv

    def spy_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", spy_write)
    return plans


def test_warehouse_load_deduplicates_with_enough_partitions(spark, outgrown, csv_plans):
    assert warehouse.load_warehouse(spark, outgrown).count() == 7
    assert planned_partition_counts(csv_plans[0]) == {7}


def test_source_file_partition_count_scales_with_record_count(
    spark, outgrown, lake, csv_plans
):
    content = "\n".join(
        [HEADER, *[f"2020-3-{n + 1},Event,Local,Ash,Fair,0" for n in range(9)]]
    )
    create_df(spark, [(1, "ash.csv", NOON, content)], FILES_SCHEMA).write.parquet(
        f"{outgrown}/files"
    )
    assert etl.run(spark, lake, f"{outgrown}/files").audit["rows_cleaned"] == 9
    assert planned_partition_counts(csv_plans[0]) == {9}


def test_verified_load_deduplicates_with_enough_partitions(spark, outgrown, csv_plans):
    row_counts = dict(collect_tuples(warehouse.verify_warehouse(spark, outgrown)))
    assert row_counts == {"holidays_cleaned": 7, "holidays_summary": 7}
    assert planned_partition_counts(csv_plans[0]) == {7}


def test_warehouse_sql_load_deduplicates_with_enough_partitions(
    spark, outgrown, csv_plans
):
    result_df = warehouse.warehouse_sql(spark, outgrown)
    assert bag(result_df.select("total", "summary_total")) == {(1, 1): 7}
    assert planned_partition_counts(csv_plans[0]) == {7}


@pytest.fixture
def many_fairs(monkeypatch, tmp_path):
    """Return a data directory with 2,000 raw events in one row group, enough for 20 tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rows = [
        (n, "2020-3-9", "Event", "Local", "Ash", f"Fair {n}", "0") for n in range(2000)
    ]
    write_table(tmp_path / "holiday_events.parquet", rows, EVENTS_SCHEMA)
    return str(tmp_path)


@pytest.mark.parametrize(
    "partitions, parallelism_first", [(4, True), (64, True), (64, False)]
)
def test_verified_load_does_not_coalesce_into_oversized_partitions(
    spark, monkeypatch, settings, many_fairs, partitions, parallelism_first
):
    settings("spark.sql.shuffle.partitions", partitions)
    settings(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", parallelism_first
    )
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    rows_per_task = []
    original_read = processed_csv.read_csv

    def spy_read(*args):
        df = original_read(*args)
        rows_per_task.extend(bag(df.selectExpr("input_file_name()")).values())
        return df

    monkeypatch.setattr(processed_csv, "read_csv", spy_read)
    original_conf = spark.conf.getAll
    row_counts = dict(collect_tuples(warehouse.verify_warehouse(spark, many_fairs)))
    assert row_counts == {"holidays_cleaned": 2000, "holidays_summary": 1}
    assert max(rows_per_task) < 200
    assert spark.conf.getAll == original_conf


def test_warehouse_sql_load_repartitions_large_row_group_before_sorting(
    spark, monkeypatch, many_fairs
):
    rows_per_task = []
    original_clean = etl.clean_observed

    def spy_clean(df, *args):
        rows_per_task.extend(bag(df.selectExpr("spark_partition_id()")).values())
        return original_clean(df, *args)

    monkeypatch.setattr(etl, "clean_observed", spy_clean)
    result_df = warehouse.warehouse_sql(spark, many_fairs)
    assert collect_tuples(result_df) == [(2020, "Local", 2000, 1, 0, 1, 2000)]
    assert max(rows_per_task) < 200


@pytest.mark.parametrize(
    "query, column, total",
    [
        (cleaning.monthly_summary, "holiday_count", 1),
        (cleaning.dedup_keep_first, "row_no", 0),
        (cleaning.cleaning_audit, "dropped_duplicate", 1999),
        (date_dimension, "total", 1),
    ],
)
def test_large_row_group_of_duplicates_is_repartitioned_by_row_number(
    spark, monkeypatch, tmp_path, written_plans, query, column, total
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    duplicates = [(n, *FAIR[1:]) for n in range(2000)]
    write_table(tmp_path / "holiday_events.parquet", duplicates, EVENTS_SCHEMA)
    result_df = query(spark, str(tmp_path))
    assert explicit_partition_counts(
        "row_no", physical_plan(result_df), *written_plans
    ) == {20}
    assert sum(row[column] for row in result_df.collect()) == total


def test_small_splits_are_not_repartitioned(spark, monkeypatch, many_splits):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    assert (
        physical_plan(inputs.read_cleaned_rows(spark, many_splits)).count("Exchange")
        == 1
    )
