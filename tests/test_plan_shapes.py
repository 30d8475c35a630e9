"""Test the physical plan properties that determine query performance on a cluster."""

import re

import pytest

from redletter.operators.skew import repartition_small_scan
from redletter.plans import calendar, deliveries
from redletter.queries import cleaning, dashboards, quality, warehouse
from redletter.queries.inputs import FILES, read_cleaned_rows, read_raw_rows
from redletter.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def given(data_dirs):
    return data_dirs["given"]


@pytest.mark.parametrize("plan_of", [calendar.cleaned_rows, calendar.entries])
def test_cleaning_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, given, plan_of
):
    plan = physical_plan(plan_of(read_raw_rows(spark, given)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "PushedFilters: [IsNotNull(date), IsNotNull(type)" in plan


def test_summary_standardises_only_type_and_locale_once(spark, given):
    plan = physical_plan(calendar.summarise(read_cleaned_rows(spark, given)))
    assert re.findall(r"initcap\(trim\((\w+)", plan) == ["type", "locale"]


@pytest.mark.parametrize(
    "query", [cleaning.cleaning_audit, quality.column_profile, dashboards.summary_cube]
)
def test_multi_metric_queries_use_one_scan(spark, given, query):
    assert physical_plan(query(spark, given)).count("FileScan") == 1


def test_normal_sized_files_are_read_without_shuffle_or_revalidation(spark, given):
    records_df = deliveries.ValidatedFiles(read_table(spark, given, FILES)).records()
    assert not re.search(r"\bExchange|regexp_count", physical_plan(records_df))


def test_filtering_does_not_reparse_records(spark, given):
    records_df = deliveries.ValidatedFiles(read_table(spark, given, FILES)).records()
    unfiltered_plan = physical_plan(records_df)
    filtered_plan = physical_plan(records_df.filter("type > date"))
    assert filtered_plan.count("regexp_extract_all") == unfiltered_plan.count(
        "regexp_extract_all"
    )


def test_top_months_report_prunes_scan_to_one_column(spark, given):
    plan = physical_plan(warehouse.top_months(spark, given))
    assert "ReadSchema: struct<month_name:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_places_applies_partial_window_limit_before_shuffle(spark, given):
    plan = physical_plan(dashboards.top_places_per_year(spark, given))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark):
    assert "Exchange" in physical_plan(
        repartition_small_scan(spark.range(100, numPartitions=1))
    )
    assert "Exchange" not in physical_plan(
        repartition_small_scan(spark.range(100, numPartitions=50))
    )
