"""Tests for the type classifier, the forecast, seasonal clustering and the next-year draft."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from dateutil.easter import easter
from dateutil.relativedelta import MO, TH, relativedelta
from pyspark.sql.functions import col, when

from redletter.model import (
    ENTRY_SCHEMA,
    EVENTS_SCHEMA,
    RAW_COLUMNS,
    SUMMARY_SCHEMA,
    TYPES,
)
from redletter.plans import calendar, drafting, seasons, type_model
from redletter.queries import predictions
from redletter.queries.cleaning_sql import CLEANED_ROWS, is_missing_sql, standardise_sql
from redletter.queries.inputs import read_raw_rows
from redletter.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    bag,
    connect_duckdb,
    create_df,
    get_test_data_dir,
    collect_tuples,
)


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
def test_predicts_types_for_holdout_and_unlabelled_rows(spark, data_dirs, tables):
    predictions_df = predictions.predict_missing_type(spark, data_dirs[tables])
    expected_sql = f"""
        SELECT row_no, if(kind IN {TYPES}, kind, NULL) AS actual_type
        FROM (SELECT *, {standardise_sql("type")} AS kind FROM holiday_events)
        WHERE {is_missing_sql("type")} OR (kind IN {TYPES} AND row_no % 5 = 0)
    """
    assert_matches_sql(
        predictions_df.drop("predicted_type"), expected_sql, data_dirs[tables]
    )
    assert {row.predicted_type for row in predictions_df.collect()} <= set(TYPES)


def test_type_model_beats_majority_baseline_without_label_leakage(spark, data_dirs):
    raw_df = read_raw_rows(spark, data_dirs["given"])
    predictions_df = type_model.predict_types(raw_df)
    label_counts = Counter(row.actual_type for row in predictions_df.dropna().collect())
    baseline_error = 1 - max(label_counts.values()) / label_counts.total()
    assert 1 - type_model.accuracy(predictions_df) <= baseline_error / 4

    is_holdout = (col("row_no") % 5 == 0) & col("type").isin(*TYPES)
    relabelled_df = raw_df.withColumn(
        "type", when(is_holdout, "Bridge").otherwise(col("type"))
    )
    rerun_df = type_model.predict_types(relabelled_df)
    assert bag(rerun_df.drop("actual_type")) == bag(predictions_df.drop("actual_type"))


@pytest.mark.parametrize(
    ("training_type", "guess"), [("work day", "Work Day"), ("Fete", None)]
)
def test_only_types_seen_in_training_are_predicted(spark, training_type, guess):
    labels = {1: training_type, 2: "NA", 5: "Event"}
    rows = [
        (row_no, None, label, None, None, None, None)
        for row_no, label in labels.items()
    ]
    predictions_df = type_model.predict_types(create_df(spark, rows, EVENTS_SCHEMA))
    assert sorted(collect_tuples(predictions_df)) == [
        (2, None, guess),
        (5, "Event", guess),
    ]


def test_forecast_matches_least_squares_fit(spark):
    years = range(2010, 2015)
    counts = np.random.default_rng(1).integers(0, 4, (5, 12)) ** 2
    counts[0] += 5
    rows = [
        (y, m + 1, "", "a", "b", int(counts[y - 2010, m]))
        for y in years
        for m in range(12)
    ]
    summary_rows = [row for row in rows if row[-1]] + [(1900, 1, "", "a", "b", 99)]
    forecast = (
        seasons.forecast(create_df(spark, summary_rows, SUMMARY_SCHEMA))
        .orderBy("month")
        .collect()
    )

    design_matrix = np.array(
        [[*np.eye(12)[month - 1], year - 2015] for year, month, *_ in rows]
    )
    intercepts = np.linalg.lstsq(design_matrix, counts.ravel())[0][:12]
    assert [row.forecast for row in forecast] == pytest.approx(
        intercepts.clip(0), abs=1e-6
    )
    assert {row.year for row in forecast} == {2015}


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
def test_clusters_places_by_monthly_distribution(spark, data_dirs, tables):
    counts = defaultdict(lambda: np.zeros(12))
    cursor = connect_duckdb(data_dirs[tables]).execute(
        f"SELECT locale_name, month FROM ({CLEANED_ROWS})"
    )
    for name, month in cursor.fetchall():
        counts[name][month - 1] += 1
    rows = predictions.cluster_places_by_season(spark, data_dirs[tables]).collect()
    expected = Counter((name, n.sum(), n.argmax() + 1) for name, n in counts.items())
    assert Counter(row[:3] for row in rows) == expected

    profiles = {name: n / n.sum() for name, n in counts.items()}
    centroids = [
        np.mean(
            [profiles[row.locale_name] for row in rows if row.cluster == cluster_id],
            axis=0,
        )
        for cluster_id in range(6 if rows else 0)
    ]
    n_in_nearest_cluster = 0
    for row in rows:
        distances = [
            math.dist(profiles[row.locale_name], centroid) for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.cluster])
        n_in_nearest_cluster += row.distance == pytest.approx(min(distances))
    assert n_in_nearest_cluster >= 0.95 * len(rows)


def generate_recurring_holidays(year):
    """Return one year of calendar entries for a town with deterministic holiday rules."""
    founders = date(year, 7, 2)
    harvest = date(year, 9, 16)
    entries = [
        (date(year, 1, 1), "Holiday", "New Year"),
        (date(year, 12, 31), "Additional", "New Year-1"),
        (easter(year) - timedelta(2), "Holiday", "Good Friday"),
        (date(year, 5, 31) + relativedelta(weekday=MO(-1)), "Holiday", "Spring Day"),
        (date(year, 11, 1) + relativedelta(weekday=TH(2)), "Event", "Market"),
        (
            date(year, 11, 1) + relativedelta(weekday=TH(2)) + timedelta(4),
            "Event",
            "Market+4",
        ),
        (founders, "Holiday", "Founders"),
        (harvest, "Holiday", "Harvest"),
    ]
    if founders.weekday() == 3:
        entries.append((founders + timedelta(1), "Bridge", "Bridge To Founders"))
        entries.append((founders + timedelta(9), "Work Day", "Make-Up For Founders"))
    transferred_date = harvest if harvest.weekday() == 2 else None
    if transferred_date:
        entries.append((harvest + timedelta(2), "Transfer", "Moved Harvest"))
    return [
        (day, entry_type, "Local", "Ash", name, day == transferred_date)
        for day, entry_type, name in entries
    ]


@pytest.mark.parametrize("year", [2026, 2027])
def test_draft_follows_recurrence_bridge_and_transfer_rules(spark, year):
    history = [
        row
        for past_year in range(2005, year)
        for row in generate_recurring_holidays(past_year)
        if past_year != 2018
    ]
    non_recurring = [
        (date(past_year, 3, 3), "Abolished") for past_year in range(2005, 2020)
    ]
    non_recurring += [
        (date(year - 1, 6, 6), "Jubilee"),
        (date(2099, 12, 31), "Founders"),
    ]
    history += [
        (day, "Holiday", "Local", "Ash", name, False) for day, name in non_recurring
    ]
    draft_df = drafting.draft_next_year(create_df(spark, history, ENTRY_SCHEMA))
    assert bag(draft_df.filter("NOT proposal").select(*RAW_COLUMNS)) == Counter(
        generate_recurring_holidays(year)
    )


LUNAR_NEW_YEARS = "2015-02-19 2016-02-08 2017-01-28 2018-02-16 2019-02-05 2020-01-25 2021-02-12 2022-02-01"
MEAN_NEW_MOONS = [date(2000, 1, 6) + timedelta(int(n * 29.530589)) for n in range(300)]


@pytest.mark.parametrize(
    ("feasts", "days_of_error"),
    [
        (
            [
                min(d for d in MEAN_NEW_MOONS if d >= date(year, 9, 10))
                for year in range(2000, 2022)
            ],
            0,
        ),
        ([date.fromisoformat(day) for day in LUNAR_NEW_YEARS.split()], 1),
    ],
)
def test_draft_predicts_lunar_holidays_within_tolerance(spark, feasts, days_of_error):
    history = [
        (day, "Holiday", "Local", "Ash", "Lanterns", False) for day in feasts[:-1]
    ]
    (row,) = drafting.draft_next_year(create_df(spark, history, ENTRY_SCHEMA)).collect()
    assert row.basis == "lunar"
    assert abs((row.date - feasts[-1]).days) <= days_of_error


def test_backtest_has_high_holiday_precision_and_recall(spark):
    backtest_df = predictions.backtest_draft(spark, get_test_data_dir("sf0.01"))
    metrics = {row.type: row for row in backtest_df.collect()}
    assert min(metrics["Holiday"].precision, metrics["Holiday"].recall) > 0.8
    assert all(metrics[entry_type].n_drafted for entry_type in TYPES)
    assert all(
        abs(metrics[entry_type].confidence - metrics[entry_type].precision) < 0.1
        for entry_type in TYPES
    )
    assert metrics["Transfer"].n_proposals == metrics["Transfer"].n_drafted


def test_draft_predicts_all_types_when_rules_are_stable(spark):
    entries_df = calendar.entries(
        read_table(spark, get_test_data_dir("sf0.01"), "steady_events")
    )
    metrics = {row.type: row for row in drafting.backtest(entries_df).collect()}
    assert all(
        min(metrics[entry_type].precision, metrics[entry_type].recall) > 0.7
        for entry_type in TYPES
    )
    assert all(
        abs(metrics[entry_type].confidence - metrics[entry_type].precision) < 0.1
        for entry_type in TYPES
    )


def test_draft_is_robust_to_placeholder_date_and_one_off_transfer(spark):
    days = [date(1900, 1, 1), *(date(year, 1, 1) for year in range(1995, 2026))]
    history = [
        (day, "Holiday", "Local", "Ash", "New Year", day.year == 2015) for day in days
    ]
    history.append(
        (date(2015, 1, 2), "Transfer", "Local", "Ash", "Moved New Year", False)
    )
    draft_df = drafting.draft_next_year(create_df(spark, history, ENTRY_SCHEMA))
    assert sorted(
        collect_tuples(draft_df.select("date", "type", "transferred", "proposal"))
    ) == [
        (date(2026, 1, 1), "Holiday", False, False),
        (date(2026, 1, 2), "Transfer", False, True),
    ]


def test_lunar_year_holiday_can_be_drafted_twice_in_one_year(spark):
    holiday_dates = [
        date(2026, 1, 5) + timedelta(round(n * 12 * 29.530589)) for n in range(-31, 2)
    ]
    history = [
        (day, "Holiday", "Local", "Ash", "Crescent", False)
        for day in holiday_dates[:-2]
    ]
    rows = sorted(
        drafting.draft_next_year(create_df(spark, history, ENTRY_SCHEMA)).collect()
    )
    assert [(row.date, row.basis) for row in rows] == [
        (day, "twelve_moons") for day in holiday_dates[-2:]
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_draft_contains_one_year_of_distinct_non_null_entries(spark, data_dirs, tables):
    rows = predictions.draft_next_year(spark, data_dirs[tables]).collect()
    assert len({row.date.year for row in rows}) == (tables == "odd")
    assert len({(row.date, row.locale_name, row.description) for row in rows}) == len(
        rows
    )
    assert all(None not in tuple(row) and 0 < row.confidence < 1 for row in rows)
