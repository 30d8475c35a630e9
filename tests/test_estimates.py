"""Test that approximate aggregates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, repeat, sqrt, when

from redletter.plans import estimates
from redletter.queries import dashboards
from redletter.queries.cleaning_sql import CLEANED_ROWS
from tests.support import connect_duckdb, get_test_data_dir, collect_tuples


@pytest.fixture(params=["larger", "odd", "empty"])
def data_dir(request, data_dirs):
    return data_dirs.get(request.param) or get_test_data_dir("sf0.01")


def assert_frequency_estimates(estimated_rows, exact_counts):
    total = sum(exact_counts.values())
    required, allowed = (
        {text for text, n in exact_counts.items() if n > total * support}
        for support in (0.002, 0.001)
    )
    assert required <= {text for text, _, _ in estimated_rows} <= allowed
    for text, estimate, reported_total in estimated_rows:
        assert abs(estimate - exact_counts[text]) <= total * 0.001
        assert reported_total == total


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute(f"""
        SELECT year, count(*), count(DISTINCT locale_name), count(DISTINCT description)
        FROM ({CLEANED_ROWS}) GROUP BY ROLLUP (year) HAVING count(*) > 0 ORDER BY year NULLS FIRST
    """)
    estimated_rows = collect_tuples(
        dashboards.approx_distinct_counts(spark, data_dir).orderBy("year")
    )
    for actual, expected in zip(estimated_rows, exact_result.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_frequent_descriptions_within_tolerance(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute(
        f"SELECT description, count(*) FROM ({CLEANED_ROWS}) GROUP BY 1"
    )
    estimated_rows = collect_tuples(
        dashboards.approx_frequent_descriptions(spark, data_dir)
    )
    assert_frequency_estimates(estimated_rows, dict(exact_result.fetchall()))


def test_frequent_descriptions_with_sketch_overflow_and_empty_partitions(
    spark, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    row_id = col("id")
    frequent_text = repeat(lit("é🏮"), floor(sqrt(row_id / 40)).cast("int"))
    description = when(row_id % 5 == 0, frequent_text).otherwise(row_id.cast("string"))
    df = spark.range(200_000, numPartitions=7).select(description.alias("description"))
    exact_counts = Counter(df.toArrow()["description"].to_pylist())
    assert_frequency_estimates(
        collect_tuples(estimates.estimate_frequent_descriptions(df)), exact_counts
    )


def test_approx_feed_delay_quantiles_within_tolerance(spark, data_dir):
    changes = connect_duckdb(data_dir).execute("""
        SELECT DISTINCT change_id, changed_at, received_at
        FROM calendar_changes WHERE changed_at IS NOT NULL
    """)
    delays_by_month = defaultdict(list)
    for _, changed_at, received_at in changes.fetchall():
        delays_by_month[changed_at.year, changed_at.month].append(
            (received_at - changed_at).total_seconds()
        )

    rows = collect_tuples(dashboards.approx_feed_delay(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(delays_by_month)
    for year, month, n, max_delay, *quantiles in rows:
        sorted_delays = sorted(delays_by_month[year, month])
        assert (n, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, n) - 1]
            )
