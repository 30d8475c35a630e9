"""Test the generic operators against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, spark_partition_id

from redletter.operators.audit import clean_observed
from redletter.operators.cleaning import CleaningRules, clean
from redletter.operators.clustering import k_means
from redletter.operators.components import find_connected_components
from redletter.operators.counting import count_by_month, count_by_descending
from redletter.operators.duplicates import keep_first, keep_last
from redletter.operators.hierarchy import build_ancestor_closure
from redletter.operators.skew import salted_join, with_group_aggregates
from redletter.operators.typos import find_one_edit_matches, build_typo_edges
from redletter.operators.versions import build_versions
from redletter.plans import calendar
from redletter.queries.inputs import read_raw_rows
from tests.support import bag, create_df, collect_tuples


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    mismatch_index = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        a != b
        and shorter[mismatch_index + (len(shorter) == len(longer)) :]
        == longer[mismatch_index + 1 :]
    )


def reference_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_misspellings():
    rng = Random(5)
    short_texts = {
        "".join(rng.choices("aab🏮", k=rng.randrange(1, 9))) for _ in range(400)
    }
    long_text = "".join(rng.choices("abc ", k=20_000))
    edits = {
        long_text[:i] + replacement + long_text[i + 1 :]
        for i in (0, 141, 19_999)
        for replacement in ("", "x")
    }
    repeated_char_texts = {"q" + "z" * n for n in (19_999, 20_000)}
    return sorted(
        short_texts | edits | repeated_char_texts | {long_text, long_text + "yy"}
    )


def test_keep_first_and_last_preserve_whole_rows_and_group_null_keys(spark):
    rows = [
        ("a", 3, "late"),
        ("a", 1, None),
        (None, 9, "x"),
        (None, 2, "y"),
        ("A", 5, "z"),
    ]
    df = create_df(spark, rows, "key STRING, n INT, note STRING").repartition(3)
    expected_first_rows = {("a", 1, None, 2), (None, 2, "y", 2), ("A", 5, "z", 1)}
    assert (
        set(collect_tuples(keep_first(df, ["key"], ["n"], "copies")))
        == expected_first_rows
    )
    assert set(collect_tuples(keep_last(df, ["key"], ["n"]))) == {
        rows[0],
        rows[2],
        rows[4],
    }


def test_cleaning_supports_custom_rules_and_passes_through_other_columns(spark):
    rules = CleaningRules(
        date="seen",
        required=["seen", "bird"],
        duplicate_key=["seen", "bird", "flock"],
        order=["id"],
        defaults={"flock": 1},
        flags=["ringed"],
        text=["bird"],
    )
    rows = [
        (1, "2020-1-5", " wren", None, 1, "NA"),
        (2, "2020-1-5", " wren", 1, 0, "repeat"),
        (3, "soon", "wren", 1, 0, "undated"),
        (4, "2020-1-5", "NA", 1, 0, "unnamed"),
    ]
    schema = "id INT, seen STRING, bird STRING, flock INT, ringed INT, note STRING"
    df = create_df(spark, rows, schema)
    expected_row = (
        1,
        date(2020, 1, 5),
        "Wren",
        1,
        True,
        "NA",
        2020,
        1,
        "January",
        "Sunday",
    )
    assert collect_tuples(clean(df, rules)) == [expected_row]


def test_audit_metrics_are_exact_after_task_retries(spark, data_dirs):
    def fail_first_attempt(df):
        def yield_then_fail(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

        return df.mapInArrow(yield_then_fail, df.schema)

    raw_df = read_raw_rows(spark, data_dirs["odd"])
    observation = Observation()
    cleaned_df = fail_first_attempt(
        clean_observed(fail_first_attempt(raw_df), calendar.RULES, observation)
    )
    assert bag(cleaned_df) == bag(calendar.cleaned_rows(raw_df))
    assert (
        observation.get == calendar.audit(raw_df).drop("summary_rows").first().asDict()
    )


def test_monthly_counts_exclude_null_groups_but_reports_include_them(spark):
    rows = [(2020, 1, "January", kind) for kind in ["b", "a", None, None]]
    df = create_df(spark, rows, "year INT, month INT, month_name STRING, kind STRING")
    monthly_df = count_by_month(df, ["kind"], "n")
    assert sorted(collect_tuples(monthly_df.select("kind", "n"))) == [
        ("a", 1),
        ("b", 1),
    ]
    assert collect_tuples(count_by_descending(df, "kind")) == [
        (None, 2),
        ("a", 1),
        ("b", 1),
    ]


@pytest.fixture
def lopsided(spark, settings):
    """Force shuffle joins and return a skewed DataFrame where half the rows share one key."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    return spark.range(8000).withColumn("key", col("id") % 2 * col("id"))


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_distribute_hot_key_across_partitions(lopsided):
    joined_df = with_group_aggregates(
        lopsided, ["key"], [count("*").alias("n")], ["id"]
    )
    assert bag(joined_df.select("id", "n")) == Counter(
        (i, 1 if i % 2 else 4000) for i in range(8000)
    )
    assert max_partition_fraction(joined_df) < 0.35


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    small_df = create_df(
        spark, [*product([0, 1, -1], range(5))], "key BIGINT, copy INT"
    )
    joined_df = salted_join(lopsided, small_df, "key", "id")
    assert bag(joined_df) == bag(lopsided.join(small_df, "key"))
    assert max_partition_fraction(joined_df) < 0.45


@pytest.mark.parametrize("salt_above", [0, 1_000_000])
def test_ancestor_closure_handles_long_chains_and_cycles(spark, salt_above):
    rng = Random(2)
    parents = {n: n + 1 for n in range(70)} | {70: 3}
    parents |= {
        n: rng.choice([None, n, 999, *range(100, 140)]) for n in range(100, 140)
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    closure_df = build_ancestor_closure(
        create_df(spark, parents.items(), "id BIGINT, up BIGINT"),
        "id",
        "up",
        salt_above,
    )
    assert bag(closure_df.select("id", "ancestor")) == Counter(expected)


def test_connected_components_with_shuffled_chain_star_and_random_edges(spark):
    rng = Random(4)
    chain = rng.sample(range(150), 150)
    edges = list(zip(chain, chain[1:])) + [(500, n) for n in range(200, 400)]
    edges += [tuple(rng.sample(range(600, 690), 2)) for _ in range(50)]
    components_df = find_connected_components(
        create_df(spark, [*edges, (7, 7)], "node INT, other INT")
    )
    assert bag(components_df) == Counter(reference_connected_components(edges).items())


def test_typo_edge_components_match_pairwise_comparison_within_scope(spark):
    texts = generate_misspellings()
    rows = [(n, "here", text) for n, text in enumerate(texts)] + [
        (-1, "there", texts[0] + "a")
    ]
    edges_df = build_typo_edges(
        create_df(spark, rows, "node INT, scope STRING, name STRING"), ["scope"], "name"
    )
    pairs = combinations(range(len(texts)), 2)
    expected = [(a, b) for a, b in pairs if one_edit_apart(texts[a], texts[b])]
    assert reference_connected_components(
        collect_tuples(edges_df)
    ) == reference_connected_components(expected)


def test_one_edit_matches_are_counted_once(spark):
    texts = generate_misspellings()
    unknown_df, known_df = (
        create_df(spark, zip(texts[start::2]), "name STRING") for start in (0, 1)
    )
    matches_by_text = {
        a: [b for b in texts[1::2] if one_edit_apart(a, b)] for a in texts[::2]
    }
    expected = Counter(
        (text, len(matches), min(matches))
        for text, matches in matches_by_text.items()
        if matches
    )
    assert bag(find_one_edit_matches(unknown_df, known_df, "name")) == expected


def replay_changes(initial_states, changes):
    versions = defaultdict(
        list, {key: [[state, None, None]] for key, state in initial_states}
    )
    current_states = dict(initial_states)
    for key, time, _, state in sorted(changes, key=lambda change: change[:3]):
        if state != current_states.get(key):
            if current_states.get(key) is not None:
                versions[key][-1][2] = time
            if state is not None:
                versions[key].append([state, time, None])
            current_states[key] = state
    return Counter(
        (key, state, version, valid_from, valid_to)
        for key, periods in versions.items()
        for version, (state, valid_from, valid_to) in enumerate(periods, start=1)
    )


@pytest.mark.parametrize("hot_changes", [0, 30, 10_000])
def test_versions_match_sequential_replay_for_any_hot_key_threshold(
    spark, settings, hot_changes
):
    settings("spark.sql.shuffle.partitions", "24")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(6)
    states = {0: ["a", "b", None], 1: ["a"] * 40 + [None], 2: [None] * 40 + ["b"]}
    keys = rng.choices([0, 1, 2] * 10 + list(range(3, 12)), k=700)
    changes = [
        (key, rng.randrange(9), n, rng.choice(states[key % 3]))
        for n, key in enumerate(keys)
    ]
    changes += rng.choices(changes, k=100)
    initial_states = [(key, "a") for key in [0, 1, 4, 5, 6, 50]]
    versions_df = build_versions(
        create_df(spark, initial_states, "key INT, state STRING"),
        create_df(spark, changes, "key INT, time INT, id INT, state STRING"),
        ["key"],
        "time",
        "id",
        hot_changes,
    )
    assert bag(versions_df) == replay_changes(initial_states, changes)


def scattered_points(seed):
    rng = Random(seed)
    return [[rng.random() ** 4, rng.randrange(3)] for _ in range(40)]


@pytest.mark.parametrize(
    "points",
    [[], [[1, 2]] * 5, [[0, 0], [0, 1], [0, 1]], *map(scattered_points, range(3))],
)
def test_k_means_converges_without_empty_clusters(spark, points):
    df = create_df(spark, zip(points), "point ARRAY<DOUBLE>")
    rows = k_means(df, "point", k=12, unsettled_share=0).collect()
    cluster_ids = {row.cluster for row in rows}
    assert len(rows) == len(points)
    assert cluster_ids == set(range(min(12, len(set(map(tuple, points))))))
    cluster_points = [
        [row.point for row in rows if row.cluster == cluster_id]
        for cluster_id in sorted(cluster_ids)
    ]
    centroids = [
        [sum(axis) / len(axis) for axis in zip(*group)] for group in cluster_points
    ]
    for row in rows:
        assert row.distance == pytest.approx(
            math.dist(row.point, centroids[row.cluster])
        )
        assert row.distance == pytest.approx(
            min(math.dist(row.point, centroid) for centroid in centroids)
        )
