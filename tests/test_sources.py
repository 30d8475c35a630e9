"""Tests for CSV I/O, scratch tables and incrementally updated tables.

The malformed text and bytes in this module are synthetic test data.
"""

import csv
import io
import re
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from redletter.operators import skew
from redletter.operators.numbering import with_row_number
from redletter.plans.deliveries import RECORD_ORDER, ValidatedFiles
from redletter.sources import csv_files, files, keyed_table, processed_csv
from redletter.sources.keyed_table import KeyedTableSpec, KeyedTable
from redletter.sources.running_totals import RunningTotals
from redletter.sources.scratch import materialise, new_scratch_folder, scratch_scope
from redletter.sources.state_file import StateFile
from tests.support import HEADER, bag, create_df, physical_plan, collect_tuples

SCORES_SCHEMA = "name STRING, day DATE, score INT, note STRING"
HIGHEST_SCORE_LAYOUT = KeyedTableSpec(
    SCORES_SCHEMA, ["name", "day"], ["score"], keep_highest=True, day="day"
)
DAYS = [date(1, 1, 1), date(2020, 3, 1), date(2020, 3, 2), date(2021, 3, 1)]


def test_processed_csv_round_trips_text_and_matches_python_quoting(spark, tmp_path):
    rng = Random(8)
    texts = [
        "".join(rng.choices('a ,"\r\n\\#\0\t\ufeffé🏮', k=n % 7)) for n in range(3000)
    ]
    rows = [
        (date(1, 2, 3), a, b, len(a) > 2)
        for a, b in zip(texts, [*texts[1:], "x\n" * 50_000])
    ]
    source_df = create_df(
        spark, rows, "day DATE, a STRING, b STRING, flag BOOLEAN"
    ).repartition(3)
    processed_csv.write_csv(source_df, str(tmp_path / "first"))
    round_trip_df = processed_csv.read_csv(
        spark, str(tmp_path / "first"), source_df.schema
    )
    processed_csv.write_csv(round_trip_df, str(tmp_path / "copy"), max_file_bytes=5000)
    processed_csv.copy_csv(spark, str(tmp_path / "first"), str(tmp_path / "published"))

    def read_contents(folder):
        return sorted(path.read_bytes() for path in (tmp_path / folder).glob("*.csv"))

    assert read_contents("published") == read_contents("first")
    assert sum(len(content) > 5000 for content in read_contents("copy")) == 1

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return (buffer.getvalue().removesuffix("\r\n"),)

    assert bag(round_trip_df) == Counter(rows)
    for folder in ("first", "copy"):
        records_df = processed_csv.read_record_texts(spark, str(tmp_path / folder))
        assert bag(records_df) == Counter(map(to_csv_record, rows))


def test_csv_folder_is_read_byte_for_byte(spark, tmp_path):
    contents = {
        "b [1]+%20.csv": b"\xff\xfe,\r\n",
        "a.CSV": b"",
        "sub/a.csv": "é".encode(),
    }
    (tmp_path / "sub").mkdir()
    contents |= {"notes.txt": b"x", "_a": b"y", "sub/.b:c": b"z"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = csv_files.read_as_deliveries(spark, str(tmp_path)).orderBy("file_id")
    expected = [(Path(name).name, contents[name]) for name in sorted(contents)]
    assert collect_tuples(files_df.select("file_name", "content")) == expected


def test_chunked_reads_match_whole_file_reads(spark, tmp_path):
    rng = Random(10)
    for file_no in range(150):
        prefix = rng.choice(["", "\ufeff", " \n\r\n", '\ufeff"x\n",'])
        body = rng.choices(
            ['"', '""', ",", "\n", "\r", " ", "a", "é", "\ufeff", ',"\n"'], k=40
        )
        (tmp_path / str(file_no)).write_bytes(
            f"{prefix}{HEADER}\r\n{''.join(body)}".encode()
        )

    def parse_files(chunk_bytes):
        files_df = csv_files.read_as_deliveries(spark, str(tmp_path), chunk_bytes)
        validated = ValidatedFiles(materialise(files_df, "test"))
        records_df = (
            validated.records(with_extras=True).orderBy(*RECORD_ORDER).drop("record_no")
        )
        return bag(
            validated.report.select("file_id", "status", "n_records")
        ), collect_tuples(records_df)

    assert parse_files(3) == parse_files(10_000)


def test_rows_are_numbered_in_order_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(spark.range(1000).repartition(3), [desc("id")], "n")
    assert set(collect_tuples(numbered_df)) == {(1000 - n, n) for n in range(1, 1001)}


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b} é"
    names = ["1,2", "x y}", "ü"]
    assert files.list_names(spark, str(folder)) == []
    folder.mkdir()
    assert files.list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).touch()
    assert files.list_names(spark, f"file://{folder}/") == names


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    unscoped_df = materialise(spark.range(3), "test")
    with scratch_scope():
        scoped_files = materialise(spark.range(3), "test").inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_truncated_state_file_is_ignored(spark, tmp_path):
    state = StateFile(spark, str(tmp_path))
    assert state.read() is None
    for value in range(3):
        state.write({"é": value})
    (tmp_path / "state-1.json").write_text('[3, {"')
    assert state.read() == {"é": 2}
    state.write({})
    assert (state.read(), len(list(tmp_path.iterdir()))) == ({}, 2)


@pytest.mark.parametrize(("keep_highest", "broadcast_keys"), [(True, 1000), (False, 0)])
def test_keyed_table_keeps_top_ranked_row_per_key_across_merges(
    spark, tmp_path, monkeypatch, keep_highest, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(keyed_table, "_SLOTS", 7)
    table = KeyedTable(
        spark,
        str(tmp_path),
        replace(HIGHEST_SCORE_LAYOUT, keep_highest=keep_highest),
        2,
    )
    rng, net_counts = Random(9), Counter()
    scores = [None, *rng.sample(range(1, 500), 119)]
    rows = [
        (rng.choice("abcdefg"), rng.choice(DAYS), score, f"n{score}")
        for score in scores
    ]
    for start in [0, 20, 40, 20, 60, 80, 100]:
        previous_version, _ = table.latest_merge()
        table.merge(create_df(spark, rows[start : start + 20], SCORES_SCHEMA))
        for *row, sign in table.movements(after=previous_version).collect():
            net_counts[tuple(row)] += sign

    ranked = sorted(rows, key=lambda row: row[2] or 0, reverse=not keep_highest)
    assert (
        bag(table.read())
        == net_counts
        == Counter({row[:2]: row for row in ranked}.values())
    )
    assert table.movements(after=0) is None
    assert len(list((tmp_path / "changes").iterdir())) == 7 < table.latest_merge()[0]


def test_merge_scans_only_batch_dates_and_writes_only_changed_rows(
    spark, settings, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT)
    day = DAYS[1]
    table.merge(
        create_df(
            spark,
            [(name, day, 5, "old") for name in "abc" for day in DAYS],
            SCORES_SCHEMA,
        )
    )
    updates_df = create_df(
        spark, [("a", day, 4, "worse"), ("b", day, 6, "better")], SCORES_SCHEMA
    )
    table.merge(updates_df)
    changes = collect_tuples(table.movements(after=0))
    assert changes == [("b", day, 6, "better", 1), ("b", day, 5, "old", -1)]

    settings("spark.sql.maxMetadataStringLength", "1000")
    scans = re.findall("FileScan.*", physical_plan(table.on_days_of(updates_df)))
    assert len(scans) == 3 and all("EqualTo(day,2020-03-01)" in scan for scan in scans)
    assert re.search(r"PartitionFilters: \[[^\]]*_year#\d+ = 2020", scans[0])


def test_compaction_skips_year_partitions_with_few_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), HIGHEST_SCORE_LAYOUT, compact_after=2)
    table.merge(
        create_df(
            spark,
            [(str(n), day, 0, "") for n in range(100) for day in DAYS],
            SCORES_SCHEMA,
        )
    )
    files_before = {
        path for path in table.read().inputFiles() if "_year=2021" not in path
    }
    for score, (n_rows, day) in enumerate(
        [(1, DAYS[1]), (50, DAYS[3]), (1, DAYS[1])], start=1
    ):
        table.merge(
            create_df(
                spark, [(str(n), day, score, "") for n in range(n_rows)], SCORES_SCHEMA
            )
        )
    assert {
        path for path in table.read().inputFiles() if "/base/" in path
    } > files_before
    assert [path.name for path in (tmp_path / "base" / "_side=1").iterdir()] == [
        "_year=2021"
    ]
    assert bag(table.read().select("score")) == {(0,): 349, (2,): 50, (3,): 1}


def test_running_totals_are_idempotent_and_drop_zero_count_groups(spark, tmp_path):
    schema, (a, b, c, _) = "day DATE, n BIGINT", DAYS
    totals = RunningTotals(spark, str(tmp_path), schema, ["day"], compact_after=2)
    updates = {"1": [(a, 2), (a, 1), (b, 1)], "2": [(b, -1), (c, 4)], "3": [(c, -4)]}
    for batch_id in "1223":
        totals.add(create_df(spark, updates[batch_id], schema), batch_id)
    snapshot_df = totals.read()
    totals.add(create_df(spark, [(b, 7)], schema), "4")
    assert collect_tuples(snapshot_df) == [(a, 3)]
    assert sorted(collect_tuples(totals.read())) == [(a, 3), (b, 7)]
