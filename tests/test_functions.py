"""Test column functions against Python's string, date and CSV handling.

The malformed strings in this module are synthetic test data.
"""

import csv
import io
import sys
import unicodedata
from datetime import date, timedelta
from random import Random

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, lit, struct, transform

from redletter.functions import csv_text, dates, day_sets, recurrence, text, values
from tests.support import create_df, collect_tuples


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(column_fn, inputs, data_type="STRING"):
        df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def random_texts(alphabet, count, length_limit):
    rng = Random(3)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def consecutive_days(start, count):
    return [start + timedelta(offset) for offset in range(count)]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


def test_standardise_examples(apply):
    cases = {
        "o'neil's 3rd": "O'Neil'S 3Rd",
        "north-SOUTH": "North-South",
        "\xa0 a_b\t\u3000": "A_B",
        "ßa aß": "Ssa Aß",
        "e\u0301lan": "E\u0301Lan",
        "ΟΔΟΣ ΟΣ": "Οδος Ος",
        " \n": "",
        None: None,
    }
    assert apply(text.standardise, cases) == list(cases.values())


@pytest.mark.parametrize(
    "alphabet",
    ["abAB  -'1", "ΣΣΑα'.\u0301 -", "aZ \t\n\xa0\x01\x1fñÉßǆǅİıŉﬁºªⅰ\u0301ベ🏮𐐨$\\"],
)
def test_standardise_matches_python_strip_and_title(apply, alphabet):
    texts = random_texts(alphabet, 4000, 9)
    assert apply(text.standardise, texts) == [value.strip().title() for value in texts]


def test_title_case_matches_python_for_unicode_3_2_letters(apply):
    def is_in_unicode_3_2(chars):
        return all(unicodedata.ucd_3_2_0.category(char) != "Cn" for char in chars)

    letters = [chr(c) for c in range(0x20000) if chr(c).lower() != chr(c).upper()]
    words = [
        c + c + "a" for c in letters if is_in_unicode_3_2(c + c.lower() + c.upper())
    ]
    assert apply(text.standardise, words) == [word.title() for word in words]


def test_standardise_handles_very_long_strings(apply):
    n = 100_000
    texts = ["word " * n, "Word " * n + "x", "a" + "  " * n + "b\t", "a-" * n]
    assert apply(text.standardise, texts) == [value.strip().title() for value in texts]


def test_strips_and_extracts_day_offsets(apply):
    names = ["Fair+12", "Fair-1-2", "Fair +", "Fair+1\n", "-3", "Fair+٣"]
    assert apply(text.without_day_offset, names) == [
        "Fair",
        "Fair-1",
        *names[2:4],
        "",
        names[5],
    ]
    assert apply(text.day_offset, names) == [12, -2, None, None, -3, None]


def test_only_exact_missing_markers_become_null(apply):
    non_markers = [" ", "none", "na", "-", " N/A", "Null"]
    actual = apply(
        lambda _: values.marker_to_null("value"),
        [*values.MISSING_MARKERS, *non_markers],
    )
    assert actual == [None] * 19 + non_markers


def test_parse_flag(apply):
    false_inputs = ["False", "0", "yes", "t", "1.0", " true", "", None]
    assert (
        apply(values.parse_flag, ["True", "tRUE", "1", *false_inputs])
        == [True] * 3 + [False] * 8
    )


def test_parse_date_accepts_only_complete_valid_dates(apply):
    valid = {
        "2020-3-2": date(2020, 3, 2),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2019-02-29",
        "2020/03/02",
        "2020",
        "2020-03-02 ",
        "2020-03-02\n",
        "0000-01-01",
        None,
    ]
    assert apply(dates.parse_date, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_recover_date_accepts_only_supported_fallback_formats(apply):
    valid = [
        " 2020-3-2\t",
        "2020/03/2",
        "2.3.2020",
        "20200302",
        "2020-03-02T1\n2",
        "2.03.2020 x",
    ]
    invalid = [
        "30.02.2020",
        "3.13.2020",
        "2020/3-2",
        "20-03-02",
        "2020-03-02\t10:00",
        "202003021",
    ]
    assert (
        apply(dates.recover_date, valid + invalid)
        == [date(2020, 3, 2)] * 6 + [None] * 6
    )


def test_date_parts_and_weekday_counts_across_unix_epoch(apply):
    days = consecutive_days(date(1969, 6, 1), 400)
    parts = apply(lambda day: struct(*dates.date_parts(day).values()), days, "DATE")
    assert parts == [(day.year, day.month, f"{day:%B}", f"{day:%A}") for day in days]
    counts = apply(dates.weekdays_through, days, "DATE")
    assert [b - a for a, b in zip(counts, counts[1:])] == [
        day.weekday() < 5 for day in days[1:]
    ]


def test_easter_sunday_matches_dateutil(apply):
    years = range(1583, 4100)
    assert apply(recurrence.easter_sunday, years, "INT") == [
        easter(year) for year in years
    ]


def test_candidate_rules_reproduce_source_date(spark):
    dates_df = create_df(
        spark, [(day,) for day in consecutive_days(date(2023, 1, 1), 731)], "date DATE"
    )
    day, rule = col("date"), col("rule")
    position = recurrence.lunar_position(rule, day)
    generated_dates = [
        recurrence.date_by_rule(rule, F.year(day), lit(n), **position)
        for n in (-1, 0, 1)
    ]
    rules_df = dates_df.withColumn(
        "rule", explode(recurrence.candidate_rules(day))
    ).dropna()
    result_df = rules_df.select(
        recurrence.kind_name(rule), day.isin(*generated_dates)
    ).distinct()
    assert set(collect_tuples(result_df)) == {
        (kind, True) for kind in recurrence.RULE_KINDS
    }


def test_dates_round_trip_through_bitsets(spark):
    days = (
        Random(1).sample(consecutive_days(date(2019, 1, 1), 731), 500)
        + [date(2020, 12, 31)] * 2
    )
    df = create_df(
        spark, [(day.year, day) for day in days] + [(2021, None)], "year INT, date DATE"
    )
    bitsets_df = df.withColumn("days", day_sets.date_to_bitset(col("date")))
    yearly_bitsets_df = bitsets_df.groupBy("year").agg(day_sets.union_days("days"))
    exploded_rows = day_sets.explode_days(yearly_bitsets_df, "days").collect()
    assert sorted(row.date for row in exploded_rows) == sorted(set(days))


def parse_csv_with_python(content):
    """Return the parsed CSV records, or None if the text ends inside a quoted field."""
    lines = io.StringIO(content + "\nend", newline="").readlines()
    reader, records, start = csv.reader(lines), [], 0
    for record in reader:
        if "".join(lines[start : reader.line_num]).strip(" \t\r\n"):
            records.append(record)
        start = reader.line_num
    return records[:-1] if records[-1] == ["end"] else None


def test_csv_parsing_matches_python_csv_reader(apply):
    def parse_csv(content):
        records = csv_text.split_records(content)
        return struct(
            transform(records, csv_text.split_fields),
            transform(records, csv_text.count_fields),
            exists(records, csv_text.has_open_quote),
        )

    contents = random_texts('ab,,"""\n\r \t\\é', 6000, 14)
    for content, (records, field_counts, has_open_quote) in zip(
        contents, apply(parse_csv, contents), strict=True
    ):
        expected = parse_csv_with_python(content)
        assert (None if has_open_quote else records) == expected, content
        assert has_open_quote or field_counts == [
            len(record) for record in expected
        ], content


def test_csv_parsing_handles_very_long_fields_and_whitespace_runs(apply):
    content = (
        "\ufeff" + " \n" * 100_000 + '"' + 'a""\n' * 200_000 + '",b\n' + " " * 200_000
    )
    (records,) = apply(
        lambda value: transform(csv_text.split_records(value), csv_text.split_fields),
        [content],
    )
    assert records == [['a"\n' * 200_000, "b"]]
