"""Generate small tables full of edge cases. All values, including malformed ones, are synthetic.

Values come from small pools, so duplicates, ties, name collisions and consecutive dates are common.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from redletter.model import (
    CHANGES_SCHEMA,
    EVENTS_SCHEMA,
    FILES_SCHEMA,
    RAW_COLUMNS,
    TYPES,
)
from tests.support import HEADER, write_table

SEED = 7
MISSING_VALUE_CANDIDATES = [
    None,
    "",
    "NA",
    "null",
    "#N/A N/A",
    " ",
    "none",
    "n/a ",
    "\u3000",
]
EDGE_CASE_DATES = [
    *["0001-01-01", "9999-12-31", "1582-10-10", "1900-01-01", "2020-2-29", "2020-1-1"],
    *[
        "0000-01-01",
        "2019-02-29",
        "2020-13-01",
        "2020-01-01\n",
        " 2020-01-01",
        "12020-01-01",
    ],
    *[
        "2020/1/2",
        "2.1.2020",
        "20200102",
        "2020-01-02T10:00",
        "31.04.2020",
        "2020",
        "٢٠٢٠-01-01",
    ],
    *["2020/01-02", "\xa02020/01/02 10:00\n", "00000101", "2018-11-04"],
]
PLACE_NAMES = [
    *[
        "Velmoria",
        " velmoria",
        "VELMORIA",
        "Velmoriia",
        "Velmori",
        "Norland",
        "port ash",
    ],
    *[
        "Port Ashh",
        "d'aßen",
        "ÉLAN",
        "E\u0301lan",
        "Аб",
        "Ав",
        "A",
        "B",
        "Aa",
        "Aaa",
        "🏮",
        "🏮🏮",
    ],
]
DESCRIPTIONS = [
    *[
        "fair",
        "FAIR",
        "Fair+1",
        "fair-1",
        "fair+2",
        "Moved fair",
        "moved to the Fair",
        "Unfair",
    ],
    *[
        "fairs",
        "lair",
        "liar",
        "lairs",
        "Unknown",
        "+1",
        "fair+1+1",
        "o'neil's 3rd",
        "ßa",
        "x",
    ],
    *[
        'a, "b"',
        'back\\slash\\"',
        "two\r\nlines",
        "cr\rlf\nend",
        "#1",
        "\x01 mark",
        "\ufeffbom",
    ],
    *["notice " * 40 + "end", "notice " * 40 + "and", "fair+99999999999"],
]
FLAGS = ["False"] * 8 + ["True", "TRUE", "1", "0", "yes", "1.0", " true"]


def write_all_tables(data_dir: Path, empty: bool = False) -> str:
    """Write each table as a directory of two Parquet files and return the data directory."""
    for name, (make_rows, schema) in TABLES.items():
        rows = [] if empty else make_rows(Random(SEED))
        for part in range(2):
            write_table(
                data_dir / f"{name}.parquet" / f"{part}.parquet", rows[part::2], schema
            )
    return str(data_dir)


def random_calendar_values(random: Random) -> tuple:
    """Generate the six column values of a raw calendar row."""
    start = date(random.choice([2015, 2017, 2018, 2019, 2019]), 12, 20)
    date_str = str(start + timedelta(random.choice([*range(18), 45, 46, 60, 150])))
    values = [
        random.choice(EDGE_CASE_DATES) if random.random() < 0.15 else date_str,
        random.choice([*TYPES, "Holiday", "holiday ", "WORK DAY", "Fete"]),
        random.choice(["National", "Regional", "Local", "local\t", "Parish"]),
        random.choice(PLACE_NAMES + PLACE_NAMES[:3] * 2),
        random.choice(DESCRIPTIONS + DESCRIPTIONS[:7] * 3),
        random.choice(FLAGS),
    ]
    return tuple(
        random.choice(MISSING_VALUE_CANDIDATES) if random.random() < 0.04 else value
        for value in values
    )


def random_rows_with_duplicate_keys(random: Random, n_rows: int) -> list[tuple]:
    """Generate raw rows, about a third of which reuse an earlier key with new non-key values."""
    rows = []
    for _ in range(n_rows):
        values = list(random_calendar_values(random))
        if rows and random.random() < 1 / 3:
            earlier_row = random.choice(rows[:20])
            values[0], values[3], values[4] = (
                earlier_row[0],
                earlier_row[3],
                earlier_row[4],
            )
        rows.append(tuple(values))
    return rows


def events(random: Random) -> list[tuple]:
    """Generate raw calendar rows with out-of-order row numbers."""
    rows = random_rows_with_duplicate_keys(random, 1500)
    row_numbers = random.sample(range(-50, 5000), len(rows))
    return [
        (row_number, *values)
        for row_number, values in zip(row_numbers, rows, strict=True)
    ]


def changes(random: Random) -> list[tuple]:
    """Generate a change feed with redeliveries and tied timestamps around a DST transition."""
    rows = []
    for change_id, values in enumerate(random_rows_with_duplicate_keys(random, 600)):
        changed_at = datetime(2018, 11, 3) + timedelta(
            hours=random.choice([0, 12, 24, 24.5, 900])
        )
        delay = timedelta(seconds=random.choice([-5, 0.25, 86_400, 86_400.000001, 4e6]))
        op = random.choice(["upsert"] * 8 + ["delete"] * 4 + ["UPSERT", None])
        rows.append(
            (
                change_id,
                op,
                changed_at if change_id % 29 else None,
                changed_at + delay,
                *values,
            )
        )
    rows += random.choices(rows, k=80)
    random.shuffle(rows)
    return rows


def files(random: Random) -> list[tuple]:
    """Generate source files in varied CSV layouts, including malformed and duplicate files."""
    contents = [
        "",
        "\ufeff",
        " \t\r\n",
        HEADER,
        "date,type\n1,2",
        f'{HEADER}\n"open',
        '"',
    ]
    contents += [
        f"{HEADER}\n1,2,3,4,5,6,7",
        f"{HEADER},date\n2020-01-01,a,b,c,d,e,late",
    ]
    contents += [_random_csv_text(random) for _ in range(25)]
    contents += random.sample(contents, 6)
    file_ids = random.sample(range(200), len(contents))
    timestamp = datetime(2018, 11, 4, 0, 30)
    return [
        (n, "días (1).csv", timestamp, text)
        for n, text in zip(file_ids, contents, strict=True)
    ]


def places(random: Random) -> list[tuple]:
    """Generate a place hierarchy with a deep chain, cycles of length 1, 2 and 5, and orphans."""
    parents = {n: n + 1 for n in range(20)} | {
        20: None,
        21: 21,
        22: 23,
        23: 22,
        24: 999,
        25: 22,
    }
    parents |= {n: 26 + (n - 25) % 5 for n in range(26, 31)} | {
        31: None,
        32: None,
        33: 28,
    }
    names = [
        "Norland",
        "PORT ASH",
        "D'Aßen",
        "élan",
        "Аб",
        "B",
        "Aa",
        "🏮",
        " ",
        "Nowhere",
    ]
    return [
        (
            place_id,
            random.choice(names),
            "Local",
            parent_id,
            random.choice([1, 2, 3, 77, None]),
        )
        for place_id, parent_id in parents.items()
    ]


def orders(random: Random) -> list[tuple]:
    """Generate orders with missing and duplicate values."""
    statuses = ["F", "o ", *MISSING_VALUE_CANDIDATES[:6]]
    priorities = ["1-URGENT", "1-urgent", "Unknown", *MISSING_VALUE_CANDIDATES]
    return [
        (
            n,
            random.choice([1, 2, None]),
            random.choice(statuses),
            _random_timestamp(random),
            priority,
        )
        for n, priority in enumerate(random.choices(priorities, k=600))
    ]


def lines(random: Random) -> list[tuple]:
    """Generate line items, some with a null ship date or no matching order."""
    return [(random.randrange(650), _random_timestamp(random)) for _ in range(900)]


def _random_timestamp(random: Random) -> datetime | None:
    start = datetime(random.choice([2014, 2019, 2019, 2019, 2022]), 12, 15)
    return (
        start + timedelta(hours=random.randrange(700))
        if random.random() < 0.95
        else None
    )


def _random_csv_text(random: Random) -> str:
    header = [
        *RAW_COLUMNS,
        *random.sample(["remarks", "", "Year", "a.b"], random.randrange(3)),
    ]
    random.shuffle(header)
    records = [header]
    for values in random_rows_with_duplicate_keys(random, random.randrange(40)):
        values_by_column = dict(zip(RAW_COLUMNS, values, strict=True))
        record = [values_by_column.get(name, "note") or "" for name in header]
        records.append(record[:-1] if random.random() < 0.1 else record)
    quote_all = random.random() < 0.3

    def format_field(text: str) -> str:
        needs_quotes = quote_all or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line_ending = random.choice(["\n", "\r\n", "\r", "\n \n"])
    body = line_ending.join(",".join(map(format_field, record)) for record in records)
    return random.choice(["", "\ufeff"]) + body + random.choice(["", line_ending])


TABLES = {
    "holiday_events": (events, EVENTS_SCHEMA),
    "calendar_changes": (changes, CHANGES_SCHEMA),
    "source_files": (files, FILES_SCHEMA),
    "places": (
        places,
        "place_id BIGINT, place_name STRING, locale STRING, parent_id BIGINT, country_id BIGINT",
    ),
    "countries": (
        lambda _: [(1, "velmoria "), (2, "Norland"), (3, "Atlantis")],
        "country_id BIGINT, country_name STRING",
    ),
    "orders": (
        orders,
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP_NTZ, "
        "o_orderpriority STRING",
    ),
    "lineitem": (lines, "l_orderkey BIGINT, l_shipdate TIMESTAMP_NTZ"),
}
