"""Pure-Python reference implementation of source CSV parsing and cleaning."""

import os
import re
from contextlib import suppress
from datetime import date
from itertools import count

import pyarrow.parquet as pq

from redletter.functions.values import MISSING_MARKERS
from redletter.model import RAW_COLUMNS


def read_file_contents(data_dir: str, table_name: str) -> dict[int, bytes]:
    """Return each file's bytes keyed by file ID, in delivery order."""
    table = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).sort_by(
        "file_id"
    )
    return dict(
        zip(table["file_id"].to_pylist(), table["content"].cast("binary").to_pylist())
    )


def parse(content: bytes) -> tuple[str, list[str], list[dict]]:
    """Parse a CSV file into its status, column names and records, omitting missing values."""
    try:
        rows = _split_records(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "bad_encoding", [], []
    if not rows:
        return "open_quote" if rows is None else "empty", [], []
    if not set(RAW_COLUMNS) <= set(rows[0]):
        return "missing_column", [], []
    if max(map(len, rows)) > len(rows[0]):
        return "long_record", [], []

    header = [name or f"Unnamed: {n}" for n, name in enumerate(rows[0])]
    columns = []
    for name in header:
        suffixed_names = (
            f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in header + columns
        )
        columns.append(next(suffixed_names) if name in columns else name)
    records = [
        {
            name: value
            for name, value in zip(columns, row)
            if value not in MISSING_MARKERS
        }
        for row in rows[1:]
    ]
    return "ok", columns, records


def iter_retained_records(parsed_files: dict):
    """Yield ``(file_id, (normalised_key, record))`` for each record retained by cleaning."""
    seen = set()
    for file_id, (_, _, records) in parsed_files.items():
        for record in records:
            if not all(name in record for name in RAW_COLUMNS[:4]):
                continue
            key = (
                record["date"],
                record["locale_name"],
                record.get("description", "Unknown"),
            )
            if key not in seen and (parsed_date := _parse_date(key[0])):
                yield file_id, (
                    (parsed_date, _normalize_value(key[1]), _normalize_value(key[2])),
                    record,
                )
            seen.add(key)


def _normalize_value(text: str) -> str | None:
    cleaned = text.strip().title()
    return None if cleaned in MISSING_MARKERS else cleaned


def _parse_date(text: str) -> date | None:
    with suppress(ValueError):
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            return date(*map(int, text.split("-")))
    return None


def _split_records(text: str) -> list[list[str]] | None:
    rows = []
    fields = [""]
    state = "start"
    is_blank = True
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state, is_blank = "quoted", False
        elif char == ",":
            fields = [*fields, ""]
            state = "start"
            is_blank = False
        elif char in "\r\n":
            rows += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        else:
            fields[-1] += char
            state = "plain"
            is_blank = is_blank and char in " \t"
    return None if state == "quoted" else rows
