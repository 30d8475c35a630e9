"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader expects files with a common header and silently repairs malformed ones. Delivered
files are stored as column values, each with its own header, and malformed input must be reported,
so they are parsed with regular expressions instead. A quote opens a quoted field only at the start
of the field; other quotes and all backslashes are literal. Every repeated group is possessive,
which keeps matching linear and avoids stack overflows on long fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    concat,
    concat_ws,
    element_at,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "\ufeff"
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_AT_FIELD_START = r"(?<![^,\r\n])"
_BLANK_LINES = r"(?:[ \t]*+(?:[\r\n]|\z))*+"
_RECORD_PART = rf'(?:[^"\r\n]+|{_AT_FIELD_START}"{_INSIDE_QUOTES}"?+|")'
_RECORD = rf"\G{_BLANK_LINES}({_RECORD_PART}++)"
_FIELD_AND_COMMA = rf'\G(?:"({_INSIDE_QUOTES})")?+([^,]*),'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"

# The same grammar as Python bytes patterns, used to split large files at record boundaries on read.
FIRST_RECORD_BYTES_RE = re.compile(
    rf'(?:{_BYTE_ORDER_MARK})?+(?:[ \t]*+[\r\n])*+(?:"{_INSIDE_QUOTES}"?+)?+'
    rf"{_RECORD_PART}*+[\r\n]".encode()
)
COMPLETE_RECORDS_BYTES_RE = re.compile(rf"(?:{_RECORD_PART}*+[\r\n])*+".encode())


def split_records(content: Column) -> Column:
    """Split CSV text into records, header included, dropping line endings, blank lines and BOM."""
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    return regexp_extract_all(without_bom.otherwise(content), lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into field values, unquoted but otherwise unchanged."""
    terminated = concat(record, lit(","))
    unquoted = zip_with(
        regexp_extract_all(terminated, lit(_FIELD_AND_COMMA), 1),
        regexp_extract_all(terminated, lit(_FIELD_AND_COMMA), 2),
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def deduplicate_column_names(header: Column) -> Column:
    """Return unique column names for an array of header fields.

    An empty field becomes ``Unnamed: N``, where N is its index. Duplicate names get the suffixes
    ``.1``, ``.2`` and so on, skipping names already in the header.
    """

    def fill_empty_name(name: Column, index: Column) -> Column:
        return when(name == "", concat(lit("Unnamed: "), index)).otherwise(name)

    def make_unique(names: Column) -> Column:
        def suffix_if_duplicate(name: Column, index: Column) -> Column:
            prior_count = index - size(array_remove(F.slice(names, 1, index), name))
            suffixes = sequence(lit(1), size(names))
            unused_names = array_except(
                transform(suffixes, lambda n: concat_ws(".", name, n)), names
            )
            return when(prior_count == 0, name).otherwise(
                element_at(unused_names, prior_count)
            )

        return transform(names, suffix_if_duplicate)

    # The outer transform binds the filled names to a lambda variable, so they are computed once.
    return transform(array(transform(header, fill_empty_name)), make_unique)[0]


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    quote_aware_count = regexp_count(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def has_open_quote(record: Column) -> Column:
    """Check for an unterminated quoted field, which can only occur in a file's last record."""
    return ~record.rlike(_CLOSED_RECORD)
