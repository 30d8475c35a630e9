"""Column expressions and naming helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

WHITE_SPACE = r"[\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # Skip single spaces, which are by far the most common case and need no replacement.
    return regexp_replace(text, rf"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<!\x20))", " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
