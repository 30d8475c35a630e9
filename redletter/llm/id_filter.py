"""Pre-filter rows that cannot match in a join on ``doc_id``.

The target ids are encoded in a bounded-size bitmap, which is broadcast. The filter is exact for ids
within a range of 67 million. Wider ranges can produce false positives, which the join removes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from redletter.llm.columns import select_id_and_text, temp_column_name

# A prime, so that regularly spaced ids spread evenly. Limits the bitmap to 16 MB of keys and bits.
BITMAP_WORDS = 1_048_573


def split_by_ids(
    df: DataFrame, target_ids: DataFrame, id_column: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose id may be in ``target_ids`` and rows whose id is definitely not."""
    word_col = temp_column_name(df, "word")
    bits_col = temp_column_name(df, "bits")
    row_id = col(id_column).cast("bigint")
    word_index = pmod(shiftright(row_id, 6), BITMAP_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), row_id.bitwiseAND(63).cast("int")
    )

    bitmap = target_ids.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined = df.join(broadcast(bitmap), word_index == col(word_col), "left")
    may_match = zeroifnull(col(bits_col).bitwiseAND(mask)) != 0
    return tuple(
        joined.filter(cond).drop(word_col, bits_col) for cond in (may_match, ~may_match)
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its maximum text, ready to be joined on the id."""
    by_id = docs.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
    return select_id_and_text(by_id.agg(F.max("text").alias("text")))
