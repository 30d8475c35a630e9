"""Bloom filter pruning to keep non-matching rows out of a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from redletter.operators.skew import broadcast_if_small

MAX_WORDS = 2_000_000

_KEYS_PER_WORD = 4


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: Sequence[str], n: int
) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``build_side``, plus some false positives.

    ``n`` is the row count of ``build_side``. The Bloom filter is a table of 64-bit words, and each
    key sets two bits in one word. It is capped at ``MAX_WORDS`` rows, so it can be broadcast and
    ``rows`` are not shuffled. The false positive rate is about 2% up to the cap and rises beyond.
    """
    n_words, word_index, bitmask = _positions(key, n)
    words = build_side.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast_if_small(words, n_words),
        expr(_bits_set_sql(word_index, bitmask)),
        "left_semi",
    )


def anti_join_sql(
    rows: str, excluded: str, key: Sequence[str], n: int, columns: str
) -> str:
    """Build SQL that anti-joins query ``rows`` to query ``excluded`` and selects ``columns``.

    Only rows whose ``key`` passes the Bloom filter are shuffled; a second scan returns the rest.
    ``n`` is the estimated number of excluded rows and does not affect the result.
    """
    _, word_index, bitmask = _positions(key, n)
    bloom_sql = f"SELECT {word_index} AS _word, bit_or({bitmask}) AS _bits FROM ({excluded}) GROUP BY {word_index}"

    def bloom_join_sql(join_type: str) -> str:
        return f"""
            SELECT /*+ BROADCAST(words) */ * FROM ({rows})
            {join_type} JOIN ({bloom_sql}) words ON {_bits_set_sql(word_index, bitmask)}
        """

    return f"""
        SELECT {columns} FROM ({bloom_join_sql("ANTI")})
        UNION ALL SELECT {columns} FROM ({bloom_join_sql("SEMI")})
        ANTI JOIN ({excluded}) USING ({", ".join(key)})
    """


def _positions(key: Sequence[str], n: int) -> tuple[int, str, str]:
    """Return the word count for ``n`` keys, and SQL for a key's word index and bitmask."""
    n_words = min(n // _KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    ]
    return (
        n_words,
        f"pmod(shiftright({key_hash}, 12), {n_words})",
        f"({' | '.join(bits)})",
    )


def _bits_set_sql(word_index: str, bits: str) -> str:
    return f"{word_index} = _word AND (_bits & {bits}) = {bits}"
