"""Fuzzy matching of strings at Levenshtein distance 1 without pairwise comparison.

Two strings are one edit apart if and only if they share a template: the same prefix and suffix
around a gap, which at least one of them fills with a character. Strings are therefore grouped by
template. The search is exact for any string length and any number of matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sqrt,
    substr,
    substring,
    when,
    xxhash64,
)

from redletter.operators.skew import with_group_aggregates
from redletter.sources.scratch import materialise

_TEMPLATE = ["before", "after"]


def build_typo_edges(
    texts: DataFrame, scope: Sequence[str], text_col: str
) -> DataFrame:
    """Build edges from ``node`` to ``other`` connecting strings one edit apart within a ``scope``.

    ``texts`` must have each string once per scope, with a unique ``node``, and is read repeatedly.
    Strings sharing a template link to one representative instead of to each other, which gives the
    same connected components.
    """
    templates = _build_edit_templates(
        texts.select("node", *scope, col(text_col).alias("text")), scope
    )
    edges = with_group_aggregates(
        templates,
        key=[*scope, *_TEMPLATE],
        figures=[F.min("node").alias("other"), count("*").alias("n_texts")],
        spread_by=["node"],
        having=col("n_texts") > 1,
    )
    return edges.select("node", "other")


def find_one_edit_matches(
    unknown: DataFrame, known: DataFrame, text_col: str
) -> DataFrame:
    """Return the count (``n_near``) and ``smallest`` of known strings one edit from each unknown.

    Strings must be unique across both inputs, which are read repeatedly. Unknown strings without a
    match may be omitted from the result.
    """
    inputs = [
        df.select(col(text_col).alias("text"), lit(df is known).alias("is_known"))
        for df in (unknown, known)
    ]
    templates = _build_edit_templates(inputs[0].union(inputs[1]), scope=[])

    # Deleting either "a" from "aab" gives "ab". Count only a run's first gap to avoid duplicates.
    fills_gap = col("filler") != ""
    starts_run = fills_gap & (col("filler") != right("before", lit(1)))
    edit_conditions = {
        "replaced": fills_gap,
        "longer": starts_run,
        "shorter": ~fills_gap,
    }
    known_by_template = templates.filter("is_known").groupBy(*_TEMPLATE)
    template_stats = known_by_template.agg(
        *[
            count_if(condition).alias(f"n_{name}")
            for name, condition in edit_conditions.items()
        ],
        F.min("text").alias("smallest"),
    )
    n_matches = (
        when(starts_run, col("n_replaced") + col("n_shorter"))
        .when(fills_gap, col("n_replaced"))
        .otherwise(col("n_longer"))
    )
    return (
        templates.filter(~col("is_known"))
        .join(template_stats, _TEMPLATE)
        .groupBy(col("text").alias(text_col))
        .agg(F.sum(n_matches).alias("n_near"), F.min("smallest").alias("smallest"))
    )


def _build_edit_templates(texts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Expand each string into candidate templates (``before``, ``after``) with its ``filler``."""
    text = col("text")
    gap = col("gap")
    size = col("size")
    with_ids = texts.withColumn("_id", xxhash64(*scope, text))
    gaps = with_ids.join(_find_shared_blocks(with_ids, scope), "_id").withColumn(
        "gap", explode(sequence("start", col("stop") - 1))
    )
    templates = gaps.filter((size - length(text)).between(0, 1)).select(
        *texts.columns,
        left(text, gap).alias("before"),
        right(text, size - gap - 1).alias("after"),
        substring(text, gap + 1, length(text) - size + 1).alias("filler"),
    )
    return materialise(templates, "templates")


def _find_shared_blocks(with_ids: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find the blocks of each string whose surrounding prefix and suffix match another string.

    Generating all templates for a string of length n takes n * n characters. Blocks of about
    sqrt(n) characters are matched first, by hash, and only matching blocks are expanded to single
    gaps. Hash collisions add candidates but never lose matches. Blocks inside a run of one
    character are skipped for deletions, since deleting the run's first character is equivalent.
    """
    text = col("text")
    size = col("size")
    start = col("start")
    width = ceil(sqrt(size)).cast("int")
    stop = least(start + width, size)
    continues_run = substr(text, start, stop - start) == substr(
        text, start + 1, stop - start
    )
    blocks = (
        with_ids.withColumn("size", explode(array(length(text), length(text) + 1)))
        .filter(size > 0)
        .withColumn("start", explode(sequence(lit(0), size - 1, width)))
        .select(
            "_id",
            size,
            start,
            stop.alias("stop"),
            xxhash64(*scope, size, left(text, start), right(text, size - stop)).alias(
                "rest"
            ),
            (length(text) == size).alias("fills"),
            ((start == 0) | ~continues_run).alias("starts_run"),
        )
    )
    has_substitution = count_if("fills") > 1
    has_deletion = bool_or(col("fills") & col("starts_run")) & ~bool_and("fills")
    is_shared = (has_substitution | has_deletion).alias("shared")
    shared = with_group_aggregates(
        blocks, ["rest"], [is_shared], ["_id"], having=col("shared")
    )
    return shared.select("_id", "size", "start", "stop").distinct()
