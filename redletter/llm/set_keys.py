"""Size-aware join keys for an exact set similarity join using prefix filtering.

With shingles ordered by ascending frequency, any two matching sets share two shingles in their
prefixes. A light set is keyed by the two-element subsets of its prefix, which are quadratic in
number but highly selective. A heavy set is added to the posting list of each prefix shingle, and
those lists are scanned. The size threshold between light and heavy minimises the total cost
(Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018).
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from redletter.sources.scratch import materialise, scratch_scope

SUBSET_SIZE = 2

_SIZE_CLASSES_PER_DOUBLING = 4


def write_prefixes(sets: DataFrame, similarity_percent: int, path: str) -> DataFrame:
    """Write ``set_id``, ``size``, ``n_unique`` and ``prefix`` for each set that may have a match.

    Shingles unique to one set sort first and cannot match, so they are only counted. ``prefix``
    holds the remaining prefix entries as structs of ``frequency`` and ``shingle``.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    with scratch_scope():
        # Materialise this side of the join so AQE can split partitions skewed by hot shingles.
        frequencies = materialise(counts.filter(col("frequency") > 1), "frequencies")
        sorted_shingles = sort_array(
            collect_list(struct("frequency", "shingle"))
        ).alias("shared")
        shared = (
            postings.join(frequencies, "shingle")
            .groupBy("set_id", "size")
            .agg(sorted_shingles)
        )

        min_overlap = _floor_divide(col("size") * similarity_percent + 99, 100)
        prefix_length = F.size("shared") - min_overlap + SUBSET_SIZE
        prefixes = shared.filter(prefix_length >= SUBSET_SIZE).select(
            "set_id",
            "size",
            (col("size") - F.size("shared")).alias("n_unique"),
            F.slice("shared", 1, prefix_length.cast("int")).alias("prefix"),
        )
        prefixes.write.parquet(path)
    return sets.sparkSession.read.schema(prefixes.schema).parquet(path)


def choose_heavy_threshold(prefixes: DataFrame) -> int:
    """Return the minimum size of a heavy set, chosen to minimise the estimated join cost.

    A key costs one row plus the length of its posting list. A subset's posting list is no longer
    than that of its rarer shingle.
    """

    def sum_costs(costs: Column) -> Column:
        return F.sum(aggregate(costs, lit(0.0), lambda acc, cost: acc + cost))

    def estimate_subset_cost(entry: Column, index: Column) -> Column:
        return (1 + entry["frequency"]) * (F.size("prefix") - 1 - index)

    light_cost = sum_costs(transform("prefix", estimate_subset_cost))
    heavy_cost = sum_costs(transform("prefix", lambda entry: 1 + entry["frequency"]))
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    class_stats = sorted(
        prefixes.groupBy(size_class)
        .agg(F.max("size"), light_cost - heavy_cost)
        .collect()
    )
    extra_costs = accumulate(
        (cost_delta for _, _, cost_delta in class_stats), initial=0.0
    )
    thresholds = [0, *(max_size + 1 for _, max_size, _ in class_stats)]
    return min(zip(extra_costs, thresholds, strict=True))[1]


def generate_join_keys(
    prefixes: DataFrame, similarity_percent: int, heavy_threshold: int
) -> DataFrame:
    """Return one row per set and join ``key``.

    Matching sets share keys whose ``n_shingles`` sum to at least ``SUBSET_SIZE``, and for each of
    those keys neither set's size exceeds the other's ``largest_partner``. Light sets just below the
    threshold also get single-shingle keys so that they can join with heavy sets.
    """
    shingles = col("prefix.shingle")

    def make_entry(key: Column, last_index: Column, n_shingles: int) -> Column:
        return struct(
            key.alias("key"),
            last_index.alias("index"),
            lit(n_shingles).alias("n_shingles"),
        )

    def make_subset_keys(last: Column, index: Column) -> Column:
        preceding = F.slice(shingles, 1, index)
        return transform(
            preceding, lambda first: make_entry(xxhash64(first, last), index, 2)
        )

    subset_keys = flatten(transform(shingles, make_subset_keys))
    shingle_keys = transform(
        shingles, lambda shingle, index: make_entry(shingle, index, 1)
    )
    size = col("size")
    keys = concat(
        when(size < heavy_threshold, subset_keys).otherwise(array()),
        when(
            100 * size >= similarity_percent * heavy_threshold, shingle_keys
        ).otherwise(array()),
    )

    # Positional filter: at most one match precedes the first or second shared shingle, so any
    # further overlap must come from the rest of the set.
    max_overlap = least(size, size - col("n_unique") - col("index") + 1)
    max_match_size = (
        _floor_divide(max_overlap * (100 + similarity_percent), similarity_percent)
        - size
    )
    keys_df = prefixes.select("set_id", "size", "n_unique", inline(keys))
    return keys_df.withColumn("largest_partner", max_match_size).drop("index")


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
