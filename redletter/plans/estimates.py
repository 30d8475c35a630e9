"""Approximate statistics computed from sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from redletter.plans.corrections import delay_seconds

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Merge sketches in two stages so that no single task receives one from every partition.
_SKETCH_MERGE_TASKS = 64
_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct places and descriptions per year, plus a grand total with a null year.

    The total merges the yearly sketches. Values are hashed because sketches skip empty strings.
    """
    sketch_columns = {
        "approx_places": "locale_name",
        "approx_descriptions": "description",
    }
    yearly_sketches = cleaned.groupBy("year").agg(
        count("*").alias("total"),
        *[
            hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    estimates = yearly_sketches.rollup("year").agg(
        F.sum("total").alias("total"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ],
    )
    return estimates.filter(col("total") > 0)


def estimate_frequent_descriptions(
    cleaned: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all descriptions above ``2 * min_share`` of the rows, and none below ``min_share``.

    The frequent-items sketch has an error of less than ``min_share / 2`` of the rows, and the
    threshold is midway between the two bounds. At most ``1 / min_share`` descriptions can exceed it.
    """
    max_items = int(1 / min_share)
    partial_sketches = cleaned.groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(description, {10 * max_items})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    # Without a grouping key Spark would also combine the sketches of empty tasks, and fail.
    top_k = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_items})").alias(
            "top"
        ),
        F.sum("n_rows").alias("all_rows"),
    )
    candidates = top_k.select(
        inline("top").alias("description", "approx_total"), "all_rows"
    )
    return candidates.filter(col("approx_total") > 1.5 * min_share * col("all_rows"))


def estimate_feed_delay(feed: DataFrame) -> DataFrame:
    """Compute the maximum delay and approximate delay quantiles, in seconds, per month of change."""
    change_date = col("changed_at").cast("date")
    changes = feed.filter(col("changed_at").isNotNull()).select(
        "change_id",
        year(change_date).alias("year"),
        month(change_date).alias("month"),
        delay_seconds().cast("double").alias("delay"),
    )
    by_month = changes.distinct().groupBy("year", "month")
    monthly_stats = by_month.agg(
        count("*").alias("n_changes"),
        F.max("delay").alias("max_delay"),
        percentile_approx("delay", list(_DELAY_QUANTILES.values())).alias("quantiles"),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(_DELAY_QUANTILES)
    }
    return monthly_stats.withColumns(quantile_columns).drop("quantiles")
