"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from redletter.functions.planning import constant_array
from redletter.sources.scratch import materialise

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order. Only partition sizes are collected."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialise(
        ordered.withColumn(output_col, monotonically_increasing_id()), "sequence"
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    position = col(output_col) % (1 << _POSITION_BITS)
    return with_ids.withColumn(
        output_col, constant_array(offsets, "BIGINT")[partition_id] + position
    )
