"""Running NumPy and Arrow code on blocks of text inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redletter.session import expose_package_to_workers

# The arrays made from this much text stay in the processor's cache.
BLOCK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def with_text_columns(
    rows: DataFrame,
    text: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from each block of texts.

    Only ``text`` is sent to Python, and nothing is shuffled.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def compute_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            for block in block_slices(texts, block_bytes):
                yield _to_record_batch(
                    compute(texts[block]), arrow_schema
                ).to_struct_array()

    expose_package_to_workers()
    result = arrow_udf(compute_in_blocks, struct)(text)
    return rows.withColumns({name: result[name] for name in struct.names})


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a ``transform`` that yields its columns by name, as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Batches) -> Batches:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in transform(_iter_with_memory_release(batches))
        )

    typed.__name__ = transform.__name__
    expose_package_to_workers()
    return rows.mapInArrow(typed, schema)


def block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of at most ``max_bytes``; a longer text is a run of its own."""
    _, bounds = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and the bounds between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]``, without a copy."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Workers outlive their tasks, and would keep the memory of their largest batches."""
    for batch in batches:
        # The system pool stands for the C allocator, which NumPy uses too.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
