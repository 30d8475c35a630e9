"""Query planning helpers that reduce an expression's cost without changing its result."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def constant_array(values: Iterable, element_type: str = "STRING") -> Column:
    """Build an array literal sent to the JVM as one value; ``lit`` sends elements individually."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"ARRAY<{element_type}>"
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not re-evaluate an expensive expression.

    Spark pushes a filter through a projection by inlining the projected expressions, but not
    through a generator. Use at most one such column per ``select`` or ``withColumn``.
    """
    return explode(array(expr))
