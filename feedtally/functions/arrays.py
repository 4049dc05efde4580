"""Helpers for building higher-order array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    explode,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression
    referenced twice would be computed twice.
    """
    return get(transform(array(value), lambda x: body(x)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that Spark computes it once per row and never inlines it downstream."""
    return explode(array(value))


def flat_map(values: Column, func: Callable[..., Column]) -> Column:
    """Apply `func` to each element and flatten the results, skipping null arrays."""
    return flatten(array_compact(transform(values, func)))


def one_based_indices(count: Column) -> Column:
    """Return the sequence 1 to `count`, or an empty array if `count` is less than 1."""
    return when(count >= 1, sequence(lit(1), count)).otherwise(array())


def chunk_array(values: Column, size: int) -> Column:
    """Split an array into consecutive chunks of at most `size` elements."""
    num_chunks = ceil(F.size(values) / size).cast("int")
    return transform(
        one_based_indices(num_chunks),
        lambda n: F.slice(values, (n - 1) * size + 1, size),
    )
