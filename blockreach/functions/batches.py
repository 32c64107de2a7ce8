"""Calling the NumPy kernels on Arrow batches."""

from __future__ import annotations

import functools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode_outer

from blockreach.kernels import arrays

# How many items, in all its bundles together, a task should hand to Python.
MAX_ELEMENTS_PER_SLICE = 250_000


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column | str,
    **settings: object,
) -> Column:
    """The column that ``kernel`` computes from Arrow batches of the inputs, with ``settings`` as keyword arguments.

    Spark fails to plan a Python function whose input nests lambda functions, so compute such an input first,
    with ``evaluated``.
    """

    def call(*batches: pa.Array) -> pa.Array:
        return kernel(*batches, **settings)

    call.__name__ = kernel.__name__
    return arrow_udf(call, result_type)(*inputs)


def apply_arrow_kernel_sliced(
    kernel: Callable[..., pa.Array],
    result_type: str,
    bundles: Column | str,
    **settings: object,
) -> Column:
    """``on_batches`` for a column of long arrays, of which the kernel sees a few at a time.

    A batch has thousands of rows however long they are, and a kernel needs many times the memory of its input.
    """

    @functools.wraps(kernel)
    def in_slices(batch: pa.Array) -> pa.Array:
        sizes = arrays.unnest(batch)[1]
        return pa.concat_arrays(
            [kernel(batch[rows], **settings) for rows in arrays.bounded_slices(sizes)]
        )

    return apply_arrow_kernel(in_slices, result_type, bundles)


def with_optimizer_barrier(column: Column) -> Column:
    """The same value, for ``withColumn``, behind a generator so that Spark does not copy it into later steps."""
    return explode_outer(array(column))
