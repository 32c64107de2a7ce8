"""Global row numbering and running aggregates that avoid shuffling a table or large group into a single partition.

Rows are range-partitioned, each partition is aggregated to one row, and the aggregates of preceding partitions are
combined with a window over the current one. Range boundaries are sampled, so the partitioned data is materialized
before it is reused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from blockreach.operators.skew import null_safe_join
from blockreach.session import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows of a total order, with a 1-based ``place``. Only those rows go to one partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``place``.

    For ``n`` up to 1,000, Spark applies the limit within each partition before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_row_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's 0-based ``position`` in a total order, and the ``total`` number of rows."""
    ordered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
    )
    partitioned = materialize(
        ordered.withColumn("_serial", monotonically_increasing_id())
    )
    partition_sizes = partitioned.groupBy("_range").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offsets = partition_sizes.select(
        "_range",
        (
            F.sum("_rows").over(Window.orderBy("_range")) - col("_rows") - col("_first")
        ).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy()).alias("total"),
    )
    # The offsets have one row per partition, so they are safe to broadcast.
    numbered = partitioned.join(broadcast(offsets), "_range").withColumn(
        "position", col("_serial") + col("_shift")
    )
    return numbered.drop("_range", "_serial", "_shift")


def running_sum(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``value_column`` over the group's preceding rows as ``before``, and over all its rows as ``overall``."""
    return _running_aggregate(
        df,
        value_column,
        order_by,
        group_keys,
        F.sum,
        lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)),
    )


def running_max(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``running_sum``, but computes the maximum. ``before`` is null on a group's first row."""
    return _running_aggregate(df, value_column, order_by, group_keys, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    preceding_partitions = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*group_keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggregates = partitioned.groupBy(*group_keys, "_range").agg(
        aggregate(value_column).alias("_part")
    )
    prefix_aggregates = partial_aggregates.select(
        *group_keys,
        "_range",
        aggregate("_part").over(preceding_partitions).alias("_carried"),
        aggregate("_part").over(group_window).alias("overall"),
    )
    running_value = combine(
        col("_carried"), aggregate(value_column).over(preceding_rows)
    )
    return (
        null_safe_join(partitioned, prefix_aggregates, [*group_keys, "_range"])
        .withColumn("before", running_value)
        .drop("_range", "_carried")
    )
