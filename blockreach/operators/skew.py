"""Skew-resistant joins and aggregations for data where one key holds a large share of the rows.

Hot keys are detected by aggregating the key columns alone, and only their rows are salted. The table
whose keys are counted is read twice, so it should be a plain scan or materialized. Salts are hashes of row
contents, never random numbers, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from blockreach.functions.sqltext import quoted
from blockreach.session import fits_broadcast, materialize, task_slots

# Caps the broadcast list of hot keys. Any key cut off by this limit holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_PIECE = 5_000


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames with null-safe equality, keeping the left side's key columns."""
    renamed = right.withColumnsRenamed({key: f"_other_{key}" for key in on})
    conditions = [
        col(quoted(key)).eqNullSafe(col(quoted(f"_other_{key}"))) for key in on
    ]
    return left.join(renamed, conditions, how).drop(*[f"_other_{key}" for key in on])


def hot_keys(loads: DataFrame, rows_per_piece: int, max_pieces: int) -> DataFrame:
    """Return the keys to salt and their number of salt buckets (``_pieces``), given a row ``count`` per key."""
    num_buckets = least(ceil(col("count") / rows_per_piece), lit(max_pieces))
    hottest = loads.filter(col("count") > rows_per_piece).orderBy(
        desc("count"), *map(quoted, loads.columns)
    )
    return broadcast(
        hottest.limit(MAX_HOT_KEYS).withColumn("_pieces", num_buckets).drop("count")
    )


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit per join key. More buckets would only replicate the other side further."""
    return 4 * max(
        task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def salt_hot_keys(
    df: DataFrame,
    hot_keys_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Hash the rows of each hot key into its salt buckets. Other rows get salt 0."""
    bucket = coalesce(pmod(xxhash64(*map(quoted, salt_by)), "_pieces"), lit(0))
    return (
        null_safe_join(df, hot_keys_df, on, "left")
        .withColumn(salt_col, bucket)
        .drop("_pieces")
    )


def replicate_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate the rows of each hot key to all of its salt buckets."""
    buckets = expr("explode(sequence(0L, coalesce(_pieces, 1L) - 1))")
    return (
        null_safe_join(df, hot_keys_df, on, "left")
        .withColumn(salt_col, buckets)
        .drop("_pieces")
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    rows_per_piece: int = ROWS_PER_PIECE,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with few rows per key. The join is null-safe.

    A small enough table is broadcast, which avoids shuffling ``rows``. Otherwise hot keys are salted with a hash of
    ``salt_by``, columns that distinguish rows with the same key. If the row ``count`` per key is already known,
    passing it as ``loads`` saves a pass over the rows.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), on, how)
    join_keys = [quoted(key) for key in on]
    loads = (
        rows.groupBy(*join_keys).count()
        if loads is None
        else loads.select(*join_keys, "count")
    )
    hot_keys_df = hot_keys(loads, rows_per_piece, max_salt_buckets(rows.sparkSession))
    salted = salt_hot_keys(rows, hot_keys_df, on, salt_by, "_salt")
    # Force a sort-merge join, or Spark would use its own size estimate and broadcast the table anyway.
    return null_safe_join(
        salted,
        replicate_hot_keys(table, hot_keys_df, on, "_salt").hint("merge"),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def split_groups(
    df: DataFrame,
    by: Sequence[str],
    salt_by: Sequence[str],
    size: int = ROWS_PER_PIECE,
    piece: str = "piece",
) -> DataFrame:
    """Add a bucket number column, named by ``piece``, that splits every group into buckets of up to about ``size`` rows."""
    large_groups = df.groupBy(*by).count().filter(col("count") > size)
    bucket_counts = materialize(
        large_groups.select(*by, ceil(col("count") / size).alias("_parts"))
    )
    bucket = coalesce(pmod(xxhash64(*salt_by), "_parts"), lit(0))
    return (
        skew_join(df, bucket_counts, by, salt_by)
        .withColumn(piece, bucket)
        .drop("_parts")
    )


def collect_batches(
    df: DataFrame,
    by: Sequence[str],
    item: Column,
    *aggregates: Column,
    size: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Collect already distinct items into ``items`` arrays. A group much larger than ``size`` yields several batches."""
    bucketed = split_groups(df.withColumn("_item", item), by, ["_item"], size)
    return bucketed.groupBy(*by, "piece").agg(
        collect_list("_item").alias("items"), *aggregates
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Undo a pre-aggregation by repeating each row ``count_col`` times, without building one large array."""
    batches = df.withColumn(
        "_done", expr(f"explode(sequence(0L, {count_col} - 1, 65536))")
    )
    repeated = batches.withColumn(
        "_copy", expr(f"explode(sequence(1L, least({count_col} - _done, 65536)))")
    )
    return repeated.drop("_done", "_copy", count_col)
