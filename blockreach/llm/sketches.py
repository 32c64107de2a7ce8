"""Mergeable quantile sketches stored as plain DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch holds a ``count`` per logarithmic ``bucket``, at most a few hundred rows for typical value ranges. Sketches
merge exactly by summing their counts, so the quantiles do not depend on how the data was partitioned, and sketches
from separate runs can be stored and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, when

RELATIVE_ERROR = 0.005
# Values below this threshold are treated as 0.
_MIN_VALUE = 1e-6
_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` for each group. Nulls are ignored."""
    bucket_index = floor(log(col(value_col) / _MIN_VALUE) / math.log(_GROWTH_FACTOR))
    bucket = (
        when(col(value_col) >= _MIN_VALUE, bucket_index).otherwise(-1).alias("bucket")
    )
    return df.filter(col(value_col).isNotNull()).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value ``count`` and its quantile at each named rank, within ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    midpoint = when(
        col("bucket") >= 0,
        _MIN_VALUE * (1 + RELATIVE_ERROR) * F.pow(_GROWTH_FACTOR, "bucket"),
    ).otherwise(0.0)
    quantile_exprs = [
        F.min(when(col("reached") >= rank, midpoint)).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )
