"""Skyline (Pareto front) query over three measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from blockreach.operators.ordering import with_row_positions, running_max
from blockreach.operators.skew import skew_join
from blockreach.session import materialize


def skyline(df: DataFrame, key: str, first: str, second: str, third: str) -> DataFrame:
    """Return the non-dominated rows: no other row is at least as high on all three non-null measures and higher on one.

    Uses divide and conquer (Kung, Luccio and Preparata, 1975), flattened into one table, to avoid pairwise
    comparisons. The values of ``third`` are ranked. Two different ranks share a binary prefix up to a bit where the
    higher has a 1. Within the group for that bit and prefix, a running maximum of ``first`` ordered by ``second`` shows
    whether a higher-ranked row dominates a lower-ranked one. Level -1 compares rows of equal rank. Pass the measure
    with the lowest cardinality as ``third``.
    """
    maxima = materialize(df.groupBy(second, third).agg(F.max(first).alias(first)))
    ranked = skew_join(
        maxima,
        with_row_positions(maxima.select(third).distinct(), [third]),
        [third],
        [second],
    )
    by_level = ranked.selectExpr(
        "*", "explode(sequence(-1, int(log2(total)))) AS level"
    ).selectExpr(
        first,
        second,
        third,
        "level",
        "shiftright(position, level + 1) AS prefix",
        "if(level < 0, NULL, bit_get(position, level) = 1) AS higher",
    )
    by_level = by_level.withColumn(
        "threat", when(col("higher").isNull() | col("higher"), col(first))
    )
    with_running_max = running_max(
        by_level, "threat", [desc(second), desc(third)], ["level", "prefix"]
    )
    is_dominated = ~col("higher").eqNullSafe(True) & (col("before") >= col(first))
    pareto_front = (
        with_running_max.groupBy(first, second, third)
        .agg(count_if(is_dominated).alias("defeats"))
        .filter("defeats = 0")
    )
    return skew_join(
        df, pareto_front.drop("defeats"), [first, second, third], [key], "inner"
    )
