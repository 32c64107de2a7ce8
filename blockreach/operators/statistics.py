"""Spatial and inequality statistics: grid summaries, Gini coefficients and hot spot analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, floor, lit

from blockreach.functions import geometry as geo
from blockreach.operators.layers import reproject, filter_usable_geometries
from blockreach.operators.ordering import running_sum
from blockreach.operators.point_sums import sum_near_points
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, spread


def grid_summary(
    layer: DataFrame, value_col: str, cell_sizes: Sequence[int]
) -> DataFrame:
    """Bin features by centre at each cell size. Return ``rows``, ``valued`` (non-null count), ``mean`` and ``max`` per occupied cell."""
    by_cell_size = filter_usable_geometries(reproject(layer)).withColumn(
        "cell_m", explode(lit(list(cell_sizes)))
    )
    cells = by_cell_size.groupBy(
        "cell_m",
        *[
            floor(geo.centre(axis) / col("cell_m")).alias(f"cell_{axis}")
            for axis in "xy"
        ],
    )
    return cells.agg(
        count("*").alias("rows"),
        count(value_col).alias("valued"),
        avg(value_col).alias("mean"),
        F.max(value_col).alias("max"),
    )


def gini(
    df: DataFrame, value_col: str, weight_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's total weight, and the weighted ``mean`` and ``gini`` coefficient of a non-negative value.

    The coefficient is 0 for perfect equality, near 1 for maximal inequality, and null if the total is zero. The mean
    pairwise difference is derived from the sorted histogram, which avoids a self-join.
    """
    histogram = materialize(
        df.groupBy(*by, col(value_col).alias("value")).agg(
            F.sum(weight_col).alias("weight")
        )
    )
    cumulative = running_sum(histogram, "weight", ["value"], by).withColumn(
        "held", expr("double(weight) * value")
    )
    return cumulative.groupBy(*by).agg(
        F.sum("weight").alias(weight_col),
        expr("try_divide(sum(held), sum(weight)) AS mean"),
        expr(
            "try_divide(sum(held * (2 * before + weight - overall)), sum(held * overall)) AS gini"
        ),
    )


def getis_ord(layer: DataFrame, key: str, value_col: str, radius: float) -> DataFrame:
    """Return the ``neighbours`` count and Gi* ``z_score`` of each usable row with a non-null value.

    Neighbours are matched by centre and include the row itself. The statistic compares the neighbourhood sum with
    its expected value (Ord and Getis, 1995). It is null if all values are equal or all rows are neighbours.
    """
    points = filter_usable_geometries(reproject(layer)).select(
        key,
        col(value_col).alias("value"),
        *[geo.centre(axis).alias(axis) for axis in "xy"],
    )
    observations = materialize(points.filter("value IS NOT NULL"))
    locations = observations.groupBy("x", "y").agg(
        count("*").alias("neighbours"), F.sum("value").alias("near_sum")
    )
    locations = materialize(spread(locations, "x", "y"))
    neighbour_sums = sum_near_points(
        locations.select("x", "y"),
        locations,
        radius,
        ["x", "y"],
        ["neighbours", "near_sum"],
    )

    stddev = "if(min(value) = max(value), 0D, stddev_pop(value))"
    global_stats = observations.selectExpr(
        f"struct(count(*) AS n, avg(value) AS mean, {stddev} AS deviation)"
    ).scalar()
    standard_error = "overall.deviation * sqrt(try_divide(double(neighbours) * (overall.n - neighbours), overall.n - 1))"
    joined = skew_join(observations, neighbour_sums, ["x", "y"], [key]).withColumn(
        "overall", global_stats
    )
    z_score = f"try_divide(near_sum - neighbours * overall.mean, {standard_error})"
    return joined.selectExpr(key, "neighbours", f"{z_score} AS z_score")
