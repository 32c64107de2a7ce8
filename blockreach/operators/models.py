"""Models for clustering blocks, estimating the marginal value of a score point and predicting listing prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from blockreach.functions.cells import is_positive
from blockreach.operators.skew import skew_join
from blockreach.session import materialize

_PROFILES_PER_TASK = 20_000
# Two scores are treated as collinear if 1 - r^2 is below this tolerance, where r is their correlation.
_COLLINEARITY_TOLERANCE = 1e-11
# Log-price residuals beyond this magnitude are assumed to be data entry errors and are clipped.
_MAX_LOG_ERROR = 1.2
# Grid cell sizes, in degrees, for the local price adjustments.
_PRICE_CELLS = (0.04, 0.01)
# Pseudo-count of zero-residual listings that shrinks each local adjustment, which stabilises sparse cells.
_PRIOR_LISTINGS = 8


def cluster_profiles(
    df: DataFrame, key: str, measures: Sequence[str], k: int, seed: int = 1
) -> DataFrame:
    """Add a ``cluster`` from 1 to ``k`` by k-means on the standardised ``ln(1 + v)`` of non-negative measures.

    Duplicate profiles are fitted as one weighted point, in a fixed order, so the result is reproducible. Clusters are
    numbered in ascending order of their centroids. ``df`` is scanned several times.
    """
    log_measures = [log1p(name) for name in measures]
    # Round for reproducibility: the last digits of a distributed sum depend on the summation order.
    moments = [
        struct(F.round(avg(column), 9), F.round(stddev_pop(column), 9))
        for column in log_measures
    ]
    moments = df.agg(*moments).first()
    if not any(stddev for _, stddev in moments):
        return df.withColumn("cluster", lit(1))
    scaled = [
        (column - mean) / (stddev or float("inf"))
        for column, (mean, stddev) in zip(log_measures, moments)
    ]
    profiles = materialize(df.groupBy(*measures).count())
    num_partitions = profiles.count() // _PROFILES_PER_TASK + 1
    profiles = profiles.repartition(num_partitions, *measures).sortWithinPartitions(
        *measures
    )
    profiles = profiles.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=2e-3).fit(
        profiles
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    clusters = model.transform(profiles).select(
        *measures, cluster_ids[col("prediction")].alias("cluster")
    )
    return skew_join(df, clusters, measures, [key])


def fit_grouped_regressions(
    df: DataFrame,
    group_key: str,
    target: Column,
    first_feature: str,
    second_feature: str,
) -> DataFrame:
    """Fit a least-squares regression of ``target`` on two features for each group, in a single aggregation.

    Returns ``examples``, ``intercept``, ``first_slope``, ``second_slope`` and ``rmse``. The last four are null if
    there is no unique solution.
    """
    examples = df.select(
        group_key,
        col(first_feature).alias("u"),
        col(second_feature).alias("v"),
        target.alias("y"),
    )
    moments = examples.groupBy(group_key).agg(
        F.count("*").alias("examples"),
        *[avg(name).alias(f"mean_{name}") for name in "uvy"],
        *[
            covar_pop(a, b).alias(a + b)
            for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
        ],
        expr("min(u) < max(u) AND min(v) < max(v) AS varied"),
    )
    determinant = f"if(varied AND uu * vv - uv * uv > {_COLLINEARITY_TOLERANCE} * uu * vv, uu * vv - uv * uv, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(uy * vv - vy * uv) / {determinant} AS first_slope",
        f"(vy * uu - uy * uv) / {determinant} AS second_slope",
    )
    return slopes.selectExpr(
        group_key,
        "examples",
        "mean_y - first_slope * mean_u - second_slope * mean_v AS intercept",
        "first_slope",
        "second_slope",
        "sqrt(abs(yy - first_slope * uy - second_slope * vy)) AS rmse",
    )


def predict_prices(
    listings: DataFrame, is_training: Column, count_columns: Sequence[str]
) -> DataFrame:
    """Return the non-training listings with a ``predicted_price``, which is null if no training listing has a price.

    The log price per square metre is modelled in three stages: the median per offer type, a linear regression on area
    and the amenity ``count_columns``, and the shrunken mean residual in progressively finer grid cells.
    Listings require an ``offer``, a positive ``area_m2`` and coordinates. The input is scanned several times.
    """
    log_unit_price = when(
        is_training & is_positive(col("price")), log("price") - log("area_m2")
    )
    df = listings.withColumn("_known", log_unit_price)
    offer_medians = df.groupBy("offer").agg(
        percentile_approx("_known", 0.5).alias("_fitted")
    )
    fallback = offer_medians.agg(avg("_fitted")).first()[0]
    if fallback is None:
        return listings.filter(~is_training).withColumn(
            "predicted_price", lit(None).cast("double")
        )
    df = skew_join(df, offer_medians.fillna(fallback), ["offer"], ["listing_id"])
    residual = when(
        isnotnull("_known"),
        _clip(expr("_known - _fitted"), -_MAX_LOG_ERROR, _MAX_LOG_ERROR),
    )

    features = [
        log("area_m2"),
        *[log1p(name) ** power for name in count_columns for power in (1, 2)],
    ]
    df = df.withColumn(
        "_fitted", col("_fitted") + _linear_effect(df, features, residual)
    )

    shrunken_mean = coalesce(F.sum(residual), lit(0.0)) / (
        F.count(residual) + _PRIOR_LISTINGS
    )
    for cell_size in _PRICE_CELLS:
        cell = struct(
            *[floor(col(axis) / cell_size).alias(axis) for axis in ("lon", "lat")]
        )
        df = materialize(df.withColumn("_cell", cell))
        df = skew_join(
            df,
            df.groupBy("_cell").agg(shrunken_mean.alias("_local")),
            ["_cell"],
            ["listing_id"],
        )
        df = df.withColumn("_fitted", expr("_fitted + _local")).drop("_local")
    price = exp("_fitted") * col("area_m2")
    return df.filter(~is_training).select(
        *listings.columns, price.alias("predicted_price")
    )


def _linear_effect(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Predict ``label`` linearly, clipping features to their training range and shrinking by adjusted R^2 / R^2."""
    examples = df.filter(label.isNotNull()).select(
        array(*features).alias("terms"), label.alias("label")
    )
    examples = materialize(examples).withColumn("features", array_to_vector("terms"))
    ranges = [
        expr(f"struct(min(terms[{i}]), max(terms[{i}]))") for i in range(len(features))
    ]
    count, label_varies, *ranges = examples.agg(
        F.count("*"), F.min("label") < F.max("label"), *ranges
    ).first()
    if count <= len(features) + 1 or not label_varies:
        return lit(0.0)
    model = LinearRegression(regParam=1e-3, solver="normal").fit(examples)
    effects = (
        _clip(feature, *bounds) * float(slope)
        for feature, bounds, slope in zip(features, ranges, model.coefficients)
    )
    shrinkage_factor = (
        model.summary.r2adj / model.summary.r2 if model.summary.r2adj > 0 else 0.0
    )
    return sum(effects, lit(model.intercept)) * shrinkage_factor


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))
