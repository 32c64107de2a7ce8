"""Point-in-time distance joins, which match each site against a versioned layer as of the site's timestamp.

The layer is given as *versions*: rows whose geometry is valid from ``valid_from`` (inclusive) to ``valid_to``
(exclusive). A null bound is open-ended. No snapshots are built.

Sites and versions are joined on a time bucket as well as a grid cell. Bucket widths grow by a factor of 16 per level.
A version is assigned to the one or two smallest buckets that are longer than its validity interval, and a site probes
its own bucket at each level in use. Even a feature that changes a million times therefore yields fewer than twenty
candidate versions per site and level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc_nulls_last,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)

from blockreach.functions import geometry as geo
from blockreach.functions.sqltext import quoted
from blockreach.operators.counts import attach_counts, sum_weights_by_shape
from blockreach.operators.ordering import running_max
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import PairCondition, sum_within
from blockreach.session import materialize

VALIDITY_COLUMNS = ("valid_from", "valid_to")

# A version at level n is valid for less than 16^n microseconds. Level 0 is one unbounded bucket for open-ended versions.
_LEVEL_SQL = "coalesce(length(hex(try_subtract(unix_micros(valid_to), unix_micros(valid_from)))), 0) % 16"
_IS_VALID = "(valid_from IS NULL OR valid_from <= _time) AND (valid_to IS NULL OR _time < valid_to)"


def with_validity(states: DataFrame, feature_key: str, time: str) -> DataFrame:
    """Convert timestamped feature states into versions, each valid from its ``time`` until the feature's next state.

    A null timestamp is treated as the earliest. The states of one feature do not need to fit in a single task.
    """
    with_negated_time = materialize(states.withColumn("_back", -unix_micros(time)))
    with_next_time = running_max(
        with_negated_time, "_back", [desc_nulls_last(time)], [feature_key]
    )
    validity_bounds = {
        "valid_from": col(time),
        "valid_to": timestamp_micros(-col("before")),
    }
    return with_next_time.withColumns(validity_bounds).drop(
        "_back", "before", "overall"
    )


def sum_as_of(
    sites: DataFrame,
    time: str,
    versions: DataFrame,
    distance: float,
    by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Apply ``spatial_join.sum_within`` to the versions valid at each site's ``time``. Null timestamps match nothing."""
    versions = materialize(
        versions.filter("(valid_from < valid_to) IS NOT FALSE").withColumn(
            "_level", expr(_LEVEL_SQL)
        )
    )
    (levels,) = versions.agg(collect_set("_level")).first()
    version_buckets = (
        _period_sql(micros, "_level")
        for micros in ("unix_micros(valid_from)", "unix_micros(valid_to) - 1")
    )
    bucketed_versions = versions.withColumn(
        "_period", expr(f"explode(array_distinct(array({', '.join(version_buckets)})))")
    )

    site_buckets = ", ".join(
        _period_sql("unix_micros(_time)", level) for level in levels or [0]
    )
    timestamped_sites = sites.withColumn("_time", col(quoted(time))).filter(
        "_time IS NOT NULL"
    )
    join_condition = PairCondition(f"array({site_buckets})", "_period", _IS_VALID)
    return sum_within(
        timestamped_sites,
        bucketed_versions.drop("_level"),
        distance,
        by,
        value_cols,
        join_condition,
    )


def changes_since(
    sites: DataFrame,
    key: str,
    time: str,
    versions: DataFrame,
    feature_key: str,
    distance: float,
) -> DataFrame:
    """Count the features within ``distance`` of each site as of its ``time`` (``then``) and after all changes (``now``).

    ``lost`` counts features that were in range then but are not now, and ``gained`` the reverse. A single join computes
    all four. Features that never moved are aggregated; only those that moved are tracked individually, to check whether
    they are in range at both times. A site without a timestamp or a usable geometry gets zeros.
    """
    versions = materialize(
        versions.select(
            feature_key,
            *VALIDITY_COLUMNS,
            "geometry",
            geo.geometry_fingerprint().alias("_shape"),
        )
    )
    stat_exprs = (
        "count(*) AS count",
        "min(_shape) != max(_shape) AS _moved",
        "bool_or(valid_to IS NULL) AS _lasts",
    )
    feature_stats = materialize(
        versions.groupBy(feature_key).agg(*map(expr, stat_exprs))
    )
    enriched = skew_join(
        versions, feature_stats, [feature_key], ["valid_from"], loads=feature_stats
    )
    enriched = enriched.withColumn(
        "_mover", when(expr("_moved AND _lasts"), col(feature_key))
    )
    historical = enriched.selectExpr(
        "_mover",
        *VALIDITY_COLUMNS,
        "geometry",
        "1 `then`",
        "0 now",
        "int(_lasts AND NOT _moved) kept",
    )
    null_bounds = [f"timestamp(NULL) AS {bound}" for bound in VALIDITY_COLUMNS]
    current = enriched.filter("valid_to IS NULL").selectExpr(
        "_mover", *null_bounds, "geometry", "0", "1", "0"
    )

    value_cols = ["then", "now", "kept"]
    sites = sites.select(key, time, "geometry")
    weighted = sum_weights_by_shape(
        historical.union(current), value_cols, by=("_mover", *VALIDITY_COLUMNS)
    )
    counts = sum_as_of(sites, time, weighted, distance, [key, "_mover"], value_cols)
    counts = counts.withColumn(
        "kept", expr("if(_mover IS NULL, kept, least(`then`, now))")
    )
    sum_exprs = (
        "sum(`then`) AS `then`",
        "sum(now) AS now",
        "sum(`then` - kept) AS lost",
        "sum(now - kept) AS gained",
    )
    return attach_counts(
        sites.select(key), counts.groupBy(key).agg(*map(expr, sum_exprs)), key
    )


def _period_sql(micros: str, level: str | int) -> str:
    """Return SQL for the ID of the time bucket that contains the timestamp ``micros`` at the given level."""
    return f"if({level} = 0, 0L, shiftleft(shiftright({micros}, 4 * {level}), 4) + {level})"
