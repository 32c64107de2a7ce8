"""Apply a change feed of stop upserts and deletes. Edits may arrive late, out of order or more than once.

A stop's *state* is its position, its ``present`` flag, and the edit that produced them. The latest state wins.
A deleted stop keeps its state as a tombstone, so that a late-arriving older edit cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, struct, when

from blockreach.functions.times import utc_month
from blockreach.operators.history import with_validity
from blockreach.operators.layers import point_layer, filter_usable_geometries

STATE_SCHEMA = "stop_id bigint, edited_at timestamp, edit_id bigint, present boolean, lon double, lat double"
_STATE_COLUMNS = ("edited_at", "edit_id", "present", "lon", "lat")


def edit_rejection_reason() -> Column:
    """Return the reason an edit is rejected, or null if it is valid."""
    return (
        when(isnull("stop_id"), "no_stop")
        .when(isnull("edited_at"), "no_time")
        .when(
            isnull("edit_kind") | ~col("edit_kind").isin("upsert", "delete"),
            "unknown_kind",
        )
    )


def initial_states(stops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return the states of a stop layer before any edits. Their null timestamps sort before every edit."""
    defaults = (
        "timestamp(NULL) AS edited_at",
        "bigint(NULL) AS edit_id",
        "true AS present",
    )
    return stops.selectExpr("stop_id", *keep, *defaults, "lon", "lat")


def edited_states(edits: DataFrame) -> DataFrame:
    """Convert each valid edit to the state it produces."""
    valid_edits = edits.filter(edit_rejection_reason().isNull())
    return valid_edits.withColumn("present", col("edit_kind") == "upsert").select(
        "stop_id", *_STATE_COLUMNS
    )


def latest_states(
    states: DataFrame, *summaries: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return each stop's latest state by timestamp, breaking ties by the highest edit id."""
    latest = states.groupBy("stop_id", *by).agg(
        F.max(struct(*_STATE_COLUMNS)).alias("state"), *summaries
    )
    return latest.select("*", "state.*").drop("state")


def stop_versions(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each stop's history of usable positions as a point layer with ``valid_from`` and ``valid_to``.

    If several edits to a stop share a timestamp, only the one with the highest id takes effect.
    """
    states = (
        initial_states(stops)
        .unionByName(edited_states(edits))
        .withColumn("instant", col("edited_at"))
    )
    versions = with_validity(
        latest_states(states, by=("instant",)), "stop_id", "instant"
    )
    return filter_usable_geometries(
        point_layer(
            versions.filter("present").select(
                "stop_id", "valid_from", "valid_to", "lon", "lat"
            )
        )
    )


def state_transitions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming states that supersede the current ones, with the replaced state in the ``old`` struct."""
    existing = current.select("stop_id", struct(*_STATE_COLUMNS).alias("old"))
    is_newer = (
        "old IS NULL OR struct(edited_at, edit_id) > struct(old.edited_at, old.edit_id)"
    )
    return latest_states(incoming).join(existing, "stop_id", "left").filter(is_newer)


def monthly_transitions(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each stop's state at the end of every UTC ``month`` in which it was edited. Initial states have an empty month."""
    states = initial_states(stops).unionByName(edited_states(edits))
    month = coalesce(utc_month(col("edited_at")), lit(""))
    monthly = latest_states(states.withColumn("month", month), by=("month",))
    return monthly.withColumn(
        "old",
        lag(struct(*_STATE_COLUMNS)).over(
            Window.partitionBy("stop_id").orderBy("month")
        ),
    )


def to_point_deltas(transitions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert transitions to a point layer with a delta of -1 at a stop's old position and +1 at its new one.

    ``stop_count`` covers all stops and ``edited_stops`` only those positioned by an edit. Summing the deltas near a
    block gives the change in its counts.
    """
    points = []
    for prefix, sign in (("old.", -1), ("", 1)):
        deltas = f"{sign} AS stop_count, if({prefix}edit_id IS NULL, 0, {sign}) AS edited_stops"
        points.append(f"struct({prefix}present, {prefix}lon, {prefix}lat, {deltas})")
    return point_layer(
        transitions.selectExpr(*keep, f"inline(array({', '.join(points)}))").filter(
            "present"
        )
    )
