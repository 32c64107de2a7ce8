"""Incrementally update the stored stop layer and its dependent block counts from a feed of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from blockreach.operators import stop_edits
from blockreach.operators.counts import (
    WALKING_DISTANCE_M,
    attach_counts,
    count_within,
    sum_weights_within,
)
from blockreach.operators.layers import point_layer
from blockreach.operators.master import BLOCK_ID
from blockreach.operators.scoring import score_counts
from blockreach.session import materialize
from blockreach.sources.editions import new_edition, require_version_path
from blockreach.sources.keyed_table import KeyedTable, keep_latest
from blockreach.sources.stored import write_table


def init_stop_layer(stops: DataFrame, location: str) -> None:
    """Initialise a stored stop layer with one row per stop and no edits."""
    distinct_stops = stops.select("stop_id", "stop_name", "lon", "lat").distinct()
    states = stop_edits.initial_states(distinct_stops, keep=("stop_name",)).withColumn(
        "edits", lit(0).cast("long")
    )
    _publish(states, states.select("edit_id").limit(0), location)


def merge_edits(edits: DataFrame, location: str, rejects: str) -> None:
    """Merge edits into the stored stop layer, and write invalid ones to ``rejects`` with their ``reason``.

    Processed edit ids are tracked, so the merge is idempotent and independent of batching and order.
    """
    spark = edits.sparkSession
    version_path = require_version_path(edits.sparkSession, location)
    stops = spark.read.parquet(f"{version_path}/stops")
    seen_edits = spark.read.parquet(f"{version_path}/seen_edits")
    write_table(
        edits.withColumn("reason", stop_edits.edit_rejection_reason())
        .filter(isnotnull("reason"))
        .distinct(),
        rejects,
    )

    new_states = (
        stop_edits.edited_states(edits)
        .distinct()
        .join(seen_edits, "edit_id", "left_anti")
    )
    states = stops.unionByName(
        new_states.withColumn("edits", lit(1)), allowMissingColumns=True
    )
    merged = stop_edits.latest_states(
        states, F.max("stop_name").alias("stop_name"), F.sum("edits").alias("edits")
    )
    _publish(merged, seen_edits.unionByName(new_states.select("edit_id")), location)


def read_stop_layer(spark: SparkSession, location: str) -> DataFrame:
    """Return the non-deleted stops, each with its ``last_edit_id`` and number of ``edits``."""
    stops = spark.read.parquet(f"{require_version_path(spark, location)}/stops").filter(
        "present"
    )
    return stops.select(
        "stop_id",
        "stop_name",
        "lon",
        "lat",
        col("edit_id").alias("last_edit_id"),
        "edits",
    )


def _publish(stops: DataFrame, seen_edits: DataFrame, location: str) -> None:
    with new_edition(stops.sparkSession, location) as version_path:
        stops.write.parquet(f"{version_path}/stops")
        seen_edits.write.parquet(f"{version_path}/seen_edits")


class StopScores:
    """Exact stop counts and scores per block, stored at ``location`` and updated incrementally from edits."""

    def __init__(
        self, blocks: DataFrame, location: str, distance: float = WALKING_DISTANCE_M
    ) -> None:
        spark = blocks.sparkSession
        self._blocks = blocks.select(BLOCK_ID, "geometry")
        self._distance = distance
        self._stops = KeyedTable(
            spark,
            f"{location}/stops",
            stop_edits.STATE_SCHEMA,
            stop_edits.latest_states,
        )
        schema = f"{BLOCK_ID} bigint, stop_count bigint, stop_score int, batch bigint"
        self._scores = KeyedTable(
            spark, f"{location}/scores", schema, keep_latest([BLOCK_ID], "batch")
        )

    def start(self, stops: DataFrame) -> None:
        """Compute the initial counts and scores from a full stop layer. Raises ``ValueError`` if they already exist."""
        if self._stops.next_batch():
            raise ValueError(
                f"there are stop scores at {self._scores.location} already"
            )
        states = stop_edits.initial_states(stops).distinct()
        counts = count_within(
            self._blocks, BLOCK_ID, {"stop_count": point_layer(states)}, self._distance
        )
        self._commit(
            score_counts(
                materialize(counts.drop("geometry")), {"stop_count": "stop_score"}
            ),
            states,
            0,
        )

    def apply(self, edits: DataFrame) -> DataFrame:
        """Apply edits and return the changed blocks with their old and new counts and scores.

        Only the old and new positions of changed stops are joined to the blocks. Reapplying edits is a no-op.
        """
        batch_id = self._stops.next_batch()
        if not batch_id:
            raise FileNotFoundError(
                f"there are no stop scores at {self._scores.location}; call start() first"
            )
        transitions = materialize(
            stop_edits.state_transitions(
                self._stops.read(), stop_edits.edited_states(edits)
            )
        )
        deltas = sum_weights_within(
            self._blocks,
            BLOCK_ID,
            stop_edits.to_point_deltas(transitions),
            ["stop_count"],
            self._distance,
        )
        previous = self.read().selectExpr(
            BLOCK_ID, "stop_count AS old_count", "stop_score AS old_score"
        )
        counts = attach_counts(previous, deltas, BLOCK_ID).withColumn(
            "new_count", expr("old_count + stop_count")
        )
        scored = score_counts(materialize(counts), {"new_count": "new_score"})
        changed = scored.filter("new_count != old_count OR new_score != old_score")
        changed = materialize(
            changed.select(BLOCK_ID, "old_count", "new_count", "old_score", "new_score")
        )
        self._commit(
            changed.selectExpr(
                BLOCK_ID, "new_count AS stop_count", "new_score AS stop_score"
            ),
            transitions,
            batch_id,
        )
        return changed

    def read(self) -> DataFrame:
        """Return every block with its ``stop_count`` and ``stop_score``."""
        return self._scores.read(before=self._stops.next_batch()).drop("batch")

    def _commit(self, scores: DataFrame, states: DataFrame, batch_id: int) -> None:
        """Upsert scores, then stops. Writing the stops commits the batch; an uncommitted one reruns with the same id."""
        self._scores.upsert(scores.withColumn("batch", lit(batch_id)), batch_id)
        self._stops.upsert(states, batch_id)
