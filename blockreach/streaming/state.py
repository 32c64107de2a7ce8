"""Stateful streaming operators that keep per-key state across micro-batches in Spark's state store.

A micro-batch reads and updates only the keys it contains, regardless of total state size. The store is versioned with
the stream's checkpoint, so a replayed batch sees the same state as its first attempt. Every operator reduces the rows
of a key before shuffling them to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    lit,
    lpad,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from blockreach.kernels import versions

_SALTS_PER_KEY = 1_024
_SIGN_BIT = -(2**63)


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregation combines them before the
    shuffle. The current timestamp is fixed per batch, even on replay, so it serves as a batch identifier.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Non-key columns are not kept in state.

    A first pass salts the key with the input partition ID, which spreads a hot key across many tasks.
    """
    salted = stream.withColumn("_way", spark_partition_id() % _SALTS_PER_KEY)
    return (
        salted.dropDuplicates([*keys, "_way"]).drop("_way").dropDuplicates(list(keys))
    )


def get_latest_changes(
    stream: DataFrame, key: str, version: Sequence[Column], value_cols: Sequence[str]
) -> DataFrame:
    """Emit the ``value_cols`` of each key's latest row in a micro-batch, if it is newer than any in earlier batches.

    The ``old`` struct holds the previous values and is null for a new key. Rows are ordered by the integer columns in
    ``version``, left to right, nulls first. Values are stored as JSON, so they should be numbers, booleans or strings.
    """
    hex_parts = [
        lpad(F.hex(part.cast("bigint").bitwiseXOR(_SIGN_BIT)), 16, "0")
        for part in version
    ]
    entry = concat(
        *[coalesce(part, lit("-")) for part in hex_parts],
        lit(" "),
        to_json(struct(*value_cols)),
    )
    entries = stream.select(col(key).cast("string").alias("key"), entry.alias("entry"))
    by_key = entries.mapInPandas(versions.newest_in_batches, entries.schema).groupBy(
        "key"
    )
    schemas = "value string, old string", "version string, value string"
    changes = by_key.applyInPandasWithState(
        versions.replace_older, *schemas, "update", GroupStateTimeout.NoTimeout
    )
    parsed = {
        name: from_json(name, stream.select(*value_cols).schema)
        for name in changes.columns
    }
    return changes.withColumns(parsed).select("value.*", "old")
