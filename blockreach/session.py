"""Spark session setup, shared storage for intermediate results, and size-based partitioning and broadcast helpers."""

from __future__ import annotations

import atexit
import gc
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from blockreach.functions.sqltext import quoted
from blockreach.sources import files

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state retains every id seen, so use RocksDB to let it grow beyond available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs repeat many steps, so cache their generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SPLIT_BYTES = 128 << 20
_MAX_CONCURRENT_STEPS = 8

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("blockreach")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="blockreach-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{shared_folder(spark)}/blockreach-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss.

    This truncates the lineage like ``checkpoint()``. Using Parquet also enables column pruning downstream and gives
    the optimizer accurate size statistics.
    """
    folder = new_run_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    if (tracked_folders := _intermediates.get()) is not None:
        tracked_folders.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created within this context."""
    tracked_folders: list[str] = []
    token = _intermediates.set(tracked_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in tracked_folders:
            fs, path = files.resolve(spark, folder)
            fs.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then clean up its intermediate results and shuffle files."""
    outer_context = copy_context()
    with discarding_intermediates(spark):
        result = outer_context.run(materialize, build_df())
    release_shuffles(spark)
    return result


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files to free disk space before the next wide transformation.

    Spark detects unreferenced shuffles only on garbage collection, which it triggers every 30 minutes by default.
    Its listeners retain the plan of the latest query, so an empty query is run first.
    """
    spark.range(0).count()
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before a compute-intensive step.

    Spark sizes partitions by bytes and would run such a step on one core. A table large enough for one file split per
    core is returned unchanged, so this adds no shuffle at scale.
    """
    if not has_small_inputs(df):
        return df
    # Hash the keys, or Spark drops a repartition on a preceding aggregate's keys and then coalesces its partitions.
    return df.repartition(task_slots(df.sparkSession), xxhash64(*keys))


def repartition_for_tasks(df: DataFrame, num_tasks: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions, rounded up, with at least one per core.

    Spark sizes partitions by compressed bytes, a poor estimate of memory use for a step that multiplies rows or passes
    them to Python. A join or aggregation on the same keys preserves this partitioning.
    """
    return df.repartition(max(math.ceil(num_tasks), task_slots(df.sparkSession)), *keys)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the inputs of ``df`` are too small to provide one file split per core."""
    return input_bytes(df) < task_slots(df.sparkSession) * _SPLIT_BYTES


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``. An input of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is within the broadcast join threshold.

    Spark's estimate is based on compressed files and may be far too low, so a table that appears to fit is measured.
    """
    threshold = broadcast_threshold(df.sparkSession)
    if int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > threshold:
        return False
    row_size_sql = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return (
        df.coalesce(1).selectExpr(f"sum({row_size_sql})").first()[0] or 0
    ) <= threshold


def _bytes_sql(value: str, dtype: DataType) -> str:
    """Build SQL for the in-memory size of a value: an eight-byte slot plus any variable-length data."""
    match dtype:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value})"
        case VariantType():
            size_sql = f"octet_length(to_json({value}))"
        case ArrayType():
            size_sql = f"aggregate({value}, 0L, (so_far, item) -> so_far + {_bytes_sql('item', dtype.elementType)})"
        case MapType():
            keys_size_sql = _bytes_sql(f"map_keys({value})", ArrayType(dtype.keyType))
            size_sql = f"{keys_size_sql} + {_bytes_sql(f'map_values({value})', ArrayType(dtype.valueType))}"
        case StructType():
            size_sql = (
                " + ".join(
                    _bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                )
                or "0"
            )
        case _:
            return "8L"
    return f"(8L + coalesce({size_sql}, 0))"


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently."""
    return spark.sparkContext.defaultParallelism
