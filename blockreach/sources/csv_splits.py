"""Read large CSV files in parallel, preserving record order, even when quoted fields contain line breaks.

Spark's built-in reader processes each multiline file in a single task. This module divides it into byte-range splits
and reads it twice, without shuffling its contents. The first pass summarises each split in one row. A prefix scan over
those rows determines whether each split starts inside quotes, and how many lines and records precede it. The second
pass extracts the records, which Spark's CSV parser then parses into fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    last,
    lead,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.kernels import csv_records
from blockreach.session import materialize, task_slots

# Each task holds several copies of its split in memory.
MAX_SPLIT_BYTES = 32 << 20

_MIN_SPLIT_BYTES = 256 << 10
_SUMMARY_TYPE = (
    "struct<lines: bigint, ends_quoted: array<boolean>, records: array<bigint>>"
)


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    dialect: Mapping[str, object],
    split_bytes: int | None = None,
) -> DataFrame:
    """Read uncompressed UTF-8 CSV files, each with a header and these ``columns``, into a ``cells`` struct per record.

    ``record_no`` numbers the records from 1 across files in name order. ``first_line`` is the line of its file on which
    a record starts; every line feed starts a new line. Missing fields are null. Raises ``ValueError`` if a file ends
    inside a quoted field. ``split_bytes`` sets the split size and does not affect the result; by default, splits are
    sized to use all cores.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .selectExpr("_metadata.file_path AS path", "length")
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    split_size = split_bytes or min(
        max(total_bytes // task_slots(spark) + 1, _MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    num_tasks = max(
        min(total_bytes // split_size + 1, task_slots(spark)),
        total_bytes // MAX_SPLIT_BYTES,
    )
    splits = files_df.filter("length > 0").selectExpr(
        "path", f"explode(sequence(0, length - 1, {split_size})) AS low"
    )
    splits = splits.withColumn("high", col("low") + split_size).repartition(num_tasks)
    summary = apply_arrow_kernel(
        csv_records.summarise, _SUMMARY_TYPE, "path", "low", "high"
    )
    scanned = materialize(_prefix_scan(splits.withColumn("summary", summary)))
    if unterminated := scanned.filter("is_last AND ends_quoted").head():
        raise ValueError(f"{unterminated.path} ends inside a quoted cell")

    read_plan = scanned.select(
        "path", "low", "high", "quoted", "has_header", "lines", "records"
    ).repartition(num_tasks)
    records = read_plan.mapInArrow(
        csv_records.read_records, "record_no bigint, first_line bigint, text binary"
    )
    fields = [f"cell_{i}" for i in range(len(columns))]
    parsed = from_csv(
        make_valid_utf8("text"),
        ", ".join(f"{field} string" for field in fields),
        dict(dialect),
    )
    cells = struct(
        *[col("parsed")[field].alias(name) for field, name in zip(fields, columns)]
    )
    return records.withColumn("parsed", parsed).select(
        "record_no", "first_line", cells.alias("cells")
    )


def _prefix_scan(splits: DataFrame) -> DataFrame:
    """Compute each split's initial ``quoted`` state, ``has_header`` flag, and preceding ``lines`` and ``records``.

    The windows process only one row per split. A split's initial quote state comes from the last preceding split whose
    end state is independent of its start state, toggled once for each split since then that flips the state.
    """
    file_window = Window.partitionBy("path").orderBy("low")
    global_window = Window.orderBy("path", "low")

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.sum(value.cast("bigint")).over(window) - value.cast("bigint")

    end_if_unquoted, end_if_quoted = (
        col("summary.ends_quoted")[start_state] for start_state in (0, 1)
    )
    df = splits.withColumn(
        "flipped", sum_preceding(end_if_unquoted & ~end_if_quoted, file_window) % 2 == 1
    )
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted != col("flipped")
    )
    last_reset = last(reset_state, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("quoted", coalesce(last_reset, lit(False)) != col("flipped"))

    record_count = expr("summary.records[int(quoted)]")
    df = df.withColumns(
        {
            "ends_quoted": expr("summary.ends_quoted[int(quoted)]"),
            "is_last": lead("low").over(file_window).isNull(),
            "lines": sum_preceding(col("summary.lines"), file_window),
            "has_header": (record_count > 0)
            & (sum_preceding(record_count, file_window) == 0),
        }
    )
    return df.withColumn(
        "records",
        sum_preceding(record_count - col("has_header").cast("int"), global_window),
    ).drop("summary")
