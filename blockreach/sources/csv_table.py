"""Read and write standard CSV: UTF-8, a header row, and embedded quotes escaped by doubling.

All columns are read as strings. Schema inference would strip leading zeros from codes, and a single malformed
value could change the type of an entire column.
"""

from __future__ import annotations

import functools
import re
import urllib.parse
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
)

from blockreach.functions.cells import empty_to_null, find_column
from blockreach.functions.sqltext import quoted
from blockreach.operators.master import LINE_NUMBER
from blockreach.operators.ordering import with_row_positions
from blockreach.session import input_bytes, max_partition_bytes
from blockreach.sources import csv_splits, files
from blockreach.sources.editions import new_edition, require_version_path

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Most readers cannot split a multiline CSV file across tasks, so keep output files small.
_ROWS_PER_FILE = 1_000_000
# File extensions that Spark treats as compressed.
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_FIRST_RECORD_PATTERN = re.compile(rb'[\r\n]*((?:"[^"]*"?|[^"\r\n]+)*)')
_HEADER_BYTES = 2_048
_MAX_CONCURRENT_READS = 16


def write_csv(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` without its geometry as a new version, and return the output read back with the same schema."""
    attributes_df = df.drop("geometry")
    with new_edition(df.sparkSession, location) as version_path:
        attributes_df.write.options(
            maxRecordsPerFile=_ROWS_PER_FILE, lineSep="\n", **_DIALECT
        ).csv(version_path)
    # With this nullValue, quoted empty fields stay empty strings and only unquoted ones become null.
    return df.sparkSession.read.options(multiLine=True, nullValue="\0", **_DIALECT).csv(
        version_path, attributes_df.schema
    )


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file, directory or ``write_csv`` output as string columns, converting empty strings to null.

    Files may have different headers. Columns are matched by name, and missing columns are filled with null.
    Uncompressed files larger than ``spark.sql.files.maxPartitionBytes`` are split across tasks.
    """
    path_groups = _group_files_by_header(spark, require_version_path(spark, location))
    return _union_by_name(
        _read_splits_if_large(_read_whole_files(spark, paths), paths)
        for paths in path_groups
    )


def read_numbered_csv(
    spark: SparkSession, location: str, split_bytes: int | None = None
) -> DataFrame:
    """Read uncompressed CSV files with a common header in parallel as ``record_no``, ``first_line`` and ``cells``.

    Values are strings, or null if empty. See ``csv_splits.read_records`` for details.
    """
    path_groups = _group_files_by_header(spark, require_version_path(spark, location))
    unsplit_df = _read_whole_files(spark, path_groups[0])
    if len(path_groups) > 1 or not unsplit_df.columns or _is_compressed(unsplit_df):
        raise ValueError(
            f"{location} must be uncompressed CSV with one and the same header in every file"
        )
    return _read_numbered_records(unsplit_df, path_groups[0], split_bytes)


def read_master_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a master table. If no file has a ``line_no`` column, derive it from file name and row order.

    Rows added without a line number sort last.
    """
    path_groups = _group_files_by_header(spark, require_version_path(spark, location))
    dfs = [_read_whole_files(spark, paths) for paths in path_groups]
    if any(find_column(df, LINE_NUMBER) for df in dfs):
        master_df = _union_by_name(map(_read_splits_if_large, dfs, path_groups))
        return master_df.withColumn(
            LINE_NUMBER, coalesce(col(LINE_NUMBER).try_cast("bigint"), lit(2**63 - 1))
        )
    if len(dfs) == 1 and dfs[0].columns and not _is_compressed(dfs[0]):
        return _read_numbered_records(dfs[0], path_groups[0]).select(
            col("record_no").alias(LINE_NUMBER), "cells.*"
        )
    sort_keys = {"_file": input_file_name(), "_row": monotonically_increasing_id()}
    numbered_df = with_row_positions(
        _union_by_name(_nullify_empty_strings(df).withColumns(sort_keys) for df in dfs),
        list(sort_keys),
    )
    return numbered_df.select(
        (col("position") + 1).alias(LINE_NUMBER),
        *map(quoted, _union_by_name(dfs).columns),
    )


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.options(multiLine=True, **_DIALECT).csv(paths)


def _read_splits_if_large(whole: DataFrame, paths: list[str]) -> DataFrame:
    """Read in splits if a file is too large for one task, else use Spark's faster reader. Both return the same rows."""
    max_bytes = max_partition_bytes(whole.sparkSession)
    if input_bytes(whole) > max_bytes and not _is_compressed(whole):
        if (
            not whole.sparkSession.read.format("binaryFile")
            .load(paths)
            .filter(col("length") > max_bytes)
            .isEmpty()
        ):
            return _read_numbered_records(
                whole, paths, min(max_bytes, csv_splits.MAX_SPLIT_BYTES)
            ).select("cells.*")
    return _nullify_empty_strings(whole)


def _read_numbered_records(
    whole: DataFrame, paths: list[str], split_bytes: int | None = None
) -> DataFrame:
    # Spark infers the line separator from the first line break, even one inside a quoted column name.
    columns = [*whole.columns[:-1], whole.columns[-1].removesuffix("\r")]
    records_df = csv_splits.read_records(
        whole.sparkSession, paths, columns, _DIALECT, split_bytes
    )
    value_cols = [empty_to_null(col("cells")[name]).alias(name) for name in columns]
    return records_df.withColumn("cells", struct(*value_cols))


def _is_compressed(whole: DataFrame) -> bool:
    return any(path.endswith(_COMPRESSED_SUFFIXES) for path in whole.inputFiles())


def _nullify_empty_strings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: empty_to_null(col(quoted(name))) for name in df.columns}
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _group_files_by_header(spark: SparkSession, version_path: str) -> list[list[str]]:
    """Return file glob patterns grouped by header. Spark would otherwise apply one file's header to all files."""
    paths = sorted(
        map(urllib.parse.unquote, spark.read.text(version_path).inputFiles())
    )
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for path, header in zip(
            paths, pool.map(functools.partial(_read_header, spark), paths)
        ):
            paths_by_header[header].append(files.escape_glob(path))
    return (
        [group for header, group in paths_by_header.items() if header]
        if len(paths_by_header) > 1
        else [[version_path]]
    )


def _read_header(spark: SparkSession, path: str) -> bytes:
    num_bytes = _HEADER_BYTES
    while (
        header_match := _FIRST_RECORD_PATTERN.match(
            files.read_first_bytes(spark, path, num_bytes)
        )
    ).end() == num_bytes:
        num_bytes *= 4
    return header_match[1]
