"""The ``geopackage`` Spark data source, which exposes one layer of a GeoPackage file or directory as a table.

It handles raw attribute values and geometry blobs; ``geopackage.py`` converts these to layers. Options:

* ``path``: a URI that PyArrow can open from every node.
* Read: ``layer``; ``fields``, a JSON list of columns; ``splitBytes`` and ``minPartitions``, which control partition
  size; and ``pushFilters``, which enables filter pushdown to SQLite when ``true``.
* Write: ``layout``, a ``gpkg_files.Layout`` as JSON; and ``fileColumn``, which groups consecutive rows with the same
  value into one file named after that value.

This module is pickled by value, so it does not need to be installed on the executors.
"""

from __future__ import annotations

import itertools
import json
import math
import sys
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from blockreach.kernels import arrays, gpkg_files, sqlite_files, storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 << 20

# Mapping from non-text GeoPackage column types to Arrow types.
_CELL_TYPES = {
    "BOOLEAN": pa.bool_(),
    "TINYINT": pa.int8(),
    "SMALLINT": pa.int16(),
    "MEDIUMINT": pa.int32(),
    "INT": pa.int64(),
    "INTEGER": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "REAL": pa.float64(),
    "BLOB": pa.binary(),
}
_FILTER_TEMPLATES = {
    ds.IsNull: "{} IS NULL",
    ds.IsNotNull: "{} IS NOT NULL",
    ds.EqualTo: "{} = {}",
    ds.EqualNullSafe: "{} IS {}",
    ds.In: "{} IN ({})",
    ds.StringStartsWith: "instr({}, {}) = 1",
    ds.StringContains: "instr({}, {}) > 0",
}
_RANGE_FILTER_TEMPLATES = {
    ds.LessThan: "{} < {}",
    ds.LessThanOrEqual: "{} <= {}",
    ds.GreaterThan: "{} > {}",
    ds.GreaterThanOrEqual: "{} >= {}",
}
# Limit on bind parameters and terms per statement that is safe for every SQLite build.
_MAX_TERMS = 990
_MIN_SPLIT_BYTES = 1 << 20
_MAX_CONCURRENT_MOVES = 16


def table_schema(layout: gpkg_files.Layout) -> StructType:
    """Return a layer's Spark schema: its attribute columns followed by the geometry blob."""
    arrow_types = {
        name: _CELL_TYPES.get(gpkg_type.split("(")[0].strip(), pa.string())
        for name, gpkg_type in layout.columns.items()
    }
    return from_arrow_schema(pa.schema(arrow_types | {layout.geometry: pa.binary()}))


class GeoPackageSource(ds.DataSource):
    """Python data source for GeoPackage layers. Register it with ``spark.dataSource.register``."""

    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def schema(self) -> StructType:
        """Infer the schema of the selected columns from the first file that contains the layer."""
        (filesystem, base_path), layer = (
            storage.resolve_filesystem(self.options["path"]),
            self.options["layer"],
        )
        for file_info in _list_files(filesystem, base_path):
            with sqlite_files.connect(filesystem, file_info.path) as connection:
                if layout := gpkg_files.read_layer_layout(connection, layer):
                    break
        else:
            raise ValueError(f"the files at {base_path} have no layer {layer}")
        full_schema = table_schema(layout)
        fields = (
            json.loads(self.options["fields"])
            if "fields" in self.options
            else full_schema.names
        )
        if unknown_fields := [name for name in fields if name not in full_schema.names]:
            raise ValueError(
                f"layer {layer} has no field {', '.join(unknown_fields)}; its fields are {full_schema.names}"
            )
        return StructType([full_schema[name] for name in fields])

    def reader(self, schema: StructType) -> LayerReader:
        reader_cls = (
            FilterPushdownReader
            if self.options.get("pushFilters") == "true"
            else LayerReader
        )
        split_options = int(self.options.get("splitBytes", SPLIT_BYTES)), int(
            self.options.get("minPartitions", 1)
        )
        return reader_cls(
            self.options["path"],
            self.options["layer"],
            to_arrow_schema(schema),
            *split_options,
        )

    def writer(self, schema: StructType, overwrite: bool) -> LayerWriter:
        if overwrite:
            raise ValueError(
                "GeoPackage files are never overwritten; append to a new folder instead"
            )
        layout = gpkg_files.Layout(*json.loads(self.options["layout"]))
        return LayerWriter(
            self.options["path"],
            layout,
            to_arrow_schema(schema),
            self.options["fileColumn"],
        )


class LayerReader(ds.DataSourceReader):
    """Reader that plans partitions from file sizes alone, combining small files and splitting large ones by row ID."""

    def __init__(
        self,
        path: str,
        layer: str,
        schema: pa.Schema,
        split_bytes: int,
        min_partitions: int,
    ) -> None:
        self._path = path
        self._layer = layer
        self._schema = schema
        self._split_bytes = split_bytes
        self._min_partitions = min_partitions
        self._conditions, self._values = [], []

    def partitions(self) -> list[ds.InputPartition]:
        file_infos = _list_files(*storage.resolve_filesystem(self._path))
        bytes_per_partition = (
            sum(file.size for file in file_infos) // self._min_partitions + 1
        )
        target_bytes = min(
            self._split_bytes, max(bytes_per_partition, _MIN_SPLIT_BYTES)
        )
        splits, split_sizes = [], []
        for file in file_infos:
            num_splits = math.ceil(file.size / target_bytes) or 1
            splits += [
                (file.path, (split_index, num_splits))
                for split_index in range(num_splits)
            ]
            split_sizes += [min(file.size, target_bytes)] * num_splits
        return [
            ds.InputPartition(splits[partition_slice])
            for partition_slice in arrays.bounded_slices(
                np.array(split_sizes, np.int64), target_bytes
            )
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = storage.resolve_filesystem(self._path)[0]
        where_clause = " AND ".join(self._conditions) or "1"
        for file_path, split in partition.value:
            with sqlite_files.connect(filesystem, file_path) as connection:
                if layout := gpkg_files.read_layer_layout(connection, self._layer):
                    yield from gpkg_files.read_rows(
                        connection,
                        layout,
                        self._schema,
                        split,
                        where_clause,
                        self._values,
                    )


class FilterPushdownReader(LayerReader):
    """Reader that pushes down filters with identical semantics in SQLite and Spark, leaving the rest to Spark."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        residual_filters = []
        for predicate in filters:
            condition, params = self._translated(predicate)
            if (
                condition
                and len(self._conditions) + len(self._values) + len(params) < _MAX_TERMS
            ):
                self._conditions.append(f"({condition})")
                self._values += params
            else:
                residual_filters.append(predicate)
        return residual_filters

    def _translated(self, predicate: ds.Filter) -> tuple[str | None, list]:
        """Translate a filter to a SQLite condition (None if unsupported) and its bind parameters.

        SQLite has neither NaN nor 32-bit floats, and its text ordering depends on the file's encoding.
        """
        if isinstance(predicate, ds.Not):
            condition, params = self._translated(predicate.child)
            return condition and f"NOT ({condition})", params
        field_index = (
            self._schema.get_field_index(predicate.attribute[0])
            if len(predicate.attribute) == 1
            else -1
        )
        params = (
            list(predicate.value)
            if isinstance(predicate, ds.In)
            else [predicate.value] if hasattr(predicate, "value") else []
        )
        is_bindable = all(
            isinstance(value, int | float | str | None) and value == value
            for value in params
        )
        if (
            field_index < 0
            or not is_bindable
            or self._schema.types[field_index] == pa.float32()
        ):
            return None, []
        template = (
            _FILTER_TEMPLATES
            if self._schema.types[field_index] == pa.string()
            else _FILTER_TEMPLATES | _RANGE_FILTER_TEMPLATES
        ).get(type(predicate))
        return (
            template
            and template.format(f"c{field_index}", ", ".join("?" * len(params))),
            params,
        )


@dataclass
class StagedFiles(ds.WriterCommitMessage):
    """Commit message that maps a task attempt's staged file paths to the labels used in their final file names."""

    paths: dict[str, str]


class LayerWriter(ds.DataSourceArrowWriter):
    """Writer that stages files in a hidden directory and commits only those from task attempts accepted by Spark.

    Failed or duplicate task attempts and aborted jobs therefore leave no visible files.
    """

    def __init__(
        self, path: str, layout: gpkg_files.Layout, schema: pa.Schema, file_column: str
    ) -> None:
        self._path = path
        self._layout = layout
        self._schema = schema
        self._file_column = file_column
        self._job = uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        batches_by_file = itertools.groupby(
            self._runs(iterator), lambda batch: batch[self._file_column][0].as_py()
        )
        return self._stage(
            (label, pa.Table.from_batches(list(batches)))
            for label, batches in batches_by_file
        )

    def commit(self, messages: list[StagedFiles | None]) -> None:
        """Move staged files to the output directory. An empty layer still gets one file to record its schema and CRS."""
        filesystem, output_dir = storage.resolve_filesystem(self._path)
        staged_files = [
            entry for message in messages if message for entry in message.paths.items()
        ]
        staged_files = (
            staged_files
            or self._stage([("empty", self._schema.empty_table())]).paths.items()
        )
        target_paths = [
            f"{output_dir}/part-{label}-{self._job}-{file_index:05d}.gpkg"
            for file_index, (_, label) in enumerate(staged_files)
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    filesystem.move, [path for path, _ in staged_files], target_paths
                )
            )
        self.abort([])

    def abort(self, messages: list[StagedFiles | None]) -> None:
        """Delete this job's staging directory, including the files from all task attempts."""
        filesystem, staging_dir = self._staging()
        if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
            filesystem.delete_dir(staging_dir)

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(
                arrays.run_start_mask(
                    batch[self._file_column].to_numpy(zero_copy_only=False)
                )
            )
            yield from (
                batch[start:stop]
                for start, stop in itertools.pairwise([*run_starts, len(batch)])
            )

    def _stage(self, tables: Iterable[tuple[str, pa.Table]]) -> StagedFiles:
        (filesystem, staging_dir), labels_by_path = self._staging(), {}
        for label, table in tables:
            filesystem.create_dir(staging_dir)
            with filesystem.open_output_stream(
                path := f"{staging_dir}/{uuid.uuid4().hex}"
            ) as sink:
                sink.write(gpkg_files.serialize_geopackage(table, self._layout))
            labels_by_path[path] = label
        return StagedFiles(labels_by_path)

    def _staging(self) -> tuple[fs.FileSystem, str]:
        filesystem, output_dir = storage.resolve_filesystem(self._path)
        return filesystem, f"{output_dir}/_staging-{self._job}"


def _list_files(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [path_info]
    all_files = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
    )
    visible_files = (
        file
        for file in all_files
        if not any(
            hidden_prefix in file.path[len(path.rstrip("/")) :]
            for hidden_prefix in ("/_", "/.")
        )
    )
    return sorted(
        (file for file in visible_files if file.extension == "gpkg"),
        key=lambda file: file.path,
    )
